"""The bank's four input tables and their domain constants."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

BASE_CURRENCY = "RUB"

# Ids of the two technical accounts that transact with nearly every client.
TAX_ACCOUNT = 40702
CLEARING_ACCOUNT = 40802
TECHNICAL_ACCOUNTS = (TAX_ACCOUNT, CLEARING_ACCOUNT)

# Values of client_type, both uppercase Cyrillic letters.
PERSON = "Ф"
BUSINESS = "Ю"


@dataclass(frozen=True)
class Bank:
    """The raw ledger, account, client and currency rate tables.

    Schemas are defined in :mod:`kopeck.sources.schemas`. Amounts and rates are unparsed strings, keys are not
    assumed to be unique and all columns are nullable.
    """

    operations: DataFrame
    accounts: DataFrame
    clients: DataFrame
    rates: DataFrame

    def where(self, condition: Column) -> "Bank":
        """Return a copy with the operations filtered by ``condition``."""
        return replace(self, operations=self.operations.where(condition))

    def register_views(self) -> None:
        """Register the four tables as temporary views under their standard names."""
        self.operations.createOrReplaceTempView("ledger_operations")
        self.accounts.createOrReplaceTempView("bank_accounts")
        self.clients.createOrReplaceTempView("bank_clients")
        self.rates.createOrReplaceTempView("currency_rates")
