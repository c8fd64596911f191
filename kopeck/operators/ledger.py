"""Ledger preprocessing: parse amounts and split operations into debit and credit entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.arithmetic import EXACT, MoneyArithmetic
from kopeck.operators.rows import filter_without_pushdown

DEBIT, CREDIT = "debit", "credit"
OWN_ACCOUNT = {DEBIT: "account_db", CREDIT: "account_cr"}
COUNTER_ACCOUNT = {DEBIT: "account_cr", CREDIT: "account_db"}


def clean_operations(
    operations: DataFrame, money: MoneyArithmetic = EXACT
) -> DataFrame:
    """Parse ``amount`` as a number, setting unparseable values to null. No rows are dropped."""
    return operations.withColumn("amount", money.amount(F.col("amount")))


def payments(operations: DataFrame) -> DataFrame:
    """Return cleaned operations with a positive amount and a non-null debit account, credit account and date."""
    non_null_df = operations.dropna(subset=["account_db", "account_cr", "date_op"])
    return filter_without_pushdown(clean_operations(non_null_df), F.col("amount") > 0)


def explode_ledger_sides(operations: DataFrame) -> DataFrame:
    """Explode each operation into two rows, one for the debit account and one for the credit account.

    Adds ``is_debit`` and that side's ``account_id``, so both sides can be aggregated in a single scan.
    """
    return operations.withColumn(
        "is_debit", F.explode(F.array(F.lit(True), F.lit(False)))
    ).withColumn(
        "account_id",
        F.when(F.col("is_debit"), F.col("account_db")).otherwise(F.col("account_cr")),
    )


def side_name() -> Column:
    """Map the ``is_debit`` flag added by :func:`explode_ledger_sides` to ``debit`` or ``credit``."""
    return F.when(F.col("is_debit"), DEBIT).otherwise(CREDIT)
