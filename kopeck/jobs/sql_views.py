"""SQL views of the inputs, staging steps and marts, for ad hoc queries."""

from pyspark.sql import DataFrame

from kopeck.bank import Bank
from kopeck.operators.joins import broadcast_if_small
from kopeck.operators.ledger import CREDIT, DEBIT, clean_operations
from kopeck.operators.metrics import DEFAULT_RULES, MartRules, compute_side_metrics
from kopeck.operators.rates import get_latest_rates
from kopeck.operators.sizing import estimate_partitions
from kopeck.sources.mart_store import MartStore

_DRILL_DOWN_SQL = """
WITH figures AS (
    SELECT 'debit' AS side, AccountDB AS AccountId, CutoffDt, PaymentAmt AS day_amt FROM debit_side
    UNION ALL
    SELECT 'credit', AccountCR, CutoffDt, EnrollementAmt FROM credit_side
),
legs AS (
    SELECT stack(2, 'debit', account_db, account_cr, 'credit', account_cr, account_db) AS (side, AccountId, other),
           date_op AS CutoffDt, CAST(amount * rate AS DECIMAL(38, 6)) AS rub_amount
    FROM operations_clean JOIN latest_rate USING (currency)
    WHERE rate_date <= date_op
),
behind AS (
    SELECT side, AccountId, CutoffDt, count(*) AS op_count, max(rub_amount) AS top_rub_amount,
           max_by(other, struct(rub_amount, ~other)) AS counter_account
    FROM (SELECT {spread_legs} * FROM legs)
    GROUP BY ALL
),
owners AS (
    SELECT account_id, max_by(client_id, struct(date_open, ~client_id)) AS owner_id
    FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY account_id
),
names AS (
    SELECT client_id, client_name, row_number() OVER (
        PARTITION BY client_id ORDER BY register_date DESC NULLS LAST, client_name NULLS LAST) AS choice
    FROM bank_clients WHERE client_id IS NOT NULL
),
published AS (
    SELECT AccountId, CutoffDt, count(*) AS mart_rows
    FROM (SELECT {spread_mart} * FROM corporate_payments)
    GROUP BY ALL
)
SELECT side, AccountId, CutoffDt, CAST(day_amt AS DOUBLE) AS day_amt, op_count, top_rub_amount, counter_account,
       client_name AS counter_name, coalesce(mart_rows, 0) AS mart_rows
FROM figures
JOIN behind USING (side, AccountId, CutoffDt)
LEFT JOIN published USING (AccountId, CutoffDt)
-- Null-safe equality gives these joins shuffles of their own, in which Spark is free to split hot keys.
LEFT JOIN (owners JOIN names ON owner_id <=> client_id AND choice = 1) ON counter_account <=> account_id
"""


def build_drill_down_sql(bank: Bank) -> str:
    """Build SQL that links each account's daily debit and credit totals to its operations and to the payments mart.

    For a large ledger, repartition hints size the tasks of the aggregations, and so of the joins between them.
    """
    num_partitions = estimate_partitions(bank.operations)

    def repartition_hint(keys: str) -> str:
        return f"/*+ REPARTITION({num_partitions}, {keys}) */" if num_partitions else ""

    return _DRILL_DOWN_SQL.format(
        spread_legs=repartition_hint("side, AccountId, CutoffDt"),
        spread_mart=repartition_hint("AccountId, CutoffDt"),
    )


def run_sql(
    statement: str,
    store: MartStore,
    bank: Bank | None = None,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a Spark SQL ``statement`` against the three marts.

    If ``bank`` is given, the views from :func:`register_staging_views` are also available.
    """
    store.register_views()
    if bank is not None:
        register_staging_views(bank, rules)
    return store.spark.sql(statement)


def register_staging_views(bank: Bank, rules: MartRules = DEFAULT_RULES) -> None:
    """Register views of the four inputs, ``operations_clean``, ``latest_rate``, ``debit_side`` and ``credit_side``."""
    bank.register_views()
    views = {
        "operations_clean": clean_operations(bank.operations),
        "latest_rate": broadcast_if_small(
            get_latest_rates(bank.rates), source=bank.rates
        ),
        "debit_side": compute_side_metrics(bank, DEBIT, rules),
        "credit_side": compute_side_metrics(bank, CREDIT, rules),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
