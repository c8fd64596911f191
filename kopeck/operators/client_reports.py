"""Client reports: monthly profiles, turnover rankings, rollups by client type and flows between clients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.bank import Bank
from kopeck.functions.columns import month_start
from kopeck.functions.money import or_zero, share, round_to_kopecks
from kopeck.operators.ledger import explode_ledger_sides
from kopeck.operators.marts import client_totals
from kopeck.operators.ownership import with_owners
from kopeck.operators.rates import convert_at_latest_rate
from kopeck.operators.rows import (
    top_n_per_group,
    rank_with_total,
    filter_without_pushdown,
)
from kopeck.sources.schemas import METRICS

# Rollup grain names, indexed by the number of grouping dimensions.
_GRAINS = ["all", "month", "type", "form"]


def build_monthly_profile(owned: DataFrame) -> DataFrame:
    """Aggregate the seven metrics from :func:`kopeck.operators.marts.owned_days` per client and month.

    Adds the shares of payments that go to tax and to individuals, and the month-over-month change in payments,
    which is null if the client had no turnover in the previous calendar month.
    """
    totals = client_totals(
        owned.withColumn("month_start", month_start("CutoffDt")),
        METRICS,
        by=["month_start"],
    )
    monthly_metrics = totals.withColumns({name: or_zero(name) for name in METRICS})
    client_window = Window.partitionBy("ClientId").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(client_window) == F.add_months(
        "month_start", -1
    )
    paid = F.col("PaymentAmt")
    return monthly_metrics.select(
        "*",
        share(F.col("TaxAmt"), paid).alias("tax_share"),
        share(F.col("FLAmt"), paid).alias("fl_share"),
        F.when(is_consecutive_month, paid - F.lag(paid).over(client_window)).alias(
            "payment_change"
        ),
    )


def rank_clients_by_turnover(client_mart: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` clients by turnover, with their share of the monthly total.

    Ties are broken by ascending client id.
    """
    client_turnover = client_mart.groupBy(
        month_start("CutoffDt").alias("month_start"), "ClientId"
    ).agg(F.sum("TotalAmt").alias("TotalAmt"))
    month_totals = client_turnover.groupBy("month_start").agg(
        F.sum("TotalAmt").alias("month_total")
    )
    top_clients = top_n_per_group(
        client_turnover, ["month_start"], [F.desc("TotalAmt"), "ClientId"], top_n
    )
    turnover_share = share(F.col("TotalAmt"), F.col("month_total")).alias(
        "turnover_share"
    )
    return top_clients.join(month_totals, "month_start").select(
        "month_start", "place", "ClientId", "TotalAmt", turnover_share
    )


def build_turnover_rollup(client_mart: DataFrame) -> DataFrame:
    """Roll up turnover and distinct client counts by month, type and form; ``grain`` identifies the subtotal level.

    Daily rows are pre-aggregated per client and month, so fewer rows are exploded. Unlike ``DataFrame.rollup``,
    ``posexplode`` preserves the mart's partitioning by client. Each task therefore counts its clients locally,
    and only the partial aggregates are shuffled.
    """
    dimensions = ("month_start", "Type", "Form")
    client_turnover = (
        client_mart.withColumn("month_start", month_start("CutoffDt"))
        .groupBy(*dimensions, "ClientId")
        .agg(F.sum("TotalAmt").alias("TotalAmt"))
    )
    return (
        client_turnover.select(
            "*", F.posexplode(F.lit(_GRAINS)).alias("depth", "grain")
        )
        .withColumns(
            {
                name: F.when(F.col("depth") > index, F.col(name))
                for index, name in enumerate(dimensions)
            }
        )
        .groupBy("grain", *dimensions, "ClientId")
        .agg(F.sum("TotalAmt").alias("TotalAmt"))
        .groupBy("grain", *dimensions)
        .agg(
            F.count("ClientId").alias("client_count"),
            F.sum("TotalAmt").alias("TotalAmt"),
        )
    )


def aggregate_client_flows(bank: Bank) -> DataFrame:
    """Sum positive payments per payer and payee, adding each payee's rank and share of the payer's spending."""
    converted_df = convert_at_latest_rate(
        bank.operations.dropna(subset=["account_db", "account_cr"]), bank.rates
    )
    flows = (
        with_owners(
            filter_without_pushdown(converted_df, F.col("rub_amount") > 0),
            bank.accounts,
        )
        .where(F.col("payer_id") != F.col("payee_id"))
        .groupBy("payer_id", "payee_id")
        .agg(
            F.count("*").alias("op_count"),
            F.min("date_op").alias("first_date"),
            F.max("date_op").alias("last_date"),
            round_to_kopecks(F.sum("rub_amount")).alias("rub_total"),
        )
    )
    return rank_with_total(
        flows, "payer_id", [F.desc("rub_total"), "payee_id"], "rub_total"
    ).select(
        *flows.columns,
        F.col("place").cast("int").alias("place"),
        share(F.col("rub_total"), F.col("group_total")).alias("spending_share"),
    )


def compute_external_turnover(bank: Bank) -> DataFrame:
    """Compute each client's daily external payments, external receipts and transfers between its own accounts.

    An own-account transfer is counted once here, whereas the client mart counts it on both accounts.
    """
    enriched_df = with_owners(
        convert_at_latest_rate(bank.operations, bank.rates), bank.accounts
    )
    is_debit = F.col("is_debit")
    is_own_transfer = F.equal_null("payer_id", "payee_id")

    def sum_amount_if(condition: Column) -> Column:
        return or_zero(round_to_kopecks(F.sum(F.when(condition, F.col("rub_amount")))))

    return (
        explode_ledger_sides(enriched_df)
        .withColumn(
            "ClientId", F.when(is_debit, F.col("payer_id")).otherwise(F.col("payee_id"))
        )
        .dropna(subset="ClientId")
        .groupBy("ClientId", F.col("date_op").alias("CutoffDt"))
        .agg(
            sum_amount_if(is_debit & ~is_own_transfer).alias("paid_amt"),
            sum_amount_if(~is_debit & ~is_own_transfer).alias("received_amt"),
            sum_amount_if(is_debit & is_own_transfer).alias("own_amt"),
        )
    )
