"""Streaming jobs based on the daily account metrics.

Rounding applies to daily totals, so a micro-batch cannot simply be added to the published values. Instead, unrounded
sums are stored for every date, and the periods affected by a batch are recomputed from them. The sums are stored in
Parquet rather than a state store because there is one per account and day and they never expire.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kopeck.bank import Bank
from kopeck.operators.account_activity import find_monthly_limit_breaches
from kopeck.operators.daily_sums import merge_sums, finalise_sums
from kopeck.operators.joins import broadcast_if_small
from kopeck.operators.marts import count_account_owners, join_owners, payments_mart
from kopeck.operators.metrics import (
    DEFAULT_RULES,
    MartRules,
    PersonAccounts,
    aggregate_metric_sums,
    find_person_accounts,
)
from kopeck.operators.sizing import repartition_if_large
from kopeck.scratch import make_staging_store
from kopeck.sources import files
from kopeck.sources.partitioned import DatePartitionedTable
from kopeck.sources.schemas import (
    DATE,
    DOUBLE,
    ID,
    MARTS,
    METRICS,
    PAYMENTS_MART,
    schema,
)
from kopeck.streaming.dated_state import DatedState
from kopeck.streaming.job import StreamJob

_ALERTS_SCHEMA = schema(
    AccountDB=ID, month_start=DATE, alert_date=DATE, alert_amt=DOUBLE, month_amt=DOUBLE
)


@dataclass(frozen=True)
class _MetricJob(StreamJob):
    """Base class for metric jobs.

    Accounts, clients and rates are read from ``bank`` and must not change across runs that use the same folder.
    """

    bank: Bank
    rules: MartRules = DEFAULT_RULES

    @cached_property
    def _persons(self) -> PersonAccounts:
        return find_person_accounts(
            self.bank,
            self.rules,
            make_staging_store(files.join(self.folder, "persons")),
        )

    def _add_sums(
        self, batch_df: DataFrame, batch_id: int, metric_names: Sequence[str]
    ) -> DatedState:
        """Merge this batch into the stored metric sums and return the updated state."""
        batch_sums = aggregate_metric_sums(
            replace(self.bank, operations=batch_df),
            metric_names,
            self.rules,
            self._persons,
        )
        return DatedState.after_batch(
            files.join(self.folder, "sums"),
            batch_id,
            batch_sums.dropna(subset="account_id"),
            "date_op",
            lambda df: merge_sums(
                repartition_if_large(df, "account_id"), metric_names, self.rules.money
            ),
        )


class LivePaymentsMart(_MetricJob):
    """Incrementally updates the payments mart to match a full rebuild from all operations processed so far."""

    def read(self) -> DataFrame:
        return self._mart.read()

    @property
    def _mart(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.table_path, MARTS[PAYMENTS_MART], "CutoffDt", "AccountId"
        )

    @cached_property
    def _owners(self) -> DataFrame:
        materialise = make_staging_store(files.join(self.folder, "owners"))
        return broadcast_if_small(materialise(count_account_owners(self.bank.accounts)))

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"mart": stream.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._add_sums(batch_df, batch_id, METRICS)
        daily_metrics = finalise_sums(
            state.read(state.touched), METRICS, self.rules.money
        )
        self._mart.overwrite_dates(
            payments_mart(join_owners(daily_metrics, self._owners))
        )


@dataclass(frozen=True)
class PersonLimitAlerts(_MetricJob):
    """Maintains one alert per account and month in which payments to natural persons reach ``limit``.

    Late-arriving payments can move an alert to an earlier date, and late reversals can delay or retract it.
    """

    limit: int | Decimal = 1_000_000

    def read(self) -> DataFrame:
        return self._alerts.read()

    @property
    def _alerts(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.table_path, _ALERTS_SCHEMA, "month_start", "AccountDB"
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Spark does not prune columns across foreachBatch, so drop the unused payment purpose text here.
        return {
            "alerts": stream.drop("comment_text").writeStream.foreachBatch(
                self._take_in
            )
        }

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._add_sums(batch_df, batch_id, ["FLAmt"])
        affected_months = {day.replace(day=1) for day in state.touched}
        daily_sums = state.read(
            [day for day in state.slots if day.replace(day=1) in affected_months]
        )
        alerts = find_monthly_limit_breaches(
            finalise_sums(daily_sums, ["FLAmt"], self.rules.money), "FLAmt", self.limit
        )
        self._alerts.replace_dates(
            alerts.withColumnRenamed("account_id", "AccountDB"), affected_months
        )
