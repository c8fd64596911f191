"""Tests that streaming jobs produce the same output regardless of arrival order, batching and failures."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kopeck import FLOAT32, MartRules, read_bank
from kopeck.scratch import get_shared_folder
from kopeck.sources import schemas
from kopeck.sources.exports import OPERATION_FILES, stream_export
from kopeck.sources.partitioned import DatePartitionedTable
from kopeck.streaming.counters import DailyClose, DeliveryQuality
from kopeck.streaming.feeds import replay_ledger, stream_ledger
from kopeck.streaming.ingest import CsvIngest, Deduplication
from kopeck.streaming.metrics import LivePaymentsMart, PersonLimitAlerts
from tests.support import (
    DAY,
    account,
    arrow_table,
    assert_matches_reference_sql,
    make_bank,
    client,
    day,
    snapshot_file_stats,
    op,
    collect_row_counts,
)

JOBS = {
    "stream_corporate_payments": lambda spark, folder, bank: LivePaymentsMart(
        spark, folder, bank
    ),
    "stream_fl_limit_alerts": lambda spark, folder, bank: PersonLimitAlerts(
        spark, folder, bank
    ),
    "stream_dq_counters": lambda spark, folder, bank: DeliveryQuality(
        spark, folder, bank.accounts
    ),
    "stream_daily_close": lambda spark, folder, bank: DailyClose(spark, folder),
    "stream_dedup_operations": lambda spark, folder, bank: Deduplication(spark, folder),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, landing):
    """Write an operations file to the landing directory, run a job on all available data, and return its table."""

    def write_and_run(job, operations):
        batch = (
            arrow_table(operations, schemas.OPERATIONS)
            if isinstance(operations, list)
            else operations
        )
        pq.write_table(batch, landing / f"{len(list(landing.iterdir()))}.parquet")
        return job.run(stream_ledger(spark, str(landing)))

    return write_and_run


def simulate_crash_before_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_sql_after_out_of_order_input_and_crashes(
    spark, awkward_dir, tmp_path, deliver, name
):
    operations = pq.read_table(f"{awkward_dir}/ledger_operations.parquet")
    shuffled_indices = random.Random(9).sample(range(len(operations)), len(operations))
    job = JOBS[name](spark, str(tmp_path / "job"), read_bank(spark, awkward_dir))
    deliver(job, operations.take(shuffled_indices[:700]))
    simulate_crash_before_commit(job)
    deliver(job, operations.take(shuffled_indices[700:900]))
    simulate_crash_before_commit(job)
    assert_matches_reference_sql(
        deliver(job, operations.take(shuffled_indices[900:])), awkward_dir, name
    )


def test_live_mart_rounds_after_aggregation_and_rewrites_only_affected_partitions(
    spark, tmp_path, deliver
):
    bank = make_bank(spark, [], [account(1, 10)], rates=[("USD", "0,5", DAY)])
    job = LivePaymentsMart(spark, str(tmp_path / "job"), bank)
    half_kopeck_op = op(1, 2, "0,01", currency="USD")
    deliver(job, [half_kopeck_op, op(1, 2, "8", day(1), "USD")])
    unaffected_stats = snapshot_file_stats(f"{job.table_path}/CutoffDt={day(1)}")
    owners_stats = snapshot_file_stats(f"{job.folder}/owners")
    assert collect_row_counts(
        deliver(job, [half_kopeck_op]), "CutoffDt", "PaymentAmt"
    ) == Counter([(DAY, 0.01), (day(1), 4.0)])
    assert (
        snapshot_file_stats(f"{job.table_path}/CutoffDt={day(1)}")
        == unaffected_stats
        != {}
    )
    assert snapshot_file_stats(f"{job.folder}/owners") == owners_stats != {}


def test_live_mart_applies_mart_rules_and_handles_fully_filtered_batch(
    spark, tmp_path, deliver
):
    job = LivePaymentsMart(
        spark,
        str(tmp_path / "job"),
        make_bank(spark, [], [account(1, 10)]),
        MartRules(money=FLOAT32),
    )
    assert deliver(job, [op(1, 2, currency="GBP")]).collect() == []
    assert collect_row_counts(
        deliver(job, [op(1, 2, "20000001")]), "PaymentAmt"
    ) == Counter([(20000000.0,)])


def test_batch_failing_between_writes_raises_and_is_not_double_counted(
    spark, tmp_path, deliver, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    job = LivePaymentsMart(
        spark, str(tmp_path / "job"), make_bank(spark, [], [account(1, 10)])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(DatePartitionedTable, "overwrite_dates", raise_storage_error)
        deliver(job, [op(1, 2, "5")])
    assert collect_row_counts(deliver(job, [op(1, 2, "1")]), "PaymentAmt") == Counter(
        [(6.0,)]
    )


def test_late_rows_update_or_retract_alert(spark, tmp_path, deliver):
    bank = make_bank(spark, [], [account(2, 20)], [client(20, kind="Ф")])
    job = PersonLimitAlerts(spark, str(tmp_path / "job"), bank, limit=100)
    initial_alerts_df = deliver(job, [op(1, 2, "60", day(3)), op(1, 2, "40", day(9))])
    assert collect_row_counts(initial_alerts_df) == Counter(
        [(1, DAY, day(9), 100, 100)]
    )
    updated_alerts_df = deliver(job, [op(1, 2, "50", day(1)), op(1, 2, "-70", day(20))])
    assert collect_row_counts(updated_alerts_df) == Counter([(1, DAY, day(3), 110, 80)])
    assert collect_row_counts(deliver(job, [op(1, 2, "-51", day(0))])) == Counter()


def test_late_rows_are_recorded_as_adjustments_exactly_once(spark, tmp_path, deliver):
    job = DailyClose(spark, str(tmp_path / "job"))
    late_operations = [op(1, 2, "4", loaded=day(4)), op(1, 2, "н/д", loaded=day(400))]
    deliver(job, [late_operations[1], op(1, 2, on=None, loaded=day(9))])
    simulate_crash_before_commit(job)
    totals_df = deliver(
        job,
        [
            op(1, 2, "1", loaded=day(3)),
            op(1, 2, "2", loaded=day(-5)),
            late_operations[0],
        ],
    )
    assert collect_row_counts(totals_df) == Counter([(DAY, "RUB", 2, 3, 2, 4)])
    assert collect_row_counts(job.read_adjustments()) == Counter(late_operations)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_new_csv_files_are_appended_exactly_once(spark, tmp_path, landing):
    job = CsvIngest(spark, str(tmp_path / "job"))
    (landing / "Operation_b.csv").write_text(
        "header\n1;2;2024-01-05;1,5;RUB;a\n" + "x\n" * 2, encoding="utf-8"
    )
    (landing / "Rate.csv").write_text("header\nRUB;1;2024-01-05\n", encoding="utf-8")
    job.run(stream_export(spark, str(landing), OPERATION_FILES))
    simulate_crash_before_commit(job)
    (landing / "Operation a.csv").write_text("header\n3\n", encoding="utf-8")
    ingested_df = job.run(stream_export(spark, str(landing), OPERATION_FILES))
    assert collect_row_counts(
        ingested_df, "file_name", "AccountDb", "DateOp", "Amount"
    ) == {
        ("Operation_b.csv", 1, date(2024, 1, 5), 1.5): 1,
        ("Operation_b.csv", None, None, None): 2,
        ("Operation a.csv", 3, None, None): 1,
    }


def test_job_with_trigger_interval_stays_active(spark, tmp_path, landing):
    job = CsvIngest(spark, str(tmp_path / "job"))
    (query,) = job.start(
        stream_export(spark, str(landing), OPERATION_FILES), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "upload").write_text("header\n1\n", encoding="utf-8")
        (tmp_path / "upload").rename(landing / "Operation.csv")
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and job.read().count() == 1
    finally:
        query.stop()


def test_replay_ledger_reads_in_place_and_caps_batches_at_file_count(
    spark, tiny_dir, tmp_path, landing
):
    single_file = f"{tiny_dir}/ledger_operations.parquet"
    operations = pq.read_table(single_file)
    for part in range(6):
        pq.write_table(operations[part::6], landing / f"{part}.parquet")
    scratch_before = set(Path(get_shared_folder(spark)).iterdir())
    results = []
    for path, expected_batches in ((single_file, 1), (str(landing), 3)):
        job = DailyClose(spark, str(tmp_path / str(expected_batches)))
        results.append(
            collect_row_counts(job.run(replay_ledger(spark, path, batches=3)))
        )
        assert (
            len(list(Path(job.folder).glob("checkpoints/totals/commits/[0-9]")))
            == expected_batches
        )
    assert results[0] == results[1] != Counter()
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch_before
