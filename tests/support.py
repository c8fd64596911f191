"""Helpers for building small tables and comparing results."""

import json
import math
import tempfile
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kopeck.bank import Bank
from kopeck.operators.joins import BROADCAST_LIMIT_SETTING
from kopeck.plans.catalog import statement
from kopeck.sources import schemas

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Task = namedtuple("Task", "read shuffled written grouped")

DAY = date(2024, 3, 1)
ROUBLE_RATE = ("RUB", "1", date(2020, 1, 1))


def day(offset):
    return DAY + timedelta(days=offset)


def op(
    payer, payee, amount="100", on=DAY, currency="RUB", purpose="оплата", loaded=None
):
    """Build a ledger row, with defaults for the fields a test does not specify."""
    return (payer, payee, on, amount, currency, purpose, loaded or on or DAY)


def account(
    account_id,
    client_id,
    account_number="40702810000000000001",
    opened=date(2020, 1, 1),
):
    """Build an account row. The default account number is synthetic."""
    return (account_id, account_number, client_id, opened)


def client(
    client_id, name="ООО Пример", kind="Ю", form="ООО", registered=date(2019, 1, 1)
):
    """Build a client row. The default name is synthetic."""
    return (client_id, name, kind, form, registered)


def arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(spark, name, rows):
    """Create an in-memory DataFrame with the schema of the input table ``name``."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_ledger(spark, rows):
    return table(spark, "ledger_operations", rows)


def make_bank(spark, operations, accounts=(), clients=(), rates=(ROUBLE_RATE,)):
    return Bank(
        make_ledger(spark, operations),
        table(spark, "bank_accounts", accounts),
        table(spark, "bank_clients", clients),
        table(spark, "currency_rates", rates),
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def collect_row_counts(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, optionally selecting ``columns`` first."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, query_name):
    """Run the reference SQL for ``query_name`` and return its rows as dictionaries."""
    return run_sql(data_dir, statement(query_name)).to_pylist()


def assert_matches_reference_sql(df, data_dir, query_name):
    """Assert that ``df`` has the same column names, types and rows as the reference SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement(query_name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), (actual_row, expected_row)


def _values_match(actual, expected):
    """Compare values, with a float tolerance because Spark and DuckDB may round decimal-to-double casts differently."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-15)
    return actual == expected


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_tasks(spark, folder):
    """Yield a list that is populated on exit with per-task counts of rows read, shuffled, written and aggregated."""
    log_folder = Path(tempfile.mkdtemp(dir=folder))
    tasks = []
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_folder / "events").read_bytes().splitlines():
        event = json.loads(line)
        if metrics := event.get("Task Metrics"):
            rows_read = metrics["Input Metrics"]["Records Read"]
            rows_written = metrics["Output Metrics"]["Records Written"]
            accumulator_names = {
                accumulator["Name"]
                for accumulator in event["Task Info"]["Accumulables"]
            }
            has_hash_aggregate = {
                "time in aggregation build",
                "peak memory",
            } <= accumulator_names
            rows_aggregated = (
                rows_read + metrics["Shuffle Read Metrics"]["Total Records Read"]
                if has_hash_aggregate
                else 0
            )
            tasks.append(
                Task(
                    rows_read,
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    rows_written,
                    rows_aggregated,
                )
            )


def snapshot_file_stats(folder):
    """Return the size and modification time of every file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
