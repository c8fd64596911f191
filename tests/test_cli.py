"""End-to-end CLI tests, from input files to printed output. All bank data is synthetic."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kopeck import build_from_exports, reports
from kopeck.cli import main
from kopeck.plans.catalog import all_queries
from kopeck.scratch import get_shared_folder
from kopeck.sources import schemas
from tests.support import (
    ROUBLE_RATE,
    account,
    arrow_table,
    client,
    day,
    op,
    write_tables,
)

EXPORTS = {
    "Clients.csv": "ClientId;ClientName;Type;Form;RegisterDate\n10;ООО Пример;Ю;ООО;2019-01-01\n",
    "Account.csv": "AccountId;AccountNum;ClientId;DateOpen\n1;40702810000000000001;10;2019-02-01\n",
    "Operation.csv": "AccountDb;AccountCR;DateOp;Amount;Currency;Comment\n1;7;2020-01-02;1234567,89;USD;сахар\n1;7\n",
    "Rate.csv": "\ufeffCurrency;Rate;RateDate\nUSD;80,23;2020-01-02\n",
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    for name, text in EXPORTS.items():
        (tmp_path / "exports" / name).write_text(text, encoding="utf-8")
    return tmp_path / "exports"


@pytest.fixture
def tables(tmp_path):
    (tmp_path / "tables").mkdir()
    return write_tables(
        tmp_path / "tables",
        ledger_operations=[op(1, 7, "5"), op(1, 7, "0", day(1))],
        bank_accounts=[account(1, 10)],
        bank_clients=[client(10)],
        currency_rates=[ROUBLE_RATE],
    )


def test_build_then_show_query_and_reconcile(run, exports, tmp_path):
    marts_dir = tmp_path / "marts"
    assert "|--EnrollementAmt:double" in run("build", exports, marts_dir)
    assert "|10|ОООПример|Ю|ООО|2019-01-01|9.904938181E7|2020-01-02|" in run(
        "show", marts_dir
    )
    assert "|40702810000000000001|" in run(
        "sql", marts_dir, "SELECT AccountNum FROM corporate_account"
    )
    assert "|198098763.62|99049381.81|99049381.81|99049381.81|false|" in run(
        "reconcile", exports, marts_dir
    )


def test_sql_exposes_input_and_intermediate_views_and_marts_support_custom_paths(
    spark, run, exports, tmp_path
):
    shared_dir = Path(get_shared_folder(spark))
    initial_entries = set(shared_dir.iterdir())
    path_override = f"corporate_info={tmp_path / 'clients'}"
    run("build", exports, tmp_path / "old", "--money", "float", "--path", path_override)
    assert (tmp_path / "clients").is_dir() and not (
        tmp_path / "old" / "corporate_info"
    ).exists()
    views = [
        "operations_clean",
        "bank_accounts",
        "bank_clients",
        "latest_rate",
        "debit_side",
        "credit_side",
    ]
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view})" for view in [*views, *schemas.MARTS]
    )
    output = run(
        "sql",
        tmp_path / "old",
        f"SELECT {count_subqueries}",
        "--input",
        exports,
        "--path",
        path_override,
    )
    assert "|2|1|1|1|1|1|1|1|1|" in output
    run("build", exports, tmp_path / "new")
    differences = run(
        "compare", tmp_path / "old", tmp_path / "new", "--old-path", path_override
    )
    assert "|corporate_info|10|2020-01-02|changed|1|1|TotalAmt|2.19|" in differences
    assert set(shared_dir.iterdir()) == initial_entries


def test_reports_print_without_logging_config_and_can_be_silenced(
    monkeypatch, capsys, caplog
):
    monkeypatch.setattr(reports.log, "propagate", False)
    monkeypatch.setattr(reports.log, "handlers", [])
    reports.report("seen")
    with caplog.at_level(logging.WARNING, reports.log.name):
        reports.report("silenced")
    assert capsys.readouterr().err == "seen\n"


def test_python_api_build_logs_mart_schemas(spark, exports, tmp_path, caplog):
    build_from_exports(spark, str(exports), str(tmp_path / "marts"))
    assert all(schema.treeString() in caplog.text for schema in schemas.MARTS.values())


def test_build_single_date_with_custom_rules(run, exports, tmp_path):
    run(
        "build",
        exports,
        tmp_path / "marts",
        "--date",
        "2020-01-02",
        "--money",
        "float",
        "--tax-account",
        7,
    )
    assert "|9.9049384E7|" in run(
        "sql", tmp_path / "marts", "SELECT TaxAmt FROM corporate_payments"
    )


@pytest.mark.parametrize(
    "command, folders", [("build", 2), ("check", 1), ("quarantine", 2), ("show", 1)]
)
def test_missing_directory_exits_with_single_line_error(
    run, tmp_path, command, folders
):
    with pytest.raises(SystemExit, match="^kopeck: .*nowhere.*$"):
        run(command, *[tmp_path / "nowhere"] * folders)


def test_check_and_quarantine_support_csv_and_parquet(run, exports, tables, tmp_path):
    assert "|incomplete_operations|1|" in run("check", exports)
    assert "|zero_operations|1|" in run("check", tables, "--format", "parquet")
    assert "|field_count|1|" in run("quarantine", exports, tmp_path / "aside")
    assert "|zero_amount|1|" in run(
        "quarantine", tables, tmp_path / "aside", "--format", "parquet"
    )


def test_refresh_and_merge_accounts(run, tables, tmp_path):
    run("refresh", tables, tmp_path / "marts", "--up-to", day(0))
    assert str(day(1)) not in run("show", tmp_path / "marts")
    for _ in range(2):
        run("merge-accounts", tables, tmp_path / "accounts")
    assert pq.read_table(tmp_path / "accounts" / "v000003").num_rows == 1


def test_streaming_commands(spark, run, exports, tmp_path):
    run("ingest", exports, tmp_path / "ingest")
    assert spark.read.parquet(str(tmp_path / "ingest" / "table")).count() == 2

    landing_dir = tmp_path / "live" / "ledger_operations.parquet"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([op(1, 2)] * 2, schemas.OPERATIONS), landing_dir / "first.parquet"
    )
    run("stream", "deduplicate", tmp_path / "live", tmp_path / "unique")
    assert spark.read.parquet(str(tmp_path / "unique" / "table")).count() == 1


def test_queries_are_listed_and_accept_typed_parameters(run, tables, tmp_path):
    output = run("queries")
    assert all(name in output for name in all_queries())
    assert "|1|2024-03-01|5.0|" in run("query", "tax_amt", tables, "tax_account=7")
    run(
        "query",
        "dormant_accounts",
        tables,
        "as_of=2024-03-12",
        "min_idle_days=10",
        "--save",
        tmp_path / "idle",
    )
    assert pq.read_table(tmp_path / "idle")["idle_days"].to_pylist() == [10]
    with pytest.raises(SystemExit, match="takes tax_account=40702"):
        run("query", "tax_amt", tables, "tax=7")
