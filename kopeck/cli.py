"""Build, validate and query the payment marts for a bank's ledger."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kopeck.bank import CLEARING_ACCOUNT, TAX_ACCOUNT, Bank
from kopeck.functions.arithmetic import EXACT, FLOAT32
from kopeck.jobs import mart_reports
from kopeck.jobs.account_table import AccountTable
from kopeck.jobs.checks import check_exports, quarantine_exports, quarantine_operations
from kopeck.jobs.mart_comparison import compare_stores
from kopeck.jobs.publish import publish_date, publish_marts, refresh_marts
from kopeck.jobs.sql_views import run_sql
from kopeck.operators import quality
from kopeck.operators.metrics import MartRules
from kopeck.plans.catalog import all_queries
from kopeck.scratch import scratch_run
from kopeck.session import get_or_create_session
from kopeck.sources.exports import OPERATION_FILES, read_exports, stream_export
from kopeck.sources.mart_store import MartStore
from kopeck.sources.schemas import MARTS
from kopeck.sources.tables import (
    read_accounts,
    read_bank,
    read_ledger,
    read_table,
    table_path,
)
from kopeck.streaming.counters import DailyClose, DeliveryQuality
from kopeck.streaming.feeds import stream_ledger
from kopeck.streaming.ingest import CsvIngest, Deduplication
from kopeck.streaming.metrics import LivePaymentsMart, PersonLimitAlerts

_MONEY_MODES = {"decimal": EXACT, "float": FLOAT32}

# Streaming job factories. Each takes a session, the job directory and the input tables directory.
_LEDGER_STREAMS = {
    "payments-mart": lambda spark, job_dir, input_dir: LivePaymentsMart(
        spark, job_dir, read_bank(spark, input_dir)
    ),
    "limit-alerts": lambda spark, job_dir, input_dir: PersonLimitAlerts(
        spark, job_dir, read_bank(spark, input_dir)
    ),
    "quality": lambda spark, job_dir, input_dir: DeliveryQuality(
        spark, job_dir, read_accounts(spark, input_dir)
    ),
    "daily-close": lambda spark, job_dir, input_dir: DailyClose(spark, job_dir),
    "deduplicate": lambda spark, job_dir, input_dir: Deduplication(spark, job_dir),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand; use ``--help`` to list them."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kopeck").setLevel(logging.INFO)
    needs_scratch = (
        any(vars(args).get(name) for name in ("input", "tables"))
        and args.run is not check
    )
    try:
        with scratch_run(get_or_create_session()) if needs_scratch else nullcontext():
            args.run(args)
    except (FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"kopeck: {error}") from error


def build(args: argparse.Namespace) -> None:
    """Publish the three marts for all dates or a single date, and print their schemas."""
    spark = get_or_create_session()
    bank = _load_bank(spark, args)
    store = _create_store(spark, args)
    if args.date:
        publish_date(bank, store, args.date, _build_rules(args))
    else:
        publish_marts(bank, store, rules=_build_rules(args))
    print(store.describe())


def refresh(args: argparse.Namespace) -> None:
    """Rebuild the mart dates affected by data loaded since the last refresh."""
    spark = get_or_create_session()
    refresh_marts(
        read_bank(spark, args.tables),
        _create_store(spark, args),
        args.up_to,
        _build_rules(args),
    )


def check(args: argparse.Namespace) -> None:
    """Count duplicate ids, incomplete rows and zero amounts. Data quality issues do not fail the command."""
    spark = get_or_create_session()
    if args.format == "csv":
        counts = check_exports(spark, args.input)
    else:
        bank = read_bank(spark, args.input)
        counts = quality.summary(bank.operations, bank.accounts, bank.clients)
    counts.show(truncate=False)


def quarantine(args: argparse.Namespace) -> None:
    """Quarantine malformed lines from CSV exports or invalid rows from a Parquet ledger."""
    spark = get_or_create_session()
    if args.format == "csv":
        by_reason = quarantine_exports(spark, args.input, args.output).groupBy("reason")
    else:
        by_reason = quarantine_operations(read_ledger(spark, args.input), args.output)[
            1
        ].groupBy("reasons")
    by_reason.count().orderBy("count", ascending=False).show(truncate=False)


def show(args: argparse.Namespace) -> None:
    """Preview the rows of each published mart."""
    store = _create_store(get_or_create_session(), args)
    for name in MARTS:
        print(name)
        store[name].read(args.date, args.date).show(args.rows)


def sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the marts. With --input, also expose the input tables, latest rates and both ledger sides."""
    spark = get_or_create_session()
    bank = _load_bank(spark, args) if args.input else None
    _save_or_show(
        run_sql(args.statement, _create_store(spark, args), bank, _build_rules(args)),
        args,
    )


def compare(args: argparse.Namespace) -> None:
    """List the accounts, clients and dates that differ between two published versions of the marts."""
    spark = get_or_create_session()
    old = MartStore(spark, args.old, dict(args.old_path))
    new = MartStore(spark, args.new, dict(args.new_path))
    _save_or_show(compare_stores(old, new, args.allowance), args)


def reconcile(args: argparse.Namespace) -> None:
    """Reconcile daily turnover between the ledger and the published marts."""
    spark = get_or_create_session()
    daily_turnover = mart_reports.reconcile(
        _load_bank(spark, args), _create_store(spark, args), _build_rules(args)
    )
    _save_or_show(daily_turnover.orderBy("CutoffDt"), args)


def merge_accounts(args: argparse.Namespace) -> None:
    """Merge the change feed into the account table, initialising it from the source accounts if it does not exist."""
    spark = get_or_create_session()
    table = AccountTable(spark, args.output)
    if not table.exists():
        table.start_from(read_accounts(spark, args.tables))
    table.merge(read_table(spark, args.tables, "account_updates"))


def ingest(args: argparse.Namespace) -> None:
    """Append operation CSV files from a landing directory to a typed table, processing each file once."""
    spark = get_or_create_session()
    stream_df = stream_export(
        spark, args.landing, OPERATION_FILES, args.files_per_batch
    )
    CsvIngest(spark, args.output).run(stream_df, args.every)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on new Parquet files in the ledger table."""
    spark = get_or_create_session()
    stream_df = stream_ledger(
        spark, table_path(args.tables, "ledger_operations"), args.files_per_batch
    )
    _LEDGER_STREAMS[args.job](spark, args.output, args.tables).run(
        stream_df, args.every
    )


def query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query_fn = all_queries()[args.name]
    parameters = _parse_parameters(query_fn, args.parameters)
    _save_or_show(query_fn(get_or_create_session(), args.tables, **parameters), args)


def queries(args: argparse.Namespace) -> None:
    """List the built-in queries and their parameters."""
    for name, query_fn in sorted(all_queries().items()):
        defaults = " ".join(
            f"{key}={value}" for key, value in _get_parameter_defaults(query_fn).items()
        )
        print(
            f"{name} {defaults}".rstrip(),
            inspect.getdoc(query_fn).splitlines()[0],
            sep="\n    ",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kopeck", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for func, arg_names in _COMMANDS.items():
        command = commands.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name in arg_names:
            command.add_argument(name, **_ARGUMENTS[name])
    return parser


def _load_bank(spark: SparkSession, args: argparse.Namespace) -> Bank:
    return (
        read_exports(spark, args.input)
        if args.format == "csv"
        else read_bank(spark, args.input)
    )


def _create_store(spark: SparkSession, args: argparse.Namespace) -> MartStore:
    return MartStore(spark, args.marts, dict(args.path))


def _mart_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in MARTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected MART=PATH with one of {', '.join(MARTS)}"
        )
    return name, path


def _build_rules(args: argparse.Namespace) -> MartRules:
    rules = MartRules(
        args.tax_account,
        args.clearing_account,
        loose_masks=args.loose_masks,
        money=_MONEY_MODES[args.money],
    )
    return rules.with_repaired_masks() if args.repaired_masks else rules


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _get_parameter_defaults(query_fn: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameters(
    query_fn: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings, casting each value to the type of the parameter's default."""
    defaults = _get_parameter_defaults(query_fn)
    parsed = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        try:
            param_type = type(defaults[name])
            parsed[name] = (
                date.fromisoformat(text) if param_type is date else param_type(text)
            )
        except (KeyError, ValueError):
            valid_params = (
                ", ".join(f"{key}={value}" for key, value in defaults.items())
                or "no parameters"
            )
            raise SystemExit(
                f"cannot use {assignment!r}: {query_fn.__name__} takes {valid_params}"
            ) from None
    return parsed


_MART_PATH_OPTIONS = {
    "type": _mart_and_path,
    "action": "append",
    "default": [],
    "metavar": "MART=PATH",
}
_ARGUMENTS = {
    "input": {
        "help": "folder of CSV exports, or of Parquet tables with --format parquet"
    },
    "tables": {"help": "folder of Parquet input tables"},
    "landing": {"help": "folder in which Operation*.csv files arrive"},
    "marts": {"help": "folder of the published marts"},
    "old": {"help": "folder of the earlier marts"},
    "new": {"help": "folder of the later marts"},
    "output": {"help": "folder in which the job keeps its tables"},
    "job": {"choices": _LEDGER_STREAMS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those that the command 'queries' lists",
    },
    "parameters": {
        "nargs": "*",
        "metavar": "name=value",
        "help": "parameters of the query",
    },
    "statement": {"help": "a SELECT statement"},
    "--input": {
        "help": "folder of CSV exports, or of Parquet tables with --format parquet"
    },
    "--path": {
        **_MART_PATH_OPTIONS,
        "help": "a mart that lies elsewhere or under another name; may be repeated",
    },
    "--old-path": {
        **_MART_PATH_OPTIONS,
        "help": "an earlier mart that lies elsewhere; may be repeated",
    },
    "--new-path": {
        **_MART_PATH_OPTIONS,
        "help": "a later mart that lies elsewhere; may be repeated",
    },
    "--allowance": {
        "type": int,
        "default": 0,
        "help": "kopecks by which sums may differ (default: %(default)s)",
    },
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "format of the input (default: csv)",
    },
    "--date": {"type": date.fromisoformat, "help": "only this CutoffDt, as YYYY-MM-DD"},
    "--up-to": {
        "type": date.fromisoformat,
        "help": "the last complete load date, as YYYY-MM-DD",
    },
    "--tax-account": {
        "type": int,
        "default": TAX_ACCOUNT,
        "help": "its id (default: %(default)s)",
    },
    "--clearing-account": {
        "type": int,
        "default": CLEARING_ACCOUNT,
        "help": "its id (default: %(default)s)",
    },
    "--money": {
        "choices": _MONEY_MODES,
        "default": "decimal",
        "help": "exact (default), or 32-bit as in legacy marts",
    },
    "--repaired-masks": {
        "action": "store_true",
        "help": "use the car and food masks with their slips put right",
    },
    "--loose-masks": {
        "action": "store_true",
        "help": "let masks ignore case and look-alike letters",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet to this new folder instead",
    },
}
_RULE_ARGUMENTS = (
    "--tax-account",
    "--clearing-account",
    "--money",
    "--repaired-masks",
    "--loose-masks",
)
_COMMANDS = {
    build: ("input", "marts", "--path", "--format", "--date", *_RULE_ARGUMENTS),
    refresh: ("tables", "marts", "--path", "--up-to", *_RULE_ARGUMENTS),
    check: ("input", "--format"),
    quarantine: ("input", "output", "--format"),
    show: ("marts", "--path", "--date", "--rows"),
    sql: (
        "marts",
        "statement",
        "--path",
        "--input",
        "--format",
        *_RULE_ARGUMENTS,
        "--rows",
        "--save",
    ),
    compare: (
        "old",
        "new",
        "--old-path",
        "--new-path",
        "--allowance",
        "--rows",
        "--save",
    ),
    reconcile: (
        "input",
        "marts",
        "--path",
        "--format",
        *_RULE_ARGUMENTS,
        "--rows",
        "--save",
    ),
    merge_accounts: ("tables", "output"),
    ingest: ("landing", "output", "--every", "--files-per-batch"),
    stream: ("job", "tables", "output", "--every", "--files-per-batch"),
    query: ("name", "tables", "parameters", "--rows", "--save"),
    queries: (),
}
