"""Kopeck: PySpark payment marts, data quality checks and analytics for a bank's double-entry ledger."""

from kopeck.bank import Bank
from kopeck.functions.arithmetic import EXACT, FLOAT32
from kopeck.jobs.checks import check_exports
from kopeck.jobs.mart_comparison import compare_stores
from kopeck.jobs.publish import (
    build_from_exports,
    publish_date,
    publish_marts,
    refresh_marts,
)
from kopeck.jobs.sql_views import run_sql
from kopeck.operators.metrics import MartRules
from kopeck.scratch import scratch_run
from kopeck.sources.exports import read_exports
from kopeck.sources.mart_store import MartStore
from kopeck.sources.tables import read_bank

__all__ = [
    "EXACT",
    "FLOAT32",
    "Bank",
    "MartRules",
    "MartStore",
    "build_from_exports",
    "check_exports",
    "compare_stores",
    "publish_date",
    "publish_marts",
    "read_bank",
    "read_exports",
    "refresh_marts",
    "run_sql",
    "scratch_run",
]
