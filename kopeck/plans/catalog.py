"""Look up predefined queries and their SQL statements by name."""

import importlib
import inspect
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from kopeck.functions.mask_lists import CAR_MASKS, FOOD_MASKS

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MASK_LISTS = {"car_masks": repr(list(CAR_MASKS)), "food_masks": repr(list(FOOD_MASKS))}


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module in this package, keyed by name."""
    queries = {}
    for path in sorted(_ROOT.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = member
    return queries


def list_sql_query_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return [name for name in all_queries() if name in _load_sql_statements()]


def statement(name: str) -> str:
    """Build the full DuckDB statement for the query ``name``, over views named after the input tables.

    A ``-- uses:`` line lists the SQL files that a file depends on, which are included as CTEs. ``x as y``
    substitutes file x for input table y.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[step]})"
        for step, cte_name in dict.fromkeys(_resolve_sql_steps(name, name))
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(_MASK_LISTS)


def _resolve_sql_steps(name: str, cte_name: str) -> Iterator[tuple[str, str]]:
    for line in _USES_PATTERN.findall(_load_sql_statements()[name]):
        for dependency in line.split(", "):
            step, _, alias = dependency.partition(" as ")
            yield from _resolve_sql_steps(step, alias or step)
    yield name, cte_name


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.glob("*/*.sql")
    }
