"""Apply one corpus operator, with its production settings, to a folder of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from kopeck.llm.queries import ALL_QUERIES
from kopeck.scratch import scratch_run
from kopeck.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in ALL_QUERIES}
    parser = argparse.ArgumentParser(prog="python -m kopeck.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet or pages.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_or_create_session()
    with scratch_run(spark):
        queries_by_name[args.query](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
