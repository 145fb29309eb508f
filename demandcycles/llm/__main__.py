"""Run one of the corpus queries on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from demandcycles.llm import queries
from demandcycles.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected query, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="python -m demandcycles.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name in queries.__all__:
        query = getattr(queries, name)
        query_parser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        query_parser.add_argument(
            "--warehouse", required=True, help="folder with the input tables as Parquet"
        )
        query_parser.add_argument(
            "--target",
            help="new folder for the result; without it, the first rows are shown",
        )
        query_parser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result = args.query(build_session(), args.warehouse)
    if args.target:
        result.write.parquet(args.target)
    else:
        result.show()


if __name__ == "__main__":
    main()
