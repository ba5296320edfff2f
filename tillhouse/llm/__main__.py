"""Run one corpus query and write its result as Parquet: ``python -m tillhouse.llm NAME CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import create_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    query_help = "\n".join(
        f"  {name:24}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    parser.add_argument(
        "corpus",
        help="folder of documents.parquet and the other tables that the query reads",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](
        SparkSession.getActiveSession() or create_session(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
