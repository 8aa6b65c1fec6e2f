"""Run a corpus query against a data directory and write the result as Parquet to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickmill.llm import queries
from clickmill.session import build_session

_QUERIES = (
    queries.near_duplicate_classes,
    queries.nearest_vectors,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.source_mix,
    queries.token_digests,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.formatted_chats,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m clickmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
