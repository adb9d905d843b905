"""Command-line interface for the corpus queries: ``python -m tillwatch.llm QUERY``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import queries
from tillwatch.session import build_session
from tillwatch.sources.stored_table import publish

QUERIES = (
    queries.boilerplate_removal,
    queries.embedding_duplicates,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.quality_scores,
    queries.secret_scan,
    queries.sequence_packing,
    queries.source_mix,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a corpus folder and publish its result."""
    parser = argparse.ArgumentParser(
        "tillwatch.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, metavar="DIR", help="the corpus folder"
        )
        subparser.add_argument(
            "--save-to", required=True, metavar="DIR", help="the result's folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish(args.query(spark, args.tables), args.save_to).show(truncate=40)


if __name__ == "__main__":
    main()
