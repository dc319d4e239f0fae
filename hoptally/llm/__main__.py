"""Run a training-data query on a directory of input tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hoptally.llm import queries
from hoptally.session import build_session
from hoptally.sources.scratch import scratch_scope

COMMANDS = {
    "extract": queries.page_main_texts,
    "quality": queries.document_quality,
    "count-tokens": queries.document_token_counts,
    "passages": queries.deduplicated_passages,
    "contamination": queries.benchmark_contamination,
    "near-copies": queries.near_copy_components,
    "mix": queries.source_mix,
    "archive": queries.archived_pages,
    "secrets": queries.document_secrets,
    "chats": queries.formatted_conversations,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hoptally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("data_dir")
        subparser.add_argument("destination", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        COMMANDS[args.command](spark, args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
