"""Run the jobs from a shell or a scheduler. Paths may be any URI that Spark can read and write."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.chatbot.answers import answer_questions
from hoptally.plans.distances.changes import DISTANCE_TABLE
from hoptally.plans.networks.distances import read_distances, refresh_distances
from hoptally.plans.orders.export import (
    DEFAULT_FILTER,
    OrderFilter,
    export_with_inferred_schema,
    export_in_input_order,
    export_order_files,
)
from hoptally.plans.words.counts import TOP_WORDS
from hoptally.plans.words.lines import read_corpus_files
from hoptally.plans.words.sampled import (
    DEFAULT_DRAWS,
    DEFAULT_SEED,
    GENERATORS,
    rank_sampled_words,
)
from hoptally.session import build_session
from hoptally.sources.files import write_parquet
from hoptally.sources.filesystem import require_disjoint_paths
from hoptally.sources.replay import stream_table
from hoptally.sources.scratch import scratch_scope
from hoptally.sources.tables import SCHEMAS, load_table
from hoptally.streaming import chatbot, distances, orders, registers, words
from hoptally.streaming.job import StreamJob

_QUERY_PACKAGES = (
    "plans.orders",
    "plans.words",
    "plans.networks",
    "plans.distances",
    "plans.routes",
    "plans.chatbot",
    "plans.registers",
    "plans.roles",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name. Each runs a job on a directory of input tables."""
    modules = [
        import_module(f"hoptally.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _origin_distances(links: DataFrame, trips: DataFrame, folder: str) -> StreamJob:
    return distances.origin_distances(
        links, distances.most_requested_source(trips), folder
    )


# Job name -> (job builder, streaming input table, *static tables).
_STREAM_JOBS = {
    "word-counts": (words.word_counts, "corpus_lines"),
    "daily-top-words": (words.daily_top_words, "corpus_lines"),
    "register-values": (registers.register_values, "register_requests"),
    "register-traffic": (registers.register_traffic, "register_requests"),
    "question-answers": (
        chatbot.question_answers,
        "chat_questions",
        "stored_distances",
    ),
    "question-sessions": (chatbot.question_sessions, "chat_questions"),
    "distance-refresh": (distances.distance_refresh, "route_messages"),
    "distance-changes": (
        distances.distance_changes,
        "distance_changes",
        "stored_distances",
    ),
    "origin-distances": (_origin_distances, "route_links", "trip_requests"),
}

# A command's output DataFrames, keyed by name. Their row counts are printed when the command finishes.
Outputs = dict[str, DataFrame]


def _build_order_filter(args: argparse.Namespace) -> OrderFilter:
    return OrderFilter(args.category, args.price_above, args.payment_method)


def _filter_orders(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Export and publish matching orders from CSV files with the order schema."""
    published_df = export_order_files(
        spark, args.source, args.destination, args.published, _build_order_filter(args)
    )
    return {
        "published orders": published_df,
        "rejected records": spark.read.parquet(f"{args.destination}/rejected"),
    }


def _filter_orders_in_order(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Export matching orders from CSV files with the order schema, preserving input row order."""
    exported_df = export_in_input_order(
        spark, args.source, args.destination, _build_order_filter(args)
    )
    return {
        "exported orders": exported_df,
        "rejected records": spark.read.parquet(f"{args.destination}/rejected"),
    }


def _filter_csv(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Export matching orders from CSV files, inferring the schema."""
    return {
        "exported orders": export_with_inferred_schema(
            spark,
            args.source,
            args.destination,
            _build_order_filter(args),
            args.multi_line,
        )
    }


def _top_words(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Rank the words in a seeded sample of each text input."""
    lines = read_corpus_files(spark, args.source, args.per)
    sampling = {
        "seed": args.seed,
        "draws": args.draws,
        "generator": args.generator,
        "population": args.population,
    }
    return {
        "ranked words": rank_sampled_words(
            lines, args.destination, k=args.top, **sampling
        )
    }


def _refresh_distances(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Refresh the distance table from graph message files."""
    messages = spark.read.schema(SCHEMAS["route_messages"]).load(
        args.source, args.format, mode="FAILFAST"
    )
    table = refresh_distances(
        messages, args.destination, args.table, args.start_from, args.buckets
    )
    return {
        "stored distances": table,
        "malformed messages": spark.read.parquet(f"{args.destination}/malformed"),
    }


def _answer_questions(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Answer Parquet files of chat questions from the table that refresh-distances keeps."""
    questions = spark.read.schema(SCHEMAS["chat_questions"]).parquet(args.source)
    return {
        "answers": write_parquet(
            answer_questions(questions, _read_distance_table(spark, args)),
            args.destination,
        )
    }


def _read_distance_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require_disjoint_paths(spark, args.distances, args.destination)
    return read_distances(spark, args.distances)


def _load_static_table(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame:
    if name == "stored_distances" and args.distances:
        return _read_distance_table(spark, args)
    if not args.data_dir:
        raise SystemExit(
            f"{args.job} needs --data-dir, the folder that holds {name}.parquet"
        )
    return load_table(spark, args.data_dir, name)


def _stream_orders(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Export matching orders from CSV files as they arrive."""
    lines = orders.stream_lines(spark, args.source, args.max_files)
    return _run_stream(
        orders.order_export(lines, args.destination, _build_order_filter(args)), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Incrementally update a table as Parquet files arrive."""
    build_job, input_table, *static_table_names = _STREAM_JOBS[args.job]
    static_tables = [
        _load_static_table(spark, args, name) for name in static_table_names
    ]
    stream = stream_table(spark, args.source, input_table, args.max_files)
    return _run_stream(build_job(stream, *static_tables, args.destination), args)


def _run_stream(job: StreamJob, args: argparse.Namespace) -> Outputs:
    job.start(args.interval).awaitTermination()
    return {
        "rows": (
            write_parquet(job.read(), f"{args.destination}/export")
            if args.export
            else job.read()
        )
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run a query on a directory of input tables and write the result as Parquet."""
    return {
        "rows": write_parquet(
            discover_queries()[args.query](spark, args.source), args.destination
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    filter_options = argparse.ArgumentParser(add_help=False)
    filter_options.add_argument("--category", default=DEFAULT_FILTER.category)
    filter_options.add_argument(
        "--price-above", type=float, default=DEFAULT_FILTER.price_above
    )
    filter_options.add_argument(
        "--payment-method", default=DEFAULT_FILTER.payment_method
    )
    stream_options = argparse.ArgumentParser(add_help=False)
    mode_group = stream_options.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the input is used up",
    )
    mode_group.add_argument(
        "--export",
        action="store_true",
        help="then write the whole table to <destination>/export",
    )
    stream_options.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )

    parser = argparse.ArgumentParser(prog="hoptally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **choices
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, values in choices.items():
            subparser.add_argument(
                argument, choices=values, metavar=argument, help=", ".join(values)
            )
        subparser.add_argument("source")
        subparser.add_argument("destination")
        return subparser

    add_command("filter-orders", _filter_orders, filter_options).add_argument(
        "published"
    )
    add_command("filter-orders-in-order", _filter_orders_in_order, filter_options)
    add_command("filter-csv", _filter_csv, filter_options).add_argument(
        "--multi-line", action="store_true", help="let quoted fields span lines"
    )
    words_parser = add_command("top-words", _top_words)
    words_parser.add_argument("--seed", default=DEFAULT_SEED)
    words_parser.add_argument("--draws", type=int, default=DEFAULT_DRAWS)
    words_parser.add_argument("--top", type=int, default=TOP_WORDS)
    words_parser.add_argument("--generator", choices=GENERATORS, default="hash")
    words_parser.add_argument(
        "--population",
        type=int,
        help="draw from this many lines, however many an input has",
    )
    words_parser.add_argument(
        "--per",
        choices=["file", "folder"],
        default="file",
        help="what makes up one input",
    )
    refresh_parser = add_command("refresh-distances", _refresh_distances)
    refresh_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    refresh_parser.add_argument("--table", default=DISTANCE_TABLE)
    refresh_parser.add_argument(
        "--start-from", help="Parquet files that a new table starts with"
    )
    refresh_parser.add_argument(
        "--buckets", type=int, help="how many partitions a new table gets"
    )
    add_command("answer-questions", _answer_questions).add_argument(
        "distances", help="the folder of the distance table"
    )
    add_command("stream-orders", _stream_orders, filter_options, stream_options)
    stream_parser = add_command("stream", _stream, stream_options, job=_STREAM_JOBS)
    stream_parser.add_argument("--data-dir", help="where the fixed tables are")
    stream_parser.add_argument(
        "--distances",
        help="the folder of a refreshed distance table, in place of stored_distances",
    )
    add_command("query", _query, query=discover_queries())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    spark = spark or build_session()
    require_disjoint_paths(spark, args.source, args.destination)
    with scratch_scope(spark):
        for name, df in args.run(spark, args).items():
            print(f"{name}: {df.count()}")
