"""Streaming order export over incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.orders.export import DEFAULT_FILTER, OrderFilter, sift_orders
from hoptally.plans.orders.records import ORDER_COLUMNS, read_lines
from hoptally.sources.replay import stream_reader
from hoptally.sources.tables import SCHEMAS
from hoptally.streaming.job import StreamJob
from hoptally.streaming.sinks import AppendTable


def stream_lines(
    spark: SparkSession, source_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream `file_path, line` rows from the files that land under `source_dir`."""
    return read_lines(stream_reader(spark, max_files), source_dir)


def order_export(
    lines: DataFrame, folder: str, order_filter: OrderFilter = DEFAULT_FILTER
) -> StreamJob:
    """Append matching records exactly once to `<folder>/orders`, and malformed ones to `<folder>/rejected`."""
    orders = AppendTable(
        lines.sparkSession,
        f"{folder}/orders",
        f"file_name STRING, {SCHEMAS['order_sheet']}",
    )
    rejects = AppendTable(
        lines.sparkSession,
        f"{folder}/rejected",
        "file_name STRING, line STRING, reason STRING",
    )

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sift_orders(batch_df, order_filter) as (matched_df, rejected_df):
            orders.append(matched_df.select("file_name", *ORDER_COLUMNS), batch_id)
            rejects.append(rejected_df, batch_id)

    return StreamJob(lines, folder, export_batch, orders.read)
