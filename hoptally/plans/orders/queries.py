"""Order job entry points that read input tables from a directory and write to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators.partitioning import repartition_small_scan
from hoptally.plans.orders import export, ingest, reports, risk
from hoptally.plans.orders.records import ORDER_COLUMNS, read_orders, write_orders
from hoptally.sources.replay import restore_files
from hoptally.sources.scratch import scratch_folder, scratch_name
from hoptally.sources.tables import load_table


def filter_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archived order CSV files, export the matches as CSV and return the published copy."""
    source = restore_files(load_table(spark, data_dir, "order_csv_lines"))
    return export.export_order_files(
        spark,
        source,
        scratch_folder(spark, "export"),
        scratch_folder(spark, "published"),
    )


def filter_orders_in_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export matching orders from the archived CSV files in input order, and return them with their positions."""
    source = restore_files(
        load_table(spark, data_dir, "order_csv_lines"), order="line_id"
    )
    return export.export_in_input_order(spark, source, scratch_folder(spark, "export"))


def orders_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full order table as CSV with headers and read it back."""
    folder = scratch_folder(spark, "export")
    write_orders(
        repartition_small_scan(load_table(spark, data_dir, "order_sheet")), folder
    )
    return read_orders(spark, folder)


def orders_export_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV partition per category and payment method, and return the manifest."""
    orders = load_table(spark, data_dir, "order_sheet")
    return export.export_segments(orders, scratch_folder(spark, "segments")).drop(
        "segment"
    )


def orders_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV records into a typed table; return every record with its status."""
    lines = repartition_small_scan(load_table(spark, data_dir, "order_csv_lines"))
    records = ingest.ingest_orders(
        lines, scratch_name("orders"), scratch_folder(spark, "orders")
    )
    return records.select("line_id", "file_name", "status", *ORDER_COLUMNS)


def orders_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its values."""
    return ingest.infer_column_types(
        repartition_small_scan(load_table(spark, data_dir, "order_csv_lines"))
    )


def orders_merge_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming CSV records into the order table and return the merged result."""
    orders = load_table(spark, data_dir, "order_sheet")
    lines = repartition_small_scan(load_table(spark, data_dir, "order_csv_lines"))
    return ingest.merge_order_files(orders, lines, scratch_folder(spark, "merged"))


def orders_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the outcome of each filter predicate to show why they are excluded from the export."""
    return reports.filter_funnel(load_table(spark, data_dir, "order_sheet"))


def filtered_revenue_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the orders matching the export filter by city and month."""
    orders = load_table(spark, data_dir, "order_sheet")
    return reports.revenue_by_city_month(orders.where(export.DEFAULT_FILTER.matches()))


def orders_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products in each category by order count."""
    return reports.top_products(load_table(spark, data_dir, "order_sheet"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category to help choose the export's price threshold."""
    return reports.price_percentiles(load_table(spark, data_dir, "order_sheet"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers in each export segment."""
    return reports.customers_per_segment(load_table(spark, data_dir, "order_sheet"))


def order_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each settled or open order."""
    return risk.score_return_risk(load_table(spark, data_dir, "order_sheet"))
