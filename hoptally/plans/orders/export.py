"""Export and publish filtered orders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.functions.columns import is_above
from hoptally.functions.csv_fields import passes_fast_validation, may_contain
from hoptally.plans.orders.records import (
    ORDER_FIELDS,
    parse_orders,
    read_lines,
    read_orders,
    get_rejected_records,
    write_orders,
)
from hoptally.sources.csv_files import (
    read_csv,
    read_csv_with_inferred_schema,
    write_csv,
)
from hoptally.sources.files import write_parquet
from hoptally.sources.filesystem import require_disjoint_paths
from hoptally.sources.replay import original_file_name
from hoptally.sources.scratch import cached
from hoptally.sources.text_files import number_rows_in_file_order


@dataclass(frozen=True)
class OrderFilter:
    """Filter on category, price threshold and payment method. Strings match exactly; nulls and NaN never match."""

    category: str = "Electronics"
    price_above: float = 300.0
    payment_method: str = "PayPal"

    def matches(
        self,
        category_col: str = "category",
        price_col: str = "price",
        payment_col: str = "payment_method",
    ) -> Column:
        """Build the filter predicate on the given columns. On a typed table, Spark pushes it down to the scan."""
        return (
            (F.col(category_col).cast("string") == self.category)
            & is_above(F.col(price_col), self.price_above)
            & (F.col(payment_col).cast("string") == self.payment_method)
        )


DEFAULT_FILTER = OrderFilter()


@contextmanager
def sift_orders(
    lines: DataFrame, order_filter: OrderFilter
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse `file_path, line` rows and yield the matching and rejected records, each with its `file_name`.

    A cheap prefilter drops lines that are clearly valid and cannot match (most of the input) before parsing.
    The matching and rejected records are cached until the context exits, so no line is read twice.
    """
    line = F.col("line")
    may_match = may_contain(line, order_filter.category) & may_contain(
        line, order_filter.payment_method
    )
    candidates = lines.where(
        may_match
        | ~passes_fast_validation(line, [field.sql_type for field in ORDER_FIELDS])
    )
    matching_or_rejected = parse_orders(candidates).where(
        order_filter.matches() | (F.col("status") != "ok")
    )
    records = matching_or_rejected.select(
        original_file_name(F.col("file_path")).alias("file_name"), "*"
    ).drop("file_path")
    with cached(records):
        yield records.where("status = 'ok'"), get_rejected_records(records)


def export_order_files(
    spark: SparkSession,
    source: str,
    destination: str,
    publish_path: str,
    order_filter: OrderFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Filter the CSV files under `source`, publish the result and return the published rows.

    Matching orders are written to `<destination>/orders` and malformed records to
    `<destination>/rejected`. `publish_path` is overwritten only after the export is complete.
    """
    require_disjoint_paths(spark, source, destination, publish_path)
    export_path = f"{destination}/orders"
    with sift_orders(read_lines(spark.read, source), order_filter) as (
        matching,
        rejected,
    ):
        write_orders(matching, export_path)
        write_parquet(rejected, f"{destination}/rejected")
    write_orders(read_orders(spark, export_path), publish_path)
    return read_orders(spark, publish_path)


def export_in_input_order(
    spark: SparkSession,
    source: str,
    destination: str,
    order_filter: OrderFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Filter the CSV files under `source`, preserving row order, and return the export with each row's `position`.

    Both the input files and the files in `<destination>/orders` are ordered by name. Only matching records
    are sorted, and the sort is range-partitioned, so the export is still written in parallel. Malformed
    records are written to `<destination>/rejected`.
    """
    require_disjoint_paths(spark, source, destination)
    export_path = f"{destination}/orders"
    position_cols = ["path", "file_block_start", "read_no"]
    lines = read_lines(spark.read, source, with_places=True).withColumn(
        "path", F.col("file_path")
    )
    with sift_orders(lines, order_filter) as (matching, rejected):
        write_orders(matching.orderBy("file_name", *position_cols), export_path)
        write_parquet(rejected.drop(*position_cols), f"{destination}/rejected")
    return number_rows_in_file_order(
        read_orders(spark, export_path), "position", per="folder"
    ).drop("input")


def export_with_inferred_schema(
    spark: SparkSession,
    source: str,
    destination: str,
    order_filter: OrderFilter = DEFAULT_FILTER,
    multi_line: bool = False,
) -> DataFrame:
    """Filter CSV files with any schema that includes Category, Price and PaymentMethod; return the export.

    Types are inferred as integer, float or string; dates remain strings.
    """
    require_disjoint_paths(spark, source, destination)
    orders = read_csv_with_inferred_schema(spark, source, multi_line)
    if dict(orders.dtypes).get("Price") == "string":
        raise ValueError(f"Some prices under {source} are not numbers")
    write_csv(
        orders.where(order_filter.matches("Category", "Price", "PaymentMethod")),
        destination,
    )
    return read_csv(spark, destination, orders.schema.toDDL())


def publish_orders(
    orders: DataFrame,
    staging_path: str,
    publish_path: str,
    order_filter: OrderFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Filter typed orders into `staging_path`, then overwrite `publish_path` and return the published rows.

    Both outputs are Parquet, which distinguishes nulls from empty strings.
    """
    require_disjoint_paths(orders.sparkSession, staging_path, publish_path)
    return write_parquet(
        write_parquet(orders.where(order_filter.matches()), staging_path), publish_path
    )


def export_segments(
    orders: DataFrame, destination: str, price_above: float = DEFAULT_FILTER.price_above
) -> DataFrame:
    """Run the export for every category and payment method in one pass; return the manifest.

    Orders are written to `<destination>/orders/segment=<segment>` partitions, and `<destination>/manifest`
    lists each segment with its order count and price range.
    """
    category = F.col("category")
    payment_method = F.col("payment_method")
    # Names may be long, contain any character or differ only in case; the hash prevents path collisions.
    slug = F.substring(
        F.regexp_replace(F.concat_ws(" ", category, payment_method), r"\W+", "_"), 1, 60
    )
    segment = F.concat_ws(
        "-", slug, F.md5(F.concat_ws(":", F.length(category), category, payment_method))
    )

    filtered_orders = orders.where(
        is_above(F.col("price"), price_above)
        & (category != "")
        & (payment_method != "")
    )
    # Rebalancing coalesces small segments into one task and splits skewed segments across tasks.
    rebalanced = filtered_orders.withColumn("segment", segment).hint(
        "rebalance", "segment"
    )
    write_orders(rebalanced, f"{destination}/orders", partition_by=["segment"])
    manifest = filtered_orders.groupBy(category, payment_method).agg(
        F.count("*").alias("orders"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return write_parquet(
        manifest.withColumn("segment", segment), f"{destination}/manifest"
    )
