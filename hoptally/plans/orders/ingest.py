"""Validate raw order CSV lines (`line_id, file_name, line`) and load them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import string_array
from hoptally.functions.csv_fields import inferred_type
from hoptally.operators.joins import partitioned_lookup_join, lookup_partition_count
from hoptally.plans.orders.records import (
    ORDER_FIELDS,
    ORDER_COLUMNS,
    parse_orders,
    get_rejected_records,
    split_records,
)
from hoptally.sources.files import write_parquet
from hoptally.sources.filesystem import ensure_folder
from hoptally.sources.scratch import materialize


def ingest_orders(lines: DataFrame, table_name: str, folder: str) -> DataFrame:
    """Append the records that have not been loaded yet, and return all records in `folder`.

    Accepted records go to `<folder>/status=ok`, which backs the typed table `table_name` (created if absent).
    Rejected records retain their raw `line` and are partitioned by rejection reason. A single write
    covers all partitions, so each line is parsed once and each record lands in exactly one partition.
    """
    spark = lines.sparkSession
    record_key = ["file_name", "line_id"]
    records = _clear_accepted_raw_lines(parse_orders(lines))
    accepted_folder = ensure_folder(spark, f"{folder}/status=ok")
    if not spark.catalog.tableExists(table_name):
        table_schema = records.select(*record_key, *ORDER_COLUMNS).schema
        spark.catalog.createTable(
            table_name, path=accepted_folder, source="parquet", schema=table_schema
        )

    existing_records = spark.read.schema(records.schema).parquet(folder)
    if existing_records.inputFiles():
        records = records.join(existing_records, record_key, "left_anti")
    records.write.mode("append").partitionBy("status").parquet(folder)
    spark.catalog.refreshTable(table_name)
    return spark.read.schema(records.schema).parquet(folder)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift.

    Records with malformed quoting or too many fields are excluded.
    """
    headers = F.posexplode(
        string_array([field.heading for field in ORDER_FIELDS])
    ).alias("position", "column_name")
    value = F.get("fields", F.col("position"))
    return (
        split_records(lines)
        .where(F.array_size("fields") <= len(ORDER_FIELDS))
        .select("file_name", "fields", headers)
        .groupBy("file_name", "column_name")
        .agg(
            inferred_type(value).alias("inferred_type"),
            F.count("*").alias("records"),
            F.count_if(value.isNull()).alias("missing"),
        )
    )


def merge_order_files(
    orders: DataFrame, lines: DataFrame, destination: str
) -> DataFrame:
    """Upsert incoming records into `orders`, using the record with the highest `line_id` per `order_id`.

    The merged table is written to `<destination>/orders` and returned, with each row's `origin`:
    'kept', 'updated' or 'inserted'. Malformed records and those without an order ID go to
    `<destination>/rejected`. Full rows stay on the streamed side of the joins, and each task holds only
    a bounded partition of the incoming IDs in memory.
    """
    status = F.expr("if(status = 'ok' AND order_id IS NULL, 'no_order_id', status)")
    parsed = materialize(
        _clear_accepted_raw_lines(parse_orders(lines).withColumn("status", status)),
        "records",
    )
    write_parquet(get_rejected_records(parsed), f"{destination}/rejected")
    accepted = parsed.where("status = 'ok'").select("line_id", *ORDER_COLUMNS)
    latest_line_ids = materialize(
        accepted.groupBy("order_id").agg(F.max("line_id").alias("line_id")),
        "newest-records",
    )
    num_partitions = lookup_partition_count(latest_line_ids)

    joined = partitioned_lookup_join(
        orders, latest_line_ids, ["order_id"], num_partitions
    )
    unchanged = joined.where("line_id IS NULL").drop("line_id")
    updates = (
        joined.where("line_id IS NOT NULL")
        .select("line_id")
        .distinct()
        .withColumn("origin", F.lit("updated"))
    )
    origins = partitioned_lookup_join(
        latest_line_ids.select("line_id"), updates, ["line_id"], num_partitions
    )
    upserts = partitioned_lookup_join(
        accepted, origins, ["line_id"], num_partitions, "inner"
    ).drop("line_id")
    merged = unchanged.withColumn("origin", F.lit("kept")).unionByName(
        upserts.fillna({"origin": "inserted"})
    )
    return write_parquet(merged, f"{destination}/orders")


def _clear_accepted_raw_lines(parsed: DataFrame) -> DataFrame:
    """Keep the raw `line` of rejected records only."""
    return parsed.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
