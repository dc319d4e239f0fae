"""Schemas and loaders for the input tables, stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "order_sheet": (
        "order_id BIGINT, customer_id BIGINT, product_name STRING, category STRING, price DOUBLE, "
        "order_date DATE, quantity BIGINT, city STRING, payment_method STRING, order_status STRING"
    ),
    "order_csv_lines": "line_id BIGINT, file_name STRING, line STRING",
    "corpus_lines": "line_id BIGINT, corpus_id BIGINT, written_at TIMESTAMP_NTZ, line STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "route_messages": "message_id BIGINT, sent_at TIMESTAMP_NTZ, network_id BIGINT, body STRING",
    "stored_distances": "network_id BIGINT, source STRING, destination STRING, distance INT",
    "distance_changes": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, network_id BIGINT, source STRING, "
        "destination STRING, kind STRING, distance INT"
    ),
    "chat_questions": (
        "question_id BIGINT, asked_at TIMESTAMP_NTZ, user_id BIGINT, network_id BIGINT, "
        "utterance STRING, intent STRING"
    ),
    "route_links": "link_id BIGINT, src STRING, dst STRING",
    "trip_requests": "trip_id BIGINT, source STRING, destination STRING",
    "register_requests": (
        "request_id BIGINT, sent_at TIMESTAMP_NTZ, register_id BIGINT, method STRING, body STRING, "
        "receiver STRING"
    ),
    "instance_associations": (
        "instance_id BIGINT, associations ARRAY<STRUCT<role: STRING, profile: STRUCT<path: STRING>>>"
    ),
    "instance_profiles": "profile_name STRING, roles ARRAY<STRUCT<role: STRING>>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which saves Spark a pass over file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the plan, so that the optimizer knows its exact size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df if records else df.limit(0)
