"""The order CSV schema, with helpers to parse, read and write orders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hoptally.functions.columns import nan_as_null, once
from hoptally.functions.csv_fields import missing_as_null, split_fields, cast_field
from hoptally.sources.csv_files import read_csv, write_csv
from hoptally.sources.text_files import FILE_POSITION_EXPRS


class Field(NamedTuple):
    column: str
    heading: str
    sql_type: str


ORDER_FIELDS = (
    Field("order_id", "OrderID", "bigint"),
    Field("customer_id", "CustomerID", "bigint"),
    Field("product_name", "ProductName", "string"),
    Field("category", "Category", "string"),
    Field("price", "Price", "double"),
    Field("order_date", "OrderDate", "date"),
    Field("quantity", "Quantity", "bigint"),
    Field("city", "City", "string"),
    Field("payment_method", "PaymentMethod", "string"),
    Field("order_status", "OrderStatus", "string"),
)
ORDER_COLUMNS = [field.column for field in ORDER_FIELDS]


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, with_places: bool = False
) -> DataFrame:
    """Read every file under `folder` into `file_path, line` rows, in batch or streaming mode.

    Lines end with LF or CRLF; any other carriage return is treated as data. For batch reads, `with_places`
    adds the position columns `file_block_start` and `read_no`, which order the lines within a file.
    """
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return lines.selectExpr(
        *(FILE_POSITION_EXPRS if with_places else ["_metadata.file_path"]), line_expr
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and split each record into `fields` (null if its quoting is malformed)."""
    line = F.col("line")
    return lines.where((line != "") & ~line.startswith("OrderID,")).withColumn(
        "fields", once(split_fields(line))
    )


def parse_orders(lines: DataFrame) -> DataFrame:
    """Add a `status` and the ten typed order columns to each record.

    The status is the first match among 'bad_quoting', 'too_many_fields', 'bad_value' and 'ok'.
    Missing trailing fields are null, strings are never trimmed, and rejected records have null order columns.
    """
    fields, order = F.col("fields"), F.col("order")
    typed_values = [
        cast_field(F.get(fields, i), field.sql_type).alias(field.column)
        for i, field in enumerate(ORDER_FIELDS)
    ]
    cast_failures = [
        F.get(fields, i).isNotNull() & order[field.column].isNull()
        for i, field in enumerate(ORDER_FIELDS)
    ]
    status = (
        F.when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) > len(ORDER_FIELDS), "too_many_fields")
        .when(reduce(or_, cast_failures), "bad_value")
        .otherwise("ok")
    )
    return (
        split_records(lines)
        .withColumn("order", once(F.struct(*typed_values)))
        .withColumn("status", status)
        .withColumn("order", F.when(F.col("status") == "ok", order))
        .select(*lines.columns, "status", "order.*")
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their source metadata, raw line and rejection `reason`."""
    return (
        parsed.where("status != 'ok'")
        .drop(*ORDER_COLUMNS)
        .withColumnRenamed("status", "reason")
    )


def write_orders(
    orders: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite `folder` with order CSV files, including headers. NaN is written as an empty field."""
    orders = orders.withColumn("price", nan_as_null(F.col("price")))
    output_cols = [F.col(field.column).alias(field.heading) for field in ORDER_FIELDS]
    write_csv(orders.select(*output_cols, *partition_by), folder, partition_by)


def read_orders(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Read exported order CSV files, converting missing-value markers to null."""

    def normalize_column(field: Field) -> Column:
        column = F.col(field.heading)
        return (
            missing_as_null(column) if field.sql_type == "string" else column
        ).alias(field.column)

    schema = ", ".join(f"{field.heading} {field.sql_type}" for field in ORDER_FIELDS)
    return read_csv(spark, folders, schema).select(*map(normalize_column, ORDER_FIELDS))
