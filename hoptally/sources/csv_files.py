"""Read and write CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoptally.functions.csv_fields import (
    NUMBER_PATTERN,
    inferred_type,
    missing_as_null,
    split_fields,
)
from hoptally.sources.files import overwrite_writer

# By default, Spark escapes quotes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SQL_TYPES = {"integer": "bigint", "float": "double", "text": "string"}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `folder` with CSV. Nulls and empty strings become empty fields; empty input still gets a header."""
    overwrite_writer(df, partition_by).csv(
        folder, emptyValue="", lineSep="\n", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, folders: str | list[str], schema: str) -> DataFrame:
    """Read the output of `write_csv`. Quoted fields may span lines; a malformed record raises an error."""
    return spark.read.csv(
        folders,
        schema=schema,
        multiLine=True,
        mode="FAILFAST",
        lineSep="\n",
        **_CSV_OPTIONS,
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header, inferring each column's type from all of its values.

    This takes one extra pass. Spark's built-in inference would treat a column containing 'NA' as strings.
    Integer columns with missing values stay integers, since floating point would lose precision on long IDs.
    Omitted trailing fields become null, and a record with more fields than the header raises an error.
    `multi_line` lets quoted fields span lines, but prevents a file from being split across tasks.
    """
    reader = spark.read.options(
        multiLine=multi_line, columnNameOfCorruptRecord="_misfit", **_CSV_OPTIONS
    )
    header = reader.csv(path).schema
    # Use positional names: headers may contain dots or backticks, which are special in column references.
    fields = [f"field_{position}" for position in range(len(header))]
    raw_df = reader.csv(
        path, StructType([*header]).add("_misfit", "string"), enforceSchema=False
    ).toDF(*fields, "misfit")

    string_cols = [missing_as_null(F.col(field)) for field in fields]
    has_extra_fields = F.array_size(split_fields(F.col("misfit"))) > len(fields)
    type_exprs = [
        inferred_type(col, NUMBER_PATTERN, nullable_integers=True)
        for col in string_cols
    ]
    malformed_record, *types = raw_df.select(
        F.min(F.when(has_extra_fields, F.col("misfit"))), *type_exprs
    ).first()
    if malformed_record:
        raise ValueError(
            f"A record under {path} has more than {len(fields)} fields: {malformed_record}"
        )
    return raw_df.select(
        *(col.cast(_SQL_TYPES[dtype]) for col, dtype in zip(string_cols, types))
    ).toDF(*header.names)
