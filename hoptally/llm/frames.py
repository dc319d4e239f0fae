"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoptally.llm.batches import SLICE_BYTES, byte_lengths, slice_by_size
from hoptally.session import defaults
from hoptally.sources.scratch import materialize, scratch_name

Fields = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_kernel(
    kernel: Callable[..., Fields],
    schema_ddl: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `kernel` to size-bounded slices of `text` and `extra_columns`, returning a struct matching `schema_ddl`."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[rows] for column in columns))
            for rows in slice_by_size(byte_lengths(columns[0]))
        ]
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it when pushing down a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text), *extra_columns
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of dicts, for inherently sequential processing."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        step = 1 + len(batch) * SLICE_BYTES // (batch.nbytes + 1)
        return (
            row
            for start in range(0, len(batch), step)
            for row in batch.slice(start, step).to_pylist()
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(chain.from_iterable(map(iter_rows, batches))):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns with the same names."""
    temp_column = scratch_name("fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key from the ID and a content hash, to distinguish documents with duplicate or null IDs.

    The key is never null and sorts by ID, nulls last.
    """
    doc_id = F.col(id_column).cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(*content_columns).alias("version"),
    )


def join_findings(
    docs_df: DataFrame, join_key: Column, findings_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `findings_df` to `docs_df` as a struct column, and return the result and that column's name.

    `findings_df` must have at most one row per `doc` key. It grows with the corpus, so it is never broadcast.
    """
    struct_column = scratch_name("found")
    key_column = scratch_name("key")
    packed_df = findings_df.select(
        F.col("doc").alias(key_column),
        F.struct(*findings_df.drop("doc").columns).alias(struct_column),
    )
    return (
        docs_df.withColumn(key_column, join_key)
        .join(packed_df.hint("merge"), key_column, "left")
        .drop(key_column),
        struct_column,
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and read it back, cleaning up the upstream shuffle files."""
    with defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)
