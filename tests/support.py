"""Test helpers for building inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoptally.sources.tables import SCHEMAS, literal_table, table_path


def at(seconds):
    """Return the timestamp `seconds` after 2024-03-10 01:00, an hour before New York's DST jump from 2:00 to 3:00."""
    return datetime(2024, 3, 10, 1) + timedelta(seconds=seconds)


def create_input_df(spark, table_name, rows):
    return literal_table(spark, rows, SCHEMAS[table_name])


def write_rows(path, table_name, rows, schemas=SCHEMAS):
    schema = to_arrow_schema(StructType.fromDDL(schemas[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, tables, schemas=SCHEMAS):
    for table_name, rows in tables.items():
        write_rows(table_path(folder, table_name), table_name, rows, schemas)
    return str(folder)


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of an input table as tuples, without using Spark."""
    return arrow_to_tuples(
        pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    )


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, rounding floats and making NaNs compare equal."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the columns, types and rows match the result of running `sql` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert to_multiset(arrow_to_tuples(actual)) == to_multiset(
        arrow_to_tuples(expected.select(actual.schema.names))
    )


def read_part_files(folder):
    """Return the text of a folder's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
