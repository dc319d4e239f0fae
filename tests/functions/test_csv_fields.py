"""Tests for CSV field parsing. All malformed records are synthetic."""

import csv
import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from hoptally.functions.csv_fields import (
    NULL_MARKERS,
    inferred_type,
    passes_fast_validation,
    split_fields,
    cast_field,
)
from hoptally.sources.tables import literal_table


def texts(spark, values):
    return literal_table(spark, [(value,) for value in values], "text STRING")


def parse_csv_strict(line):
    try:
        return [
            None if field in NULL_MARKERS else field
            for field in next(csv.reader([line], strict=True))
        ]
    except csv.Error:
        return None


def test_split_fields_matches_strict_csv_reader_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    actual = dict(
        texts(spark, lines).select("text", split_fields(F.col("text"))).collect()
    )
    assert actual == {line: parse_csv_strict(line) for line in lines}


def test_large_quoted_field_does_not_overflow_stack(spark):
    line = '"' + 'a"",' * 100_000 + '",NA'
    assert texts(spark, [line]).select(split_fields(F.col("text"))).first()[0] == [
        'a",' * 100_000,
        None,
    ]


@pytest.mark.parametrize(
    ("sql_type", "accepted", "rejected"),
    [
        (
            "bigint",
            {"007": 7, "-9223372036854775808": -(2**63)},
            ["+1", " 1", "1.0", "1\n", "١", str(2**63)],
        ),
        (
            "double",
            {"1": 1.0, "-2.50": -2.5, "1E+3": 1000.0},
            ["1d", "Infinity", "0x10", "1,5", "$1", "1e"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-1-2", "2023-01-02 ", "2023-01-02T00"],
        ),
    ],
)
def test_cast_field_accepts_only_strict_formats(spark, sql_type, accepted, rejected):
    cast_df = texts(spark, [*accepted, *rejected]).select(
        "text", cast_field(F.col("text"), sql_type)
    )
    assert dict(cast_df.collect()) == {**accepted, **dict.fromkeys(rejected)}


@pytest.mark.parametrize("sql_type", ["bigint", "double", "date"])
def test_fast_validation_accepts_only_castable_values(spark, sql_type):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", 1582, 2023)
        for month in range(14)
        for day in range(33)
    ]
    numbers = ["9" * 18, "9" * 19, "9" * 400, "1.", ".5", "1.5", "1.5.5", "-", "1\n"]
    valid_df = texts(spark, dates + numbers).where(
        passes_fast_validation(F.col("text"), [sql_type])
    )
    values = [
        row[0]
        for row in valid_df.select(
            cast_field(F.col("text"), sql_type).cast("string")
        ).collect()
    ]
    assert values and None not in values


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (["1", "-2"], "integer"),
        (["1", None], "float"),
        (["1", "2.5"], "float"),
        ([str(2**63)], "float"),
        ([None], "float"),
        (["1", "2023-01-02"], "text"),
    ],
)
def test_inferred_type(spark, fields, expected):
    assert (
        texts(spark, fields).select(inferred_type(F.col("text"))).first()[0] == expected
    )
