"""General-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expensive `expr` in a generator so that selecting it evaluates it once per row.

    Catalyst inlines a projected expression into every filter that refers to it, which would
    repeat a parse for each field that is tested. It never inlines through a generator.
    """
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr` in a single expression, evaluating `expr` once however often `func` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def nan_as_null(col: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(col), col)


def is_above(col: Column, threshold: float) -> Column:
    """Check that `col` is greater than `threshold` and not NaN, while still allowing Parquet predicate pushdown."""
    return (col > threshold) & ~F.isnan(col)


def is_finite(col: Column) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(col.cast("double")) < float("inf")


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def nested_literal(value: Sequence | Mapping, sql_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string. `lit` would send each element separately."""
    return F.parse_json(F.lit(json.dumps(value))).cast(sql_type)


def string_array(values: Sequence[str]) -> Column:
    return nested_literal(values, "ARRAY<STRING>")


def is_one_of(column_name: str, values: Sequence[str]) -> Column:
    """Like `isin`, but sent to the JVM in one call. Hexadecimal literals need no escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"`{column_name}` IN ({literals})" if values else "false")
