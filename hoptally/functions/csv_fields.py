"""Strict parsing of single-line CSV records.

`from_csv` tolerates malformed quoting and accepts values such as ' 5' or '1d'. These
expressions flag such records as malformed, so they can be quarantined with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null, regardless of field type.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Lenient pattern for numbers written by other tools: also accepts +1, .5, 5. and infinities.
NUMBER_PATTERN = (
    r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)

# Values known to be valid without a cast: excludes possible overflows and days missing from some months or years.
_FAST_PATH_PATTERNS = {
    "string": _FIELD_PATTERN,
    "bigint": "[0-9]{0,18}+",
    "double": r"(?:[0-9]++(?:\.[0-9]++)?+)?+",
    "date": "(?:[12][0-9]{3}-(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30))?+",
}


def missing_as_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with missing values as null. Return null if the quoting is malformed.

    A field that starts with a quote must double its inner quotes and close just before a comma or
    the end of the line. All other quotes and all backslashes are treated as literal characters.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )
    return F.transform(fields, missing_as_null)


def passes_fast_validation(line: Column, sql_types: Sequence[str]) -> Column:
    """Cheaply check that a line's fields match `sql_types` exactly. Most records pass; the rest may still be valid."""
    return line.rlike(
        rf"\A{','.join(_FAST_PATH_PATTERNS[sql_type] for sql_type in sql_types)}\z"
    )


def may_contain(line: Column, value: str) -> Column:
    """Build a cheap prefilter that matches every line with a field equal to `value`, regardless of quoting."""
    return line.contains(max(value.split('"'), key=len))


def cast_field(field: Column, sql_type: str) -> Column:
    """Cast a field to string, bigint, double or date, returning null if its format is invalid."""
    if sql_type == "string":
        return field
    return F.when(field.rlike(_TYPE_PATTERNS[sql_type]), field.try_cast(sql_type))


def inferred_type(
    field: Column,
    number_pattern: str = _TYPE_PATTERNS["double"],
    nullable_integers: bool = False,
) -> Column:
    """Build an aggregate expression that infers a column's type.

    The result is 'integer' if all values are integers, with nulls allowed only if `nullable_integers` is set.
    Otherwise it is 'float' if all non-null values match `number_pattern`, and 'text' if not.
    """
    return (
        F.when(
            F.count(cast_field(field, "bigint"))
            == F.count(field if nullable_integers else "*"),
            "integer",
        )
        .when(F.count_if(field.rlike(number_pattern)) == F.count(field), "float")
        .otherwise("text")
    )
