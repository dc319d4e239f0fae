"""Strict parsing of a single top-level member of a JSON message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoptally.functions.columns import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
_SCALAR_PATTERN = r'\A(?:true|false|[-+.0-9eE]++|"-?Infinity")\z'


def json_member(body: Column, key: str) -> Column:
    """Extract member `key` from `body` as a struct of `is_object`, `type` and `text`.

    `is_object` is true if the body is exactly one well-formed JSON object, regardless of string length, number
    length or nesting depth. `type` is the SQL type of the member as written, such as STRING, BIGINT,
    DECIMAL(2,1) or DOUBLE for scientific notation; arrays and objects are NESTED. `text` is the value as
    a string, or null if the member is absent or JSON null.

    Parsing a value as STRING loses its original type, so ambiguous strings are parsed a second time.
    Only scalars are parsed as VARIANT, which rejects long strings and duplicate keys.
    """

    def build_result(is_object: Column, sql_type: Column, text: Column) -> Column:
        return F.struct(
            is_object.alias("is_object"), sql_type.alias("type"), text.alias("text")
        )

    def describe_member(parsed: Column) -> Column:
        text = parsed["value"]

        def describe_scalar(value: Column) -> Column:
            sql_type = F.coalesce(F.schema_of_variant(value), F.lit("STRING"))
            return build_result(
                F.lit(True), sql_type, F.coalesce(value.cast("string"), text)
            )

        is_array = (
            text.startswith("[")
            & _parse_member(body, key, "ARRAY<STRING>")["value"].isNotNull()
        )
        is_struct = (
            text.startswith("{")
            & _parse_member(body, key, "STRUCT<_: STRING>")["value"].isNotNull()
        )
        # The parser can still skip a member nested too deeply to serialize, so validate the body using another key.
        fallback = build_result(
            _parse_member(body, f"beside {key}", "STRING")["intact"],
            F.lit("NESTED"),
            F.lit(""),
        )
        return (
            F.when(~parsed["intact"], fallback)
            .when(
                text.rlike(_SCALAR_PATTERN),
                bind(_parse_member(body, key, "VARIANT")["value"], describe_scalar),
            )
            .otherwise(
                build_result(
                    F.lit(True),
                    F.when(is_array | is_struct, "NESTED").otherwise("STRING"),
                    text,
                )
            )
        )

    return bind(_parse_member(body, key, "STRING"), describe_member)


def _parse_member(body: Column, key: str, sql_type: str) -> Column:
    """Parse a member as `sql_type`, returning its `value` and an `intact` flag set if the body parsed cleanly.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the body is parsed
    as the first of two array elements. The second is a sentinel holding the body's hash, which must round-trip.
    """
    sentinel = F.xxhash64(body).cast("string")
    sentinel_key = f"{key} seal"
    wrapped_json = F.concat(
        F.lit('{"items":['),
        body,
        F.lit(f',{{"{sentinel_key}":'),
        sentinel,
        F.lit("}]}"),
    )
    schema = f"items ARRAY<STRUCT<`{key}`: {sql_type}, `{sentinel_key}`: STRING>>, damaged STRING"

    def unwrap(parsed: Column) -> Column:
        first = F.get(parsed["items"], 0)
        second = F.get(parsed["items"], 1)
        is_valid = (
            parsed["damaged"].isNull()
            & first.isNotNull()
            & second[sentinel_key].eqNullSafe(sentinel)
        )
        return F.struct(is_valid.alias("intact"), first[key].alias("value"))

    return bind(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap)
