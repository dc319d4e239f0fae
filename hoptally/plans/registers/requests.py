"""Register request parsing. A write is a POST of {"num": <integer>}; a read is a GET."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.json_fields import json_member
from hoptally.sources.files import write_parquet

REQUEST_ORDER = ("sent_at", "request_id")

# Fast path: nearly all writes match this regex, which is ten times faster than the JSON parser.
_SIMPLE_WRITE_PATTERN = (
    r'\A\{[ \n]*+"num": ?("?)(-?(?:0|[1-9][0-9]{0,17}))(?:\.0)?\1[ \n]*+\}\z'
)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies, adding `num` for valid writes and an error `reason` for invalid POSTs.

    The value must be a 64-bit integer, optionally quoted or with a zero fractional part: 2, "2" or 3.0.
    The reason is 'bad_json' (not a JSON object), 'missing_num' (absent or null) or 'bad_num'.
    """
    is_post = F.col("method") == "POST"
    num_field = F.col("member")
    fast_path_digits = F.when(
        is_post,
        F.coalesce(F.regexp_extract("body", _SIMPLE_WRITE_PATTERN, 2), F.lit("")),
    )
    # The parser falls back to floating point beyond 38 digits, so trim all-zero fractional parts to ".0".
    normalized_body = F.regexp_replace("body", r"\.00++(?![0-9])", ".0")
    digits = F.when(F.col("plain") != "", F.col("plain")).when(
        num_field["is_object"] & (num_field["type"] != "DOUBLE"),
        F.regexp_extract(num_field["text"], r"\A(-?[0-9]++)(?:\.0++)?\z", 1),
    )
    reason = (
        F.when(~is_post | F.col("num").isNotNull(), None)
        .when(~num_field["is_object"], "bad_json")
        .when(num_field["text"].isNull(), "missing_num")
        .otherwise("bad_num")
    )
    return (
        requests.withColumn("plain", fast_path_digits)
        .withColumn(
            "member",
            once(F.when(F.col("plain") == "", json_member(normalized_body, "num"))),
        )
        .withColumn("num", digits.try_cast("bigint"))
        .select(*requests.columns, "num", reason.alias("reason"))
    )


def log_writes(requests: DataFrame, output_path: str) -> DataFrame:
    """Write POST requests to Parquet, partitioned by status, and return both valid and invalid rows.

    `<output_path>/status=ok` is the typed write log. `<output_path>/status=error` quarantines invalid
    requests with their `body` and `reason`. Redelivered requests are deduplicated.
    """
    is_valid = F.col("num").isNotNull()
    writes = decode_requests(requests.where("method = 'POST'")).select(
        "register_id",
        *REQUEST_ORDER,
        "num",
        "reason",
        F.when(~is_valid, F.col("body")).alias("body"),
        F.when(is_valid, "ok").otherwise("error").alias("status"),
    )
    return write_parquet(writes.distinct(), output_path, partition_by=["status"])
