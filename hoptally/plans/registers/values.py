"""Current and historical register values. Requests are applied in (sent_at, request_id) order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.ordered import OrderedGroups
from hoptally.plans.registers.requests import REQUEST_ORDER, decode_requests
from hoptally.sources.files import write_parquet

DEFAULT_REGISTER_VALUE = 0


def latest_write() -> Column:
    """Aggregate decoded requests to a `latest` struct: the timestamp, ID and value of the last valid write."""
    return F.max(
        F.when(F.col("num").isNotNull(), F.struct(*REQUEST_ORDER, "num"))
    ).alias("latest")


def store_current_values(requests: DataFrame, output_path: str) -> DataFrame:
    """Write and return the current value, last write time and write count of each register in `requests`."""
    # Reads and invalid requests only contribute a register ID, so deduplicate them to one row per register.
    write_order_columns = [
        F.when(F.col("num").isNotNull(), F.col(name)).alias(name)
        for name in REQUEST_ORDER
    ]
    current_values = (
        decode_requests(requests)
        .select("register_id", *write_order_columns, "num")
        .distinct()
        .groupBy("register_id")
        .agg(latest_write(), F.count("num").alias("writes"))
        .select(
            "register_id",
            "latest.num",
            F.col("latest.sent_at").alias("written_at"),
            "writes",
        )
    )
    return write_parquet(
        current_values.fillna({"num": DEFAULT_REGISTER_VALUE}), output_path
    )


def _decode_and_drop_bodies(requests: DataFrame) -> DataFrame:
    """Decode requests and drop their bodies to reduce shuffle size."""
    return decode_requests(requests).selectExpr(
        "register_id", *REQUEST_ORDER, "method = 'GET' AS is_read", "num"
    )


def replay_requests(requests: DataFrame) -> DataFrame:
    """Return the `status`, `num` and `reply` that the register service would have sent for each request.

    A valid write is echoed as JSON, a read returns the point-in-time value, and anything else is an error.
    """
    ordered_requests = OrderedGroups.of(
        requests, ["register_id"], REQUEST_ORDER, prepare=_decode_and_drop_bodies
    )
    is_write = F.col("num").isNotNull()
    is_read = F.col("is_read")
    read_value = F.when(is_read, F.coalesce("in_force", F.lit(DEFAULT_REGISTER_VALUE)))
    write_reply = F.to_json(F.struct("num", F.lit("ok").alias("status")))
    return (
        ordered_requests.with_previous("in_force", F.col("num"))
        .rows()
        .select(
            "request_id",
            "register_id",
            F.when(is_write | is_read, "ok").otherwise("error").alias("status"),
            F.coalesce("num", read_value).alias("num"),
            F.when(is_write, write_reply)
            .otherwise(read_value.cast("string"))
            .alias("reply"),
        )
    )


def value_history(requests: DataFrame) -> DataFrame:
    """Build each register's SCD Type 2 history. Consecutive writes of the same value share a `version`."""
    post_requests = requests.where("method = 'POST'")
    return (
        OrderedGroups.of(
            post_requests,
            ["register_id"],
            REQUEST_ORDER,
            prepare=lambda df: _decode_and_drop_bodies(df).dropna(),
        )
        .with_previous("previous", F.col("num"))
        .with_running_count("run", ~F.col("num").eqNullSafe(F.col("previous")))
        .apply(_summarize_runs)
    )


def _summarize_runs(writes: DataFrame) -> DataFrame:
    # Explode each write into its own run and the previous one, so one aggregation finds both validity bounds.
    is_own_run = F.col("version") == F.col("run")
    return (
        writes.withColumn("version", F.explode(F.array(F.col("run"), F.col("run") - 1)))
        .where("version > 0")
        .groupBy("register_id", "version")
        .agg(
            F.max(F.when(is_own_run, F.col("num"))).alias("num"),
            F.min(F.when(is_own_run, F.col("sent_at"))).alias("valid_from"),
            F.min(F.when(~is_own_run, F.col("sent_at"))).alias("valid_to"),
            F.count_if(is_own_run).alias("writes"),
        )
    )
