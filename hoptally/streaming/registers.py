"""Streaming jobs that compute register values and traffic metrics from requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.plans.registers.requests import decode_requests
from hoptally.plans.registers.values import DEFAULT_REGISTER_VALUE, latest_write
from hoptally.streaming.job import StreamJob, deduplicate_stream
from hoptally.streaming.sinks import UpsertTable

_OUTCOMES = ("reads", "writes", "errors")


def register_values(requests: DataFrame, folder: str) -> StreamJob:
    """Maintain each register's latest value. Stale and redelivered writes are ignored, so state is one row per key."""
    schema = (
        "register_id BIGINT, num BIGINT, request_id BIGINT, written_at TIMESTAMP_NTZ"
    )
    table = UpsertTable(
        requests.sparkSession, f"{folder}/values", schema, ["register_id"]
    )
    latest_values = (
        decode_requests(requests)
        .groupBy("register_id")
        .agg(latest_write())
        .select(
            "register_id",
            "latest.num",
            "latest.request_id",
            F.col("latest.sent_at").alias("written_at"),
        )
        .fillna({"num": DEFAULT_REGISTER_VALUE})
    )
    return StreamJob(latest_values, folder, table.upsert, table.read)


def register_traffic(requests: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of reads, accepted writes and rejected requests per hour and frontend server."""
    key_cols = ["hour_start", "receiver"]
    schema = "hour_start TIMESTAMP_NTZ, receiver STRING, reads BIGINT, writes BIGINT, errors BIGINT"
    table = UpsertTable(requests.sparkSession, f"{folder}/traffic", schema, key_cols)
    # `date_trunc` would convert through the session time zone and shift hours at DST transitions.
    hour_start = F.timestamp_add(
        "HOUR", F.hour("sent_at"), F.col("sent_at").cast("date").cast("timestamp_ntz")
    )
    outcome = (
        F.when(F.col("method") == "GET", "reads")
        .when(F.col("num").isNotNull(), "writes")
        .otherwise("errors")
    )
    outcomes = decode_requests(requests).select(
        "request_id",
        hour_start.alias("hour_start"),
        "receiver",
        outcome.alias("outcome"),
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        indicator_cols = [
            (F.col("outcome") == name).cast("bigint").alias(name) for name in _OUTCOMES
        ]
        totals = (
            batch_df.select(*key_cols, *indicator_cols, F.lit(True).alias("is_updated"))
            .unionByName(table.read(before=batch_id), allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                *(F.sum(name).alias(name) for name in _OUTCOMES),
                F.max("is_updated").alias("is_updated"),
            )
        )
        table.upsert(totals.where("is_updated").drop("is_updated"), batch_id)

    return StreamJob(deduplicate_stream(outcomes), folder, update_totals, table.read)
