"""Register jobs that read a directory of input tables and write output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators.partitioning import repartition_small_scan
from hoptally.plans.registers import requests, values
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import load_table


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "register_requests"))


def register_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each register's latest valid write, or 0 if it has none."""
    return values.store_current_values(
        _load_requests(spark, data_dir), scratch_folder(spark, "register-values")
    )


def register_request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each request, based on the register's state when it was sent."""
    return values.replay_requests(_load_requests(spark, data_dir))


def register_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each register's value history with validity intervals."""
    return values.value_history(_load_requests(spark, data_dir))


def decode_register_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each write request with its parsed value or quarantine reason."""
    writes = requests.log_writes(
        _load_requests(spark, data_dir), scratch_folder(spark, "register-writes")
    )
    return writes.select("request_id", "register_id", "num", "status", "reason")
