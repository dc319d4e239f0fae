"""Entry points that apply changes to a scratch table initialized from the input directory's stored distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.distances.changes import (
    DISTANCE_SCHEMA,
    DISTANCE_TABLE,
    delete_keys,
    merge_changes,
    upsert_rows,
)
from hoptally.sources.scratch import scratch_folder, scratch_name
from hoptally.sources.stored_table import StoredTable
from hoptally.sources.tables import load_table, table_path


def _table(
    spark: SparkSession, data_dir: str, schema: str = DISTANCE_SCHEMA
) -> StoredTable:
    name = scratch_name(DISTANCE_TABLE)
    folder = scratch_folder(spark, DISTANCE_TABLE)
    return StoredTable.open(
        spark, name, folder, schema, start_from=table_path(data_dir, "stored_distances")
    )


def distances_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance table after all puts, with the `change_id` that wrote each upserted row."""
    table = _table(spark, data_dir, f"{DISTANCE_SCHEMA}, change_id BIGINT")
    return upsert_rows(table, load_table(spark, data_dir, "distance_changes"))


def distances_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance table after applying only the deletes."""
    return delete_keys(
        _table(spark, data_dir), load_table(spark, data_dir, "distance_changes")
    )


def distances_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance table after applying all puts and deletes in chronological order."""
    return merge_changes(
        _table(spark, data_dir), load_table(spark, data_dir, "distance_changes")
    )
