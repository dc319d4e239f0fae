"""Apply upserts (puts) and deletes to the distance table. All of these jobs are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoptally.operators.partitioning import materialize_summary
from hoptally.operators.ranking import latest_per_key
from hoptally.sources.stored_table import StoredTable
from hoptally.sources.tables import SCHEMAS

DISTANCE_TABLE = "paths"
DISTANCE_SCHEMA = SCHEMAS["stored_distances"]
DISTANCE_KEY = ["network_id", "source", "destination"]
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest put or delete per key from a batch or a stream. Other change kinds are ignored."""
    return latest_per_key(
        changes.where("kind IN ('put', 'delete')"), DISTANCE_KEY, CHANGE_ORDER
    )


def merge_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply the latest change for each key and return the updated table.

    A put upserts the row, even with a null distance, and a delete removes it if it exists. A put writes
    every column in the table's schema, so a table with `change_id` records which change wrote each row.
    """
    latest_changes_df = materialize_summary(get_latest_changes(changes), "changes")
    return table.replace_keys(
        DISTANCE_KEY, latest_changes_df, latest_changes_df.where("kind = 'put'")
    )


def upsert_rows(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply only the puts."""
    return merge_changes(table, changes.where("kind = 'put'"))


def delete_keys(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply only the deletes. Use `StoredTable.clear` to truncate the table."""
    return merge_changes(table, changes.where("kind = 'delete'"))
