"""Parquet table sinks for micro-batches.

Each batch writes to its own folder, so write cost scales with batch size and a replay only
overwrites that folder. Readers see only completed writes. A batch that depends on the table's
contents reads it with `before=batch_id` to exclude output from its own previous attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import fits_broadcast, task_count
from hoptally.sources.files import write_parquet
from hoptally.sources.filesystem import list_completed_write_ids

_BATCH, _SNAPSHOT = "batch-", "snapshot-"
_INITIAL_BATCH_ID = -1


def _list_batch_folders(
    spark: SparkSession, folder: str, after: float = -inf, before: float = inf
) -> list[str]:
    return [
        f"{folder}/{_BATCH}{n}"
        for n in list_completed_write_ids(spark, folder, _BATCH)
        if after < n < before
    ]


def _read_folders(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    df = spark.read.schema(schema).parquet(*folders)
    return df if folders else df.limit(0)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the rows from every batch."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the written rows."""
        return write_parquet(batch_df, f"{self.folder}/{_BATCH}{batch_id}")

    def read(self, before: float = inf) -> DataFrame:
        return _read_folders(
            self.spark,
            self.schema,
            _list_batch_folders(self.spark, self.folder, before=before),
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table holding each key's rows from the latest batch that wrote it. Null is a valid key.

    A full snapshot is written every `snapshot_every` batches. Reads merge only the batches after the
    latest snapshot and take all other keys from that snapshot unchanged.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    one_row_per_key: bool = True
    snapshot_every: int = 20

    def create_if_absent(self, initial_df: DataFrame) -> None:
        """Initialize the table from `initial_df` if it has no snapshot yet."""
        if not list_completed_write_ids(self.spark, self.folder, _SNAPSHOT):
            write_parquet(initial_df, self._snapshot_folder(_INITIAL_BATCH_ID))

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, replacing all earlier rows with the same key, and return the written rows."""
        versioned_df = batch_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        written_df = write_parquet(
            versioned_df, f"{self.folder}/{_BATCH}{batch_id}"
        ).drop("_batch")
        if (batch_id + 1) % self.snapshot_every == 0:
            write_parquet(
                self._merge(snapshot_before=batch_id, before=batch_id + 1),
                self._snapshot_folder(batch_id),
            )
        return written_df

    def read(self, before: float = inf, keys: DataFrame | None = None) -> DataFrame:
        """Read the table up to batch `before` (exclusive), optionally filtered to the distinct `keys`."""
        return self._merge(before, before, keys)

    def read_unmerged(self, before: float = inf) -> DataFrame:
        """Read the table without a shuffle, including rows superseded by recent batches."""
        snapshot_folders, batch_folders = self._live_folders(before, before)
        return _read_folders(
            self.spark, self.schema, [*snapshot_folders, *batch_folders]
        )

    def _live_folders(
        self, snapshot_before: float, before: float
    ) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot, if any, and of the batches after it."""
        latest = [
            n
            for n in list_completed_write_ids(self.spark, self.folder, _SNAPSHOT)
            if n < snapshot_before
        ][-1:]
        batch_folders = _list_batch_folders(
            self.spark, self.folder, after=max(latest, default=-inf), before=before
        )
        return list(map(self._snapshot_folder, latest)), batch_folders

    def _snapshot_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_SNAPSHOT}{batch_id}"

    def _merge(
        self, snapshot_before: float, before: float, keys: DataFrame | None = None
    ) -> DataFrame:
        def read_filtered(schema: str, folders: list[str]) -> DataFrame:
            df = _read_folders(self.spark, schema, folders)
            return (
                df if keys is None else _filter_by_keys(df, keys, self.key, "left_semi")
            )

        snapshot_folders, batch_folders = self._live_folders(snapshot_before, before)
        updates = read_filtered(f"{self.schema}, _batch BIGINT", batch_folders)
        columns = updates.columns[:-1]
        last_writes = updates.groupBy(*self.key).agg(F.max("_batch").alias("_batch"))
        updated_keys = updates.select(*self.key)
        if len(batch_folders) > 1 and self.one_row_per_key:
            latest_values = [
                F.max_by(name, "_batch").alias(name)
                for name in columns
                if name not in self.key
            ]
            updates = updates.groupBy(*self.key).agg(*latest_values)
        elif len(batch_folders) > 1:
            updates = _filter_by_keys(
                updates, last_writes, [*self.key, "_batch"], "left_semi"
            )
        if not snapshot_folders:
            return updates.select(*columns)
        snapshot_df = read_filtered(self.schema, snapshot_folders)
        if self.one_row_per_key and not (
            fits_broadcast(snapshot_df) or fits_broadcast(updated_keys)
        ):
            # Both sides shuffle anyway and keys are unique per batch, so deduplicating first is not worthwhile. These
            # narrow rows compress so well that adaptive query execution would coalesce too many into one task.
            unchanged_df = _filter_by_keys(
                snapshot_df, updated_keys, self.key, "left_anti", task_count(self.spark)
            )
        else:
            unchanged_df = _filter_by_keys(
                snapshot_df, last_writes, self.key, "left_anti"
            )
        return unchanged_df.union(updates.select(*columns))


def list_expired_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the `UpsertTable` folders that a retention policy can safely delete.

    The previous snapshot and later batches are retained because the latest snapshot's batch may be replayed.
    """
    *old_ids, retained_id, _ = [
        -inf,
        -inf,
        *list_completed_write_ids(spark, folder, _SNAPSHOT),
    ]
    return [f"{folder}/{_SNAPSHOT}{n}" for n in old_ids[2:]] + _list_batch_folders(
        spark, folder, before=retained_id + 1
    )


def _filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: Literal["left_semi", "left_anti"],
    num_tasks: int = 0,
) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join against `keys`.

    The join key is a struct, in which nulls compare as equal. It replaces the key columns during the
    join so that they are not shuffled twice.
    """
    join_key = F.struct(*on).alias("_key")
    value_cols = [name for name in df.columns if name not in on]
    # Projection does not reduce the key count, so use the full rows to decide whether their keys can be broadcast.
    full_df = df.select("*", join_key)
    projected_df = df.select(join_key, *value_cols)
    filtered_df = lookup_join(
        projected_df,
        keys.select(join_key),
        ["_key"],
        how,
        keys_from=full_df,
        tasks=num_tasks,
    )
    return filtered_df.select("_key.*", *value_cols).select(*df.columns)
