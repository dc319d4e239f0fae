"""Skew-resistant equi-joins for data where a few hot keys account for most rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.partitioning import fits_broadcast, task_count
from hoptally.sources.files import overwrite_writer
from hoptally.sources.scratch import scratch_folder, scratch_name

SALT = "_salt"

# Keys with at least this fraction of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.005

# A hash table of this many narrow rows takes a few tens of megabytes.
KEYS_PER_TASK = 500_000


@dataclass(frozen=True)
class Salting:
    """Join key salting. `parts` is the number of salt values per key: one per task for hot keys, otherwise one."""

    parts: Column

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> Salting:
        """Detect the hot keys (at most 1 / HOT_KEY_FRACTION) in a single pass without a shuffle."""
        tasks = task_count(rows.sparkSession)
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
        hot_keys = (
            rows.selectExpr(f"{key_hash} AS key")
            .coalesce(tasks)
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
        return cls(
            F.expr(f"if({key_hash} IN ({', '.join(map(str, hot_keys))}), {tasks}, 1)")
            if hot_keys
            else F.lit(1)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt value based on its input partition id.

        Unlike a row hash, this also spreads duplicate rows. Unlike a random salt, it is
        deterministic across task retries.
        """
        return rows.withColumn(SALT, F.spark_partition_id() % self.parts)

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return table.withColumn(SALT, F.explode(F.sequence(F.lit(0), self.parts - 1)))

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str,
        tasks: int = 0,
    ) -> DataFrame:
        join_keys = [*on, SALT]
        replicated = self.copy(table)
        return (
            self.deal(rows)
            .join(
                replicated.repartition(tasks, *join_keys) if tasks else replicated,
                join_keys,
                how,
            )
            .drop(SALT)
        )


class BucketedCopy:
    """A scratch copy of a static `table`, bucketed by the `on` columns so that joins on them need not shuffle it.

    It is written lazily on first read and lives as long as the scratch scope in which it was declared.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        self._table, self._on = table, on
        self._folder = scratch_folder(table.sparkSession, "buckets")

    @cached_property
    def rows(self) -> DataFrame:
        spark = self._table.sparkSession
        table_name = scratch_name("buckets")
        num_buckets = lookup_partition_count(self._table)
        writer = overwrite_writer(self._table.repartition(num_buckets, *self._on))
        writer.bucketBy(num_buckets, *self._on).sortBy(*self._on).saveAsTable(
            table_name, "parquet", path=self._folder
        )
        rows = spark.table(table_name)
        # Bucketing requires a catalog table. After the drop, the DataFrame's bucket spec and the external files remain.
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
        return rows


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "left",
    keys_from: DataFrame | None = None,
    bucketed: BucketedCopy | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    If the table is within the broadcast threshold, Spark broadcasts it and `rows` is not shuffled. If only
    `rows` is that small, the table is prefiltered by its keys to avoid shuffling the full table. Otherwise,
    hot keys are salted across all tasks. If `rows` is expensive to compute, pass the input its keys come
    from as `keys_from`. Lookups that share a `bucketed` copy of the table shuffle it at most once in
    total. If `tasks` is set, a join that shuffles both sides is not coalesced into fewer partitions.
    """
    on = list(on)
    key_source = rows if keys_from is None else keys_from
    if fits_broadcast(table):
        return rows.join(table, on, how)
    if fits_broadcast(key_source):
        return rows.join(
            table.join(key_source.select(*on).distinct(), on, "left_semi"), on, how
        )
    salting = Salting.of(key_source, on)
    if bucketed is None:
        return salting.join(rows, table, on, how, tasks)
    return _bucketed_lookup_join(rows, bucketed.rows, on, how, salting)


def _bucketed_lookup_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, salting: Salting
) -> DataFrame:
    """Join `rows` to a bucketed table. Hot and null keys would skew their buckets, so they use a salted join."""
    key_hash = F.xxhash64(*on)
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    # Exact counts remove false positives among the hot keys. If none remain, the salted join is optimized away.
    counts = dict(
        rows.groupBy(F.when(has_key & (salting.parts > 1), key_hash)).count().collect()
    )
    hot_threshold = HOT_KEY_FRACTION * sum(counts.values())
    is_hot = key_hash.isin(
        [
            key
            for key, count in counts.items()
            if key is not None and count >= hot_threshold
        ]
    )
    is_unskewed = has_key & ~is_hot
    salted = salting.join(rows.where(~is_unskewed), table.where(is_hot), on, how)
    return rows.where(is_unskewed).join(table, on, how).union(salted)


def lookup_partition_count(table: DataFrame) -> int:
    """Return the partition count for `partitioned_lookup_join`, or 1 if `table` can be broadcast.

    Expects a materialized table of narrow rows. Uses the row count because ids compress too well for
    file size to reflect memory usage.
    """
    num_partitions = math.ceil(table.count() / KEYS_PER_TASK)
    return (
        1
        if num_partitions <= 1 and fits_broadcast(table)
        else max(num_partitions, task_count(table.sparkSession), 2)
    )


def partitioned_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    num_partitions: int,
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Hash join `rows`, which may have hot keys, to a `table` with unique keys, using one table partition per task.

    `rows` is the probe side and is streamed without sorting, so the join's memory usage does not depend on it.
    """
    if num_partitions == 1:
        return rows.join(F.broadcast(table), list(on), how)
    salting = Salting.of(rows, on)
    join_keys = [*on, SALT]
    build_side = (
        salting.copy(table).repartition(num_partitions, *join_keys).hint("shuffle_hash")
    )
    return (
        salting.deal(rows)
        .repartition(num_partitions, *join_keys)
        .join(build_side, join_keys, how)
        .drop(SALT)
    )
