"""Split rows by group size so that small and oversized groups can use different query plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary

# Maximum rows per group that a window function may process in a single task.
ROWS_PER_WINDOW = 1 << 16


@dataclass(frozen=True)
class GroupSizeSplit:
    """A dataset split into the rows of its `small` groups and those of its `large` groups, if any.

    Small groups can be processed one group at a time, usually with a single shuffle. Large groups
    need a plan that never sends a whole group to one task.
    """

    small: DataFrame
    large: DataFrame | None

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-group transformation to each split and union the results, preserving each one's partitioning."""
        result = transform(self.small)
        return (
            result if self.large is None else result.unionByName(transform(self.large))
        )

    def rows(self) -> DataFrame:
        return self.apply(lambda df: df)


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `limit` rows and larger groups, if any. Assumes non-null group keys."""
    oversized = materialize_summary(
        df.groupBy(*group_cols).count().where(f"count > {limit}").drop("count"),
        "oversized",
    )
    if oversized.isEmpty():
        return df, None
    return lookup_join(df, oversized, group_cols, "left_anti"), lookup_join(
        df, oversized, group_cols, "left_semi"
    )
