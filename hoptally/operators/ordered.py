"""Running aggregates over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.operators.groups import (
    ROWS_PER_WINDOW,
    GroupSizeSplit,
    split_by_group_size,
)
from hoptally.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups(GroupSizeSplit):
    """Skew-resistant window functions, partitioned by `groups` and sorted by `order`.

    Small groups use a regular window. Large groups are range partitioned evenly by (group, order).
    Each window then covers one range, and its result is combined with a carry-over value computed
    from summaries of the preceding ranges. Only the first group in a range can have started in an
    earlier one, so there is at most one carry-over row per range, and these rows are broadcast.
    """

    groups: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        rows_per_window: int = ROWS_PER_WINDOW,
    ) -> OrderedGroups:
        """Deduplicate and partition `df`. `order_cols` sort ascending and must uniquely identify rows within a group.

        If `group_cols` is empty, all rows form one large group. `df` is scanned several times, so put
        expensive per-row work in `prepare`, which runs once per row after the groups are split.
        """
        if group_cols:
            small, large = split_by_group_size(df, group_cols, rows_per_window)
            small = prepare(small).repartition(*group_cols).distinct()
        else:
            small, large = prepare(df).limit(0), df
        if large is not None:
            # Range boundaries are resampled on each evaluation, so the partition assignment must be materialized.
            ranges = (
                prepare(large).distinct().repartitionByRange(*group_cols, *order_cols)
            )
            large = materialize(
                ranges.withColumn("_range", F.spark_partition_id()), "ranges"
            )
        return cls(small, large, group_cols, order_cols)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return super().apply(lambda df: transform(df.drop("_range")))

    def with_running_count(self, output_col: str, condition: Column) -> OrderedGroups:
        """Add a per-group running count of the rows matching `condition`, including the current row."""
        return self._extend(
            output_col,
            running=F.count_if(condition),
            until=Window.currentRow,
            summary=F.count_if(condition),
            fold=F.sum,
            combine=lambda local_count, offset: local_count
            + F.coalesce(offset, F.lit(0)),
        )

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` that precedes the current row in its group."""
        return self._extend(
            output_col,
            running=F.last(value, ignorenulls=True),
            until=-1,
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            fold=lambda summaries: F.last(summaries, ignorenulls=True),
            combine=F.coalesce,
        )

    def _extend(
        self,
        output_col: str,
        running: Column,
        until: int,
        summary: Column,
        fold: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add the `running` aggregate as `output_col`.

        For large groups, `fold` aggregates the `summary` values of the preceding ranges, and `combine`
        merges that result with the running value in the current range.
        """

        def aggregate_over(*partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return running.over(window.rowsBetween(Window.unboundedPreceding, until))

        small = self.small.withColumn(output_col, aggregate_over(*self.groups))
        if self.large is None:
            return replace(self, small=small)

        range_keys = ["_range", *self.groups]
        preceding = (
            Window.partitionBy(*self.groups)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self.large.groupBy(*range_keys)
            .agg(summary.alias("_summary"))
            .withColumns(
                {
                    "_carried": fold(F.col("_summary")).over(preceding),
                    "_earlier": F.count("*").over(preceding),
                }
            )
            .where("_earlier > 0")
        )
        large = self.large.join(F.broadcast(carry_over), range_keys, "left").select(
            *self.large.columns,
            combine(aggregate_over(*range_keys), F.col("_carried")).alias(output_col),
        )
        return replace(self, small=small, large=large)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    join_key: str,
    event_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Add to each distinct event the id of its key's latest version at or before the event time, or null if none.

    `event_order` and `version_order` each name a time column and a unique id column. Events and versions are
    unioned into one timeline, so the join costs a sort and each event matches at most one version.
    """
    (event_time, event_id), (version_time, version_id) = event_order, version_order
    timeline = events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _is_event", f"{event_id} AS _id"
    ).unionByName(
        versions.selectExpr(
            join_key,
            f"{version_time} AS _time",
            "false AS _is_event",
            f"{version_id} AS _id",
        ),
        allowMissingColumns=True,
    )
    ordered = OrderedGroups.of(timeline, [join_key], ["_time", "_is_event", "_id"])
    matched = ordered.with_previous(
        version_id, F.when(~F.col("_is_event"), F.col("_id"))
    ).rows()
    return matched.where("_is_event").select(*events.columns, version_id)
