"""Truncation, numbering and sampling of groups of rows ordered by a unique integer id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.functions.draws import DrawFunction, draw_count
from hoptally.operators.groups import ROWS_PER_WINDOW
from hoptally.operators.joins import lookup_join
from hoptally.operators.numbering import BLOCK_BITS, add_block_offsets
from hoptally.operators.partitioning import materialize_summary, task_count
from hoptally.operators.sampling import fetch_sampled_rows


@dataclass(frozen=True)
class Sequences:
    """The rows of each `group`, ordered by `id_column` and truncated before the first row that matches `until`.

    One scan aggregates the table into `blocks` of adjacent ids, and each result requires one more. If all
    groups are small, that scan is shuffled by group, and later steps can reuse the partitioning. Otherwise
    positions are computed from the blocks, so no single task has to process a whole group.
    """

    table: DataFrame
    group: str
    id_column: str
    until: Column
    blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        table: DataFrame,
        group: str,
        id_column: str,
        until: Column,
        rows_per_window: int = ROWS_PER_WINDOW,
    ) -> Sequences:
        blocks_df = table.groupBy(
            group, F.shiftright(id_column, BLOCK_BITS).alias("_block")
        ).agg(
            F.count("*").alias("_rows"),
            F.sort_array(F.collect_list(id_column)).alias("_ids"),
            F.min(F.when(until, F.col(id_column))).alias("_end"),
        )
        blocks_df = materialize_summary(blocks_df, "blocks")
        oversized_df = (
            blocks_df.groupBy(group)
            .agg(F.sum("_rows").alias("_rows"))
            .where(F.col("_rows") > rows_per_window)
        )
        return cls(
            table,
            group,
            id_column,
            until,
            None if oversized_df.isEmpty() else blocks_df,
        )

    def rows(self) -> DataFrame:
        if self.blocks is None:
            return self._windowed().select(*self.table.columns)
        with_cutoff_df = lookup_join(
            self.table, self._ends(), [self.group], keys_from=self._listed_ids()
        )
        return with_cutoff_df.where(self._is_before_end(F.col(self.id_column))).select(
            *self.table.columns
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with their consecutive, 0-based position within the group in `output_col`."""
        join_keys = [self.group, self.id_column]
        numbered_df = (
            self._windowed()
            if self.blocks is None
            else self.table.join(self._placed_ids(), join_keys)
        )
        return numbered_df.select(
            *self.table.columns, F.col("_position").alias(output_col)
        )

    def sample(self, draw_fn: DrawFunction) -> DataFrame:
        """Sample each group by position. Return each sampled row once, with its draw count in `times`."""

        def filter_sampled(numbered_df: DataFrame) -> DataFrame:
            draw_counts_df = numbered_df.withColumn(
                "times", draw_count(draw_fn, "_position", "_population")
            )
            return draw_counts_df.where("times > 0").drop("_position", "_population")

        if self.blocks is None:
            return filter_sampled(self._windowed())
        return fetch_sampled_rows(
            self.table, filter_sampled(self._placed_ids()), [self.group, self.id_column]
        )

    def _windowed(self) -> DataFrame:
        """Truncate each group and add `_position` and `_population` (the group size) using window functions."""
        ordered_window = Window.partitionBy(self.group).orderBy(self.id_column)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.table.repartition(task_count(self.table.sparkSession), self.group)
            .withColumn("_met", F.count_if(self.until).over(running_window))
            .where("_met = 0")
            .drop("_met")
            .withColumns(
                {
                    "_position": F.count("*").over(running_window) - 1,
                    "_population": F.count("*").over(full_window),
                }
            )
        )

    def _placed_ids(self) -> DataFrame:
        """Return the group, id, `_position` and `_population` of each retained row, computed from the blocks."""
        blocks_df = lookup_join(self.blocks.drop("_end"), self._ends(), [self.group])
        blocks_df = blocks_df.withColumn(
            "_ids", F.filter("_ids", lambda row_id: self._is_before_end(row_id))
        )
        sizes_df = materialize_summary(
            blocks_df.select(self.group, "_block", F.size("_ids").alias("_count")),
            "block-sizes",
        )
        populations_df = materialize_summary(
            sizes_df.groupBy(self.group).agg(F.sum("_count").alias("_population")),
            "populations",
        )
        offsets_df = lookup_join(
            add_block_offsets(sizes_df, [self.group], "_block", "_offset"),
            populations_df,
            [self.group],
            "inner",
        )
        return (
            blocks_df.join(offsets_df, [self.group, "_block"])
            .select(
                self.group,
                "_offset",
                "_population",
                F.posexplode("_ids").alias("_place", self.id_column),
            )
            .select(
                self.group,
                self.id_column,
                F.expr("_offset + _place AS _position"),
                "_population",
            )
        )

    def _listed_ids(self) -> DataFrame:
        return self.blocks.select(self.group, F.explode("_ids"))

    def _ends(self) -> DataFrame:
        cutoffs_df = (
            self.blocks.where("_end IS NOT NULL")
            .groupBy(self.group)
            .agg(F.min("_end").alias("_end"))
        )
        return materialize_summary(cutoffs_df, "ends")

    def _is_before_end(self, row_id: Column) -> Column:
        return F.col("_end").isNull() | (row_id < F.col("_end"))
