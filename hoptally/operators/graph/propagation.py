"""Join-based breadth-first search, one hop per step, for graphs and frontiers of any size.

Labels propagate along edges until every city has the minimum label that can reach it. Hop-count
labels yield distances; other labels yield routes and connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.joins import SALT, Salting, lookup_join
from hoptally.operators.partitioning import (
    fits_broadcast,
    materialize_summary,
    task_count,
)
from hoptally.sources.scratch import ScratchTable, cached

# Each step writes only its new labels. They are compacted once there are this many parts.
_MAX_LABEL_PARTS = 16


class LabelPropagation(ExitStack):
    """Context manager holding the state of a search. `frontier` contains the labels from the latest step.

    `seeds` has `city` and `label` columns; any other columns are keys that identify independent searches.
    `label_expr` computes the candidate label for an edge's `dst` from `src`, `dst` and the `label` at
    `src`. Labels that do not improve on the `known` labels from a previous run are not propagated.
    """

    def __init__(
        self,
        edges: DataFrame,
        seeds: DataFrame,
        label_expr: Column,
        known: DataFrame | None = None,
    ) -> None:
        super().__init__()
        self._edges = edges.select("src", "dst")
        self._offer = label_expr
        self._keys = [name for name in seeds.columns if name not in ("city", "label")]
        self._known = seeds.limit(0) if known is None else known
        self._found = ScratchTable("labels")
        self._accept(seeds)

    def step(self, only: DataFrame | None = None) -> None:
        """Advance the searches by one hop. If `only` is given, advance just those whose keys appear in it."""
        frontier = self.frontier
        if only is not None:
            active_keys = only.select(*self._keys).distinct()
            frontier = materialize_summary(
                lookup_join(frontier, active_keys, self._keys, "left_semi"), "frontier"
            )
        self._accept(
            self._follow(frontier).select(
                *self._keys, F.col("dst").alias("city"), self._offer.alias("label")
            )
        )

    def labels(self) -> DataFrame:
        """Return the minimum label found so far for each search and city."""
        return get_min_labels(self._found.read(), self._keys)

    def _accept(self, candidates: DataFrame) -> None:
        if len(self._found.parts) == _MAX_LABEL_PARTS:
            compacted, self._found = self.labels(), ScratchTable("labels")
            self._found.add(compacted)
        existing = (
            self._known.unionByName(self._found.read())
            if self._found.parts
            else self._known
        )
        self.frontier = self._found.add(
            get_improved_labels(candidates, existing, self._keys)
        )

    def _follow(self, frontier: DataFrame) -> DataFrame:
        """Join each frontier row to its city's outgoing edges. The edges are shuffled at most once across all steps."""
        src_labels = frontier.withColumnRenamed("city", "src")
        if fits_broadcast(src_labels) or fits_broadcast(self._edges):
            return self._edges.join(src_labels, "src")
        return self._partitioned_edges.join(
            self._salting.copy(src_labels), ["src", SALT]
        )

    @cached_property
    def _salting(self) -> Salting:
        return Salting.of(self._edges, ["src"])

    @cached_property
    def _partitioned_edges(self) -> DataFrame:
        salted = self._salting.deal(self._edges)
        partitioned = salted.repartition(
            task_count(salted.sparkSession), "src", SALT
        ).sortWithinPartitions("src", SALT)
        # The planner only sees a cache's partitioning after the cache has been materialized.
        self.enter_context(cached(partitioned)).count()
        return partitioned


def propagate_labels(
    edges: DataFrame,
    seeds: DataFrame,
    label_expr: Column,
    known: DataFrame | None = None,
) -> DataFrame:
    """Run `LabelPropagation` to convergence, with no hop limit, and return its labels."""
    with LabelPropagation(edges, seeds, label_expr, known) as search:
        while not search.frontier.isEmpty():
            search.step()
        return search.labels()


def get_min_labels(labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return labels.groupBy(*keys, "city").agg(F.min("label").alias("label"))


def get_improved_labels(
    candidates: DataFrame, known: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum candidate label per search and city, if it is smaller than every matching `known` label."""
    join_keys = [*keys, "city"]
    candidates = get_min_labels(candidates, keys)
    if not fits_broadcast(known):
        candidates = materialize_summary(candidates, "offers")
        if fits_broadcast(candidates):
            # Late steps have few candidates and many known labels. Prefilter the latter to avoid shuffling them.
            known = known.join(candidates.select(*join_keys), join_keys, "left_semi")
    existing = known.select(
        *(F.col(name).alias(f"known_{name}") for name in (*join_keys, "label"))
    )
    key_conditions = [F.col(name) == F.col(f"known_{name}") for name in join_keys]
    return candidates.join(
        existing, [*key_conditions, F.col("known_label") <= F.col("label")], "left_anti"
    )
