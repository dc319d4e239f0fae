"""Hub-based graph partitioning.

Removing the few highest-degree cities (the hubs) splits a route network into regions. Every route
between regions passes through a hub, so regions can be searched independently in a single pass,
whereas searching the whole graph takes one pass per hop. Results based on regions are exact for any
graph and any choice of hubs; only performance depends on how well the graph partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import is_one_of
from hoptally.operators.graph.contraction import label_connected_components
from hoptally.operators.graph.edges import (
    compute_degrees,
    reverse_edges,
    materialize_edges,
)
from hoptally.operators.groups import GroupSizeSplit, split_by_group_size
from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import materialize

# The limit must cover the real hubs and their common misspellings, which also connect regions.
MAX_CUT_HUBS = 64
MIN_HUB_DEGREE = 32

# Maximum edges in a region searched within a single task. This many take about 100 MB as a row and
# another 100 MB as arrays. Larger regions use the join-based search.
EDGES_PER_TASK = 1 << 21


@dataclass(frozen=True)
class Regions(GroupSizeSplit):
    """A graph's edges grouped by `region`. An edge incident to a hub belongs to its other endpoint's region.

    `small` holds the edges of regions that fit in a single task, and `large` holds the rest, if any.
    """

    hubs: list[str]
    labels: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame, busiest: int = MAX_CUT_HUBS) -> Regions:
        """Clean raw `src, dst` links and partition them into regions. Increase `busiest` for networks with more hubs."""
        return cls.of(materialize_edges(links), busiest=busiest)

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        hubs: Sequence[str] = (),
        busiest: int = MAX_CUT_HUBS,
        edges_per_task: int = EDGES_PER_TASK,
    ) -> Regions:
        """Partition materialized `edges` at the given `hubs` plus up to `busiest` of the highest-degree cities."""
        edge_count = edges.count()
        hubs = sorted({*hubs, *_select_hubs(edges, busiest)})
        src_is_hub = is_one_of("src", hubs)
        dst_is_hub = is_one_of("dst", hubs)
        # Hash collisions are harmless: they only merge the two cities' regions.
        non_hub_edges = edges.where(~src_is_hub & ~dst_is_hub).selectExpr(
            "xxhash64(src) AS src", "xxhash64(dst) AS dst"
        )
        labels = label_connected_components(non_hub_edges, edge_count)
        region_edges = _with_region(
            edges, F.when(src_is_hub, F.col("dst")).otherwise(F.col("src")), labels
        )
        if edge_count <= edges_per_task:
            return cls(region_edges, None, hubs, labels)
        region_edges = materialize(region_edges, "region-edges")
        return cls(
            *split_by_group_size(region_edges, ["region"], edges_per_task), hubs, labels
        )

    def is_hub(self, city: str) -> Column:
        return is_one_of(city, self.hubs)

    def locate(self, df: DataFrame, city: Column) -> DataFrame:
        """Add a `region` column for `city`. Each hub or unknown city gets its own region."""
        return _with_region(df, city, self.labels)

    def reversed(self) -> Regions:
        """Return the same regions with every edge reversed."""
        return replace(
            self,
            small=reverse_edges(self.small),
            large=None if self.large is None else reverse_edges(self.large),
        )


def _select_hubs(edges: DataFrame, max_hubs: int) -> list[str]:
    """Return the top `max_hubs` cities by total degree, excluding those below MIN_HUB_DEGREE."""
    degree = F.col("out_degree") + F.col("in_degree")
    return [
        row.city
        for row in compute_degrees(edges)
        .where(degree >= MIN_HUB_DEGREE)
        .orderBy(degree.desc(), "city")
        .take(max_hubs)
    ]


def _with_region(df: DataFrame, city: Column, labels: DataFrame) -> DataFrame:
    labeled = lookup_join(df.withColumn("id", F.xxhash64(city)), labels, ["id"])
    return labeled.select(*df.columns, F.coalesce("label", "id").alias("region"))
