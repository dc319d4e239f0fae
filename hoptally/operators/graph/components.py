"""Weakly and strongly connected components, as `city, component, size` rows.

Each component is identified by its lexicographically smallest city name.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.contraction import label_connected_components
from hoptally.operators.graph.edges import cities, add_endpoint_labels, reverse_edges
from hoptally.operators.graph.legs import find_legs, compute_hub_routes
from hoptally.operators.graph.propagation import propagate_labels
from hoptally.operators.graph.regions import Regions
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary, task_count
from hoptally.sources.scratch import materialize
from hoptally.sources.tables import literal_table

_EDGES_PER_BUCKET = 100_000


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """Group the cities that are connected when edge direction is ignored."""
    ids = materialize(
        cities(edges).withColumn("id", F.monotonically_increasing_id()), "city-ids"
    )
    id_edges = materialize(
        add_endpoint_labels(edges, ids).selectExpr(
            "src_label AS src", "dst_label AS dst"
        ),
        "numbered-edges",
    )
    return _name_components(
        ids.join(label_connected_components(id_edges, id_edges.count()), "id").drop(
            "id"
        )
    )


def strongly_connected_components(regions: Regions) -> DataFrame:
    """Group the cities that are mutually reachable.

    A cycle can only leave and re-enter a region through hubs. Once the hubs' components are known, each
    small region can therefore be labelled independently, with shortcut edges between hubs in the same
    component. Components are labelled with their smallest hub, if any, which merges them across regions.
    Large regions are labelled first, along with the hubs, using shortcut edges for paths through small regions.
    """
    spark = regions.small.sparkSession
    edge_schema = "src STRING, dst STRING"
    empty_requests = literal_table(spark, [], "source STRING, destination STRING")
    hub_edges = set(
        compute_hub_routes(
            regions, find_legs(replace(regions, large=None), empty_requests)
        )
    )
    if regions.large is None:
        hub_labels = [
            (hub, min(members)) for members in _kosaraju(hub_edges) for hub in members
        ]
        labelled = literal_table(spark, hub_labels, "city STRING, label STRING")
    else:
        edges = regions.large.select("src", "dst").union(
            literal_table(spark, hub_edges, edge_schema)
        )
        labelled = _label_by_joins(edges, regions.hubs)
        hub_labels = labelled.where(regions.is_hub("city")).collect()
    shortcuts = {
        edge for hub, label in hub_labels for edge in [(hub, label), (label, hub)]
    }
    return _name_components(_label_small_regions(regions, shortcuts).union(labelled))


def _name_components(membership: DataFrame) -> DataFrame:
    membership = materialize(membership, "membership")
    components = membership.groupBy("label").agg(
        F.min("city").alias("component"), F.count("*").alias("size")
    )
    joined = lookup_join(
        membership, materialize_summary(components, "components"), ["label"], "inner"
    )
    return joined.select("city", "component", "size")


def _label_small_regions(
    regions: Regions, shortcuts: set[tuple[str, str]]
) -> DataFrame:
    """Label the cities of the small regions, in buckets that each hold about one task's worth of edges."""
    hubs = set(regions.hubs)

    def label_bucket(edges: pa.Table) -> pa.Table:
        labels = {}
        for members in _kosaraju(
            [*zip(edges["src"].to_pylist(), edges["dst"].to_pylist()), *shortcuts]
        ):
            labels.update(dict.fromkeys(members - hubs, min(members & hubs or members)))
        return pa.table(
            [pa.array(column, pa.string()) for column in (labels, labels.values())],
            ["city", "label"],
        )

    num_buckets = max(
        task_count(regions.small.sparkSession),
        regions.small.count() // _EDGES_PER_BUCKET,
    )
    bucketed = regions.small.select(
        F.pmod(F.hash("region"), F.lit(num_buckets)).alias("bucket"), "src", "dst"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        label_bucket, "city STRING, label STRING"
    )


def _kosaraju(edges: Iterable[tuple[str, str]]) -> Iterator[set[str]]:
    """Yield the strongly connected components of an in-memory graph."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)

    unassigned, postorder = set(), []
    stack = [(city, False) for city in successors]
    while stack:
        city, is_explored = stack.pop()
        if is_explored:
            postorder.append(city)
        elif city not in unassigned:
            unassigned.add(city)
            stack.append((city, True))
            stack.extend((successor, False) for successor in successors[city])

    for start in reversed(postorder):
        members, stack = set(), [start]
        while stack:
            city = stack.pop()
            if city in unassigned:
                unassigned.remove(city)
                members.add(city)
                stack.extend(predecessors[city])
        if members:
            yield members


def _label_by_joins(edges: DataFrame, hubs: list[str]) -> DataFrame:
    """Label cities by component in a graph of any size, using the component's smallest hub if it has one."""
    pivots = materialize(
        cities(edges).join(_assign_pivots(edges), "city", "left"), "pivots"
    )
    is_hub = F.col("city").isin(hubs)
    hub_labels = pivots.where(is_hub).groupBy("pivot").agg(F.min("city").alias("hub"))
    # Safe to broadcast: there is at most one row per hub.
    labelled = pivots.join(F.broadcast(hub_labels), "pivot", "left")
    return labelled.select("city", F.coalesce("hub", "pivot", "city").alias("label"))


def _assign_pivots(edges: DataFrame) -> DataFrame:
    """Assign each city a `pivot`, the representative of its component. Singleton components may be omitted.

    Each pass ranks the cities randomly and finds every city's lowest-ranked ancestor and lowest-ranked
    descendant. If they are the same city, it becomes the pivot. The remaining cities can share a
    component only if both values match, so all other edges are dropped.
    """
    pivots = literal_table(edges.sparkSession, [], "city STRING, pivot STRING")
    for pass_no in itertools.count():
        if edges.isEmpty():
            return pivots
        seeds = cities(edges).selectExpr(
            "city", f"struct(xxhash64(city, {pass_no}) AS rank, city) AS label"
        )
        ancestors = propagate_labels(edges, seeds, F.col("label")).toDF(
            "city", "ancestor"
        )
        descendants = propagate_labels(
            reverse_edges(edges), seeds, F.col("label")
        ).toDF("city", "descendant")
        min_labels = materialize(ancestors.join(descendants, "city"), "bounds")

        pivots = pivots.union(
            min_labels.where("ancestor = descendant").select("city", "ancestor.city")
        )
        subgraph_labels = min_labels.where("ancestor != descendant").select(
            "city", F.xxhash64("ancestor", "descendant")
        )
        internal_edges = add_endpoint_labels(edges, subgraph_labels).where(
            "src_label = dst_label AND src != dst"
        )
        edges = materialize(internal_edges.select("src", "dst"), "edges")
