"""Shortest routes on graphs too large for an all-pairs computation.

A search that passes through a hub visits most of the graph, so naive searches from S sources cost
S full traversals. Instead, each search is restricted to its region, and routes are assembled from
legs: source to entry hub, hub to hub, and exit hub to destination; or a single direct leg. The
graph beyond a hub is therefore explored only once (Farhan et al., "A Highly Scalable Labelling
Approach for Exact Distance Queries in Complex Networks", 2019).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import nested_literal, string_array
from hoptally.operators.graph.edges import cities
from hoptally.operators.graph.legs import (
    HOPS,
    PAIR_COLUMNS,
    RouteMetric,
    find_hub_legs,
    find_legs,
    compute_hub_routes,
)
from hoptally.operators.graph.propagation import get_min_labels
from hoptally.operators.graph.regions import EDGES_PER_TASK, Regions
from hoptally.operators.graph.relaxation import relax_edges
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary


def add_routes(
    regions: Regions, requests: DataFrame, metric: RouteMetric = HOPS
) -> DataFrame:
    """Add the shortest route's `label` to each `source, destination` request, or null if there is no route.

    A request whose source equals its destination gets the zero-hop route, even if the city is not in the graph.
    """
    legs = find_legs(regions, requests.select(*PAIR_COLUMNS).dropna(), metric)
    direct = (
        legs.where(~regions.is_hub("source"))
        .where("source != destination")
        .toDF(*PAIR_COLUMNS, "direct")
    )
    routed = _add_hub_routes(
        regions, requests, legs, compute_hub_routes(regions, legs), metric
    )
    routed = lookup_join(routed, direct, PAIR_COLUMNS, keys_from=requests)
    return routed.select(*requests.columns, F.least("label", "direct").alias("label"))


def add_hops_via_landmarks(
    regions: Regions, requests: DataFrame, landmarks: Sequence[str]
) -> DataFrame:
    """Like `add_routes`, but restricted to routes that visit one of `landmarks`, which must be hubs.

    Forward and backward searches start only from the hubs, so additional requests need no additional searches.
    """
    legs = find_hub_legs(regions)
    hub_hops = compute_hub_routes(regions, legs)
    landmark_hops = {}
    for src, dst in hub_hops:
        candidates = (
            hub_hops.get((src, via), inf) + hub_hops.get((via, dst), inf)
            for via in landmarks
        )
        if (min_hops := min(candidates, default=inf)) < inf:
            landmark_hops[src, dst] = min_hops
    return _add_hub_routes(regions, requests, legs, landmark_hops, HOPS)


def find_nearest_origins(
    edges: DataFrame, origins: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest `origin` and its `distance` for each `city` reachable from a small set of `origins`.

    Ties go to the lexicographically smallest origin. Origins that are not in the graph are ignored.
    """
    origins = sorted(set(origins))
    # Encode labels as hops * hop_cost + origin index, so one integer orders routes by hops and then by origin.
    hop_cost = max(len(origins), 1)
    seed_labels = {origin: index for index, origin in enumerate(origins)}
    regions = Regions.of(edges, origins, edges_per_task=edges_per_task)
    if regions.large is None:
        reached = _propagate_hub_labels(regions, seed_labels, hop_cost)
    else:
        # Large regions need joins anyway, so one multi-source search is cheaper than one search per hub.
        seeds = (
            cities(edges)
            .withColumn("label", _lookup_label(F.col("city"), seed_labels))
            .dropna()
        )
        reached = relax_edges(edges, seeds, hop_cost)
    origin = F.get(string_array(origins), F.expr(f"int(label % {hop_cost})"))
    return reached.select(
        "city", origin.alias("origin"), F.expr(f"int(label div {hop_cost}) AS distance")
    )


def _lookup_label(city: Column, labels: dict[str, int]) -> Column:
    return nested_literal(labels, "MAP<STRING, BIGINT>")[city]


def _propagate_hub_labels(
    regions: Regions, seed_labels: dict[str, int], hop_cost: int
) -> DataFrame:
    """Propagate labels from the seed hubs to the other hubs, then along a final leg to every reachable city."""
    legs, hub_labels = find_legs(regions), {}
    for (src, hub), hops in compute_hub_routes(regions, legs).items():
        if src in seed_labels:
            hub_labels[hub] = min(
                hub_labels.get(hub, inf), seed_labels[src] + hops * hop_cost
            )
    label = _lookup_label(F.col("source"), hub_labels) + F.col("label") * hop_cost
    return get_min_labels(
        legs.select(F.col("destination").alias("city"), label.alias("label")).dropna()
    )


def _add_hub_routes(
    regions: Regions,
    requests: DataFrame,
    legs: DataFrame,
    hub_routes: dict,
    metric: RouteMetric,
) -> DataFrame:
    """Add the `label` of each request's shortest route via the hubs. Identical endpoints get the zero-hop route."""
    routes_by_hub = defaultdict(dict)
    for (src, dst), label in hub_routes.items():
        routes_by_hub[src][dst] = (
            dict(zip(("hops", "stops"), label)) if metric.with_stops else label
        )
    hub_route_map = nested_literal(
        routes_by_hub, f"MAP<STRING, MAP<STRING, {metric.sql_type}>>"
    )

    def build_candidate_routes(first_leg: Column) -> Column:
        def get_hub_route(last_leg: Column) -> Column:
            return hub_route_map[first_leg["hub"]][last_leg["hub"]]

        reachable = F.filter(
            "lasts", lambda last_leg: get_hub_route(last_leg).isNotNull()
        )
        return F.transform(
            reachable,
            lambda last_leg: metric.chain(
                first_leg["label"], get_hub_route(last_leg), last_leg["label"]
            ),
        )

    first_legs = _hub_legs_by_city(
        regions, legs, city="source", hub="destination"
    ).toDF("source", "firsts")
    last_legs = _hub_legs_by_city(regions, legs, city="destination", hub="source").toDF(
        "destination", "lasts"
    )
    routed = lookup_join(
        lookup_join(requests, first_legs, ["source"]),
        last_legs,
        ["destination"],
        keys_from=requests,
    )
    shortest = F.array_min(F.flatten(F.transform("firsts", build_candidate_routes)))
    label = F.when(F.expr("source = destination"), metric.stay()).otherwise(shortest)
    return routed.select(*requests.columns, label.alias("label"))


def _hub_legs_by_city(
    regions: Regions, legs: DataFrame, city: str, hub: str
) -> DataFrame:
    """Collect each city's legs as (hub, label) structs, at most one per hub. A hub has only the leg to itself."""
    hub_legs = legs.where(
        regions.is_hub(hub) & (~regions.is_hub(city) | (F.col(city) == F.col(hub)))
    )
    return materialize_summary(
        hub_legs.groupBy(city).agg(
            F.collect_set(F.struct(F.col(hub).alias("hub"), "label"))
        ),
        "hub-legs",
    )
