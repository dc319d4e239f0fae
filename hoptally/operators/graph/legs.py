"""Route legs: shortest routes within a single region and its hubs, as `source, destination, label` rows."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import string_array
from hoptally.operators.graph.all_pairs import all_pairs_distances, batch_request_pairs
from hoptally.operators.graph.edges import NO_ROUTE, create_cities_df, reverse_edges
from hoptally.operators.graph.propagation import LabelPropagation, propagate_labels
from hoptally.operators.graph.regions import Regions
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import task_count
from hoptally.sources.scratch import ScratchTable, materialize

PAIR_COLUMNS = ["source", "destination"]

# Request batch size. A region with more requests than this is packed into one row per batch.
REQUESTS_PER_ROW = 1 << 20


@dataclass(frozen=True)
class RouteMetric:
    """The format of a route's `label`: either a hop count or a struct of `hops` and `stops`.

    `stops` lists the cities after the source. Ties on hop count go to the lexicographically smallest
    list, so every subpath of the chosen route is also the smallest between its own endpoints.
    """

    with_stops: bool

    @property
    def sql_type(self) -> str:
        return "STRUCT<hops: INT, stops: ARRAY<STRING>>" if self.with_stops else "INT"

    def label(self, hops: Column, stops: Column) -> Column:
        return (
            F.struct(hops.alias("hops"), stops.alias("stops"))
            if self.with_stops
            else hops
        )

    def stay(self) -> Column:
        return self.label(F.lit(0), string_array([]))

    def link_to(self, city: str) -> Column:
        return self.label(F.lit(1), F.array(city))

    def chain(self, *segments: Column) -> Column:
        """Combine the labels of consecutive route segments into the label of the full route."""
        if not self.with_stops:
            return reduce(add, segments)
        return self.label(
            reduce(add, (seg["hops"] for seg in segments)),
            F.concat(*(seg["stops"] for seg in segments)),
        )


HOPS = RouteMetric(with_stops=False)
HOPS_AND_STOPS = RouteMetric(with_stops=True)


def find_legs(
    regions: Regions, requests: DataFrame | None = None, metric: RouteMetric = HOPS
) -> DataFrame:
    """Compute and materialize the hub-to-hub legs and any legs that the pairs in `requests` may need.

    A pair needs source-to-hub, source-to-destination and hub-to-destination legs, so the output grows
    linearly with the number of pairs. Without `requests`, return the legs from the hubs to every city.
    Legs that start at a hub may be duplicated. Legs from a non-hub city to a different city are unique.
    """
    return materialize(_compute_legs(regions, requests, metric), "legs")


def find_hub_legs(regions: Regions) -> DataFrame:
    """Compute and materialize hop counts for all legs that start or end at a hub, searching only from the hubs."""
    inbound = _compute_legs(regions.reversed(), None, HOPS).toDF(
        "destination", "source", "label"
    )
    return materialize(
        _compute_legs(regions, None, HOPS).unionByName(
            inbound.where(~regions.is_hub("source"))
        ),
        "legs",
    )


def compute_hub_routes(
    regions: Regions, legs: DataFrame
) -> dict[tuple[str, str], int | tuple]:
    """Return the shortest route's label per connected hub pair, using Floyd-Warshall on at most len(hubs)**2 legs."""
    hub_legs = legs.where(regions.is_hub("source") & regions.is_hub("destination"))
    shortest = {
        (src, dst): label
        for src, dst, label in hub_legs.groupBy(*PAIR_COLUMNS)
        .agg(F.min("label"))
        .collect()
    }
    for via in regions.hubs:
        inbound = [(src, label) for (src, dst), label in shortest.items() if dst == via]
        outbound = [
            (dst, label) for (src, dst), label in shortest.items() if src == via
        ]
        for (src, prefix), (dst, suffix) in itertools.product(inbound, outbound):
            candidate = (
                tuple(map(add, prefix, suffix))
                if isinstance(prefix, tuple)
                else prefix + suffix
            )
            shortest[src, dst] = min(candidate, shortest.get((src, dst), candidate))
    return shortest


def _compute_legs(
    regions: Regions, requests: DataFrame | None, metric: RouteMetric
) -> DataFrame:
    legs = _find_small_region_legs(regions, requests, metric)
    return (
        legs
        if regions.large is None
        else legs.unionByName(_find_large_region_legs(regions, requests, metric))
    )


def _find_small_region_legs(
    regions: Regions, requests: DataFrame | None, metric: RouteMetric
) -> DataFrame:
    """Pack each small region's edges and requests into a row and search it within a task."""
    hubs = string_array(regions.hubs)
    by_region = regions.small.repartition(
        task_count(regions.small.sparkSession), "region"
    ).groupBy("region")
    packed = by_region.agg(
        F.flatten(F.collect_list(F.array("src", "dst"))).alias("ends"),
        hubs.alias("sources"),
    )
    if requests is not None:
        pairs = F.coalesce("pairs", F.array())
        packed = packed.join(
            _group_requests_by_region(regions, requests), "region", "left"
        ).withColumns(
            {
                "sources": F.concat(hubs, pairs["source"]),
                "targets": F.concat(hubs, pairs["destination"]),
            }
        )
    routes = all_pairs_distances(
        packed, ["region"], metric.with_stops, regions.hubs
    ).where(F.col("distance") != NO_ROUTE)
    return routes.select(
        *PAIR_COLUMNS, metric.label(F.col("distance"), F.col("stops")).alias("label")
    )


def _group_requests_by_region(regions: Regions, requests: DataFrame) -> DataFrame:
    """Group requests into bounded batches of `pairs` per region. An endpoint in another region is set to null."""
    with_regions = regions.locate(requests, F.col("source")).withColumnRenamed(
        "region", "home"
    )
    with_regions = regions.locate(with_regions, F.col("destination"))
    region_pairs = with_regions.selectExpr(
        "stack(2, home, source, if(home = region, destination, NULL),"
        " region, if(home = region, source, NULL), destination) AS (region, source, destination)"
    ).distinct()
    return batch_request_pairs(
        region_pairs,
        "region",
        requests.count(),
        REQUESTS_PER_ROW,
        dealer=F.coalesce(*PAIR_COLUMNS),
    )


def _find_large_region_legs(
    regions: Regions, requests: DataFrame | None, metric: RouteMetric
) -> DataFrame:
    """Find the legs in large regions. Only the searches from and to the hubs traverse a region in full."""
    edges = regions.large
    hubs = create_cities_df(regions.large.sparkSession, regions.hubs)
    from_hubs = propagate_labels(*_forward_search_inputs(edges, hubs, metric)).toDF(
        *PAIR_COLUMNS, "label"
    )
    if requests is None:
        return from_hubs
    to_hubs = propagate_labels(*_backward_search_inputs(edges, hubs, metric)).toDF(
        "destination", "source", "label"
    )
    non_hub_pairs = requests.where(
        ~regions.is_hub("source") & ~regions.is_hub("destination")
    ).distinct()
    direct = _bidirectional_search(
        edges.where(~regions.is_hub("src") & ~regions.is_hub("dst")),
        non_hub_pairs,
        metric,
    )
    return from_hubs.unionByName(to_hubs.where(~regions.is_hub("source"))).unionByName(
        direct
    )


def _forward_search_inputs(
    edges: DataFrame, sources: DataFrame, metric: RouteMetric
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the edges, seeds and label expression for finding the route from each source to each city."""
    seeds = sources.toDF("source").withColumns(
        {"city": F.col("source"), "label": metric.stay()}
    )
    return edges, seeds, metric.chain(F.col("label"), metric.link_to("dst"))


def _backward_search_inputs(
    edges: DataFrame, destinations: DataFrame, metric: RouteMetric
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the edges, seeds and label expression for finding the route from each city to each destination."""
    seeds = destinations.toDF("destination").withColumns(
        {"city": F.col("destination"), "label": metric.stay()}
    )
    return (
        reverse_edges(edges),
        seeds,
        metric.chain(metric.link_to("src"), F.col("label")),
    )


def _bidirectional_search(
    edges: DataFrame, pairs: DataFrame, metric: RouteMetric
) -> DataFrame:
    """Find each pair's shortest route by alternating forward and backward steps until the frontiers intersect.

    Two half-depth searches visit roughly the square root of the cities that one full search would. A
    search stops once each of its pairs is resolved or has an empty frontier on the opposite side.
    """
    pairs = materialize(pairs, "pairs")
    results = ScratchTable("routes")
    with (
        LabelPropagation(
            *_forward_search_inputs(edges, pairs.select("source"), metric)
        ) as forward,
        LabelPropagation(
            *_backward_search_inputs(edges, pairs.select("destination"), metric)
        ) as backward,
    ):
        for search, endpoint_col in itertools.cycle(
            [(forward, "source"), (backward, "destination")]
        ):
            prefixes = lookup_join(
                pairs,
                forward.frontier.withColumnRenamed("label", "head"),
                ["source"],
                "inner",
            )
            overlap = prefixes.join(
                backward.frontier.withColumnRenamed("label", "tail"),
                ["destination", "city"],
            )
            resolved = overlap.groupBy(*PAIR_COLUMNS).agg(
                F.min(metric.chain(F.col("head"), F.col("tail"))).alias("label")
            )
            unresolved = (
                results.add(pairs.join(resolved, PAIR_COLUMNS, "left"))
                .where("label IS NULL")
                .drop("label")
            )
            if unresolved.isEmpty():
                return results.read().where("label IS NOT NULL")
            search.step(only=unresolved)
            pairs = lookup_join(
                unresolved,
                search.frontier.select(endpoint_col).distinct(),
                [endpoint_col],
                "left_semi",
            )
