"""Route graph jobs that read a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators.graph.components import (
    strongly_connected_components,
    weakly_connected_components,
)
from hoptally.operators.graph.edges import (
    compute_degrees,
    materialize_edges,
    get_valid_edges,
)
from hoptally.operators.graph.reach import estimate_reach, find_two_hop_neighbors
from hoptally.operators.graph.regions import Regions
from hoptally.plans.routes import hubs, neighbors, trips
from hoptally.sources.tables import load_table


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "route_links")


def _load_regions(spark: SparkSession, data_dir: str) -> Regions:
    return Regions.from_links(_load_links(spark, data_dir))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_requests")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's adjacency list in input order."""
    return neighbors.build_adjacency_lists(_load_links(spark, data_dir))


def neighbor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's adjacency list as numbered, size-bounded segments, to support hubs of any degree."""
    return neighbors.neighbor_segments(_load_links(spark, data_dir)).toDF(
        "src", "segment", "neighbors", "links"
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's in-degree and out-degree, which identify hubs and sinks."""
    return compute_degrees(get_valid_edges(_load_links(spark, data_dir)))


def two_hop_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities at a shortest-path distance of exactly two hops from each requested source."""
    sources = _load_requests(spark, data_dir).select("source").distinct()
    return find_two_hop_neighbors(
        materialize_edges(_load_links(spark, data_dir)), sources
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest hops of each requested trip."""
    return trips.compute_trip_distances(
        _load_regions(spark, data_dir), _load_requests(spark, data_dir)
    )


def approx_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on each trip's hop count. Traversal cost is independent of the number of trips."""
    return trips.estimate_trip_distances(
        _load_links(spark, data_dir), _load_requests(spark, data_dir)
    )


def trip_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested trip's shortest path as a sequence of cities."""
    return trips.route_trips(
        _load_regions(spark, data_dir), _load_requests(spark, data_dir)
    )


def trip_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested trips routed over each link."""
    return trips.compute_link_load(
        _load_regions(spark, data_dir), _load_requests(spark, data_dir)
    )


def order_city_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the top 100 cities by order count."""
    return trips.busiest_city_matrix(
        _load_regions(spark, data_dir), load_table(spark, data_dir, "order_sheet")
    )


def nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city to the nearest of the ten hubs."""
    return hubs.assign_to_hubs(_load_links(spark, data_dir))


def order_delivery_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their city's hop distance from the top hub."""
    return hubs.orders_by_hub_distance(
        _load_links(spark, data_dir), load_table(spark, data_dir, "order_sheet")
    )


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components. No route exists between different components."""
    return weakly_connected_components(materialize_edges(_load_links(spark, data_dir)))


def route_round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components (groups of mutually reachable cities)."""
    return strongly_connected_components(_load_regions(spark, data_dir))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cities reachable within three hops of each city."""
    return estimate_reach(get_valid_edges(_load_links(spark, data_dir)), hops=3)
