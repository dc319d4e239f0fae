"""Shortest paths for requested `source, destination` pairs.

In all jobs, the distance is null if either endpoint is null, 0 if the endpoints are equal (even for
an unknown city), and -1 if no route exists. Partitioning the graph with `Regions.from_links` is
about half the work, and the result can be reused across these jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import string_array
from hoptally.functions.routes import itinerary, path_text
from hoptally.operators.graph.edges import (
    NO_ROUTE,
    get_top_cities_by_degree,
    create_cities_df,
    materialize_edges,
)
from hoptally.operators.graph.legs import HOPS_AND_STOPS, PAIR_COLUMNS
from hoptally.operators.graph.regions import Regions
from hoptally.operators.graph.routing import add_hops_via_landmarks, add_routes
from hoptally.plans.routes.hubs import HUB_COUNT


def _hops_to_distance(hops_column: str) -> Column:
    return F.when(
        F.expr("source IS NOT NULL AND destination IS NOT NULL"),
        F.coalesce(hops_column, F.lit(NO_ROUTE)),
    )


def compute_trip_distances(graph: Regions, trips: DataFrame) -> DataFrame:
    """Add `distance`, each trip's minimum hop count in the directed graph."""
    return add_routes(graph, trips).select(
        *trips.columns, _hops_to_distance("label").alias("distance")
    )


def estimate_trip_distances(
    links: DataFrame, trips: DataFrame, hub_count: int = HUB_COUNT
) -> DataFrame:
    """Return an upper-bound distance `estimate` per trip: the minimum hops via a hub, or -1 if no such path exists."""
    edges = materialize_edges(links)
    hubs = get_top_cities_by_degree(edges, hub_count)
    return add_hops_via_landmarks(Regions.of(edges, hubs), trips, hubs).select(
        "trip_id", _hops_to_distance("label").alias("estimate")
    )


def route_trips(graph: Regions, trips: DataFrame) -> DataFrame:
    """Return each trip's `distance` and shortest `path`, breaking ties lexicographically by city sequence."""
    return add_routes(graph, trips, HOPS_AND_STOPS).select(
        "trip_id",
        _hops_to_distance("label.hops").alias("distance"),
        path_text("source", "label.stops").alias("path"),
    )


def compute_link_load(graph: Regions, trips: DataFrame) -> DataFrame:
    """Count the `trips` that traverse each link, using the same paths as `route_trips`."""
    hops = add_routes(graph, trips, HOPS_AND_STOPS).select(
        itinerary("source", "label.stops").alias("cities"),
        F.posexplode("label.stops").alias("hop", "dst"),
    )
    return hops.groupBy(F.get("cities", F.col("hop")).alias("src"), "dst").agg(
        F.count("*").alias("trips")
    )


def busiest_city_matrix(
    graph: Regions, orders: DataFrame, city_count: int = 100
) -> DataFrame:
    """Compute the pairwise distance matrix for the top `city_count` cities by order count."""
    order_counts = orders.where("city IS NOT NULL").groupBy("city").count()
    top_cities = [
        row.city
        for row in order_counts.orderBy(F.desc("count"), "city").take(city_count)
    ]
    pairs = (
        create_cities_df(orders.sparkSession, top_cities)
        .select("city", F.explode(string_array(top_cities)))
        .toDF(*PAIR_COLUMNS)
    )
    return add_routes(graph, pairs).select(
        *PAIR_COLUMNS, _hops_to_distance("label").alias("distance")
    )
