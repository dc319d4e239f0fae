"""Distances from hubs, the cities with the highest out-degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.edges import (
    NO_ROUTE,
    get_top_cities_by_degree,
    cities,
    materialize_edges,
)
from hoptally.operators.graph.routing import find_nearest_origins

HUB_COUNT = 10


def assign_to_hubs(links: DataFrame, hub_count: int = HUB_COUNT) -> DataFrame:
    """Assign each city to the `hub` that reaches it in the fewest hops, breaking ties by ascending hub name.

    A city that is unreachable from all hubs has a null `hub` and a `distance` of -1.
    """
    edges = materialize_edges(links)
    assignments = cities(edges).join(
        find_nearest_origins(edges, get_top_cities_by_degree(edges, hub_count)),
        "city",
        "left",
    )
    return assignments.withColumnRenamed("origin", "hub").fillna({"distance": NO_ROUTE})


def orders_by_hub_distance(links: DataFrame, orders: DataFrame) -> DataFrame:
    """Count orders and their cities by hop distance from the top hub (-1 if unreachable, null if city is null)."""
    edges = materialize_edges(links)
    distance = F.when(
        F.col("city").isNotNull(), F.coalesce("distance", F.lit(NO_ROUTE))
    )
    return (
        orders.groupBy("city")
        .count()
        .join(
            find_nearest_origins(edges, get_top_cities_by_degree(edges, 1)),
            "city",
            "left",
        )
        .groupBy(distance.alias("distance"))
        .agg(F.sum("count").alias("orders"), F.count("city").alias("cities"))
    )
