"""K-hop neighborhood queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.edges import cities
from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import materialize

# 2**11 registers: at most 2 KB per city, with a standard error of about 2.3%.
REACH_SKETCH_BITS = 11


def find_two_hop_neighbors(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the cities exactly two hops from each distinct `source`, with the number of `routes` to each.

    `via` is the lexicographically smallest intermediate city.
    """
    first_hop = lookup_join(
        edges.toDF("source", "via"), sources, ["source"], "left_semi"
    )
    second_hop = lookup_join(
        edges.toDF("via", "destination"), first_hop, ["via"], "inner"
    )
    return (
        second_hop.where("source != destination")
        .groupBy("source", "destination")
        .agg(F.count("*").alias("routes"), F.min("via").alias("via"))
        .join(
            first_hop.withColumnRenamed("via", "destination"),
            ["source", "destination"],
            "left_anti",
        )
    )


def estimate_reach(edges: DataFrame, hops: int) -> DataFrame:
    """Estimate each city's `reach`: the number of cities within `hops` hops, including itself.

    A city's k-hop neighborhood is the union of its neighbors' (k-1)-hop neighborhoods. With HyperLogLog
    sketches, each hop costs one sketch per edge, whereas exact sets would require storing all pairs
    (Boldi and Vigna, "In-Core Computation of Geometric Centralities with HyperBall", 2013).
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    edges_with_self_loops = materialize(
        edges.union(cities(edges).select("city", "city")), "steps"
    )
    # Hash the names first: sketches ignore empty strings, but the empty string is a valid city name.
    sketches = edges_with_self_loops.groupBy("src").agg(
        F.hll_sketch_agg(F.xxhash64("dst"), REACH_SKETCH_BITS).alias("sketch")
    )
    for _ in range(hops - 1):
        # Force a sort-merge join: the planner estimates only 100 bytes per sketch and might broadcast them.
        neighbor_sketches = lookup_join(
            edges_with_self_loops,
            sketches.toDF("dst", "sketch").hint("merge"),
            ["dst"],
            "inner",
        )
        sketches = neighbor_sketches.groupBy("src").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    return sketches.select(
        F.col("src").alias("city"), F.hll_sketch_estimate("sketch").alias("reach")
    )
