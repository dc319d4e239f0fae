"""Edge tables: cleaning, cities, degrees and hubs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import materialize
from hoptally.sources.tables import literal_table

NO_ROUTE = -1


def get_valid_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the distinct `src, dst` pairs where neither endpoint is null."""
    return (
        raw_edges.where("src IS NOT NULL AND dst IS NOT NULL")
        .select("src", "dst")
        .distinct()
    )


def materialize_edges(raw_edges: DataFrame) -> DataFrame:
    """Materialize the valid edges to scratch storage for algorithms that read them repeatedly."""
    return materialize(get_valid_edges(raw_edges), "edges")


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def cities(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a `city` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("city")).distinct()


def create_cities_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a `city` column from a short list of names."""
    return literal_table(spark, [(name,) for name in names], "city STRING")


def add_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from a (city, label) table, dropping edges with an unlabelled endpoint."""
    with_src = lookup_join(edges, labels.toDF("src", "src_label"), ["src"], "inner")
    return lookup_join(
        with_src, labels.toDF("dst", "dst_label"), ["dst"], "inner", keys_from=edges
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each city's `out_degree` and `in_degree`, excluding self-loops. Expects deduplicated edges."""
    endpoints = edges.selectExpr(
        "posexplode(array(src, dst)) AS (side, city)", "src != dst AS counts"
    )
    return endpoints.groupBy("city").agg(
        F.expr("count_if(counts AND side = 0) AS out_degree"),
        F.expr("count_if(counts AND side = 1) AS in_degree"),
    )


def get_top_cities_by_degree(edges: DataFrame, n: int) -> list[str]:
    """Return the top `n` cities by out-degree, breaking ties by name in ascending order."""
    return [
        row.city
        for row in compute_degrees(edges).orderBy(F.desc("out_degree"), "city").take(n)
    ]
