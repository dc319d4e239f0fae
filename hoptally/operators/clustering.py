"""K-means clustering of items represented by weighted terms."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import nested_literal, once
from hoptally.sources.scratch import materialize

# Length of the hashed feature vectors. Feature hashing avoids truncating or collecting a vocabulary.
FEATURE_DIMENSION = 512

# Over-cluster, because k-means with exactly k centroids often merges two true clusters and splits another.
CENTRES_PER_CLUSTER = 2


def cluster_by_terms(
    df: DataFrame, item_col: str, term_col: str, weight_col: str, k: int
) -> DataFrame:
    """Assign each item a `cluster`, out of at most `k`, based on its L2-normalized term vector.

    Runs k-means to convergence over all items with extra centroids, then merges the closest
    centroids until at most `k` clusters remain.
    """
    vectors = materialize(
        _build_unit_vectors(df, item_col, term_col, weight_col), "profiles"
    )
    if vectors.isEmpty():
        return vectors.select(item_col, F.lit(0).alias("cluster"))
    vectors = vectors.withColumn("features", array_to_vector("features"))
    model = KMeans(k=CENTRES_PER_CLUSTER * k, maxIter=2**31 - 1, seed=0).fit(vectors)
    clusters = _merge_centres(
        np.array(model.clusterCenters()), model.summary.clusterSizes, k
    )
    cluster = nested_literal(clusters, "ARRAY<INT>")[F.col("prediction")]
    return model.transform(vectors).select(item_col, cluster.alias("cluster"))


def _build_unit_vectors(
    df: DataFrame, item_col: str, term_col: str, weight_col: str
) -> DataFrame:
    slot = F.expr(f"int(pmod(xxhash64({term_col}), {FEATURE_DIMENSION}))")
    sign = F.expr(f"pmod(hash({term_col}), 2) * 2 - 1")
    slot_values = df.groupBy(item_col, slot.alias("slot")).agg(
        F.sum(sign * F.col(weight_col)).alias("value")
    )
    sparse = slot_values.groupBy(item_col).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("slots"),
        F.expr("sqrt(sum(value * value)) AS norm"),
    )
    dense = f"transform(sequence(0, {FEATURE_DIMENSION - 1}), slot -> coalesce(try_divide(slots[slot], norm), 0))"
    return sparse.select(
        item_col, "norm", once(F.col("slots")).alias("slots")
    ).selectExpr(item_col, f"{dense} AS features")


def _merge_centres(
    centroids: np.ndarray, cluster_sizes: list[int], k: int
) -> list[int]:
    """Map centroids to clusters by Ward's method: merge the pair that adds the least variance until `k` remain."""
    sizes = np.maximum(cluster_sizes[: len(centroids)], 1e-9)
    clusters = np.arange(len(centroids))
    while len(centroids) > k:
        distances = np.square(centroids[:, None] - centroids).sum(axis=2)
        costs = distances / (1 / sizes[:, None] + 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        keep_idx, drop_idx = pair = sorted(
            np.unravel_index(costs.argmin(), costs.shape)
        )
        centroids[keep_idx], sizes[keep_idx] = (
            np.average(centroids[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        centroids = np.delete(centroids, drop_idx, axis=0)
        sizes = np.delete(sizes, drop_idx)
        clusters = np.where(
            clusters == drop_idx, keep_idx, clusters - (clusters > drop_idx)
        )
    return clusters.tolist()
