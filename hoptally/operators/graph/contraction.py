"""Undirected connected components by graph contraction, in a number of passes independent of graph diameter."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.edges import add_endpoint_labels
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import task_count
from hoptally.sources.scratch import materialize

# Number of edges a task merges at a time (8 MB of ids). Larger batches need fewer passes.
EDGES_PER_MERGE = 1 << 19

# Once the graph is contracted to at most this many edges, the final pass runs in a single task.
_REMAINDER_EDGES = 1 << 14


def label_connected_components(
    edges: DataFrame, max_edges: int, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return the component `label` of each vertex `id`, given at most `max_edges` edges with 64-bit `src, dst`.

    In each pass, every task finds the components of its own partition, and each id is assigned to
    the cluster of the lowest-ranked id that any task connects it to. The next pass runs on the graph
    of clusters. Ranks are random, so the graph shrinks by a constant factor regardless of how the edges
    are partitioned (Lacki et al., "Connected Components at Scale via Local Contractions", 2018).
    """
    pass_labels = []
    min_tasks = task_count(edges.sparkSession)
    while True:
        is_last_pass = max_edges <= (
            min(edges_per_merge, _REMAINDER_EDGES) if pass_labels else 0
        )
        num_tasks = max(1, ceil(max_edges / edges_per_merge))
        skip_shuffle = is_last_pass or num_tasks > min_tasks
        partitioned = (
            edges.coalesce(num_tasks)
            if skip_shuffle
            else edges.repartition(min_tasks, "src", "dst")
        )
        merge = partial(
            _merge_partition, edges_per_merge=edges_per_merge, pass_no=len(pass_labels)
        )
        candidates = partitioned.mapInArrow(
            merge, "id BIGINT, label BIGINT, rank BIGINT"
        )
        if is_last_pass:
            return materialize(
                reduce(
                    _resolve_merged_labels,
                    reversed(pass_labels),
                    candidates.drop("rank"),
                ),
                "labels",
            )
        pass_labels.append(
            materialize(
                candidates.groupBy("id").agg(F.min_by("label", "rank").alias("label")),
                "clusters",
            )
        )
        cut_edges = add_endpoint_labels(edges, pass_labels[-1]).where(
            "src_label != dst_label"
        )
        cut_edges = cut_edges.selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        edges = materialize(cut_edges.distinct(), "cluster-edges")
        max_edges = edges.count()


def _resolve_merged_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    merged = lookup_join(earlier, later.toDF("label", "merged_into"), ["label"])
    return merged.select("id", F.coalesce("merged_into", "label").alias("label"))


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `target_rows` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_partition(
    batches: Iterable[pa.RecordBatch], edges_per_merge: int, pass_no: int
) -> Iterator[pa.RecordBatch]:
    return (_merge(edges, pass_no) for edges in rebatch(batches, edges_per_merge))


def _merge(edges: pa.Table, pass_no: int) -> pa.RecordBatch:
    """Label each id with the lowest-ranked id in its connected component within `edges`."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    # Multiplying by an odd number, with overflow, permutes 64-bit ids without collisions.
    permuted = endpoints * (random.Random(pass_no).getrandbits(63) | 1)
    ranks, first_idx, vertex_idx = np.unique(
        permuted, return_index=True, return_inverse=True
    )

    root = np.arange(len(ranks))
    active_edges = vertex_idx.reshape(2, -1)
    while active_edges.size:
        np.minimum.at(root, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        active_edges = root[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    ids = endpoints[first_idx]
    return pa.record_batch({"id": ids, "label": ids[root], "rank": ranks[root]})
