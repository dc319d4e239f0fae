"""Hop-count propagation from seeds, with each task relaxing its local edges to convergence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoptally.operators.graph.contraction import EDGES_PER_MERGE, rebatch
from hoptally.operators.graph.propagation import get_improved_labels, get_min_labels
from hoptally.operators.graph.regions import Regions
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import fits_broadcast, task_count
from hoptally.sources.scratch import ScratchTable, cached

_UNREACHED = 1 << 62


def relax_edges(
    edges: DataFrame,
    seeds: DataFrame,
    hop_cost: int = 1,
    known: DataFrame | None = None,
    edges_per_task: int = EDGES_PER_MERGE,
) -> DataFrame:
    """Return the minimum integer `label` per `city` reachable from the seeds, if it improves on all `known` labels.

    The labels that improve in one pass form the next frontier. Each pass advances them at least one hop, and
    to convergence within any region that fits in a task. Regions are distributed across all tasks.
    """
    num_tasks = max(
        task_count(edges.sparkSession), ceil(edges.count() / edges_per_task)
    )
    label_table = ScratchTable("labels")
    seeds = seeds.selectExpr("city", "bigint(label) AS label")
    known = seeds.limit(0) if known is None else known
    relax_partition = partial(_follow, hop_cost=hop_cost, edges_per_task=edges_per_task)
    frontier = label_table.add(get_improved_labels(seeds, known))
    if frontier.isEmpty():
        return frontier
    with cached(
        _with_partition_key(edges.select("src", "dst"), edges_per_task).repartition(
            num_tasks, "share"
        )
    ) as partitioned:
        while not frontier.isEmpty():
            labeled_edges = lookup_join(
                partitioned, frontier.toDF("src", "label"), ["src"], keys_from=edges
            )
            labeled_edges = (
                labeled_edges
                if fits_broadcast(frontier)
                else labeled_edges.repartition(num_tasks, "share")
            )
            candidates = labeled_edges.mapInArrow(
                relax_partition, "city STRING, label BIGINT"
            )
            frontier = label_table.add(
                get_improved_labels(candidates, known.union(label_table.read()))
            )
    return get_min_labels(label_table.read())


def _with_partition_key(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Add a `share` partition key that co-locates each small region's edges and spreads out those of large regions."""
    regions = Regions.of(edges, edges_per_task=edges_per_task)
    colocated = regions.small.selectExpr("src", "dst", "region AS share")
    return (
        colocated
        if regions.large is None
        else colocated.union(
            regions.large.selectExpr("src", "dst", "xxhash64(src, dst)")
        )
    )


def _follow(
    batches: Iterable[pa.RecordBatch], hop_cost: int, edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, edges_per_task):
        if edges["label"].null_count == len(edges):
            continue
        cities = pa.concat_arrays(
            [*edges["src"].chunks, *edges["dst"].chunks]
        ).dictionary_encode()
        src, dst = cities.indices.to_numpy().reshape(2, -1)
        initial_labels = np.full(len(cities.dictionary), _UNREACHED)
        initial_labels[src] = edges["label"].fill_null(_UNREACHED).to_numpy()
        labels = initial_labels.copy()
        while len(relaxable := np.flatnonzero(labels[src] + hop_cost < labels[dst])):
            np.minimum.at(labels, dst[relaxable], labels[src[relaxable]] + hop_cost)
        yield pa.record_batch({"city": cities.dictionary, "label": labels}).filter(
            labels < initial_labels
        )
