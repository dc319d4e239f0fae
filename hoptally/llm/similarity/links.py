"""Find exact connected components of similar sets from shared signatures, without materializing candidate pairs.

Sets that share a signature are grouped under that signature's best-ranked set, the pivot. Signatures with
the same pivot form one neighbourhood, so a set is shuffled once per pivot instead of once per candidate pair.
Tasks verify tiles of bounded size and return only a spanning forest of the edges they find.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.llm.batches import RaggedArray
from hoptally.llm.frames import store
from hoptally.operators.graph.contraction import label_connected_components
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import task_count

# A neighbourhood that exceeds either limit is hash-partitioned into blocks. A tile holds one or two blocks,
# and verifying it costs O(sets * shingles) in the worst case.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 128

_LINKS_PER_BATCH = 1 << 16


def neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return `pivot, node, size` rows such that any two sets that could match share a pivot.

    `entries` has one row per set and `signature`, with the set's `node` id, its `size`, its `rank` as a
    pivot (lowest first) and `reach`, the size of the largest matching set that this signature is needed for.
    `entries` is read more than once.
    """
    shared_signatures = (
        entries.groupBy("signature")
        .agg(
            F.min_by("node", "rank").alias("pivot"),
            F.min("size").alias("smallest"),
            F.count("*").alias("sets"),
        )
        .where("sets > 1")
    )
    members = lookup_join(entries, shared_signatures, ["signature"], "inner").where(
        "reach >= smallest"
    )
    return store(members.select("pivot", "node", "size").distinct(), "neighbourhoods")


def find_similar_components(
    members: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the component `label` of each `node` whose Jaccard similarity with a neighbour is at least `percent`.

    `sets` holds each node's `size` and `shingles`. Shingles unique to one set may be omitted from `shingles`.

    The first pass verifies each block of a neighbourhood together with the pivot. Large neighbourhoods are
    partitioned twice with different salts so that their blocks overlap, which connects a group of near
    duplicates in linear time. The second pass compares the sets still outside a neighbourhood's largest
    component with all of the neighbourhood's blocks, so that no match is missed.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        with_shingles = tiles.join(
            sets.select("node", "shingles").hint("merge"), "node"
        ).select(*_TileMember._fields)
        sorted_tiles = with_shingles.repartition(
            task_count(sets.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        return store(
            sorted_tiles.mapInArrow(
                partial(_link_tiles, percent=percent), "src BIGINT, dst BIGINT"
            ),
            "links",
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return label_connected_components(edges, edges.count()).toDF("node", "label")

    oversized = (
        members.groupBy("pivot")
        .agg(_block_count(F.lit(True), block_shingles).alias("blocks"))
        .where("blocks > 1")
    )
    oversized = store(oversized, "large-neighbourhoods")
    edges = verify_tiles(_block_tiles(members, oversized, sets))
    labels = label_components(edges)
    if oversized.isEmpty():
        return labels

    labelled = lookup_join(members, oversized, ["pivot"], "left_semi").join(
        labels, "node", "left"
    )
    labelled = store(
        labelled.withColumn("label", F.coalesce("label", "node")), "large-members"
    )
    remaining_tiles = store(_outsider_tiles(labelled, block_shingles), "tiles")
    return (
        labels
        if remaining_tiles.isEmpty()
        else label_components(edges.union(verify_tiles(remaining_tiles)))
    )


def _block_count(condition: Column, block_shingles: int) -> Column:
    n_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
    n_sets = F.count_if(condition)
    return F.ceil(
        F.least(
            F.greatest(n_shingles / block_shingles, n_sets / BLOCK_SETS), n_sets / 2
        )
    )


def _block_tiles(
    members: DataFrame, oversized: DataFrame, sets: DataFrame
) -> DataFrame:
    n_blocks = F.col("blocks")
    salted_blocks = F.array(
        *(
            salt * n_blocks + F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks)
            for salt in (0, 1)
        )
    )
    block_ids = F.when(n_blocks.isNull(), F.array(F.lit(0))).otherwise(salted_blocks)
    assignments = lookup_join(members, oversized, ["pivot"]).select(
        "pivot", "node", "size", F.explode(block_ids).alias("block")
    )
    pivots = oversized.join(
        sets.select("node", "size"), F.col("pivot") == F.col("node")
    )
    pivots = pivots.select(
        "pivot",
        "node",
        "size",
        F.explode(F.sequence(F.lit(0), 2 * n_blocks - 1)).alias("block"),
    )
    return assignments.union(pivots).selectExpr(
        "xxhash64(pivot, block) AS tile", "node", "node AS label", "size"
    )


def _outsider_tiles(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block of sets outside a neighbourhood's largest component with every block in that neighbourhood."""
    component_sizes = labelled.groupBy("pivot", "label").count()
    main_labels = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    with_main_label = lookup_join(labelled, main_labels, ["pivot"], "inner")
    outside_main = F.col("label") != F.col("main")
    block_counts = with_main_label.groupBy("pivot", "main").agg(
        _block_count(outside_main, block_shingles).alias("n_outer"),
        _block_count(~outside_main, block_shingles).alias("n_inner"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    node_hash = F.xxhash64("node")
    block = F.when(outside_main, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(outside_main, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        lookup_join(labelled, block_counts.where("n_outer > 0"), ["pivot"], "inner")
        .select(
            "pivot",
            "node",
            "label",
            "size",
            block.alias("block"),
            F.explode(paired_blocks).alias("other"),
        )
        .selectExpr(
            "xxhash64(pivot, least(block, other), greatest(block, other)) AS tile",
            "node",
            "label",
            "size",
        )
    )


class _TileMember(NamedTuple):
    tile: int
    label: int
    size: int
    shingles: np.ndarray


def _link_tiles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_TileMember]:
        for batch in batches:
            scalar_columns = (
                batch[name].to_numpy().tolist() for name in ("tile", "label", "size")
            )
            yield from map(
                _TileMember, *scalar_columns, RaggedArray.of(batch["shingles"]).lists()
            )

    tiles = groupby(iter_members(), attrgetter("tile"))
    edges = (edge for _, tile in tiles for edge in _spanning_links(list(tile), percent))
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
            ["src", "dst"],
        )


def _spanning_links(
    members: list[_TileMember], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges by graph traversal, comparing each visited set with all unvisited sets at once."""
    unvisited = defaultdict(list)
    for idx, member in enumerate(members):
        unvisited[member.label].append(idx)
    if len(unvisited) == 1:
        return

    _, labels, sizes, shingle_arrays = zip(*members)
    vocabulary, codes = np.unique(np.concatenate(shingle_arrays), return_inverse=True)
    candidates = RaggedArray(
        codes, np.array([len(shingles) for shingles in shingle_arrays])
    )
    encoded_sets = list(candidates.lists())
    candidate_labels = np.array(labels)
    candidate_sizes = np.array(sizes)
    in_current = np.zeros(len(vocabulary), bool)

    # Visit the largest component last, when there is nothing left to compare it with.
    for seed in sorted(unvisited, key=lambda label: len(unvisited[label])):
        discovered, stack = [seed] if seed in unvisited else [], []
        while discovered or stack:
            if discovered:
                stack += [idx for label in discovered for idx in unvisited.pop(label)]
                if not unvisited:
                    return
                keep_mask = ~np.isin(candidate_labels, discovered)
                candidates = RaggedArray(
                    candidates.values[np.repeat(keep_mask, candidates.counts)],
                    candidates.counts[keep_mask],
                )
                candidate_labels = candidate_labels[keep_mask]
                candidate_sizes = candidate_sizes[keep_mask]
            current = stack.pop()
            in_current[encoded_sets[current]] = True
            overlap = np.add.reduceat(
                in_current[candidates.values], candidates.bounds()[:-1], dtype=np.int64
            )
            in_current[encoded_sets[current]] = False
            is_similar = 100 * overlap >= percent * (
                sizes[current] + candidate_sizes - overlap
            )
            discovered = list(set(candidate_labels[is_similar].tolist()))
            yield from ((labels[current], label) for label in discovered)
