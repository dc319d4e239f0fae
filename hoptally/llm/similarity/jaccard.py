"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.llm.batches import RaggedArray, slice_by_size
from hoptally.llm.frames import join_findings, document_key, store, with_struct_fields
from hoptally.llm.similarity.frequencies import find_high_overlap_sets, summarize_sets
from hoptally.llm.similarity.links import (
    BLOCK_SHINGLES,
    neighbourhoods,
    find_similar_components,
)
from hoptally.llm.similarity.prefixes import CLASS_LIMITS, prefix_signatures
from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import scratch_name

_SHINGLES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard similarity self-join.

    Two documents match if their sets of `shingle_words`-word shingles have a similarity of at least `percent`.
    `class_limits` and `block_shingles` only affect how the work is partitioned, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = CLASS_LIMITS
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be 1 to 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in each document's connected component of matches.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width
    yields one shingle. A null or blank text has no shingles and matches nothing. The similarity threshold
    is inclusive. Rows with a duplicate or null id are grouped according to their own text, and
    `component_id` is null only if every id in the component is null.
    """
    key = document_key(id_column, text_column)
    groups = _find_duplicate_groups(
        docs.select(key.alias("doc"), F.col(text_column).alias("text")), join
    )
    joined, result_column = join_findings(
        docs,
        key,
        groups.selectExpr("doc", "size AS n_shingles", "first.id AS component_id"),
    )
    return with_struct_fields(joined, F.col(result_column)).drop(result_column)


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each component found by `group_near_duplicates`."""
    key = document_key(id_column, text_column)
    key_column = scratch_name("key")
    groups = _find_duplicate_groups(
        docs.select(key.alias("doc"), F.col(text_column).alias("text")), join
    )
    canonical_keys = groups.where("doc = first").select(F.col("doc").alias(key_column))
    return (
        docs.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .join(canonical_keys.hint("merge"), key_column, "left_semi")
        .drop(key_column)
    )


def _find_duplicate_groups(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each distinct `doc` key with its shingle set `size` and its component's smallest key, `first`."""
    summaries = summarize_sets(texts, join.shingle_words)
    # Shingles unique to one set sort first, so a set whose prefix contains only those cannot match any other.
    sets = find_high_overlap_sets(texts, summaries, join.shingle_words, join.percent)
    sets = store(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    signature_schema = (
        "signature BIGINT, node BIGINT, size BIGINT, rank BIGINT, reach BIGINT"
    )
    entries = store(
        sets.mapInArrow(partial(_compute_signatures, join=join), signature_schema),
        "prefixes",
    )
    labels = find_similar_components(
        neighbourhoods(entries), sets, join.percent, join.block_shingles
    )

    join_keys = ["digest", "size"]
    exact_groups = (
        summaries.where("size > 0")
        .groupBy(*join_keys)
        .agg(F.min("doc").alias("first_copy"))
    )
    exact_groups = exact_groups.join(
        sets.select("node", *join_keys).join(labels, "node"), join_keys, "left"
    )
    exact_groups = store(exact_groups.drop("node"), "copies")
    canonical_keys = (
        exact_groups.where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first_copy").alias("first"))
    )
    matched = lookup_join(
        exact_groups.where("label IS NOT NULL"), canonical_keys, ["label"], "inner"
    ).select(*join_keys, "first")
    unmatched = exact_groups.where("label IS NULL").select(*join_keys, "first_copy")
    assignments = lookup_join(
        summaries.drop("hot"), matched.union(unmatched), join_keys
    )
    return assignments.select(
        "doc", "size", F.coalesce("first", "doc").alias("first")
    ).distinct()


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    for sets in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["size"].to_numpy(), _SHINGLES_PER_SLICE)
    ):
        shingles = RaggedArray.of(sets["shingles"])
        frequencies = RaggedArray.of(sets["frequencies"])
        nodes, sizes, digests = (
            sets[name].to_numpy() for name in ("node", "size", "digest")
        )
        set_idx, signatures, max_match_sizes = prefix_signatures(
            shingles, frequencies.values, sizes, join.percent, join.class_limits
        )
        # The set with the most frequent shingles is most likely the original, which makes it the best pivot.
        mean_log_freq = (
            RaggedArray(
                (1024 * np.log2(frequencies.values)).astype(np.int64), shingles.counts
            ).sums()
            // sizes
        )
        ranks = (-mean_log_freq << 40) + (digests & (1 << 40) - 1)
        yield pa.record_batch(
            [
                signatures,
                nodes[set_idx],
                sizes[set_idx],
                ranks[set_idx],
                max_match_sizes,
            ],
            ["signature", "node", "size", "rank", "reach"],
        )
