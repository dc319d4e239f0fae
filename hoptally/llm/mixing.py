"""Mix sources by target weight into shards that are each a uniform random sample of the mix.

Each source's documents are concatenated in a seeded order and split into fixed-length blocks. A
source's target determines how many of its blocks are sampled. These quotas are recursively split in two by
multivariate hypergeometric sampling until each shard has its own. Shard contents are therefore equivalent
to those of a global random shuffle, without requiring a global sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptally.llm.batches import ceil_div, ranges, mix64
from hoptally.llm.frames import join_findings, document_key, store, with_struct_fields
from hoptally.operators.partitioning import task_count
from hoptally.sources.scratch import scratch_name
from hoptally.sources.tables import literal_table

# Quotas are computed on the driver and sent to every task, so the number of sources is limited.
MAX_SOURCES = 100_000

_DOCUMENTS_PER_RUN = 1 << 10
_FEISTEL_ROUNDS = 6
_DRAW_SCHEMA = "source_no BIGINT, block BIGINT, epoch BIGINT, drawn_words BIGINT, shard BIGINT, position BIGINT"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    `weights` is either a mapping by source (missing sources get zero) or a sequence cycled over the sources in
    code point order, nulls last. A budget of `total_percent` of all words is allocated by weight. Each source is
    capped at `max_epochs` times its size, and any excess is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    total_percent: float = 100
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def targets(
        self, sources: Sequence[str | None], sizes: Sequence[int]
    ) -> list[Fraction]:
        if isinstance(self.weights, Mapping):
            weights = [Fraction(self.weights.get(source, 0)) for source in sources]
        else:
            weights = [
                Fraction(weight) for weight, _ in zip(cycle(self.weights), sources)
            ]
        if len(weights) < len(sources) or any(weight < 0 for weight in weights):
            raise ValueError("Every source needs a weight of zero or more")

        targets = [Fraction(0)] * len(sources)
        remaining_words = Fraction(self.total_percent) * sum(sizes) / 100
        remaining_weight = sum(weights)
        # Sources reach their cap in order of size-to-weight ratio, so one pass redistributes all the excess.
        for i in sorted(
            (i for i, weight in enumerate(weights) if weight),
            key=lambda i: sizes[i] / weights[i],
        ):
            targets[i] = min(
                remaining_words * weights[i] / remaining_weight,
                Fraction(self.max_epochs * sizes[i]),
            )
            remaining_words = remaining_words - targets[i]
            remaining_weight = remaining_weight - weights[i]
        return targets


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that maps every word in a mix to its source document.

    `documents` contains each `doc` key with its `source`, `size`, `source_size` and `target`. `pieces` contains
    the spans sampled from a `doc` in each `epoch` (`n_words` words starting at `first_word`) and their
    destination: the `shard`, the block's `position` in the shard, and the span's `offset` in the block.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id, source, size, source_size, target` and words `taken`, including repeats."""
        sampled_counts = self.pieces.groupBy("doc").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_counts, "doc", "left").selectExpr(
            "doc.id AS doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Build a sampling plan without shuffling text. Each source contributes its target word count, rounded down.

    Words are delimited by ASCII whitespace; null and empty texts are never sampled. A null source is treated as
    its own source. Rows with the same id, source and text are deduplicated; other rows with a duplicate or null
    id count separately. The plan depends on the seed and the documents, not on row order or partitioning.
    """
    size = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(r"\S+")).cast(
        "bigint"
    )
    key = document_key(id_column, text_column, source_column)
    doc_sizes = docs.select(
        key.alias("doc"),
        F.col(source_column).cast("string").alias("source"),
        size.alias("size"),
    )
    doc_sizes = store(doc_sizes.distinct(), "sizes")

    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, doc_counts = ([row[i] for row in source_totals] for i in range(3))
    targets = recipe.targets(names, sizes)
    run_counts = [
        ceil(min(count / _DOCUMENTS_PER_RUN, count**0.5)) for count in doc_counts
    ]
    sources = literal_table(
        docs.sparkSession,
        zip(names, range(len(names)), sizes, map(float, targets), run_counts),
        "name STRING, source_no BIGINT, source_size BIGINT, target DOUBLE, runs BIGINT",
    )
    documents = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    target_words = np.array([floor(target) for target in targets], np.int64)
    sampled_blocks = _sample_blocks(
        docs.sparkSession, np.array(sizes, np.int64), target_words, recipe
    )

    block_start = F.col("block") * recipe.block_words
    start = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + F.col("drawn_words"))
    block_expr = f"explode(sequence(start DIV {recipe.block_words}, (start + size - 1) DIV {recipe.block_words})) AS block"
    pieces = (
        _assign_word_offsets(documents.where("size > 0"), recipe.seed)
        .selectExpr("*", block_expr)
        .join(sampled_blocks, ["source_no", "block"])
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - F.col("start"),
                "n_words": end - start,
            }
        )
        .where("n_words > 0")
        .select("doc", "epoch", "first_word", "n_words", "shard", "position", "offset")
    )
    return MixPlan(
        documents.select("doc", "source", "size", "source_size", "target"), pieces
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus: one row per piece from `plan_mix`, partitioned by shard and sorted within it.

    Each row has the columns of its document and of `MixPlan.pieces`, with the text sliced to the piece's span.
    Concatenating the pieces of a fully sampled document in `first_word` order reconstructs its text.
    """
    pieces = plan_mix(docs, recipe, id_column, text_column, source_column).pieces
    pieces_by_doc = pieces.groupBy("doc").agg(
        F.collect_list(F.struct(*pieces.drop("doc").columns)).alias("pieces")
    )
    key_col = scratch_name("key")
    words_col = scratch_name("words")
    unique_docs = docs.withColumn(
        key_col, document_key(id_column, text_column, source_column)
    ).dropDuplicates([key_col])
    joined, piece_col = join_findings(unique_docs, F.col(key_col), pieces_by_doc)
    sliced = (
        joined.withColumn(
            words_col, F.regexp_extract_all(text_column, F.lit(r"\G\s*+\S++\s*+"), 0)
        )
        .withColumn(piece_col, F.explode(f"{piece_col}.pieces"))
        .withColumn(
            text_column,
            F.expr(
                f"array_join(slice({words_col}, {piece_col}.first_word + 1, {piece_col}.n_words), '')"
            ),
        )
    )
    mixed = with_struct_fields(sliced, F.col(piece_col)).drop(
        key_col, words_col, piece_col
    )
    return mixed.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )


def _assign_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's `start` word offset in its source with a two-level prefix sum over hash buckets (runs)."""

    def exclusive_prefix_sum(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucketed = documents.withColumn("lot", F.xxhash64("doc", F.lit(seed))).withColumn(
        "run", F.pmod("lot", "runs")
    )
    runs = bucketed.groupBy("source_no", "run").agg(F.sum("size").alias("size"))
    runs = runs.select(
        "source_no",
        "run",
        exclusive_prefix_sum(["source_no"], ["run"]).alias("run_start"),
    )
    start = F.col("run_start") + exclusive_prefix_sum(
        ["source_no", "run"], ["lot", "doc"]
    )
    return bucketed.join(runs, ["source_no", "run"]).select(
        "doc", "source_no", "size", start.alias("start")
    )


def _sample_blocks(
    spark: SparkSession, sizes: np.ndarray, words: np.ndarray, recipe: MixConfig
) -> DataFrame:
    """Sample blocks totalling the target `words` from sources of the given `sizes`; assign each a shard and position."""
    epochs, remainder = np.divmod(words, np.maximum(sizes, 1))
    quotas = epochs * ceil_div(sizes, recipe.block_words) + ceil_div(
        remainder, recipe.block_words
    )
    shards = ceil(quotas.sum() / recipe.shard_blocks)
    sampler = partial(
        _sample_shards,
        sizes=sizes,
        words=words,
        quotas=quotas,
        shards=shards,
        recipe=recipe,
    )
    blocks = spark.range(
        shards, numPartitions=max(1, min(shards, task_count(spark)))
    ).mapInArrow(sampler, _DRAW_SCHEMA)
    # The planner estimates only one row per shard and would broadcast the result, so force a sort-merge join.
    return blocks.hint("merge")


def _sample_shards(
    batches: Iterable[pa.RecordBatch],
    sizes: np.ndarray,
    words: np.ndarray,
    quotas: np.ndarray,
    shards: int,
    recipe: MixConfig,
) -> Iterator[pa.RecordBatch]:
    block_size = recipe.block_words
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, counts = shard_quotas(quotas, shard, shards, recipe.seed)
        source = np.repeat(np.arange(len(quotas)), counts)
        size = sizes[source]
        epoch, sample_index = np.divmod(
            ranges(offsets, counts), ceil_div(size, block_size)
        )
        # A source's last block may be partial. If so, it is not permuted, so only the final sample is truncated.
        block = sample_index.copy()
        is_full = sample_index < size // block_size
        keys = mix64(mix64(mix64(source) + epoch) + recipe.seed)
        block[is_full] = permute(
            sample_index[is_full], (size // block_size)[is_full], keys[is_full]
        )
        drawn_words = np.minimum(
            block_size,
            np.minimum(size, words[source] - epoch * size) - sample_index * block_size,
        )
        position = np.random.default_rng([recipe.seed, shard]).permutation(len(source))
        yield pa.record_batch(
            [source, block, epoch, drawn_words, np.full(len(source), shard), position],
            ["source_no", "block", "epoch", "drawn_words", "shard", "position"],
        )


def shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard.

    Each node of the binary split tree has its own seed, so every shard can traverse the tree from
    the root independently and get consistent results without coordination.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_quotas = multivariate_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_size
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one adds or removes each item with equal probability
    until the sample size is exact, which by symmetry makes all subsets equally likely at any scale.
    """
    sampled = np.zeros_like(counts)
    while delta := sample_size - int(sampled.sum()):
        pool = counts - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def permute(indices: np.ndarray, limits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of 0 to `limit - 1` without materializing the permutation.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking).
    """
    half_bits = (np.frexp(limits)[1].astype(np.int64) + 1) // 2
    result = indices.copy()
    pending = np.arange(len(indices))
    while pending.size:
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(keys[pending] + right * _FEISTEL_ROUNDS + round_index) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= limits[pending]]
    return result
