"""Deduplicate passages across documents using MinHash LSH on paragraphs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.llm.batches import (
    RaggedArray,
    hash_windows,
    hash_words,
    to_list_array,
    prefix_sums,
    ranges,
    run_starts,
    mix64,
    shingle_sets,
)
from hoptally.llm.frames import (
    Fields,
    join_findings,
    document_key,
    apply_text_kernel,
    store,
    with_struct_fields,
)
from hoptally.llm.similarity.links import (
    BLOCK_SHINGLES,
    neighbourhoods,
    find_similar_components,
)
from hoptally.operators.joins import lookup_join

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_POSITION_MASK = (1 << 30) - 1
_SKETCH_SCHEMA = (
    "paragraphs ARRAY<STRUCT<start: INT, length: INT, digest: BIGINT, size: BIGINT, bands: ARRAY<BIGINT>>>, "
    "excerpts ARRAY<STRUCT<start: INT, digest: BIGINT, check: INT>>"
)
# Order documents by id, nulls last.
_DOC_ORDER_EXPR = f"coalesce(doc.id, {2**63 - 1})"


@dataclass(frozen=True)
class PassageRules:
    """Settings for detecting duplicate passages.

    A paragraph is a line of at least `min_words` words. Two paragraphs are duplicates if their sets of
    `shingle_words`-word shingles have a Jaccard similarity of at least `percent`. LSH bands are tuned to find a
    pair exactly at that threshold with probability `recall`, using at most `max_hashes` hash functions.

    Paragraph matching misses passages embedded in a longer paragraph or split across short lines. To catch
    those, winnowing selects overlapping excerpts of `excerpt_words` words at content-defined positions,
    so that any two texts with `min_words` consecutive words in common share an identical excerpt.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.995
    max_hashes: int = 48
    excerpt_words: int = 32
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.recall < 1
            and 0 < self.excerpt_words <= self.min_words
        ):
            raise ValueError(
                "Need 0 < percent <= 100, 0 < recall < 1 and 0 < excerpt_words <= min_words"
            )

    @property
    def margin_words(self) -> int:
        """Maximum number of words that an exact match can extend beyond its outermost shared excerpt."""
        return self.min_words - self.excerpt_words

    def banding(self) -> tuple[int, int]:
        """Return the most selective (number of bands, hashes per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - (self.percent / 100) ** rows
            if miss_probability ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    ceil(log(1 - self.recall) / log(miss_probability))
                    if miss_probability
                    else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Paragraphs that collide in an LSH band are verified by exact Jaccard similarity, and each connected
    component is kept only in its first document. The same applies to each excerpt, extended to the surrounding
    words for as long as they match any earlier document, so a verbatim passage is removed in full. Text is
    split on ASCII whitespace, and only A-Z is lowercased. Duplicates within a single document are ignored.

    Replaces the text column and adds `removed_spans` (code point offsets in the original, end exclusive),
    `removed_words`, `removed_chars` and `shares_passages`, which is also true for the document that keeps the
    passage. No rows are dropped, and null text stays null. Rows with the same id are never deduplicated
    against each other, and null ids sort last.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("doc"), F.col(text_column).alias("text"))
    sketch = apply_text_kernel(
        partial(_compute_sketches, rules=rules, banding=rules.banding()),
        _SKETCH_SCHEMA,
        "text",
    )
    sketches = store(
        texts.select("doc", sketch.alias("sketch")).select("doc", "sketch.*"),
        "passage-sketches",
    )

    excerpts = store(_find_repeated_excerpts(sketches, rules), "shared-excerpts")
    duplicates = _find_repeated_paragraphs(texts, sketches, rules).union(
        excerpts.drop("digest", "check")
    )
    duplicates = duplicates.union(_find_repeated_margins(texts, excerpts, rules))
    removal_span = F.when(
        F.expr(_DOC_ORDER_EXPR) > F.col("keeper"), F.struct("start", "length")
    )
    cuts = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set(removal_span)).alias("cuts")
    )
    joined, result_column = join_findings(docs, key, store(cuts, "cuts"))

    text_to_clean = F.when(F.size(f"{result_column}.cuts") > 0, F.col(text_column))
    schema = "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>, words BIGINT, chars BIGINT"
    joined = joined.withColumn("shares_passages", F.col(result_column).isNotNull())
    joined = joined.withColumn(
        result_column,
        apply_text_kernel(
            _remove_spans_batch, schema, text_to_clean, f"{result_column}.cuts"
        ),
    )
    result = F.struct(
        F.coalesce(f"{result_column}.text", text_column).alias(text_column),
        *(
            F.col(f"{result_column}.{name}").alias(f"removed_{name}")
            for name in ("spans", "words", "chars")
        ),
    )
    return with_struct_fields(joined, result).drop(result_column)


def _find_repeated_paragraphs(
    texts: DataFrame, sketches: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find paragraphs whose connected component spans multiple documents.

    Returns `doc`, `start` and `length` (in words), and `keeper`, the id of the canonical document.
    """
    join_keys = ["digest", "size"]
    paragraphs = sketches.select("doc", F.inline("paragraphs"))
    distinct_paragraphs = (
        paragraphs.groupBy(*join_keys)
        .agg(
            F.min(F.struct("doc", "start", "length", "bands")).alias("first"),
            F.expr(f"max({_DOC_ORDER_EXPR}) AS latest"),
        )
        .select(
            *join_keys,
            "first.*",
            "latest",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    distinct_paragraphs = store(distinct_paragraphs, "paragraphs")
    max_match_size = f"size * 100 DIV {rules.percent} AS reach"
    entries = distinct_paragraphs.selectExpr(
        "explode(bands) AS signature", "node", "size", "digest AS rank", max_match_size
    )
    members = neighbourhoods(entries)

    candidates = distinct_paragraphs.join(members, "node", "left_semi")
    candidate_spans = candidates.groupBy("doc").agg(
        F.collect_list(F.struct("node", "start", "length")).alias("wanted")
    )
    schema = "sets ARRAY<STRUCT<node: BIGINT, shingles: ARRAY<BIGINT>>>"
    extracted = apply_text_kernel(
        partial(_extract_shingle_sets, width=rules.shingle_words),
        schema,
        "text",
        "wanted",
    )
    sets = (
        texts.dropDuplicates(["doc"])
        .join(candidate_spans.hint("merge"), "doc")
        .select(extracted.alias("fetched"))
    )
    sets = store(
        sets.select(F.inline("fetched.sets")).withColumn("size", F.size("shingles")),
        "paragraph-sets",
    )
    labels = find_similar_components(members, sets, rules.percent, rules.block_shingles)

    clustered = distinct_paragraphs.join(labels, "node", "left").where(
        f"label IS NOT NULL OR {_DOC_ORDER_EXPR} < latest"
    )
    clustered = clustered.selectExpr(
        *join_keys,
        "coalesce(label, node) AS label",
        f"{_DOC_ORDER_EXPR} AS first",
        "latest",
    )
    clustered = store(clustered, "paragraph-clusters")
    canonical_docs = lookup_join(
        clustered,
        _select_canonical_docs(clustered, ["label"], "first", "latest"),
        ["label"],
        "inner",
    )
    return lookup_join(
        paragraphs.drop("bands"), canonical_docs, join_keys, "inner"
    ).select("doc", "start", "length", "keeper")


def _find_repeated_excerpts(sketches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return `doc, start, length, keeper, digest, check` for each excerpt that appears in multiple documents."""
    join_keys = ["digest", "check"]
    excerpts = sketches.select("doc", F.inline("excerpts"))
    duplicates = lookup_join(
        excerpts,
        _select_canonical_docs(excerpts, join_keys, _DOC_ORDER_EXPR, _DOC_ORDER_EXPR),
        join_keys,
        "inner",
    )
    return duplicates.select(
        "doc", "start", F.lit(rules.excerpt_words).alias("length"), "keeper", *join_keys
    )


def _find_repeated_margins(
    texts: DataFrame, excerpts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return `doc, start, length, keeper` for the words next to a shared excerpt that match an earlier document.

    Grouping by the digests of each margin's prefixes extends a match against all documents at once, without
    enumerating pairs. Identical margins are deduplicated first.
    """
    uncovered = store(_find_uncovered_margins(excerpts, rules), "open-ends")
    candidates = lookup_join(excerpts, uncovered, ["digest", "check"], "inner").where(
        f"{_DOC_ORDER_EXPR} <= latest"
    )
    candidates = candidates.groupBy("doc").agg(
        F.collect_set(F.struct("start", "digest", "check", "side")).alias("wanted")
    )
    candidates = store(candidates, "wanted-margins")
    schema = "margins ARRAY<STRUCT<edge: INT, side: INT, whole: BIGINT, digests: ARRAY<BIGINT>>>"
    extracted = apply_text_kernel(
        partial(_extract_margins, rules=rules), schema, "text", "wanted"
    )
    margins = texts.join(candidates.hint("merge"), "doc").select(
        "doc", extracted.alias("fetched")
    )
    margins = store(margins.select("doc", F.inline("fetched.margins")), "margins")

    doc_range_aggs = F.expr(f"min({_DOC_ORDER_EXPR}) AS first"), F.expr(
        f"max({_DOC_ORDER_EXPR}) AS latest"
    )
    distinct_margins = store(
        margins.groupBy("whole").agg(
            *doc_range_aggs, F.first("digests").alias("digests")
        ),
        "distinct-margins",
    )
    prefixes = distinct_margins.selectExpr(
        "whole", "first", "latest", "explode(digests) AS digest"
    )
    shared_prefixes = lookup_join(
        prefixes,
        _select_canonical_docs(prefixes, ["digest"], "first", "latest"),
        ["digest"],
        "inner",
    )
    length_aggs = F.expr("count(*) AS in_later"), F.expr(
        "count_if(keeper < first) AS in_first"
    )
    match_lengths = store(
        shared_prefixes.groupBy("whole", "first").agg(
            *length_aggs, F.min("keeper").alias("keeper")
        ),
        "agreed-margins",
    )
    matches = lookup_join(margins.drop("digests"), match_lengths, ["whole"], "inner")
    matches = matches.withColumn(
        "length", F.expr(f"int(if({_DOC_ORDER_EXPR} > first, in_later, in_first))")
    ).where("length > 0")
    return matches.selectExpr(
        "doc", "if(side < 0, edge - length, edge + 1) AS start", "length", "keeper"
    )


def _find_uncovered_margins(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each excerpt and `side` (-1 or 1) whose margin extends past the excerpts removed from a document.

    `latest` is the id of the last such document.
    """
    removed = excerpts.where(f"{_DOC_ORDER_EXPR} > keeper")
    start = F.col("start")
    for name, order in (("before", start.asc()), ("after", start.desc())):
        window = Window.partitionBy("doc").orderBy(order)
        is_contiguous = F.abs(start - F.lag(start).over(window)) <= rules.excerpt_words
        removed = removed.withColumn(name, F.when(is_contiguous, None).otherwise(start))
        removed = removed.withColumn(
            name,
            F.abs(start - F.last(name, ignorenulls=True).over(window))
            < rules.margin_words,
        )
    sides = removed.selectExpr(
        "doc", "digest", "check", "stack(2, -1, before, 1, after) AS (side, is_open)"
    )
    return (
        sides.where("is_open")
        .groupBy("digest", "check", "side")
        .agg(F.expr(f"max({_DOC_ORDER_EXPR}) AS latest"))
    )


def _select_canonical_docs(
    df: DataFrame, group_keys: list[str], first_expr: str, latest_expr: str
) -> DataFrame:
    """Return the smallest document id, `keeper`, of each group that spans multiple documents."""
    doc_ranges = df.groupBy(*group_keys).agg(
        F.expr(f"min({first_expr}) AS keeper"), F.expr(f"max({latest_expr}) AS last")
    )
    return doc_ranges.where("keeper < last").drop("last")


def _compute_sketches(
    texts: pa.Array, rules: PassageRules, banding: tuple[int, int]
) -> Fields:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = hash_words(doc_lines.flatten())
    line_lengths = RaggedArray(lines.counts, doc_lines.value_lengths().to_numpy())
    words = RaggedArray(lines.values, line_lengths.sums())

    is_paragraph = lines.counts >= rules.min_words
    lengths = line_lengths.where(is_paragraph)
    sets = shingle_sets(
        RaggedArray(
            lines.values[np.repeat(is_paragraph, lines.counts)], lengths.values
        ),
        rules.shingle_words,
    )
    paragraphs = {
        "start": (
            lines.bounds()[:-1][is_paragraph] - words.bounds()[lengths.owners()]
        ).astype(np.int32),
        "length": lengths.values.astype(np.int32),
        "digest": sets.sums(),
        "size": sets.counts,
        "bands": band_keys(sets, *banding).to_arrow(),
    }
    return {
        "paragraphs": to_list_array(
            pa.record_batch(paragraphs).to_struct_array(), lengths.counts
        ),
        "excerpts": _winnow_excerpts(words, rules),
    }


def band_keys(sets: RaggedArray, bands: int, rows: int) -> RaggedArray:
    """Return one hash per band of each set's MinHash signature. Sets must be non-empty."""
    keys = np.empty((len(sets.counts), bands), np.int64)
    multipliers = mix64(np.arange(bands * rows)).reshape(bands, rows) | 1
    starts = sets.bounds()[:-1]
    for band in range(bands):
        key = np.full(len(starts), band)
        for multiplier in multipliers[band]:
            key = mix64(key) + np.minimum.reduceat(sets.values * multiplier, starts)
        keys[:, band] = key
    return RaggedArray(keys.ravel(), np.full(len(starts), bands))


def _winnow_excerpts(words: RaggedArray, rules: PassageRules) -> pa.ListArray:
    """Select the excerpt with the smallest hash in each sliding window of `min_words` words."""
    hashes = hash_windows(words, rules.excerpt_words)
    window_size = rules.margin_words + 1
    minima = hashes.values & ~_POSITION_MASK | np.arange(len(hashes.values))
    for _ in range(window_size - 1):
        minima = np.minimum(minima[:-1], minima[1:])
    selected = (
        minima[
            ranges(hashes.bounds()[:-1], np.maximum(hashes.counts - window_size + 1, 0))
        ]
        & _POSITION_MASK
    )
    selected = selected[run_starts(selected)]

    doc_idx = hashes.owners()[selected]
    starts = selected - hashes.bounds()[doc_idx]
    digests = hashes.values[selected]
    # Highly repetitive text selects the same excerpt at every word, although a few cover the same span.
    # Keep all occurrences whose margins differ, since a match may extend from any of them.
    first = selected - np.minimum(starts, rules.margin_words)
    last = np.minimum(selected + rules.margin_words, hashes.bounds()[doc_idx + 1] - 1)
    offsets = range(
        0, 2 * rules.margin_words + rules.excerpt_words, rules.excerpt_words
    )
    context_hashes = (
        hashes.values[np.minimum(first + offset, last)] for offset in offsets
    )
    is_run_start = run_starts(
        doc_idx, digests, selected - first, last - selected, *context_hashes
    )
    keep_mask = (
        is_run_start
        | np.roll(is_run_start, -1)
        | run_starts(2 * starts // rules.excerpt_words)
    )
    doc_idx = doc_idx[keep_mask]
    starts = starts[keep_mask]
    digests = digests[keep_mask]
    sums = prefix_sums(words.values)
    flat_starts = words.bounds()[doc_idx] + starts
    checksums = (sums[flat_starts + rules.excerpt_words] - sums[flat_starts]) >> 32
    excerpts = pa.record_batch(
        {
            "start": starts.astype(np.int32),
            "digest": digests,
            "check": checksums.astype(np.int32),
        }
    )
    return to_list_array(
        excerpts.to_struct_array(), np.bincount(doc_idx, minlength=len(words.counts))
    )


def _extract_shingle_sets(texts: pa.Array, wanted: pa.ListArray, width: int) -> Fields:
    words = hash_words(texts)
    counts = wanted.value_lengths().to_numpy()
    nodes, starts, lengths = (field.to_numpy() for field in wanted.flatten().flatten())
    word_idx = ranges(np.repeat(words.bounds()[:-1], counts) + starts, lengths)
    sets = shingle_sets(RaggedArray(words.values[word_idx], lengths), width)
    return {
        "sets": to_list_array(
            pa.record_batch(
                {"node": nodes, "shingles": sets.to_arrow()}
            ).to_struct_array(),
            counts,
        )
    }


def _extract_margins(
    texts: pa.Array, wanted: pa.ListArray, rules: PassageRules
) -> Fields:
    """Extract the requested margins, with one digest per word covering the excerpt and the margin up to that word."""
    words = hash_words(texts)
    counts = wanted.value_lengths().to_numpy()
    starts, digests, checksums, sides = (
        field.to_numpy() for field in wanted.flatten().flatten()
    )
    boundaries = np.where(sides < 0, starts, starts + rules.excerpt_words - 1)
    lengths = np.minimum(
        np.where(
            sides < 0, boundaries, np.repeat(words.counts, counts) - 1 - boundaries
        ),
        rules.margin_words,
    )
    offsets = np.repeat(sides, lengths) * ranges(1, lengths)
    positions = RaggedArray(
        np.repeat(boundaries, lengths) + offsets, RaggedArray(lengths, counts).sums()
    )
    sums = prefix_sums(
        mix64(
            words.values[words.bounds()[positions.owners()] + positions.values]
            + offsets
        )
    )
    prefix_digests = sums[1:] + np.repeat(
        digests + checksums - sums[prefix_sums(lengths)[:-1]], lengths
    )
    prefix_digests = RaggedArray(mix64(prefix_digests), lengths)
    margins = {
        "edge": boundaries.astype(np.int32),
        "side": sides,
        "whole": prefix_digests.sums(),
        "digests": prefix_digests.to_arrow(),
    }
    non_empty = pa.record_batch(margins).filter(lengths > 0)
    return {
        "margins": to_list_array(
            non_empty.to_struct_array(), RaggedArray(lengths > 0, counts).sums()
        )
    }


def _remove_spans_batch(texts: pa.Array, cuts: pa.ListArray) -> Fields:
    results = [
        _remove_spans(*row) if row[1] else (None, [], 0, 0)
        for row in zip(texts.to_pylist(), cuts.to_pylist())
    ]
    return dict(zip(("text", "spans", "words", "chars"), map(list, zip(*results))))


def _remove_spans(
    text: str, cuts: list[dict[str, int]]
) -> tuple[str, list[tuple[int, int]], int, int]:
    """Remove each word range along with the whitespace on one side, preserving an adjacent line break."""
    merged_ranges: list[list[int]] = []
    for cut in cuts:
        start, end = cut["start"], cut["start"] + cut["length"]
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])

    words = [word.span() for word in _WORD_PATTERN.finditer(text)]
    spans = []
    for start_idx, end_idx in merged_ranges:
        start, end = words[start_idx][0], words[end_idx - 1][1]
        next_start = words[end_idx][0] if end_idx < len(words) else len(text)
        ends_line = end_idx == len(words) or "\n" in text[end:next_start]
        spans.append(
            (words[start_idx - 1][1], end)
            if start_idx and ends_line
            else (start, next_start)
        )
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    cleaned = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        cleaned,
        spans,
        sum(end_idx - start_idx for start_idx, end_idx in merged_ranges),
        len(text) - len(cleaned),
    )
