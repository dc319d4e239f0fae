"""Quality filtering based on word statistics and length-dependent compression ratio bands."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from hoptally.llm.bands import MIN_EXAMPLES, Bands, fit_bands, classify_ratios
from hoptally.llm.batches import (
    RaggedArray,
    byte_lengths,
    ceil_div,
    hash_windows,
    ranges,
    mix64,
    split_words,
)
from hoptally.llm.frames import Fields, apply_text_kernel, with_struct_fields
from hoptally.sources.scratch import scratch_name

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size / original size.
# Short texts give the compressor little context, so both bounds decrease with length.
# These defaults accept any prose and catch only extreme outliers. `calibrate_rules` narrows them for a corpus.
PROSE_BANDS = (
    (16, 0.60, 2.00),
    (128, 0.40, 1.10),
    (256, 0.32, 1.00),
    (512, 0.27, 0.85),
    (1024, 0.24, 0.74),
    (4096, 0.20, 0.65),
    (16384, 0.16, 0.59),
    (65536, 0.13, 0.56),
)
ZSTD_LEVEL = 3

# Maximum number of labelled documents, and of chunks per document, sampled for calibration.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_CHUNKS = 16

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "compression_ratio DOUBLE, band_side INT, repetitive_share DOUBLE, incompressible_share DOUBLE"
)
_EXAMPLE_SCHEMA = "passes BOOLEAN, size BIGINT, ratio DOUBLE, chunk_sizes ARRAY<BIGINT>, chunk_ratios ARRAY<DOUBLE>"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1024
    max_outlier_share: float = 0.3
    chunk_bands: Bands = PROSE_BANDS

    def band_side(self, sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for ratios below, within or above the band. Texts shorter than all listed lengths get 0."""
        return classify_ratios(self.bands, sizes, ratios)


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = SAMPLE_DOCUMENTS,
) -> QualityRules:
    """Narrow the document and chunk bands of `rules` separately to exclude text labelled as low quality.

    `labels` has the id and a `quality` of 1 (good) or 0 (low quality); other rows are ignored. The sample is the
    `max_documents` labels with the smallest hashes, regardless of partitioning, and only its sizes and ratios
    are collected. Duplicates count once, and texts that fail the word rules are excluded. If too few good texts
    remain, warn and return `rules` unchanged.
    """
    valid_labels = labels.select(F.col(id_column).alias("id"), "quality").where(
        "id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "quality").limit(
        max_documents
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    metrics = apply_text_kernel(
        partial(_compute_example_metrics, rules=rules), _EXAMPLE_SCHEMA, "text"
    )
    metrics_df = texts.select(
        F.xxhash64("text").alias("digest"), "quality", metrics.alias("example")
    )
    passing = (
        metrics_df.select("digest", "quality", "example.*")
        .where("passes")
        .dropDuplicates(["digest", "quality"])
    )
    sample = passing.orderBy("digest", "quality").limit(max_documents).toArrow()

    is_good = sample["quality"].to_numpy() == 1
    if is_good.sum() < MIN_EXAMPLES:
        warnings.warn(
            f"Compression bands stay uncalibrated: only {is_good.sum()} good texts are labelled",
            stacklevel=2,
        )
        return rules
    sizes, ratios = (
        RaggedArray.of(sample[name].combine_chunks())
        for name in ("chunk_sizes", "chunk_ratios")
    )
    return replace(
        rules,
        bands=fit_bands(
            sample["size"].to_numpy(), sample["ratio"].to_numpy(), is_good, rules.bands
        ),
        chunk_bands=fit_bands(
            sizes.values, ratios.values, is_good[sizes.owners()], rules.chunk_bands
        ),
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each text in a single pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in ``#*$%&|<>``);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a word trigram that occurs more than once;
    - `compression_ratio` under zstandard, and its `band_side`: -1 below the band for the text's length, 1 above;
    - `repetitive_share` and `incompressible_share`: the fraction of the text in fixed-size chunks below and above
      their band, which detects padding or encoded data that the surrounding prose would mask;
    - `base_failed` (too few words or too many repeated words), the first matching `rejection` reason, and `kept`.

    Null and empty texts have zero counts and a null ratio, and are rejected as too short. Rows are evaluated
    independently on the text column alone, so duplicate rows get identical results.
    """
    metrics_df = with_struct_fields(docs, _metrics_column(rules, text_column))
    rejection = _rejection_reason(F.col, rules)
    base_failed = F.coalesce(
        rejection.isin("too_short", "repeated_words"), F.lit(False)
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "rejection": rejection, "kept": rejection.isNull()}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their columns unchanged."""
    metrics_col = scratch_name("measures")
    metrics_df = docs.withColumn(metrics_col, _metrics_column(rules, text_column))
    return metrics_df.where(
        _rejection_reason(F.col(metrics_col).getField, rules).isNull()
    ).drop(metrics_col)


def _metrics_column(rules: QualityRules, text_column: str) -> Column:
    return apply_text_kernel(
        partial(_compute_metrics, rules=rules), _METRICS_SCHEMA, text_column
    )


def _rejection_reason(
    get_metric: Callable[[str], Column], rules: QualityRules
) -> Column:
    return (
        F.when(get_metric("n_words") < rules.min_words, "too_short")
        .when(
            100 * get_metric("n_repeat_words")
            > rules.max_repeat_percent * get_metric("n_words"),
            "repeated_words",
        )
        .when(get_metric("band_side") < 0, "repetitive")
        .when(get_metric("band_side") > 0, "incompressible")
        .when(
            get_metric("repetitive_share") > rules.max_outlier_share,
            "repetitive_chunks",
        )
        .when(
            get_metric("incompressible_share") > rules.max_outlier_share,
            "incompressible_chunks",
        )
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> Fields:
    word_ids, vocabulary = split_words(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return RaggedArray(
            word_values.to_numpy()[word_ids.values], word_ids.counts
        ).sums()

    return {
        "n_words": word_ids.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(word_ids),
        **_compute_compression_metrics(texts, rules),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = byte_lengths(pc.ascii_trim_whitespace(encoded.dictionary)) > 0
    line_ids = RaggedArray(encoded.indices.to_numpy(), lines.value_lengths().to_numpy())
    non_blank = line_ids.where(has_word[line_ids.values])
    return non_blank.counts - non_blank.distinct().counts


def _count_repeated_words(word_ids: RaggedArray) -> np.ndarray:
    # Hash each word with its row index so that windows from different texts do not match.
    word_hashes = RaggedArray(
        mix64(word_ids.owners() << 32 | word_ids.values), word_ids.counts
    )
    windows = hash_windows(word_hashes, _REPEAT_WINDOW)
    _, inverse, occurrences = np.unique(
        windows.values, return_inverse=True, return_counts=True
    )
    starts = ranges(word_hashes.bounds()[:-1], windows.counts)[occurrences[inverse] > 1]
    is_repeated = np.zeros(len(word_hashes.values), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return RaggedArray(is_repeated, word_hashes.counts).sums()


def _compression_ratios(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    compress = ZstdCompressor(level=ZSTD_LEVEL).compress
    sizes = np.fromiter(map(len, payloads), np.int64)
    return sizes, np.fromiter(
        (len(compress(payload)) for payload in payloads), np.int64
    ) / np.maximum(sizes, 1)


def _compute_example_metrics(texts: pa.Array, rules: QualityRules) -> Fields:
    word_ids = split_words(texts)[0]
    text_bytes = texts.cast(pa.binary()).to_pylist()
    step = rules.chunk_bytes
    within_repeat_limit = (
        100 * _count_repeated_words(word_ids)
        <= rules.max_repeat_percent * word_ids.counts
    )
    sizes, ratios = _compression_ratios(text_bytes)
    chunk_counts = ceil_div(sizes, step)
    sample_counts = np.minimum(chunk_counts, SAMPLE_CHUNKS)
    starts = (
        step * np.linspace(0, total - 1, count, dtype=np.int64)
        for total, count in zip(chunk_counts, sample_counts)
    )
    chunk_sizes, chunk_ratios = _compression_ratios(
        [
            text[i : i + step]
            for text, offsets in zip(text_bytes, starts)
            for i in offsets
        ]
    )
    return {
        "passes": (word_ids.counts >= rules.min_words) & within_repeat_limit,
        "size": sizes,
        "ratio": ratios,
        "chunk_sizes": RaggedArray(chunk_sizes, sample_counts).to_arrow(),
        "chunk_ratios": RaggedArray(chunk_ratios, sample_counts).to_arrow(),
    }


def _compute_compression_metrics(texts: pa.Array, rules: QualityRules) -> Fields:
    text_bytes = texts.cast(pa.binary()).to_pylist()
    step = rules.chunk_bytes
    sizes, ratios = _compression_ratios(text_bytes)
    chunk_sizes, chunk_ratios = _compression_ratios(
        [text[i : i + step] for text in text_bytes for i in range(0, len(text), step)]
    )
    doc_sides = rules.band_side(sizes, ratios)
    chunk_counts = ceil_div(sizes, step)
    chunk_sides = classify_ratios(rules.chunk_bands, chunk_sizes, chunk_ratios)
    # Single-chunk texts use the document-level classification.
    chunk_sides[np.repeat(chunk_counts == 1, chunk_counts)] = doc_sides[
        chunk_counts == 1
    ]

    def outlier_share(side: int) -> np.ndarray:
        return RaggedArray(
            chunk_sizes * (chunk_sides == side), chunk_counts
        ).sums() / np.maximum(sizes, 1)

    return {
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "band_side": doc_sides,
        "repetitive_share": outlier_share(-1),
        "incompressible_share": outlier_share(1),
    }
