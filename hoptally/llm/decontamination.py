"""Detect benchmark contamination in training text by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each sliding window of
word n-grams. Two texts that share a long enough run of words are guaranteed to select the same n-gram
from it, so only those fingerprints need to be joined.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import bind
from hoptally.llm.frames import join_findings, document_key, store, with_struct_fields
from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import scratch_name

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# ASCII letters and digits, plus all non-ASCII characters. Java matches this far faster than the negated class.
_WORD_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"
_GRAM_WORDS = 5
_POSITION_MASK = (1 << 30) - 1
# Maximum number of 64-bit cells in the broadcast bitmap of benchmark fingerprints.
_BITMAP_CELLS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the `item_id, text` rows of `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    any `window` consecutive words of an item, or the entire item if it is shorter. A document word is
    a hit if it falls within a matching window. The added columns are `n_words`, `n_hit`, `hit_spans`
    (disjoint word ranges, end exclusive), `item_ids` (ascending) and `contaminated`, which is true if
    there are hits and they cover at least `min_hit_percent` of the words.

    Null and empty texts have no words and match nothing. Items with a null id produce hits but are
    omitted from `item_ids`. Duplicate items count once; documents with a duplicate or null id each get
    their own result.
    """
    key = document_key(id_column, text_column)
    hits = _find_hits(
        docs.select(key.alias("doc"), _words(text_column).alias("words")),
        benchmark,
        window,
    )
    # Count words before the join so that reports that drop the text column avoid shuffling it.
    n_words = F.regexp_count(
        F.coalesce(text_column, F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("bigint")
    joined, hits_column = join_findings(docs.withColumn("n_words", n_words), key, hits)
    result = F.struct(
        F.coalesce(f"{hits_column}.n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(f"{hits_column}.hit_spans", F.array()).alias("hit_spans"),
        F.coalesce(f"{hits_column}.item_ids", F.array()).alias("item_ids"),
    )
    return (
        with_struct_fields(joined, result)
        .drop(hits_column)
        .withColumn("contaminated", _is_contaminated(min_hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag as contaminated, leaving the rest unchanged.

    No text is shuffled as long as the contaminated keys fit within Spark's broadcast threshold.
    """
    key = document_key(id_column, text_column)
    key_column = scratch_name("key")
    hits = _find_hits(
        docs.select(key.alias("doc"), _words(text_column).alias("words")),
        benchmark,
        window,
    )
    contaminated_keys = store(
        hits.where(_is_contaminated(min_hit_percent)).select(
            F.col("doc").alias(key_column)
        ),
        "contaminated",
    )
    return docs.join(contaminated_keys, key == F.col(key_column), "left_anti")


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )


def _words(text_column: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_column, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.transform(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _find_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return `doc, n_words, hit_spans, item_ids, n_hit` for the `doc, words` rows that contain a benchmark window."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = (
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("needed", F.least(F.size("words"), F.lit(window)))
        .withColumn("gram", F.least("needed", F.lit(_GRAM_WORDS)))
    )
    # Items shorter than the default n-gram need a smaller n. Each n is winnowed for its shortest required match.
    min_match_by_n = dict(
        items.where("needed > 0").groupBy("gram").agg(F.min("needed")).collect()
    ) or {1: window}
    winnowed = {
        n: _winnow(F.col("words"), n, min_match, window)
        for n, min_match in min_match_by_n.items()
    }

    item_winnowed = F.coalesce(
        *(
            F.when(F.col("gram") == n, fingerprints)
            for n, fingerprints in winnowed.items()
        )
    )
    item_fingerprints = (
        items.select("item_id", "needed", F.inline(item_winnowed))
        .drop("position")
        .distinct()
    )
    item_fingerprints = store(
        item_fingerprints.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        ),
        "items",
    )
    # Count words before exploding, or the word array would be copied into every fingerprint row.
    counted = docs.withColumn("n_words", F.size("words").cast("bigint"))
    doc_fingerprints = counted.select(
        "doc", "n_words", F.inline(F.concat(*winnowed.values()))
    )
    candidates = store(
        _prefilter_fingerprints(doc_fingerprints, item_fingerprints), "fingerprints"
    )

    match_span = F.struct(
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    return (
        lookup_join(candidates, item_fingerprints, ["fingerprint"], "inner")
        .withColumn("span", match_span)
        .where("span.end - span.start >= needed")
        .groupBy("doc", "n_words")
        .agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("ids"),
        )
        .select(
            "doc",
            "n_words",
            _merge_spans(F.col("spans")).alias("hit_spans"),
            F.col("ids").alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
    )


def _winnow(words: Column, n: int, min_match: int, window: int) -> Column:
    """Select n-gram fingerprints so that every run of `min_match` words contains at least one.

    Each fingerprint includes the context words that a window containing it could cover.
    Arrays are indexed rather than sliced because, inside a lambda, `slice` copies the whole array on every call.
    """

    def get_elements(values: Column, pos: Column, offsets: range) -> list[Column]:
        return [F.get(values, pos + offset) for offset in offsets]

    def map_windows(
        values: Column, width: int, combine: Callable[[Column, list[Column]], Column]
    ) -> Column:
        starts = F.when(
            F.size(values) >= width, F.sequence(F.lit(0), F.size(values) - width)
        ).otherwise(F.array())
        return F.transform(
            starts, lambda pos: combine(pos, get_elements(values, pos, range(width)))
        )

    def build_fingerprint(pos: Column) -> Column:
        return F.struct(
            F.xxhash64(*get_elements(words, pos, range(n))).alias("fingerprint"),
            pos.alias("position"),
            F.array(*get_elements(words, pos, range(-1, n - window - 1, -1)))
            .cast("array<bigint>")
            .alias("before"),
            F.array(*get_elements(words, pos, range(window))).alias("after"),
        )

    def find_min_position(_: Column, hashes: list[Column]) -> Column:
        return (
            (F.least(*hashes) if len(hashes) > 1 else hashes[0])
            .bitwiseAND(_POSITION_MASK)
            .cast("int")
        )

    # Pack the position into the low bits so the minimum hash carries its index and ties resolve to the leftmost.
    hashes = map_windows(
        words,
        n,
        lambda pos, ngram: F.xxhash64(*ngram)
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(pos),
    )
    positions = bind(
        hashes,
        lambda values: F.array_distinct(
            map_windows(values, min_match - n + 1, find_min_position)
        ),
    )
    return F.transform(positions, build_fingerprint)


def _prefilter_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Use a broadcast bitmap to drop nearly all non-matching fingerprints before they are stored or shuffled."""
    cell = F.shiftright("fingerprint", 6).bitwiseAND(_BITMAP_CELLS - 1)
    bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = item_fingerprints.groupBy(cell.alias("cell")).agg(
        F.bit_or(bit).alias("bits")
    )
    is_set = (cell == F.col("cell")) & (bit.bitwiseAND(F.col("bits")) != 0)
    return doc_fingerprints.join(F.broadcast(bitmap), is_set, "left_semi")


def _common_prefix_length(left: str, right: str) -> Column:
    matches = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(matches, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(pairs: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(pairs, i)["start"] > F.get(pairs, i - 1)["end"], F.lit(True)
            )

        first_pairs = F.filter(pairs, lambda _, i: has_gap_before(i))
        last_pairs = F.filter(pairs, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(first_pairs["start"], last_pairs["end"], _span)

    return bind(F.zip_with(spans["start"], F.sort_array(spans["end"]), _span), merge)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
