import re
from random import Random

import pytest

from hoptally.llm.decontamination import drop_contaminated, find_contamination
from hoptally.sources.tables import literal_table
from tests.llm.support import (
    LOWER_CASE,
    assert_columns_preserved,
    documents,
    prose,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def benchmark(spark, items):
    return literal_table(spark, items, "item_id BIGINT, text STRING")


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def brute_force(text, items, window):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
    )


def assert_equals_brute_force(spark, texts, items, window=13):
    rows = find_contamination(
        documents(spark, texts), benchmark(spark, items), window
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (row.n_words, row.n_hit, hit_positions, row.item_ids) == brute_force(
            row.text, items, window
        )


@pytest.mark.parametrize(
    ("window", "lengths"),
    [(13, [13, 14, 40, 90]), (13, [3, 4, 6, 12, 30]), (2, [1, 2, 5])],
)
def test_finds_all_ngram_matches_with_small_vocabulary(
    spark, without_broadcast, window, lengths
):
    rng = Random(window)

    def sample_text(length):
        return " ".join(rng.choices(["a", "B,", "c"], [6, 3, 1], k=length))

    items = list(enumerate(sample_text(length) for length in lengths * 3))
    assert_equals_brute_force(
        spark, [sample_text(length) for length in range(150)], items, window
    )


def test_matches_13_word_but_not_12_word_overlap_at_every_offset(spark):
    item_words = prose(60, "item")
    texts = [
        " ".join([*prose(i % 9, i), *item_words[i : i + width], "end"])
        for i in range(48)
        for width in (12, 13)
    ]
    assert_equals_brute_force(spark, texts, [(1, " ".join(item_words))])


def test_handles_edge_case_rows(spark):
    item = generate_text(20, "item")
    other = generate_text(13, "other")
    texts = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, other),
        (None, None),
        (2, ""),
        (3, "Été K"),
    ]
    texts.append((4, f"{generate_text(150_000, 'long')} {item.upper()}"))
    items = [(7, item), (7, item), (None, other), (8, None), (9, "..."), (10, "été k")]
    assert_equals_brute_force(spark, texts, items)


def test_flags_exactly_five_percent_overlap_and_preserves_other_columns(spark):
    items_df = benchmark(spark, [(1, generate_text(13, "item"))]).selectExpr(
        "*", "0 AS words", "0 AS doc_id"
    )
    texts = [
        f"{generate_text(13, 'item')} {generate_text(n_clean_words, 'rest')}"
        for n_clean_words in (247, 248)
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "n_hit", "item_id")
    result_df = find_contamination(docs_df, items_df)
    assert_columns_preserved(result_df)
    assert to_multiset(
        result_df.select("doc_id", "n_hit", "contaminated")
    ) == to_multiset([(0, 13, True), (1, 13, False)])
    assert (
        drop_contaminated(docs_df, items_df).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_empty_benchmark_yields_no_matches(spark):
    assert_equals_brute_force(spark, ["some words"], [])
