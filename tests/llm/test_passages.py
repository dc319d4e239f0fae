import numpy as np
import pytest

from hoptally.llm.batches import RaggedArray, mix64
from hoptally.llm.similarity.passages import (
    PassageRules,
    band_keys,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_columns_preserved,
    components,
    documents,
    prose,
    shingles,
    split_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def run_passage_dedup(spark, texts, rules=PassageRules()):
    return (
        remove_repeated_passages(documents(spark, texts), rules)
        .orderBy("doc_id")
        .collect()
    )


def test_lsh_banding_meets_recall_at_threshold_with_few_false_positives():
    bands, rows_per_band = PassageRules().banding()

    def measure_collision_rate(overlap):
        tokens = mix64(np.arange(3000 * 180)).reshape(3000, 180)
        pair = (
            RaggedArray(tokens[:, start : start + 90].ravel(), np.full(3000, 90))
            for start in (0, 90 - overlap)
        )
        left, right = (
            band_keys(sets, bands, rows_per_band).values.reshape(-1, bands)
            for sets in pair
        )
        return (left == right).any(axis=1).mean()

    assert measure_collision_rate(80) >= 0.99 and measure_collision_rate(15) <= 0.01
    with pytest.raises(ValueError, match="cannot reach"):
        PassageRules(percent=5, max_hashes=8).banding()


def test_deduplicates_paragraphs_by_exact_jaccard_components(spark, without_broadcast):
    # With unigram shingles, shuffling a paragraph preserves its similarity but leaves no long common word sequence.
    words = [f"w{n}" for n in range(400)]
    starts = [0, 10, 5, 15, 27, 100, 106, 113, 200, 300, 301]
    paragraphs = [
        " ".join(np.random.default_rng(start).permutation(words[start : start + 60]))
        for start in starts
    ]
    component_ids = components(
        {n: shingles(paragraph, 1) for n, paragraph in enumerate(paragraphs)}, 80
    )
    assert list(component_ids.values()) == [0, 0, 0, 0, 4, 5, 5, 7, 8, 9, 9]
    texts = [
        f"intro {n}\n{paragraph}\noutro {n}" for n, paragraph in enumerate(paragraphs)
    ]
    rows = run_passage_dedup(
        spark, texts, PassageRules(shingle_words=1, block_shingles=100)
    )
    assert [row.text for row in rows] == [
        texts[n] if component_ids[n] == n else f"intro {n}\noutro {n}"
        for n in component_ids
    ]


def test_detects_duplicate_passages_of_50_or_more_words_at_any_offset(spark):
    passages = [prose(50 + n, f"passage {n}") for n in range(30)]

    def build_document(passage, seed, separator):
        parts = [
            generate_text(seed % 70, seed),
            *(" ".join(passage[i : i + 9]) for i in range(0, len(passage), 9)),
        ]
        return f"{separator.join(parts)} {generate_text(40, -seed - 1000)}"

    texts = [
        build_document(passage, n + 30 * k, " \n"[k])
        for k in (0, 1)
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_text(20, 'boilerplate')}\n{generate_text(200, f'clean {n}')}"
        for n in range(10)
    ]
    for row, text in zip(run_passage_dedup(spark, texts), texts, strict=True):
        assert row.shares_passages == (row.doc_id < 60)
        if 30 <= row.doc_id < 60:
            (span,) = row.removed_spans
            assert (
                row.text == text[: span.start] + text[span.end :]
                and row.removed_chars == span.end - span.start
            )
            removed = split_words(text[span.start : span.end])
            assert len(removed) == row.removed_words >= 32 and " ".join(
                removed
            ) in " ".join(passages[row.doc_id - 30])
        else:
            assert (
                row.text,
                row.removed_spans,
                row.removed_words,
                row.removed_chars,
            ) == (text, [], 0, 0)


def test_removes_entire_duplicate_passage_when_first_occurrence_is_partial(
    spark, without_broadcast
):
    passages = [prose(70 + n, f"passage {n}") for n in range(12)]
    # Synthetic passages that repeat a single word.
    passages += [["so", *[f"la{n}"] * (90 + 5 * n), "ti", "do"] for n in range(4)]
    # Use one word per line so later documents cannot match the earlier ones by paragraph similarity.
    excerpts = ["\n".join(passage[7:-7]) for passage in passages]
    originals = [
        "\n".join([f"host{n}", *passage, f"tail{n}"])
        for n, passage in enumerate(passages)
    ]
    duplicates = [
        f"intro{n} " + " \n"[n % 2].join(passage) + f" outro{n}"
        for n, passage in enumerate(passages)
    ]
    rows = run_passage_dedup(spark, [*excerpts, *originals, *duplicates])
    assert [row.text for row in rows[:16]] == excerpts
    assert [row.removed_words for row in rows[16:28]] == [
        len(passage) - 14 for passage in passages[:12]
    ]
    expected = [
        (f"intro{n} outro{n}", len(passage)) for n, passage in enumerate(passages)
    ]
    assert [(row.text, row.removed_words) for row in rows[32:]] == expected


def test_handles_edge_case_rows(spark):
    shared = generate_text(60, "shared")
    long_text = generate_text(300_000, "long")
    repetitive_text = "la " * 5000
    cases = [
        *[(1, f"{shared}\n{shared}", f"{shared}\n{shared}")] * 2,
        (1, f"{shared}\nsame id", f"{shared}\nsame id"),
        *[(2, f"{shared.upper()}\n\U0001f600 rest", "\U0001f600 rest")] * 2,
        (None, f"\U0001f600\n{shared}", "\U0001f600"),
        (3, None, None),
        (4, "", ""),
        (5, long_text, long_text),
        (6, f"{long_text} more", ""),
        (7, repetitive_text, repetitive_text),
        (8, repetitive_text, ""),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "cuts", "removed_words"
    )
    result_df = remove_repeated_passages(docs_df)
    assert_columns_preserved(result_df)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_handles_empty_input(spark):
    assert run_passage_dedup(spark, []) == []
