from collections import Counter

import corpus_pipeline
from hoptally.llm.frames import store
from hoptally.llm.tables import load
from tests.llm.support import (
    assert_columns_preserved,
    split_words,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs_df = load(spark, odd_corpus, "documents")
    duplicates_df = docs_df.where("doc_id IN (1, 10)")
    null_id_df = duplicates_df.selectExpr(
        "bigint(null) AS doc_id", *docs_df.columns[1:]
    )
    docs_df = with_clashing_columns(
        docs_df.union(duplicates_df).union(null_id_df),
        "kept",
        "n_words",
        "secrets",
        "contaminated",
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, odd_corpus), name)
        assert docs_df.dtypes == input_dtypes
        assert docs_df.where(
            "kept != 'kept' OR n_words != 'n_words' OR secrets != 'secrets'"
        ).isEmpty()
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    assert id_counts_by_stage == [
        Counter([-11, 1, 1, 2, 3, 7, 8, 10, 10, None, None]),
        Counter([-11, 1, 7, 8, 10]),
        Counter([-11, 1, 8, 10]),
        Counter([-11, 1, 8, 10]),
    ]
    redacted_row = docs_df.where("doc_id = 8").first()
    assert (
        'password = "[REDACTED]"' in redacted_row.text
        and redacted_row.n_chars == len(redacted_row.text)
    )

    mixed_df = store(corpus_pipeline.source_mixing(spark, docs_df, odd_corpus), "mix")
    assert_columns_preserved(mixed_df)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in df.collect())
        for df in (docs_df, mixed_df)
    )
    assert abs(words_after - 1.5 * words_before) < 3


def test_downstream_stages_accept_null_and_empty_texts(spark, odd_corpus):
    blank_docs_df = load(spark, odd_corpus, "documents").where("doc_id IN (4, 5, 6)")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(stage(spark, blank_docs_df, odd_corpus).collect()) == sorted(
            blank_docs_df.collect()
        )
    assert corpus_pipeline.source_mixing(spark, blank_docs_df, odd_corpus).isEmpty()


def test_empty_input_produces_empty_mix(spark, empty_corpus):
    mixed_df = corpus_pipeline.run(spark, empty_corpus)
    assert mixed_df.isEmpty() and {"doc_id", "text", "shard", "position"} <= set(
        mixed_df.columns
    )
