from base64 import b85encode
from random import Random
from textwrap import wrap

import numpy as np
import pytest
from zstandard import ZstdCompressor

import corpus_pipeline
from hoptally.llm.quality import (
    ZSTD_LEVEL,
    QualityRules,
    assess_quality,
    calibrate_rules,
    drop_low_quality,
)
from hoptally.llm.queries import document_quality
from hoptally.llm.tables import load
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan


def generate_random_text(length):
    return " ".join(wrap(b85encode(Random(length).randbytes(length)).decode(), 12))


def generate_padded_words(words):
    return " ".join(f"{'=' * 60}{number}" for number in range(words))


def test_each_quality_rule_reports_its_rejection_reason(spark):
    # The low-quality texts are synthetic test data.
    cases = [
        (None, "too_short"),
        ("", "too_short"),
        (generate_text(49, 0), "too_short"),
        (generate_text(50, 0), None),
        (generate_text(400_000, 0), None),
        ("over and over " * 40, "repeated_words"),
        (generate_padded_words(100), "repetitive"),
        (generate_random_text(4000), "incompressible"),
        (f"{generate_text(3000, 0)} {generate_padded_words(170)}", "repetitive_chunks"),
        (
            f"{generate_text(500, 0)} {generate_padded_words(25)} {generate_random_text(2400)}",
            "incompressible_chunks",
        ),
        (
            f"{generate_text(3000, 0)} {generate_padded_words(20)} {generate_random_text(1000)}",
            None,
        ),
    ]
    rows = (
        assess_quality(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejection for row in rows] == [rejection for _, rejection in cases]
    assert all(row.kept == (row.rejection is None) for row in rows)
    assert [row.compression_ratio for row in rows[:2]] == [None, None]
    raw_bytes = cases[3][0].encode()
    assert rows[3].compression_ratio == len(
        ZstdCompressor(level=ZSTD_LEVEL).compress(raw_bytes)
    ) / len(raw_bytes)


def test_word_statistics_match_expected_values(spark):
    text = "a b c\né#\n \na b c\n \n<x>\x0by\na b c"
    for row in assess_quality(documents(spark, [(None, text), (None, text)])).collect():
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == (12, 15, 3, 2, 9)


def test_compression_ratio_thresholds_depend_on_length():
    sides = QualityRules().band_side(
        np.array([300, 50_000, 300, 50_000]), np.array([0.7, 0.7, 0.2, 0.2])
    )
    assert sides.tolist() == [0, 1, -1, 0]


def test_compression_bands_do_not_reject_high_quality_documents(spark, medium_tables):
    labeled_df = load(spark, medium_tables, "documents").join(
        load(spark, medium_tables, "labels"), "doc_id"
    )
    assert (
        assess_quality(labeled_df.where("quality = 1"))
        .where("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_calibrated_rules_generalize_to_held_out_documents(
    spark, medium_tables, tmp_path
):
    docs_df = load(spark, medium_tables, "documents")
    labels_df = load(spark, medium_tables, "labels")
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df.where("doc_id % 2 = 0").write.parquet(f"{data_dir}/labels.parquet")
    assessed_df = document_quality(spark, data_dir)
    held_out = (
        assessed_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    false_positive_rate, recall = (
        np.mean([row.kept for row in held_out if row.quality == label])
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.5 and recall >= 0.98
    filtered_df = corpus_pipeline.quality_rules(spark, docs_df, data_dir)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        assessed_df.where("kept").select("doc_id")
    )


def test_calibration_sample_is_bounded_and_independent_of_partitioning(
    spark, medium_tables
):
    docs_df = load(spark, medium_tables, "documents")
    labels_df = load(spark, medium_tables, "labels")
    rules = calibrate_rules(docs_df, labels_df, max_documents=300)
    assert len({rules.bands, rules.chunk_bands, QualityRules().bands}) == 3
    assert (
        calibrate_rules(
            docs_df.union(docs_df).repartition(5),
            labels_df.repartition(3),
            max_documents=300,
        )
        == rules
    )
    with pytest.warns(UserWarning, match="uncalibrated"):
        assert calibrate_rules(docs_df, labels_df, max_documents=10) == QualityRules()


def test_preserves_other_columns_and_evaluates_udf_once_without_shuffle(spark):
    docs_df = with_clashing_columns(
        documents(spark, [generate_text(80, 0), "short"]), "kept", "N_WORDS"
    )
    assert_columns_preserved(assess_quality(docs_df))
    assert drop_low_quality(docs_df).collect() == docs_df.where("doc_id = 0").collect()
    plan = get_physical_plan(assess_quality(docs_df).where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
