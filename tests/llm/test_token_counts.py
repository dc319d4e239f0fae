from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoptally.llm.token_counts import build_length_table, count_tokens, split_pre_tokens
from hoptally.llm.vocabularies import tokenizer_path
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, read_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85    　́'.,<|>7é中\U0001f600²",
    *("  ", " ", "a", "word", "'s", "'ll", "s", "42", "<|endoftext|>", "<|endoftext"),
]


def generate_edge_case_texts(count):
    rng = Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(ids)
        for ids in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_pre_token_encoding_matches_full_text_encoding(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    texts = generate_edge_case_texts(20_000)
    pre_tokens, counts = split_pre_tokens(pa.array(texts), [b"<|endoftext|>"])
    encodings = iter(tokenizer.encode_batch(pre_tokens.to_pylist()))
    for expected, count in zip(tokenizer.encode_batch(texts), counts, strict=True):
        assert [
            token for _ in range(count) for token in next(encodings).ids
        ] == expected.ids
    assert split_pre_tokens(pa.array(["It's so,  ok"]), [])[0].to_pylist() == [
        "It",
        "'s",
        " so",
        ", ",
        " ok",
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, small_tables, name):
    sample_texts = [text for (text,) in read_rows(small_tables, "documents", "text")]
    texts = [
        None,
        "",
        "same",
        "same",
        "x" * 30_000,
        *generate_edge_case_texts(300),
        *sample_texts,
    ]
    rows = (
        count_tokens(documents(spark, texts), tokenizer_path(name))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(
        tokenizer_path(name), [text or "" for text in texts]
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_small_length_table_from_other_corpus_gives_exact_counts_without_shuffle(
    spark, byte_bpe
):
    other_corpus_df = documents(
        spark, [generate_text(3000, seed) for seed in range(4)]
    ).repartition(4)
    length_table = build_length_table(other_corpus_df, byte_bpe, entries=16)
    assert (
        len(length_table.hashes) == 64 and 8 <= (length_table.lengths > 0).sum() <= 16
    )

    long_text = generate_text(400_000, "long")
    docs_df = with_clashing_columns(documents(spark, [(None, long_text)]), "n_tokens")
    counts_df = count_tokens(docs_df, byte_bpe, length_table)
    assert_columns_preserved(counts_df)
    assert [counts_df.first().n_tokens] == reference_token_counts(byte_bpe, [long_text])
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_has_no_tokens(spark, byte_bpe, texts):
    assert [
        row.n_tokens
        for row in count_tokens(documents(spark, texts), byte_bpe).collect()
    ] == [0] * len(texts)
