from hashlib import sha256

import pytest

from hoptally.llm import queries, sql
from hoptally.llm.__main__ import main
from hoptally.llm.tables import SCHEMAS
from tests.llm.support import components, shingles
from tests.support import assert_matches_sql, to_multiset, read_rows, write_tables

QUERIES_WITH_SQL = {
    "quality": (
        queries.document_quality,
        sql.WORD_STATISTICS,
        [
            "kept",
            "rejection",
            "compression_ratio",
            "repetitive_share",
            "incompressible_share",
        ],
    ),
    "contamination": (queries.benchmark_contamination, sql.CONTAMINATION, []),
    "archives": (queries.archived_pages, sql.ARCHIVED_RECORDS, ["payload_digest"]),
    "chat": (
        queries.formatted_conversations,
        sql.CONVERSATION_DIGESTS,
        ["formatted_chars"],
    ),
}
QUERIES_WITHOUT_SQL = [
    (queries.page_main_texts, "pages", "page_id"),
    (queries.document_token_counts, "documents", "doc_id"),
    (queries.deduplicated_passages, "documents", "doc_id"),
    (queries.source_mix, "documents", "doc_id"),
    (queries.document_secrets, "documents", "doc_id"),
]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    (query, reference_sql, extra_columns), data_dir = QUERIES_WITH_SQL[
        name
    ], request.getfixturevalue(tables)
    assert_matches_sql(
        query(spark, data_dir).drop(*extra_columns), reference_sql, data_dir
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    QUERIES_WITHOUT_SQL,
    ids=[query.__name__ for query, _, _ in QUERIES_WITHOUT_SQL],
)
def test_query_returns_one_row_per_input_row(spark, odd_corpus, query, table, key):
    assert to_multiset(
        (row[key],) for row in query(spark, odd_corpus).collect()
    ) == to_multiset(read_rows(odd_corpus, table, key))


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus", "empty_corpus"])
def test_near_duplicate_components_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sets = {
        doc_id: shingles(text, 4)
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in components(sets, 85).items()
    ]
    assert to_multiset(queries.near_copy_components(spark, data_dir)) == to_multiset(
        expected
    )


def test_cli_reports_secret_spans_as_code_point_offsets(spark, odd_corpus, tmp_path):
    main(["secrets", odd_corpus, str(tmp_path / "out")], spark)
    start = dict(read_rows(odd_corpus, "documents", "doc_id", "text"))[8].index(
        'password = "kq7Zr2Lm9x'
    )
    spans = f"assign:{start}:{start + 22}"
    secrets_df = spark.read.parquet(str(tmp_path / "out")).where("spans != ''")
    assert secrets_df.collect() == [
        (8, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans)
    ]


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test values.
    cases = [
        ("\U0001f511 my_API_Key': 'abcdef' token=short", (1, 0, 0), "assign:5:22"),
        (f'token = "{"0a" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (f"secret=AKIA{'X' * 16}", (1, 1, 0), "assign:0:27,access:7:27"),
        (f"{'0' * 23}apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, (text, _, _) in enumerate(cases)
    ]
    secrets_df = queries.document_secrets(
        spark, write_tables(tmp_path, {"documents": rows}, SCHEMAS)
    )
    expected = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for _, counts, spans in cases
    ]
    assert [row[1:] for row in secrets_df.orderBy("doc_id").collect()] == expected
