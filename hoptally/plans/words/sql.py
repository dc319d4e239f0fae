"""DuckDB reference SQL for the word queries' expected results, over views named after the input tables."""

from hoptally.functions.text import STOP_WORDS

# DuckDB has no case folding; these are the characters that its `lower` does not fold.
_CASE_FOLDS = {
    char: char.casefold()
    for char in map(chr, range(0x10000))
    if char.casefold() != char.lower() or len(char.casefold()) > 1
}
_SINGLE_CHAR_FOLDS = {
    char: folded for char, folded in _CASE_FOLDS.items() if len(folded) == 1
}
_SEPARATOR_PATTERN = r"[,;.?!\-:@\[\](){}_*/\t-\r\x1c-\x1f\x85\pZ]+"


def tokenize_sql(text: str) -> str:
    """Return SQL that tokenizes the `text` expression into a list of words."""
    for char, folded in _CASE_FOLDS.items():
        if char not in _SINGLE_CHAR_FOLDS:
            text = f"{text}.replace('{char}', '{folded}')"
    folded = f"translate(lower({text}), '{''.join(_SINGLE_CHAR_FOLDS)}', '{''.join(_SINGLE_CHAR_FOLDS.values())}')"
    return f"list_filter(regexp_split_to_array({folded}, '{_SEPARATOR_PATTERN}'), lambda w: w NOT IN {('', *STOP_WORDS)})"


def top_twenty_sql(counts_table: str, group_col: str) -> str:
    """Return SQL that selects the top 20 rows per group from a relation with `word` and `n` columns."""
    return f"""
    SELECT {group_col}, row_number() OVER (PARTITION BY {group_col} ORDER BY n DESC, word)::INT AS rank, * EXCLUDE ({group_col})
    FROM {counts_table} QUALIFY rank <= 20"""


def _position(seed: str, population: str) -> str:
    return f"('0x' || left(md5({seed} || ':' || draw_no), 15))::BIGINT % {population}"


_CORPUS_CTES = f"""
    numbered AS (
        SELECT corpus_id, row_number() OVER in_corpus - 1 AS line_no, line_id, line FROM corpus_lines
        WINDOW in_corpus AS (PARTITION BY corpus_id ORDER BY line_id)
        QUALIFY NOT bool_or(line = '') OVER in_corpus),
    occurrences AS (SELECT corpus_id, line_no, unnest({tokenize_sql("line")}) AS word FROM numbered),
    draws AS (
        SELECT corpus_id, {_position("'42'", "lines")} AS line_no
        FROM (SELECT corpus_id, count(*) AS lines, unnest(range(10000)) AS draw_no FROM numbered GROUP BY corpus_id)),
    full_counts AS (SELECT corpus_id, word, count(*) AS n FROM occurrences GROUP BY ALL),
    sample_counts AS (
        SELECT corpus_id, word, count(*) AS n FROM draws JOIN occurrences USING (corpus_id, line_no) GROUP BY ALL)"""

NUMBERED_LINES = f"WITH {_CORPUS_CTES} SELECT * FROM numbered"

SAMPLED_TOP_WORDS = (
    f"WITH {_CORPUS_CTES} {top_twenty_sql('sample_counts', 'corpus_id')}"
)

TOP_WORDS_PER_CORPUS = f"""
    WITH {_CORPUS_CTES}, shares AS (SELECT *, n / sum(n) OVER (PARTITION BY corpus_id) AS share FROM full_counts)
    {top_twenty_sql("shares", "corpus_id")}"""

SAMPLE_VS_FULL_RANKING = f"""
    WITH {_CORPUS_CTES},
    whole AS ({top_twenty_sql("full_counts", "corpus_id")}),
    drawn AS (
        SELECT *, row_number() OVER (PARTITION BY corpus_id ORDER BY n DESC, word)::INT AS rank FROM sample_counts)
    SELECT corpus_id, word, whole.rank AS full_rank, whole.n AS full_n,
           drawn.rank AS sample_rank, coalesce(drawn.n, 0) AS sample_n
    FROM whole LEFT JOIN drawn USING (corpus_id, word)"""

SAMPLED_LINES = f"""
    WITH numbered AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, line_id, line FROM corpus_lines),
    draws AS (
        SELECT draw_no, {_position("'42'", "lines")} AS line_no
        FROM (SELECT count(*) AS lines, unnest(range((count(*) + 4) // 5)) AS draw_no FROM numbered))
    SELECT draw_no, line_no, line_id, line FROM draws JOIN numbered USING (line_no)"""

TOP_WORDS_PER_SEED = f"""
    WITH numbered AS (
        SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, line FROM corpus_lines WHERE line != ''),
    occurrences AS (SELECT line_no, unnest({tokenize_sql("line")}) AS word FROM numbered),
    draws AS (
        SELECT seed, {_position("seed", "(SELECT count(*) FROM numbered)")} AS line_no
        FROM (SELECT range::VARCHAR AS seed, unnest(range(10000)) AS draw_no FROM range(1, 101))),
    counts AS (SELECT seed, word, count(*) AS n FROM draws JOIN occurrences USING (line_no) GROUP BY ALL)
    {top_twenty_sql("counts", "seed")}"""

TOKENIZED_LINES = f"""
    SELECT line_id, coalesce(array_to_string(tokens, ' '), '') AS words, len(tokens)::INT AS n_words
    FROM (SELECT line_id, {tokenize_sql("line")} AS tokens FROM corpus_lines)"""

RANKED_VOCABULARY = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS n
    FROM (SELECT unnest({tokenize_sql("line")}) AS word FROM corpus_lines) GROUP BY word"""

TOP_WORDS_PER_LANGUAGE = f"""
    WITH counts AS (
        SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
        FROM (SELECT doc_id, lang, unnest({tokenize_sql("documents.text")}) AS word FROM documents) GROUP BY ALL)
    {top_twenty_sql("counts", "lang")}"""
