"""DuckDB reference queries that give the tests their expected results, for the columns expressible in SQL."""

_WHITESPACE_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

WORD_STATISTICS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WHITESPACE_WORDS_EXPR} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS triple
    FROM words WINDOW doc AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_EXPR} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place, list(word) OVER doc AS words
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
runs AS (
    SELECT doc_id, width, place, array_to_string(words[:width], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON len(words) >= width),
hit AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word_no) AS words_hit, count(DISTINCT item_id) AS items_hit,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS ids
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

ARCHIVED_RECORDS = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM pages
"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn NULLS LAST, speaker, said) AS spoken,
           string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn NULLS LAST, speaker, said) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""
