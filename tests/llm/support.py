"""Synthetic text generators and Python reference implementations of the operators."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from hoptally.sources.tables import literal_table

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ing ly".split()
LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(num_words, seed):
    """Generate a list of synthetic words with a compression ratio similar to natural language."""
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(prose(num_words, seed))


def apply_random_edits(words, num_edits, seed):
    rng, words = Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{rng.randrange(10**6)}"], [], [words[pos], "the"]]
        )
    return words


def documents(spark, texts):
    """Build a documents DataFrame, assigning zero-based IDs to texts not given as (doc_id, text) tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(df, *names):
    """Add columns whose value is their own name, including some that collide with the operators' internal columns."""
    names = dict.fromkeys(
        [*names, "doc", "key", "words", "node", "label", "size", "found", "a.b"]
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def assert_columns_preserved(result_df):
    rows = result_df.collect()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == name
        for row in rows
        for name in ("doc", "key", "words", "node", "label", "size", "a.b")
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    words = split_words((text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def components(sets_by_key, percent):
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    clusters = {key: {key} for key in sets_by_key}
    for (a, left), (b, right) in combinations(sets_by_key.items(), 2):
        if (
            left
            and clusters[a] is not clusters[b]
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in clusters.items()}
