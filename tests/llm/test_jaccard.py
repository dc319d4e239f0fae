from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hoptally.llm.batches import RaggedArray, mix64
from hoptally.llm.similarity.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hoptally.llm.similarity.links import find_similar_components
from hoptally.llm.similarity.prefixes import prefix_signatures
from hoptally.sources.tables import literal_table
from tests.llm.support import (
    assert_columns_preserved,
    components,
    documents,
    apply_random_edits,
    prose,
    shingles,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def compute_signatures(sets, percent, class_limits):
    """For each set, map its prefix signatures to the maximum set size each can match."""
    token_counts = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        [token for token in tokens if token_counts[token] > 1] for tokens in sets
    ]
    flat_tokens = [token for tokens in shared_tokens for token in tokens]
    hashes = RaggedArray(
        mix64(np.array(flat_tokens)), np.array(list(map(len, shared_tokens)))
    )
    sizes = np.array(list(map(len, sets)))
    frequencies = np.array([token_counts[token] for token in flat_tokens])
    signatures = defaultdict(dict)
    for set_index, signature, max_size in zip(
        *prefix_signatures(hashes, frequencies, sizes, percent, class_limits)
    ):
        signatures[set_index][signature] = max(
            max_size, signatures[set_index].get(signature, 0)
        )
    return signatures


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
@pytest.mark.parametrize("class_limits", [(1000,), (1,), (0, 0), (8, 20), (4, 10, 25)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, class_limits):
    rng, sets = Random(percent), []
    for size in (1, 2, 3, 5, 9, 16, 31, 64, 130):
        base = rng.sample(range(400), size)
        sets += [
            {*base[rng.randint(0, size // 5) :], *rng.sample(range(400), n % 3)}
            for n in range(12)
        ]
    signatures = compute_signatures(sets, percent, class_limits)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if 100 * len(left & right) >= percent * len(left | right):
            assert any(
                max_size >= len(right) and signatures[j].get(key, 0) >= len(left)
                for key, max_size in signatures[i].items()
            )


def test_combinations_are_more_selective_than_single_shingles_and_grow_linearly():
    rng = Random(0)
    sets = [set(rng.sample(range(2000), 200)) for _ in range(100)]

    def count_candidate_pairs(class_limits):
        signatures = compute_signatures(sets, 85, class_limits)
        return sum(
            not signatures[i].keys().isdisjoint(signatures[j])
            for i, j in combinations(range(len(sets)), 2)
        )

    assert 3 * count_candidate_pairs((0, 0)) < count_candidate_pairs((1000,))
    assert len(compute_signatures([set(range(50_000))] * 2, 85, (0, 0))[0]) < 50_000


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 85, class_limits=(3, 12), block_shingles=600),
        JaccardJoinConfig(2, 50, (2, 4), 2000),
    ],
    ids=["usual", "small blocks", "low threshold"],
)
def test_connected_components_match_brute_force(spark, without_broadcast, join):
    texts = [
        apply_random_edits(prose(size, size), n % 7, n)
        for size in (12, 60, 125, 260)
        for n in range(1, 50)
    ]
    texts += [prose(100, "passage") + prose(n, n) for n in range(0, 40, 2)]
    for step in range(40):
        texts.append(
            apply_random_edits(texts[-1] if step else prose(150, "chain"), 2, step)
        )
    texts = [" ".join(words) for words in Random(0).sample(texts, len(texts))]
    sets = {
        doc_id: shingles(text, join.shingle_words) for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in components(sets, join.percent).items()
    ]
    assert to_multiset(
        group_near_duplicates(documents(spark, texts).repartition(3), join).drop("text")
    ) == to_multiset(expected)


def test_finds_cross_block_edges_when_pivot_has_no_matches(spark):
    rows = [
        (node, 10, [*range(node // 2 * 20, node // 2 * 20 + 9), -node])
        for node in range(1, 60)
    ]
    sets_df = literal_table(
        spark, rows, "node BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )
    members_df = sets_df.selectExpr("1L AS pivot", "node", "size")
    labels = dict(
        find_similar_components(
            members_df, sets_df, percent=80, block_shingles=50
        ).collect()
    )
    assert set(labels) == set(range(2, 60)) and len(set(labels.values())) == 29
    assert all(labels[node] == labels[node + 1] for node in range(2, 60, 2))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = prose(300_000, "long")
    rows = [
        *[(5, " ".join(words)), (6, " ".join(words[:20])), (7, " ".join(words[4:]))],
        *[
            (8, "Hi there"),
            (8, "Hi there"),
            (9, "hi\nTHERE"),
            (None, "hi there"),
            (9, generate_text(9, 0)),
        ],
        *[(10, None), (11, None), (12, " "), (None, "nameless"), (13, "É"), (14, "é")],
        *[
            (16, " ".join(long_text)),
            (15, " ".join(apply_random_edits(long_text, 500, 0))),
        ],
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id", "first")
    config = JaccardJoinConfig(4, 85)
    grouped_df = group_near_duplicates(docs_df, config)
    assert_columns_preserved(grouped_df)
    component_ids = [5, 5, 7, 8, 8, 8, 8, 9, 10, 11, 12, None, 13, 14, 15, 15]
    assert to_multiset(grouped_df.select("doc_id", "component_id")) == to_multiset(
        zip((doc_id for doc_id, _ in rows), component_ids)
    )

    deduped_df = drop_near_duplicates(docs_df, config)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        {
            row
            for row, component_id in zip(rows, component_ids)
            if row[0] == component_id
        }
    )
