from collections import Counter, defaultdict
from math import floor

import numpy as np
import pytest

from hoptally.llm.mixing import (
    MixConfig,
    mix_sources,
    multivariate_hypergeometric,
    permute,
    plan_mix,
    shard_quotas,
)
from hoptally.sources.tables import literal_table
from tests.llm.support import (
    assert_columns_preserved,
    split_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

RECIPE = MixConfig(
    weights=(3, 1, 2), total_percent=150, max_epochs=2, block_words=50, shard_blocks=40
)
ROWS = [
    (n, generate_text(n * 7 % 120, n), ["a", "B", "a", "c", None, "a"][n % 6])
    for n in range(240)
]


def create_corpus_df(spark, rows=ROWS):
    return literal_table(spark, rows, "doc_id BIGINT, text STRING, source STRING")


def test_excess_from_capped_sources_is_redistributed_by_weight():
    assert RECIPE.targets("abcd", [100, 1000, 400, 500]) == [200, 1000, 800, 1000]
    assert RECIPE.targets("abc", [1000, 1000, 1000]) == pytest.approx(
        [2000, 2500 / 3, 5000 / 3]
    )
    assert MixConfig({"a": 1, None: 1}).targets(["a", "b", None], [10, 80, 0]) == [
        10,
        0,
        0,
    ]


def test_hypergeometric_mean_and_variance_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    for counts in (np.array([30, 0, 10, 60]), np.array([3, 0, 1, 6]) * 10**10):
        total, proportions = int(counts.sum()), counts / counts.sum()
        draws = np.array(
            [multivariate_hypergeometric(rng, counts, total // 4) for _ in range(3000)]
        )
        variance = (
            total // 4 * proportions * (1 - proportions) * 0.75 * total / (total - 1)
        )
        assert (draws.sum(axis=1) == total // 4).all()
        assert (abs(draws.mean(axis=0) - counts / 4) <= 0.1 * np.sqrt(variance)).all()
        assert draws.var(axis=0) == pytest.approx(variance, rel=0.12)


def test_shard_quotas_are_equal_sized_and_disjoint():
    quotas = np.array([500, 3, 0, 197])
    allocated = np.zeros(4, np.int64)
    for shard in range(7):
        offsets, counts = shard_quotas(quotas, shard, 7, seed=1)
        assert (offsets == allocated).all() and counts.sum() == 100
        allocated += counts
    assert (allocated == quotas).all()


@pytest.mark.parametrize("limit", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(limit):
    first, second = (
        permute(np.arange(limit), np.full(limit, limit), np.full(limit, key))
        for key in (5, 10**12)
    )
    assert sorted(first) == sorted(second) == list(range(limit))
    assert limit < 16 or first.tolist() != second.tolist()


def test_sources_meet_targets_exactly_regardless_of_partitioning(
    spark, without_broadcast
):
    usage = plan_mix(create_corpus_df(spark), RECIPE).usage().collect()
    assert to_multiset(usage) == to_multiset(
        plan_mix(create_corpus_df(spark, ROWS[::-1]).repartition(5), RECIPE).usage()
    )
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in ROWS
    }
    assert all(0 <= row.taken <= 2 * row.size for row in usage)

    sources = ["B", "a", "c", None]
    sizes = [
        sum(row.size for row in usage if row.source == source) for source in sources
    ]
    for source, size, target in zip(sources, sizes, RECIPE.targets(sources, sizes)):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == floor(target)


def test_mix_emits_each_word_at_most_once_per_epoch_in_shuffled_shards(spark):
    chunks = mix_sources(create_corpus_df(spark), RECIPE).collect()
    word_counts = Counter(
        (c.doc_id, c.epoch, c.first_word + n) for c in chunks for n in range(c.n_words)
    )
    assert set(word_counts.values()) == {1}
    shards = defaultdict(list)
    for chunk in chunks:
        shards[chunk.shard].append(chunk)
        assert (
            split_words(chunk.text)
            == split_words(ROWS[chunk.doc_id][1])[chunk.first_word :][: chunk.n_words]
        )
    assert len(shards) > 5
    for shard in shards.values():
        sort_keys = [(chunk.position, chunk.offset) for chunk in shard]
        assert sort_keys == sorted(set(sort_keys))
        assert sum(a.source != b.source for a, b in zip(shard, shard[1:])) > 12


def test_preserves_text_of_edge_case_rows(spark):
    rows = [
        (1, " a\tb \n c ", None),
        (1, " a\tb \n c ", None),
        (1, "same id", None),
        (None, "no id", "x"),
    ]
    rows += [
        (2, None, "x"),
        (3, "", "only empty"),
        (4, generate_text(200_000, "long"), "x"),
    ]
    mixed_df = mix_sources(
        with_clashing_columns(create_corpus_df(spark, rows), "shard", "pieces"),
        MixConfig(),
    )
    assert_columns_preserved(mixed_df)
    chunks = sorted(mixed_df.collect(), key=lambda chunk: chunk.first_word)
    assert "".join(chunk.text for chunk in chunks if chunk.doc_id == 4) == rows[-1][1]
    assert to_multiset(
        (c.doc_id, c.text, c.source) for c in chunks if c.doc_id != 4
    ) == to_multiset(rows[1:4])


def test_handles_empty_input(spark):
    assert plan_mix(create_corpus_df(spark, []), RECIPE).usage().isEmpty()
