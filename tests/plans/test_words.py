import random
from collections import Counter, defaultdict
from itertools import takewhile

import pytest

from hoptally.plans.words import queries
from hoptally.plans.words.counts import rank_vocabulary
from hoptally.plans.words.sampled import rank_sampled_words
from hoptally.plans.words.themes import fit_topic_model
from hoptally.sources.tables import load_table
from tests.brute_force import top_k_words, word_counts
from tests.support import (
    to_multiset,
    read_part_files,
    create_input_df,
    read_rows,
    settings,
)

TABLE_FIXTURES = pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])


def read_lines_by_corpus(data_dir):
    corpora = defaultdict(list)
    for _, corpus_id, line in sorted(
        read_rows(data_dir, "corpus_lines", "line_id", "corpus_id", "line")
    ):
        corpora[corpus_id].append(line)
    return corpora


def create_corpus_df(spark, corpora):
    rows = [
        (corpus_id, None, line)
        for corpus_id, lines in corpora.items()
        for line in lines
    ]
    return create_input_df(
        spark, "corpus_lines", [(line_id, *row) for line_id, row in enumerate(rows)]
    )


def mersenne_twister_top_k(lines, seed, sample_size, k, population=None):
    rng, counts = random.Random(seed), Counter()
    sampled_lines = Counter(
        lines[rng.randrange(population or len(lines))]
        for _ in range(sample_size if lines else 0)
    )
    for line, frequency in sampled_lines.items():
        counts.update({word: n * frequency for word, n in word_counts([line]).items()})
    return top_k_words(counts, k)


@TABLE_FIXTURES
def test_mersenne_twister_ranking_matches_python_random(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (corpus_id, *row)
        for corpus_id, lines in read_lines_by_corpus(data_dir).items()
        for row in mersenne_twister_top_k(
            list(takewhile(bool, lines)), "42", 10_000, 20
        )
    ]
    assert to_multiset(
        queries.sampled_top_words_twister_draws(spark, data_dir)
    ) == to_multiset(expected)


def test_samples_from_fixed_population_and_writes_only_words(spark, tmp_path):
    lines = [f"w{n % 7} line{n}" for n in range(60)]
    rank_sampled_words(
        create_corpus_df(spark, {5: lines}),
        str(tmp_path),
        "user 9",
        40,
        9,
        "twister",
        population=50,
    )
    expected = [
        word
        for _, word, _ in mersenne_twister_top_k(lines, "user 9", 40, 9, population=50)
    ]
    assert read_part_files(tmp_path / "words/corpus_id=5").splitlines() == expected


def test_raises_when_population_exceeds_input_size(spark, tmp_path):
    with pytest.raises(Exception, match="past the end of an input of 2 rows"):
        rank_sampled_words(
            create_corpus_df(spark, {1: ["x y", "z"]}), str(tmp_path), population=50_000
        )


def test_vocabulary_is_written_in_rank_order_across_part_files(
    spark, small_tables, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = rank_vocabulary(
            load_table(spark, small_tables, "corpus_lines"), str(tmp_path)
        ).collect()
    counts = word_counts(
        line for lines in read_lines_by_corpus(small_tables).values() for line in lines
    )
    assert sorted(ranked_rows) == top_k_words(counts, len(counts))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_part_files(tmp_path).split() == [
        row.word for row in sorted(ranked_rows)
    ]


@TABLE_FIXTURES
def test_frequent_word_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = word_counts(
        line for lines in read_lines_by_corpus(data_dir).values() for line in lines
    )
    estimates = dict(queries.approx_frequent_words(spark, data_dir).collect())
    total = counts.total()
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= set(estimates)
    assert all(counts[word] >= 0.0008 * total for word in estimates)
    assert all(abs(counts[word] - n) <= 0.0002 * total for word, n in estimates.items())


@TABLE_FIXTURES
def test_vocabulary_sizes_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = {
        corpus_id: word_counts(lines)
        for corpus_id, lines in read_lines_by_corpus(data_dir).items()
    }
    counts[None] = sum(counts.values(), Counter())
    sizes = {
        row[0]: row[1:]
        for row in queries.approx_vocabulary_size(spark, data_dir).collect()
    }
    assert sizes == {
        key: (words.total(), pytest.approx(len(words), rel=0.05))
        for key, words in counts.items()
    }


def test_topic_model_recovers_synthetic_topics_and_mixtures(spark):
    rng = random.Random(2)
    common_words = [f"common{n}" for n in range(40)]

    def generate_lines(*topics):
        topic_words = [f"{topic}{n}" for topic in topics for n in range(10)]
        return [
            " ".join(rng.choices(common_words, k=8) + rng.choices(topic_words, k=4))
            for _ in range(200)
        ]

    topic_names = ["sea", "farm", "law", "rail"]
    corpora = {
        corpus_id: generate_lines(topic_names[corpus_id % 4]) for corpus_id in range(24)
    } | {24: generate_lines("sea", "law"), 25: ["farm1 x"]}
    rows = fit_topic_model(create_corpus_df(spark, corpora), themes=4).collect()
    names_by_topic = {
        row.topic: {word.rstrip("0123456789") for word in row.top_words.split()}
        for row in rows
    }
    assert sorted(map(list, names_by_topic.values())) == sorted(
        [name] for name in topic_names
    )
    shares = {(row.corpus_id, *names_by_topic[row.topic]): row.share for row in rows}
    assert all(
        shares[corpus_id, topic_names[corpus_id % 4]] > 0.9 for corpus_id in range(24)
    )
    assert shares[24, "sea"] > 0.35 and shares[24, "law"] > 0.35
    assert shares[25, "farm"] == 1
    assert sum(shares.values()) == pytest.approx(len(corpora))


def test_topic_shares_sum_to_one_per_corpus_on_small_dataset(
    spark, small_tables, without_broadcast
):
    totals_df = (
        queries.corpus_topics(spark, small_tables).groupBy("corpus_id").sum("share")
    )
    assert dict(totals_df.collect()) == dict.fromkeys(
        read_lines_by_corpus(small_tables), pytest.approx(1)
    )


def test_corpora_without_distinctive_words_have_no_topics(spark, odd_tables):
    expected = [
        (corpus_id, None, 1.0, None) for corpus_id in read_lines_by_corpus(odd_tables)
    ]
    assert to_multiset(queries.corpus_topics(spark, odd_tables)) == to_multiset(
        expected
    )
