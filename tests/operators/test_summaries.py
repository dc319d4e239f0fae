"""Tests for ranking, sessionization, text concatenation, frequent values and clustering."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoptally.operators.clustering import cluster_by_terms
from hoptally.operators.concat import concat_segments, merge_segments
from hoptally.operators.ranking import latest_per_key, top_k
from hoptally.operators.sessions import merge_sessions
from hoptally.operators.sketches import approx_frequent_values
from hoptally.sources.tables import literal_table
from tests.support import at, to_multiset, get_physical_plan

SPAN_SCHEMA = "user INT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, turns BIGINT"


@pytest.mark.parametrize("k", [3, 1500], ids=["limited by Spark", "salted"])
def test_top_k_keeps_highest_ranked_rows_per_group(spark, k):
    df = spark.range(8002).selectExpr("if(id < 2, NULL, 'hot') AS key", "id")
    expected = [
        (None, 1, 1),
        (None, 0, 2),
        *(("hot", 8002 - rank, rank) for rank in range(1, k + 1)),
    ]
    assert to_multiset(top_k(df, ["key"], [F.desc("id")], k)) == to_multiset(expected)


def test_top_k_limits_groups_before_shuffle(spark):
    plan = get_physical_plan(
        top_k(spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3)
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_latest_per_key_breaks_ties_and_keeps_null_values(spark):
    updates = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 0, 0, "x"),
        (None, 0, 0, "x"),
    ]
    df = literal_table(spark, updates, "key STRING, time INT, id INT, value STRING")
    assert to_multiset(latest_per_key(df, ["key"], ["time", "id"])) == to_multiset(
        [("a", 2, 2, None), (None, 0, 0, "x")]
    )
    assert to_multiset(latest_per_key(df, [], ["time", "id"])) == to_multiset(
        [("a", 2, 2, None)]
    )


def test_sessionization_matches_sequential_scan(spark):
    rng, times = random.Random(3), [0]
    for _ in range(400):
        times.append(times[-1] + rng.choice([0, 1, 150, 299, 300, 301, 600]))
    sessions = []
    for time in times:
        if not sessions or time - sessions[-1][-1] > 300:
            sessions.append([])
        sessions[-1].append(time)
    spans_df = literal_table(
        spark, [(1, at(time), at(time), 1) for time in times], SPAN_SCHEMA
    ).repartition(3)
    assert to_multiset(merge_sessions(spans_df, "user", 300)) == to_multiset(
        (1, at(s[0]), at(s[-1]), len(s)) for s in sessions
    )


def test_long_session_merges_overlapping_events_and_events_within_gap(spark):
    spans = [
        (1, at(0), at(5000), 20),
        (1, at(1000), at(1000), 1),
        (1, at(5300), at(5300), 1),
    ]
    assert to_multiset(
        merge_sessions(literal_table(spark, spans, SPAN_SCHEMA), "user", 300)
    ) == to_multiset([(1, at(0), at(5300), 22)])


def test_texts_are_concatenated_in_order_across_segments(spark):
    df = (
        spark.range(-20, 20)
        .selectExpr("0 AS key", "id", "if(id % 3 = 0, '', string(id)) AS text")
        .repartition(3)
    )
    segments_df = concat_segments(
        df, "key", F.shiftright("id", 2), ["id"], F.col("text")
    )
    expected = ",".join("" if n % 3 == 0 else str(n) for n in range(-20, 20))
    assert merge_segments(segments_df, "key").collect() == [(0, expected, 40)]


def test_frequent_values_meet_error_bounds_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(5)
    values = [str(int(rng.paretovariate(0.25))) for _ in range(60_000)]
    counts = Counter(values)
    df = literal_table(spark, [(value,) for value in [*values, None]], "value STRING")
    assert len(counts) > 10 / 0.002
    estimates = dict(
        approx_frequent_values(df, "value", share=0.01, error=0.002).collect()
    )
    assert {value for value, n in counts.items() if n >= 600} <= set(estimates)
    assert all(
        counts[value] >= 480 and 0 <= n - counts[value] < 120
        for value, n in estimates.items()
    )


@pytest.mark.parametrize("items", [40, 1000, 3000])
def test_recovers_synthetic_clusters_regardless_of_item_count(spark, items):
    df = spark.range(10 * items).selectExpr(
        "id div 10 AS item",
        "item % 5 * 100 + pmod(hash(id), 20) AS term",
        "double(1 + item) AS weight",
    )
    cluster_counts_df = (
        cluster_by_terms(df, "item", "term", "weight", k=5)
        .groupBy(F.col("item") % 5, "cluster")
        .count()
    )
    assert to_multiset(cluster_counts_df.select("cluster", "count")) == to_multiset(
        (cluster, items // 5) for cluster in range(5)
    )
