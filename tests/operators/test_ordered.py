import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoptally.operators.ordered import OrderedGroups, as_of_join
from hoptally.sources.tables import literal_table
from tests.support import to_multiset, settings


@pytest.fixture
def several_ranges(spark):
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.fixture
def events(spark):
    """Return events with half the rows on key 0, tied times, and values so sparse that some ranges are all null."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, rng.randrange(1, 9)]),
            rng.randrange(20),
            n,
            n if rng.random() < 0.02 else None,
        )
        for n in range(600)
    ]
    return literal_table(
        spark, rows + rows[:40], "key INT, time INT, id INT, value INT"
    )


@pytest.mark.parametrize(
    "rows_per_window", [0, 100, 1000], ids=["all large", "one large", "none large"]
)
def test_running_values_match_native_window_functions(
    events, several_ranges, rows_per_window
):
    ordered_groups = (
        OrderedGroups.of(
            events, ["key"], ["time", "id"], rows_per_window=rows_per_window
        )
        .with_previous("previous", F.col("value"))
        .with_running_count("odd_so_far", F.col("previous") % 2 == 1)
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = (
        events.distinct()
        .withColumn(
            "previous",
            F.last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("odd_so_far", F.count_if(F.col("previous") % 2 == 1).over(window))
    )
    assert to_multiset(
        ordered_groups.rows().select(*expected_df.columns)
    ) == to_multiset(expected_df)


def test_skewed_group_is_split_into_multiple_ranges(events, several_ranges):
    range_counts_df = (
        OrderedGroups.of(events, ["key"], ["time", "id"], rows_per_window=100)
        .large.groupBy("_range")
        .count()
    )
    assert max(row["count"] for row in range_counts_df.collect()) < 60


def test_rows_are_ranked_globally_without_group_keys(events, several_ranges):
    ranked_df = (
        OrderedGroups.of(events, [], ["id"])
        .with_running_count("rank", F.lit(True))
        .rows()
    )
    assert to_multiset(ranked_df.select("id", "rank")) == to_multiset(
        (n, n + 1) for n in range(600)
    )


def test_as_of_join_matches_latest_version_at_or_before_event(spark):
    versions = [("a", 10, 7), ("a", 10, 9), ("a", 20, 1), ("b", 99, 5)]
    events = [
        ("a", 9, 1),
        ("a", 10, 2),
        ("a", 19, 3),
        ("a", 19, 3),
        ("a", 50, 4),
        ("b", 50, 5),
        ("c", 50, 6),
    ]
    joined_df = as_of_join(
        literal_table(spark, events, "key STRING, asked INT, event_id INT"),
        literal_table(spark, versions, "key STRING, sent INT, version_id INT"),
        "key",
        ("asked", "event_id"),
        ("sent", "version_id"),
    )
    assert to_multiset(joined_df.select("event_id", "version_id")) == to_multiset(
        enumerate([None, 9, 9, 1, None, None], 1)
    )
