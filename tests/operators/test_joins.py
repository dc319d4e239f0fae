import pytest
from pyspark.sql import functions as F

from hoptally.operators.groups import split_by_group_size
from hoptally.operators.joins import SALT, BucketedCopy, Salting, lookup_join
from hoptally.operators.partitioning import task_count
from tests.support import to_multiset, get_physical_plan, settings


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("id div 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, without_broadcast, how):
    assert to_multiset(lookup_join(rows, table, ["key"], how)) == to_multiset(
        rows.join(table, "key", how)
    )


def test_salting_distributes_hot_and_null_keys_evenly_for_identical_rows(spark, rows):
    salt_counts_df = (
        Salting.of(rows, ["key"]).deal(rows.drop("id")).groupBy("key", SALT).count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 1.2 * 2000 / task_count(
        spark
    )


def test_small_table_is_broadcast_without_salting(rows, table):
    plan = get_physical_plan(lookup_join(rows, table, ["key"]))
    assert "BroadcastHashJoin" in plan and SALT not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_left_side_filters_large_table_before_shuffle(spark, table, how):
    small_df = spark.range(-3, 4).selectExpr("nullif(id div 2 * 700, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = lookup_join(small_df, table, ["key"], how)
        assert "LeftSemi, BuildRight" in get_physical_plan(
            joined_df
        ) and SALT not in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(small_df.join(table, "key", how))


def test_large_table_is_not_broadcast(rows, table, without_broadcast):
    assert "Broadcast" not in get_physical_plan(lookup_join(rows, table, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_lookup_matches_plain_join_and_salts_hot_keys(
    spark, rows, table, without_broadcast, how
):
    table = table.union(spark.sql("SELECT NULL, -1"))
    joined_df = lookup_join(
        rows, table, ["key"], how, bucketed=BucketedCopy(table, ["key"])
    )
    assert SALT in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(rows.join(table, "key", how))


def test_bucketed_lookup_handles_empty_input_on_either_side(
    rows, table, without_broadcast
):
    for left_df, right_df in [(rows.limit(0), table), (rows, table.limit(0))]:
        joined_df = lookup_join(
            left_df, right_df, ["key"], bucketed=BucketedCopy(right_df, ["key"])
        )
        assert to_multiset(joined_df) == to_multiset(
            left_df.join(right_df, "key", "left")
        )


def test_buckets_are_written_only_for_large_inputs_and_leave_catalog_unchanged(
    spark, rows, table
):
    tables_before = spark.catalog.listTables()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        bucketed = BucketedCopy(table, ["key"])
        assert not lookup_join(
            rows.limit(3), table, ["key"], bucketed=bucketed
        ).inputFiles()
        assert lookup_join(rows, table, ["key"], bucketed=bucketed).inputFiles()
    assert spark.catalog.listTables() == tables_before


def test_groups_are_split_exactly_at_size_limit(rows):
    non_null_df = rows.dropna()
    small_df, large_df = split_by_group_size(non_null_df, ["key"], limit=1999)
    assert to_multiset(small_df.select("id")) == to_multiset(
        non_null_df.where("key != 0").select("id")
    )
    assert to_multiset(large_df.select("id")) == to_multiset(
        non_null_df.where("key = 0").select("id")
    )
    assert split_by_group_size(non_null_df, ["key"], limit=2000)[1] is None
