"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hoptally.cli import discover_queries
from hoptally.functions.json_fields import json_member
from tests.support import get_physical_plan

QUERIES = discover_queries()


def test_orders_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    result_df = QUERIES["filtered_revenue_by_city_month"](spark, small_tables)
    scan_metadata = (
        result_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    for predicate in (
        "EqualTo(category,Electronics)",
        "GreaterThan(price,300.0)",
        "EqualTo(payment_method,PayPal)",
    ):
        assert predicate in scan_metadata.apply("PushedFilters")
    assert "product_name" not in scan_metadata.apply("ReadSchema")


@pytest.mark.parametrize(
    "name",
    [
        "number_corpus_lines",
        "top_words_per_corpus",
        "register_request_replies",
        "register_value_history",
    ],
)
def test_unskewed_groups_are_shuffled_by_key_once_and_stay_in_the_jvm(
    spark, small_tables, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize("name", ["parse_route_edges", "register_request_replies"])
def test_json_body_is_parsed_once(spark, small_tables, name):
    single_parse_plan = get_physical_plan(
        spark.range(1).select(
            json_member(F.col("id").cast("string"), "key").alias("member")
        )
    )
    assert get_physical_plan(QUERIES[name](spark, small_tables)).count(
        "from_json"
    ) == single_parse_plan.count("from_json")


@pytest.mark.parametrize(
    "name",
    [
        "audit_stored_distances",
        "answer_distance_questions",
        "order_city_distance_matrix",
        "two_hop_neighbors",
    ],
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, small_tables, without_broadcast, name
):
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(QUERIES[name](spark, small_tables))
    )
