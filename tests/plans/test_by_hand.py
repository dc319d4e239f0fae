"""Test reports against manually computed results on small tables. All rows are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hoptally.cli import discover_queries
from hoptally.functions.draws import hashed_draws
from hoptally.plans.routes.neighbors import (
    SEGMENT_BITS,
    build_adjacency_lists,
    neighbor_segments,
)
from tests.odd_tables import graph_body
from tests.support import at, to_multiset, create_input_df, settings, write_tables
from tests.test_queries import run_checks_in_parallel


def order(
    product_name,
    category,
    price,
    payment_method,
    city="Ash",
    day=date(2023, 1, 5),
    quantity=2,
):
    return (
        1,
        1,
        product_name,
        category,
        price,
        day,
        quantity,
        city,
        payment_method,
        "Delivered",
    )


def question(question_id, offset_seconds, source, destination):
    return (
        question_id,
        at(offset_seconds),
        None,
        1,
        f"What is the distance from {source} to {destination}?",
        None,
    )


TABLES = {
    "order_sheet": [
        order("Radio", "Electronics", 400.0, "PayPal"),
        order(
            "Radio", "Electronics", 500.0, "PayPal", day=date(2023, 1, 31), quantity=1
        ),
        order("Lamp", "Electronics", 350.0, "PayPal", day=date(2023, 2, 1)),
        order("Clock", "Electronics", 300.0, "PayPal"),
        order("Ball", "Toys", None, "Cash"),
    ],
    "route_links": [
        (n, *link) for n, link in enumerate(["AB", "AC", "BD", "CD", "DA", "BC"])
    ],
    "trip_requests": [(1, "A", "D"), (2, "B", "A"), (3, "A", "A"), (4, "A", "Z")],
    "route_messages": [
        (1, at(10), 1, graph_body("A->B,B->C")),
        (2, at(20), 1, graph_body("A->B,B->C,C->A")),
    ],
    "stored_distances": [(1, "A", "B", 1)],
    "chat_questions": [
        question(1, 5, "A", "B"),
        question(2, 15, "C", "B"),
        question(3, 20, "C", "B"),
        question(4, 30, "A", "Z"),
    ],
    "corpus_lines": [
        (1, 1, at(0), "Cat, the cat"),
        (2, 1, at(0), "dog"),
        (3, 1, at(0), ""),
        (4, 1, at(0), "dog dog"),
    ],
    "documents": [
        (1, "The sun\nand the SUN, a moon", "en"),
        (2, "Straße STRASSE", "de"),
    ],
}
FIRST_LINE_DRAWS = int((hashed_draws("42", 10_000)(2) == 0).sum())

EXPECTED = {
    "orders_filter_funnel": [
        ("pass", "pass", "pass", 3),
        ("pass", "fail", "pass", 1),
        ("fail", "missing", "fail", 1),
    ],
    "filtered_revenue_by_city_month": [
        ("Ash", date(2023, 1, 1), 2, 1, 1300),
        ("Ash", date(2023, 2, 1), 1, 1, 700),
    ],
    "orders_top_products": [
        ("Electronics", 1, "Radio", 2),
        ("Electronics", 2, "Clock", 1),
        ("Electronics", 3, "Lamp", 1),
        ("Toys", 1, "Ball", 1),
    ],
    "two_hop_neighbors": [("A", "D", 2, "B"), ("B", "A", 1, "D")],
    "trip_link_load": [("A", "B", 1), ("B", "D", 2), ("D", "A", 1)],
    "city_closeness": [(1, city, 2, 2, 1.5) for city in "ABC"],
    "network_distance_histogram": [(1, hops, 3) for hops in range(3)],
    "distance_diff_between_graphs": [
        (1, "B", "A", -1, 2),
        (1, "C", "A", -1, 1),
        (1, "C", "B", -1, 2),
    ],
    "answers_as_of_question_time": [
        (1, None, None),
        (2, 1, -1),
        (3, 2, 2),
        (4, 2, None),
    ],
    "top_unanswered_pairs": [(1, 1, "C", "B", 2), (1, 2, "A", "Z", 1)],
    "sample_vs_full_top_words": [
        (1, "cat", 1, 2, 1, 2 * FIRST_LINE_DRAWS),
        (1, "dog", 2, 1, 2, 10_000 - FIRST_LINE_DRAWS),
    ],
    "top_words_per_corpus": [(1, 1, "cat", 2, 2 / 3), (1, 2, "dog", 1, 1 / 3)],
    "document_top_words_by_language": [
        ("en", 1, "sun", 2, 1),
        ("en", 2, "moon", 1, 1),
        ("de", 1, "strasse", 2, 1),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)


def test_reports_match_manually_computed_results(subtests, spark, tables):
    def check_report(query_name):
        assert to_multiset(
            discover_queries()[query_name](spark, tables)
        ) == to_multiset(EXPECTED[query_name])

    run_checks_in_parallel(subtests, EXPECTED, check_report)


def test_hub_segments_span_partitions_and_concatenate_to_adjacency_list(spark):
    links_df = create_input_df(
        spark,
        "route_links",
        [(n << SEGMENT_BITS - 2, "Hub", str(n)) for n in reversed(range(60))],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = sorted(
            neighbor_segments(links_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(segments) == 15 and len({segment.task for segment in segments}) > 1
    expected = ",".join(map(str, range(60)))
    assert (
        ",".join(segment.text for segment in segments)
        == build_adjacency_lists(links_df).first().neighbors
        == expected
    )
