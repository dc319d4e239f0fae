"""Test queries against their DuckDB reference SQL on typical and edge-case tables, and check empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoptally.cli import discover_queries
from hoptally.plans.chatbot import sql as chatbot
from hoptally.plans.distances import sql as distances
from hoptally.plans.networks import sql as networks
from hoptally.plans.orders import sql as orders
from hoptally.plans.registers import sql as registers
from hoptally.plans.roles import sql as roles
from hoptally.plans.routes import sql as routes
from hoptally.plans.words import sql as words
from hoptally.streaming import sql as streams
from tests.support import assert_matches_sql

QUERIES = discover_queries()

EXPECTED = {
    "orders": {
        "filter_orders_export": orders.EXPORTED_RECORDS,
        "filter_orders_in_input_order": orders.EXPORTED_IN_INPUT_ORDER,
        "orders_csv_export": orders.ORDERS_AFTER_CSV_ROUND_TRIP,
        "orders_export_by_segment": orders.SEGMENT_MANIFEST,
        "orders_csv_ingest": orders.INGESTED_RECORDS,
        "orders_csv_infer_types": orders.INFERRED_TYPES,
        "orders_merge_csv_files": orders.MERGED_ORDERS,
        "orders_filter_funnel": orders.FILTER_FUNNEL,
        "filtered_revenue_by_city_month": orders.REVENUE_BY_CITY_MONTH,
        "orders_top_products": orders.TOP_PRODUCTS,
    },
    "words": {
        "sampled_top_words": words.SAMPLED_TOP_WORDS,
        "sampled_top_words_many_seeds": words.TOP_WORDS_PER_SEED,
        "sample_vs_full_top_words": words.SAMPLE_VS_FULL_RANKING,
        "sample_lines_with_replacement": words.SAMPLED_LINES,
        "number_corpus_lines": words.NUMBERED_LINES,
        "tokenize_lines": words.TOKENIZED_LINES,
        "word_frequencies_ranked": words.RANKED_VOCABULARY,
        "top_words_per_corpus": words.TOP_WORDS_PER_CORPUS,
        "document_top_words_by_language": words.TOP_WORDS_PER_LANGUAGE,
    },
    "networks": {
        "refresh_distance_table": networks.REFRESHED_DISTANCES,
        "validate_route_messages": networks.CHECKED_MESSAGES,
        "parse_route_edges": networks.PARSED_EDGES,
        "encode_route_messages": networks.ENCODED_MESSAGES,
        "all_pairs_paths_table": networks.SHORTEST_PATHS,
        "network_distance_histogram": networks.DISTANCE_HISTOGRAM,
        "city_closeness": networks.CITY_CLOSENESS,
        "distance_diff_between_graphs": networks.CHANGED_DISTANCES,
        "audit_stored_distances": networks.AUDIT_COUNTS,
        "distance_repair_changes": networks.REPAIR_CHANGES,
    },
    "distances": {
        "distances_upsert": distances.AFTER_PUTS,
        "distances_delete_keys": distances.AFTER_DELETES,
        "distances_merge_changes": distances.AFTER_ALL_CHANGES,
    },
    "routes": {
        "adjacency_lists": routes.NEIGHBOR_LISTS,
        "neighbor_segments": routes.NEIGHBOR_SEGMENTS,
        "vertex_degrees": routes.CITY_DEGREES,
        "two_hop_neighbors": routes.SECOND_NEIGHBORS,
        "trip_distances": routes.TRIP_DISTANCES,
        "trip_shortest_paths": routes.TRIP_PATHS,
        "trip_link_load": routes.LINK_LOAD,
        "order_city_distance_matrix": routes.BUSIEST_CITY_MATRIX,
        "nearest_hub": routes.NEAREST_HUBS,
        "order_delivery_hops": routes.ORDERS_BY_HUB_DISTANCE,
        "route_components": routes.WEAK_COMPONENTS,
        "route_round_trip_groups": routes.STRONG_COMPONENTS,
    },
    "chatbot": {
        "answer_distance_questions": chatbot.ANSWERS,
        "refresh_and_answer_questions": chatbot.ANSWERS_AFTER_REFRESH,
        "top_unanswered_pairs": chatbot.TOP_UNANSWERED_PAIRS,
        "answers_as_of_question_time": chatbot.ANSWERS_AS_OF,
    },
    "registers": {
        "register_current_values": registers.CURRENT_VALUES,
        "register_request_replies": registers.REQUEST_REPLIES,
        "register_value_history": registers.VALUE_HISTORY,
        "decode_register_writes": registers.DECODED_WRITES,
    },
    "roles": {
        "resolve_instance_roles": roles.RESOLVED_ROLES,
        "role_usage_documents": roles.ROLE_DOCUMENTS,
    },
    "streams": {
        "stream_filter_orders": streams.EXPORTED_RECORDS,
        "stream_word_counts": streams.WORD_COUNTS,
        "stream_daily_top_words": streams.DAILY_TOP_WORDS,
        "stream_register_values": streams.REGISTER_VALUES,
        "stream_register_traffic": streams.HOURLY_TRAFFIC,
        "stream_answer_questions": streams.QUESTION_ANSWERS,
        "stream_question_sessions": streams.QUESTION_SESSIONS,
        "stream_distance_refresh": streams.CURRENT_DISTANCES,
        "stream_distance_changes": streams.CHANGED_TABLE,
        "stream_origin_distances": streams.ORIGIN_DISTANCES,
    },
}


def run_checks_in_parallel(subtests, names, check):
    """Run the checks concurrently, since a single query leaves most cores idle on tables this small."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def compare_with_sql(subtests, spark, data_dir, sql):
    run_checks_in_parallel(
        subtests,
        sql,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, data_dir), sql[name], data_dir
        ),
    )


@pytest.mark.parametrize("subject", EXPECTED)
def test_typical_tables(subtests, spark, small_tables, subject):
    compare_with_sql(subtests, spark, small_tables, EXPECTED[subject])


@pytest.mark.parametrize("subject", EXPECTED)
def test_edge_case_tables_without_broadcast(
    subtests, spark, odd_tables, without_broadcast, subject
):
    compare_with_sql(subtests, spark, odd_tables, EXPECTED[subject])


def test_empty_tables(subtests, spark, empty_tables):
    def check(name):
        expected_rows = [(None, 0, 0)] if name == "approx_vocabulary_size" else []
        assert QUERIES[name](spark, empty_tables).collect() == expected_rows

    run_checks_in_parallel(subtests, QUERIES, check)
