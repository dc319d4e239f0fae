"""All graph messages in this module, including malformed ones, are synthetic test data."""

import json
from itertools import count

import pytest
from pyspark.sql import functions as F

from hoptally.plans.distances.changes import (
    DISTANCE_SCHEMA,
    delete_keys,
    merge_changes,
    upsert_rows,
)
from hoptally.plans.networks.distances import (
    compute_current_distances,
    refresh_distances,
    compute_repair_changes,
)
from hoptally.plans.networks.messages import encode_messages
from hoptally.sources.scratch import scratch_name
from hoptally.sources.stored_table import StoredTable
from hoptally.sources.tables import load_table, table_path
from tests.odd_tables import graph_body
from tests.support import at, to_multiset, read_part_files, create_input_df


def messages(spark, *graphs, first=0):
    rows = [(n, at(n), 1, graph_body(graph)) for n, graph in enumerate(graphs, first)]
    return create_input_df(spark, "route_messages", rows)


def collect_distances(distances_df):
    return {
        (row.source, row.destination): row.distance for row in distances_df.collect()
    }


@pytest.fixture
def stored(spark, tmp_path, odd_tables):
    seed_path = table_path(odd_tables, "stored_distances")
    return StoredTable.open(
        spark,
        scratch_name("paths"),
        str(tmp_path / "stored"),
        DISTANCE_SCHEMA,
        seed_path,
    )


@pytest.mark.parametrize(
    ("graph", "cities", "expected"),
    [
        (
            "A->B,B->C,A->D",
            4,
            {"AA": 0, "AB": 1, "AC": 2, "AD": 1, "BC": 1, "BD": -1, "DC": -1},
        ),
        ("A->B,A->C,B->E,C->D,D->E", 5, {"AE": 2}),
        ("A->B,B->C,C->A", 3, {"AC": 2, "CA": 1}),
        ("A->A,A->B,A->B", 2, {"AA": 0, "AB": 1}),
        ("A->B, B->C", 4, {"AC": -1}),
    ],
    ids=["tree", "shortcut", "cycle", "loop and repeat", "no trimming"],
)
def test_computes_distances_for_known_graphs(spark, graph, cities, expected):
    distances = collect_distances(compute_current_distances(messages(spark, graph)))
    assert len(distances) == cities**2
    assert {pair: distances[tuple(pair)] for pair in expected} == expected


def test_refresh_removes_stale_rows_and_quarantines_malformed_graphs(spark, tmp_path):
    def refresh(*graphs):
        messages_df = messages(spark, *graphs, first=next(start_ids))
        return collect_distances(
            refresh_distances(messages_df, str(tmp_path), table_name)
        )

    table_name = scratch_name("paths")
    malformed_graphs = ["", "A->B,", "A", "A->B->C"]
    start_ids = count(step=10)
    refresh("A->B")
    expected = {("X", "X"): 0, ("X", "Y"): 1, ("Y", "X"): -1, ("Y", "Y"): 0}
    assert (
        refresh("X->Y")
        == refresh(*malformed_graphs)
        == collect_distances(spark.table(table_name))
        == expected
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "malformed")).select(
        "body", "reason"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (graph_body(graph), "bad_edge") for graph in malformed_graphs
    )


def test_late_message_does_not_overwrite_newer_graph(spark, tmp_path):
    latest_df = refresh_distances(
        messages(spark, "A->B", first=5), str(tmp_path), scratch_name("paths")
    )
    expected_distances = collect_distances(latest_df)
    expected_files = latest_df.inputFiles()
    refreshed_df = refresh_distances(
        messages(spark, "X->Y", first=4), str(tmp_path), scratch_name("paths")
    )
    assert (collect_distances(refreshed_df), refreshed_df.inputFiles()) == (
        expected_distances,
        expected_files,
    )


@pytest.mark.parametrize("apply_changes", [upsert_rows, delete_keys, merge_changes])
def test_applying_changes_is_idempotent(spark, odd_tables, stored, apply_changes):
    changes_df = load_table(spark, odd_tables, "distance_changes")
    initial_rows = to_multiset(stored.read())
    assert (
        initial_rows
        != to_multiset(apply_changes(stored, changes_df))
        == to_multiset(apply_changes(stored, changes_df))
    )


def test_merging_repair_changes_matches_refresh(spark, odd_tables, stored, tmp_path):
    messages_df = load_table(spark, odd_tables, "route_messages")
    repairs_df = compute_repair_changes(messages_df, stored.read()).withColumns(
        {"changed_at": F.lit(0), "change_id": F.lit(0)}
    )
    seed_path = table_path(odd_tables, "stored_distances")
    refreshed_df = refresh_distances(
        messages_df, str(tmp_path / "refreshed"), scratch_name("paths"), seed_path
    )
    assert to_multiset(merge_changes(stored, repairs_df)) == to_multiset(refreshed_df)
    assert compute_repair_changes(messages_df, stored.read()).count() == 0


def test_distances_round_trip_through_encoded_messages(spark, tmp_path):
    distances_df = compute_current_distances(messages(spark, 'a"\\->é\n,é\n->, ->a"\\'))
    encode_messages(distances_df, str(tmp_path))
    backup = json.loads(read_part_files(tmp_path))
    replayed_df = create_input_df(
        spark, "route_messages", [(1, at(0), backup["network_id"], backup["body"])]
    )
    assert to_multiset(compute_current_distances(replayed_df)) == to_multiset(
        distances_df
    )
