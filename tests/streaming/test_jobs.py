"""Streaming jobs must produce the same final tables regardless of arrival order, restarts and batch replays."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hoptally.sources.replay import stream_table
from hoptally.sources.tables import load_table
from hoptally.streaming import chatbot, distances, orders, registers, sql, words
from hoptally.streaming.job import CLUSTER_DEFAULTS
from hoptally.streaming.sinks import AppendTable
from tests.odd_tables import HEADER, EDGE_CASE_TABLES, graph_body
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    create_input_df,
    get_physical_plan,
    settings,
    write_rows,
)


class StreamingJobHarness:
    """Write input batches to a landing directory and rebuild the job for each batch to simulate a restart."""

    def __init__(self, spark, folder, table, build_job, *static_dfs):
        self.inbox, self.table = folder / "inbox", table
        self.job = lambda: build_job(
            stream_table(spark, str(self.inbox), table),
            *static_dfs,
            str(folder / "job"),
        )

    def land(self, rows):
        write_rows(
            self.inbox / f"{len(list(self.inbox.glob('*')))}.parquet", self.table, rows
        )
        return self.job()

    def deliver(self, *rows):
        return to_multiset(self.land(rows).catch_up())


def inject_crash_before_commit(job):
    """Simulate a crash after a batch writes all its output but before Spark commits it."""

    def handle_batch_and_crash(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(job, handle_batch=handle_batch_and_crash).catch_up()


def distances_from_hub(links, folder):
    return distances.origin_distances(links, "Hub", folder)


JOBS = [
    (words.word_counts, sql.WORD_COUNTS, ["corpus_lines"]),
    (words.daily_top_words, sql.DAILY_TOP_WORDS, ["corpus_lines"]),
    (registers.register_values, sql.REGISTER_VALUES, ["register_requests"]),
    (registers.register_traffic, sql.HOURLY_TRAFFIC, ["register_requests"]),
    (
        chatbot.question_answers,
        sql.QUESTION_ANSWERS,
        ["chat_questions", "stored_distances"],
    ),
    (chatbot.question_sessions, sql.QUESTION_SESSIONS, ["chat_questions"]),
    (distances.distance_refresh, sql.CURRENT_DISTANCES, ["route_messages"]),
    (
        distances.distance_changes,
        sql.CHANGED_TABLE,
        ["distance_changes", "stored_distances"],
    ),
    (distances_from_hub, sql.ORIGIN_DISTANCES, ["route_links"]),
]


@pytest.mark.parametrize(
    ("build_job", "expected", "tables"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_output_is_unaffected_by_arrival_order_crashes_and_restarts(
    spark, tmp_path, odd_tables, build_job, expected, tables
):
    source_table, *static_tables = tables
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        source_table,
        build_job,
        *(load_table(spark, odd_tables, name) for name in static_tables),
    )
    rows = random.Random(4).sample(
        EDGE_CASE_TABLES[source_table], len(EDGE_CASE_TABLES[source_table])
    )
    with settings(spark, CLUSTER_DEFAULTS):
        harness.land(rows[0::3]).catch_up()
        inject_crash_before_commit(harness.land(rows[1::3]))
        assert_matches_sql(harness.land(rows[2::3]).catch_up(), expected, odd_tables)


def test_streaming_job_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamingJobHarness(spark, tmp_path, "corpus_lines", words.word_counts).deliver(
        (1, 1, None, "word")
    )
    assert spark.conf.getAll == original_conf


def test_order_files_are_exported_exactly_once(spark, tmp_path):
    def land_csv(name, *lines):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_text("\n".join([HEADER, *lines]))
        return orders.order_export(
            orders.stream_lines(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
        )

    # Both records are synthetic test data.
    matching_line = "1,7,Lamp,Electronics,301,2023-01-02,1,Hub,PayPal,Shipped"
    malformed_line = '2,"unclosed'
    land_csv("a.csv", matching_line, matching_line).catch_up()
    inject_crash_before_commit(land_csv("b.csv", matching_line, malformed_line))
    assert to_multiset(
        land_csv("c.csv").catch_up().select("file_name", "order_id")
    ) == {("a.csv", 1): 2, ("b.csv", 1): 1}
    assert spark.read.parquet(f"{tmp_path}/job/rejected/*").collect() == [
        ("b.csv", malformed_line, "bad_quoting")
    ]


def test_late_upsert_does_not_restore_deleted_row(spark, tmp_path):
    initial_df = create_input_df(spark, "stored_distances", [(1, "A", "B", 1)])
    harness = StreamingJobHarness(
        spark, tmp_path, "distance_changes", distances.distance_changes, initial_df
    )
    assert harness.deliver((2, at(10), 1, "A", "B", "delete", None)) == {}
    assert harness.deliver((3, at(5), 1, "A", "B", "put", 7)) == {}
    assert harness.deliver((1, at(11), 1, "A", "B", "put", 8)) == {
        (1, "A", "B", 8, 1): 1
    }


def question(question_id, network_id, destination):
    """Build a synthetic chat question row."""
    return (
        question_id,
        at(0),
        None,
        network_id,
        f"What is the distance from A to {destination}?",
        None,
    )


def test_large_question_batches_do_not_shuffle_distance_table(
    spark, tmp_path, without_broadcast, monkeypatch
):
    plans = []
    input_files = []
    original_append = AppendTable.append

    def record_and_append(table, df, batch_id):
        plans.append(get_physical_plan(df))
        input_files.append(
            {file for file in df.inputFiles() if "/questions_" not in file}
        )
        return original_append(table, df, batch_id)

    monkeypatch.setattr(AppendTable, "append", record_and_append)
    for batch_index in range(2):
        question_rows = [question(n, n, "B") for n in range(batch_index, 1000, 2)]
        write_rows(
            tmp_path / f"inbox/{batch_index}.parquet", "chat_questions", question_rows
        )
    distances_df = create_input_df(
        spark, "stored_distances", [(n, "A", "B", n) for n in range(1000)]
    )
    questions_df = stream_table(
        spark, str(tmp_path / "inbox"), "chat_questions", max_files=1
    )
    answers_df = chatbot.question_answers(
        questions_df, distances_df, str(tmp_path / "job")
    ).catch_up()
    assert to_multiset(answers_df) == to_multiset(
        [(n, n, "answered") for n in range(1000)]
    )
    assert [(plan.count("Exchange "), plan.count("Sort [")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]
    assert input_files[0] and input_files[0] == input_files[1]


def test_handles_null_keys_and_duplicate_ids_in_large_question_batch(
    spark, tmp_path, without_broadcast
):
    stored_distances = [
        (1, "A", "B", 2),
        (1, "A", "B", None),
        (1, "A", "C", -1),
        (None, "A", "B", 3),
        (1, None, None, 4),
    ]
    stored_distances = create_input_df(spark, "stored_distances", stored_distances)
    harness = StreamingJobHarness(
        spark, tmp_path, "chat_questions", chatbot.question_answers, stored_distances
    )
    hot_key_rows = [question(n, 1, "C") for n in range(10, 510)]
    edge_case_rows = [
        question(1, 1, "B"),
        question(1, 1, "B"),
        question(1, 1, "Z"),
        question(None, None, "B"),
    ]
    edge_case_rows += [question(2, 1, ""), (3, at(0), None, 1, None, None)]
    expected = [
        (1, 2, "answered"),
        (1, None, "unknown"),
        (1, None, "unknown"),
        (None, None, "unknown"),
    ]
    expected += [(n, None, "not_understood") for n in (2, 3)] + [
        (n, -1, "unreachable") for n, *_ in hot_key_rows
    ]
    assert harness.deliver(*hot_key_rows, *edge_case_rows) == to_multiset(expected)
    assert harness.deliver(*edge_case_rows) == to_multiset(expected)


def test_late_turn_merges_sessions_and_late_duplicate_is_ignored(spark, tmp_path):
    first_turn, last_turn, middle_turn = (
        (n, at(seconds), 1, 1, None, None) for n, seconds in enumerate([0, 600, 300])
    )
    harness = StreamingJobHarness(
        spark, tmp_path, "chat_questions", chatbot.question_sessions
    )
    assert len(harness.deliver(first_turn, last_turn)) == 2
    assert harness.deliver(middle_turn, first_turn) == {(1, at(0), at(600), 3): 1}


def test_stale_and_malformed_graphs_do_not_modify_table(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "route_messages", distances.distance_refresh
    )
    initial_rows = harness.deliver((5, at(10), 1, graph_body("A->B")))
    assert (
        harness.deliver(
            (6, at(9), 1, graph_body("X->Y")), (7, at(11), 1, graph_body("X"))
        )
        == initial_rows
    )
    assert harness.deliver((4, at(11), 1, graph_body("Z->Z"))) == {
        (1, "Z", "Z", 0, 4): 1
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/malformed/*")
    assert quarantined_df.select("message_id", "reason").collect() == [(7, "bad_edge")]


def test_small_link_batches_write_only_changed_rows(spark, tmp_path):
    def distances_from_a(links, folder):
        return distances.origin_distances(links, "A", folder)

    def add_links(*links):
        return dict(harness.deliver(*((0, *link) for link in links)).keys())

    harness = StreamingJobHarness(spark, tmp_path, "route_links", distances_from_a)
    assert add_links("BC", "CD", "DE") == {"B": -1, "C": -1, "D": -1, "E": -1}
    assert add_links("AB") == {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4}
    assert add_links("AD", "AB", "FA") == {
        "A": 0,
        "B": 1,
        "C": 2,
        "D": 1,
        "E": 2,
        "F": -1,
    }
    assert sorted(
        row.city
        for row in spark.read.parquet(f"{tmp_path}/job/distances/batch-2").collect()
    ) == list("DEF")
