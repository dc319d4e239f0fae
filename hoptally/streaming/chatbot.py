"""Streaming jobs that answer and sessionize chatbot questions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoptally.operators.joins import BucketedCopy
from hoptally.operators.sessions import merge_sessions
from hoptally.plans.chatbot.answers import (
    IDLE_SECONDS,
    look_up_distances,
    with_template_slots,
)
from hoptally.plans.distances.changes import DISTANCE_KEY
from hoptally.sources.scratch import materialize
from hoptally.streaming.job import StreamJob, deduplicate_stream
from hoptally.streaming.sinks import AppendTable, UpsertTable


def question_answers(
    questions: DataFrame, distances: DataFrame, folder: str
) -> StreamJob:
    """Append one answer per question from the static `distances`, dropping duplicates however late they arrive."""
    schema = "question_id BIGINT, distance INT, status STRING"
    answers_table = AppendTable(questions.sparkSession, f"{folder}/answers", schema)
    parsed_df = with_template_slots(questions, "question_id", "network_id")
    bucketed_distances = BucketedCopy(
        distances.select(*DISTANCE_KEY, "distance"), DISTANCE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers_df = look_up_distances(
            materialize(batch_df, "questions"), distances, bucketed_distances
        )
        answers_table.append(
            answers_df.select("question_id", "distance", "status"), batch_id
        )

    return StreamJob(
        deduplicate_stream(parsed_df), folder, process_batch, answers_table.read
    )


def question_sessions(
    questions: DataFrame, folder: str, idle_seconds: int = IDLE_SECONDS
) -> StreamJob:
    """Maintain each signed-in user's sessions, including open ones. A late turn may merge two sessions.

    Spark's `session_window` would either withhold open sessions or emit all sessions in every batch.
    Instead, each batch merges its turns into the stored sessions of only the users in that batch.
    """
    schema = (
        "user_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, turns BIGINT"
    )
    table = UpsertTable(
        questions.sparkSession,
        f"{folder}/sessions",
        schema,
        ["user_id"],
        one_row_per_key=False,
    )
    turns_df = questions.where("user_id IS NOT NULL").select(
        "question_id", "user_id", "asked_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = batch_df.selectExpr(
            "user_id", "asked_at AS started_at", "asked_at AS ended_at", "1L AS turns"
        )
        intervals_df = materialize(intervals_df, "turns")
        existing_df = table.read(
            before=batch_id, keys=intervals_df.select("user_id").distinct()
        )
        table.upsert(
            merge_sessions(
                existing_df.unionByName(intervals_df), "user_id", idle_seconds
            ),
            batch_id,
        )

    return StreamJob(deduplicate_stream(turns_df), folder, process_batch, table.read)
