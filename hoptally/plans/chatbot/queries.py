"""Entry points that run the chatbot jobs against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.chatbot import answers, intent, slots
from hoptally.plans.distances.changes import DISTANCE_TABLE
from hoptally.sources.scratch import scratch_folder, scratch_name
from hoptally.sources.tables import load_table, table_path


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chat_questions")


def answer_distance_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with its cities and its answer from the stored distance table."""
    return answers.answer_questions(
        _load_questions(spark, data_dir),
        load_table(spark, data_dir, "stored_distances"),
    )


def refresh_and_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored distance table from the graph messages, then answer each question from it."""
    answers_df = answers.refresh_and_answer(
        load_table(spark, data_dir, "route_messages"),
        _load_questions(spark, data_dir),
        scratch_folder(spark, DISTANCE_TABLE),
        scratch_name(DISTANCE_TABLE),
        start_from=table_path(data_dir, "stored_distances"),
    )
    return answers_df.select("question_id", "network_id", "distance", "status")


def top_unanswered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's 20 most requested pairs that have no stored distance."""
    return answers.rank_unanswered_pairs(
        _load_questions(spark, data_dir),
        load_table(spark, data_dir, "stored_distances"),
    )


def answers_as_of_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each successfully parsed question from the latest graph as of the time it was asked."""
    return answers.answer_as_of(
        _load_questions(spark, data_dir), load_table(spark, data_dir, "route_messages")
    )


def question_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the intent classifier and score each turn for the distance intent."""
    return intent.score_intents(_load_questions(spark, data_dir))


def question_slot_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each free-text distance question using the cities extracted from it or its follow-up replies."""
    return slots.fill_slots(
        _load_questions(spark, data_dir),
        load_table(spark, data_dir, "stored_distances"),
    )
