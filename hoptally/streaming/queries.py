"""Run the streaming jobs by replaying input tables in micro-batches and writing output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.sources.filesystem import count_files
from hoptally.sources.replay import files_per_batch, replay_table, restore_files
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import load_table
from hoptally.streaming import chatbot, distances, orders, registers, words


def stream_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived order CSV files and return the exported records that match the filter."""
    source_dir = restore_files(load_table(spark, data_dir, "order_csv_lines"))
    lines = orders.stream_lines(
        spark, source_dir, files_per_batch(count_files(spark, source_dir))
    )
    return orders.order_export(lines, scratch_folder(spark, "order-export")).catch_up()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus lines and return the final word counts."""
    lines = replay_table(spark, data_dir, "corpus_lines")
    return words.word_counts(lines, scratch_folder(spark, "word-counts")).catch_up()


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus lines and return the 20 most frequent words per day."""
    lines = replay_table(spark, data_dir, "corpus_lines")
    return words.daily_top_words(lines, scratch_folder(spark, "daily-words")).catch_up()


def stream_register_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests and return the final value of each register."""
    requests = replay_table(spark, data_dir, "register_requests")
    return registers.register_values(
        requests, scratch_folder(spark, "register-values")
    ).catch_up()


def stream_register_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests and return read, write and error counts per hour and frontend server."""
    requests = replay_table(spark, data_dir, "register_requests")
    return registers.register_traffic(
        requests, scratch_folder(spark, "register-traffic")
    ).catch_up()


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chatbot questions and return one answer per question, computed on arrival."""
    questions = replay_table(spark, data_dir, "chat_questions")
    stored = load_table(spark, data_dir, "stored_distances")
    return chatbot.question_answers(
        questions, stored, scratch_folder(spark, "answers")
    ).catch_up()


def stream_question_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chatbot turns and return each user's sessions."""
    questions = replay_table(spark, data_dir, "chat_questions")
    return chatbot.question_sessions(
        questions, scratch_folder(spark, "sessions")
    ).catch_up()


def stream_distance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the route messages and return the distances for each network's latest graph."""
    messages = replay_table(spark, data_dir, "route_messages")
    return distances.distance_refresh(
        messages, scratch_folder(spark, "distance-refresh")
    ).catch_up()


def stream_distance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the puts and deletes and return the updated distance table."""
    changes = replay_table(spark, data_dir, "distance_changes")
    stored = load_table(spark, data_dir, "stored_distances")
    return distances.distance_changes(
        changes, stored, scratch_folder(spark, "distance-changes")
    ).catch_up()


def stream_origin_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the route links and return each city's hop count from the most requested source."""
    origin = distances.most_requested_source(
        load_table(spark, data_dir, "trip_requests")
    )
    links = replay_table(spark, data_dir, "route_links")
    return distances.origin_distances(
        links, origin, scratch_folder(spark, "origin-distances")
    ).catch_up()
