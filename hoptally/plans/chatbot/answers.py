"""Answering questions of the form 'What is the distance from <source> to <destination>?'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.routes import parse_edge_endpoints
from hoptally.operators.graph.all_pairs import all_pairs_distances, batch_request_pairs
from hoptally.operators.graph.edges import NO_ROUTE
from hoptally.operators.graph.legs import PAIR_COLUMNS, REQUESTS_PER_ROW
from hoptally.operators.joins import BucketedCopy, lookup_join
from hoptally.operators.ordered import as_of_join
from hoptally.operators.ranking import top_k
from hoptally.plans.distances.changes import DISTANCE_KEY, DISTANCE_TABLE
from hoptally.plans.networks.distances import read_distances, refresh_distances
from hoptally.plans.networks.messages import MESSAGE_ORDER, get_valid_messages
from hoptally.sources.scratch import materialize

TURN_ORDER = ("asked_at", "question_id")

# A conversation times out after this many seconds of inactivity.
IDLE_SECONDS = 300

_QUESTION_PATTERN = r"(?is)\Awhat is the distance from (.*?) to (.*?)\??\z"


def with_template_slots(questions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and the `source` and `destination` parsed from `utterance`.

    Both slots are null unless the utterance matches the template. Matching is case-insensitive,
    city names keep their case, and the source ends at the first ' to '.
    """
    names = F.array(
        *(
            F.trim(F.regexp_extract(F.trim("utterance"), _QUESTION_PATTERN, group))
            for group in (1, 2)
        )
    )
    valid_names = F.when(~F.array_contains("names", ""), F.col("names"))
    return questions.select(*passthrough_cols, once(names).alias("names")).select(
        *passthrough_cols,
        valid_names[0].alias("source"),
        valid_names[1].alias("destination"),
    )


def look_up_distances(
    questions: DataFrame, distances: DataFrame, bucketed: BucketedCopy | None = None
) -> DataFrame:
    """Add the stored `distance` for each question's city pair, and a `status`.

    The status is 'not_understood' if either city is missing, 'unknown' if no distance is stored,
    'unreachable' if there is no route, and otherwise 'answered'. Callers that process multiple
    batches should reuse the same `bucketed` copy of `distances`.
    """
    status = (
        F.when(
            F.col("source").isNull() | F.col("destination").isNull(), "not_understood"
        )
        .when(F.col("distance").isNull(), "unknown")
        .when(F.col("distance") == NO_ROUTE, "unreachable")
        .otherwise("answered")
    )
    answers_df = lookup_join(questions, distances, DISTANCE_KEY, bucketed=bucketed)
    return answers_df.select(*questions.columns, "distance", status.alias("status"))


def _distinct_questions(questions: DataFrame) -> DataFrame:
    return with_template_slots(questions, "question_id", "network_id").distinct()


def answer_questions(questions: DataFrame, distances: DataFrame) -> DataFrame:
    """Deduplicate the questions and answer them from the stored distance table."""
    return look_up_distances(_distinct_questions(questions), distances)


def refresh_and_answer(
    messages: DataFrame,
    questions: DataFrame,
    folder: str,
    table_name: str = DISTANCE_TABLE,
    start_from: str | None = None,
) -> DataFrame:
    """Refresh the distance table under `folder` from `messages`, then answer each question from that table."""
    refresh_distances(messages, folder, table_name, start_from)
    return answer_questions(questions, read_distances(questions.sparkSession, folder))


def rank_unanswered_pairs(
    questions: DataFrame, distances: DataFrame, k: int = 20
) -> DataFrame:
    """Return each network's `k` most requested pairs that have no stored distance."""
    parsed_df = _distinct_questions(questions).where("source IS NOT NULL")
    request_counts_df = parsed_df.groupBy(*DISTANCE_KEY).agg(
        F.count("*").alias("questions")
    )
    unanswered_df = request_counts_df.join(
        distances.where("distance IS NOT NULL"), DISTANCE_KEY, "left_anti"
    )
    ranked_df = top_k(
        unanswered_df, ["network_id"], [F.desc("questions"), "source", "destination"], k
    )
    return ranked_df.select("network_id", "rank", "source", "destination", "questions")


def answer_as_of(questions: DataFrame, messages: DataFrame) -> DataFrame:
    """Answer each successfully parsed question from the latest graph as of the time it was asked.

    `message_id` identifies that graph. `distance` is null if there is no such graph or it lacks either
    city. Only the referenced graphs are searched, and only the requested pairs are materialized.
    """
    graphs_df = materialize(get_valid_messages(messages).distinct(), "graphs")
    parsed_df = with_template_slots(questions, "network_id", *TURN_ORDER).where(
        "source IS NOT NULL"
    )
    requests_df = materialize(
        as_of_join(parsed_df, graphs_df, "network_id", TURN_ORDER, MESSAGE_ORDER),
        "questions",
    )

    distances = materialize(
        compute_requested_distances(graphs_df, requests_df), "distances"
    )
    answers_df = lookup_join(requests_df, distances, ["message_id", *PAIR_COLUMNS])
    return answers_df.select("question_id", "message_id", "distance")


def compute_requested_distances(
    graphs: DataFrame, requests: DataFrame, pairs_per_row: int = REQUESTS_PER_ROW
) -> DataFrame:
    """Compute one `distance` per requested `message_id, source, destination` whose `graph` contains both cities."""
    pairs_df = requests.select("message_id", *PAIR_COLUMNS).dropna().distinct()
    batches_df = batch_request_pairs(
        pairs_df,
        "message_id",
        requests.count(),
        pairs_per_row,
        dealer=F.struct(*PAIR_COLUMNS),
    )
    batches_df = batches_df.withColumns(
        {"sources": F.col("pairs.source"), "targets": F.col("pairs.destination")}
    )
    endpoints_df = graphs.select(
        "message_id", parse_edge_endpoints("graph").alias("ends")
    )
    return all_pairs_distances(
        endpoints_df.join(batches_df, "message_id"), ["message_id"]
    )
