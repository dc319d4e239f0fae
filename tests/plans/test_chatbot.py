"""All chat messages in this module are synthetic test data."""

import pytest

from hoptally.plans.chatbot import queries
from hoptally.plans.chatbot.answers import answer_questions, compute_requested_distances
from hoptally.plans.chatbot.slots import SLOTS, fill_slots
from hoptally.sources.tables import literal_table
from tests.support import at, to_multiset, create_input_df, read_rows

DISTANCES = [
    (1, "Old Ash", "Bree", 2),
    (1, "Bree", "Old Ash", -1),
    (1, "Straße", "Bree", 4),
    (1, "Bree", "Bree", None),
]


def turns(spark, rows):
    """Create chat questions for network 1 from (seconds, user_id, utterance) tuples, with IDs starting at 0."""
    questions = [
        (question_id, at(seconds), user_id, 1, text, None)
        for question_id, (seconds, user_id, text) in enumerate(rows)
    ]
    return create_input_df(spark, "chat_questions", questions)


def collect_answers(job, spark, rows, *columns):
    answers_df = job(
        turns(spark, rows), create_input_df(spark, "stored_distances", DISTANCES)
    )
    return {
        row[0]: row[1:] for row in answers_df.select("question_id", *columns).collect()
    }


def test_answers_template_questions(spark):
    expected = {
        "What is the distance from Old Ash to Bree ?": (
            "Old Ash",
            "Bree",
            2,
            "answered",
        ),
        " what IS the distance FROM  Bree  To Old Ash": (
            "Bree",
            "Old Ash",
            -1,
            "unreachable",
        ),
        "What is the distance from Bree to Bree?": ("Bree", "Bree", None, "unknown"),
        "What is the distance from old ash to Bree??": (
            "old ash",
            "Bree?",
            None,
            "unknown",
        ),
        "What is the distance from A to B to C?": ("A", "B to C", None, "unknown"),
        "What is the distance from A to ?": (None, None, None, "not_understood"),
        "What is the distance from  to B to C": (None, None, None, "not_understood"),
        "What iſ the distance from A to B?": (None, None, None, "not_understood"),
        None: (None, None, None, "not_understood"),
    }
    rows = [(0, 1, utterance) for utterance in expected]
    answers = collect_answers(
        answer_questions, spark, rows, "source", "destination", "distance", "status"
    )
    assert answers == dict(enumerate(expected.values()))


def test_paraphrases_resolve_to_same_city_pair(spark):
    paraphrases = [
        "hi, how far is it from old ash to BREE, thanks",
        "distance between Old Ash and Bree?",
        "I am in Old Ash, how far away is Bree?",
        "how many stops to Bree from Old Ash",
        "how far is Bree from Old Ash today?",
        "Old Ash to Bree, how many stops",
        "wat is the distnce  from Old Ash to Bree??",
        "How many miles from Old Ash to Bree?",
        "shortest route from Old Ash to Bree?",
        "how far is it from Old Ash to Bree by train?",
        "Leaving Old Ash for Bree tomorrow, how far is that?",
        "to reach Bree, how many changes do I need starting at Old Ash",
        "Old Ash and Bree: how far apart?",
        "hi " * 35_000 + "how far is Bree from Old Ash",
        "how far is Bree " + "far " * 25_000 + "from Old Ash",
    ]
    off_topic = [
        "book a seat from Old Ash to Bree",
        "how far ahead can I book?",
        "",
        None,
    ]
    rows = [(0, None, text) for text in paraphrases + off_topic]
    actual = collect_answers(
        fill_slots, spark, rows, "source", "destination", "distance", "filled_from"
    )
    assert actual == dict.fromkeys(
        range(len(paraphrases)), ("Old Ash", "Bree", 2, "question")
    )


def test_extracts_unknown_cities_by_pattern_even_in_long_utterances(spark):
    utterances = [
        "how far is it from New Bree to Dale by bus",
        "how far is Dale " + "far " * 25_000 + "from New Bree",
    ]
    utterances.append(
        "distance "
        + "from ? " * 15_000
        + "please, how far is it between New Bree and Dale"
    )
    actual = collect_answers(
        fill_slots,
        spark,
        [(0, None, text) for text in utterances],
        "source",
        "destination",
        "status",
    )
    assert actual == dict.fromkeys(
        range(len(utterances)), ("New Bree", "Dale", "unknown")
    )


def test_filled_slots_match_manual_labels(spark, medium_tables):
    predictions = {
        row.question_id: row
        for row in queries.question_slot_filling(spark, medium_tables).collect()
    }
    labels = read_rows(
        medium_tables,
        "question_slot_labels",
        "question_id",
        "kind",
        "source",
        "destination",
    )
    matches = [
        question_id in predictions
        and [(predictions[question_id][slot] or "").casefold() for slot in SLOTS]
        == [*map(str.casefold, cities)]
        for question_id, kind, *cities in labels
        if kind in ("plain", "reworded") and all(cities)
    ]
    false_positive_flags = [
        question_id in predictions
        for question_id, kind, *_ in labels
        if kind == "other"
    ]
    assert sum(matches) >= 0.97 * len(matches) and sum(
        false_positive_flags
    ) <= 0.03 * len(false_positive_flags)


def test_replies_fill_missing_slots_only_within_same_dialogue(spark, without_broadcast):
    dialogues = [
        (
            [(0, "What is the distance ?"), (10, "hm"), (20, "STRASSE"), (320, "bree")],
            ("Straße", "Bree", "replies"),
        ),
        (
            [(0, "What is the distance from  to Bree ?"), (5, "Old Ash")],
            ("Old Ash", "Bree", "replies"),
        ),
        (
            [(0, "What is the distance from Bree?"), (301, "Old Ash")],
            ("Bree", None, None),
        ),
        (
            [
                (0, "distance from Bree"),
                (1, "hm"),
                (2, "no"),
                (3, "wait"),
                (4, "Old Ash"),
            ],
            ("Bree", None, None),
        ),
    ]
    rows, expected = [], {}
    for user_id, (dialogue, slots) in enumerate(dialogues):
        expected[len(rows)] = slots
        rows += [(seconds, user_id, text) for seconds, text in dialogue]
    expected[len(rows)] = ("Bree", None, None)
    rows += [(0, None, "What is the distance from Bree?"), (1, None, "Old Ash")]
    assert (
        collect_answers(fill_slots, spark, rows, "source", "destination", "filled_from")
        == expected
    )


def test_intent_model_halves_baseline_errors_on_held_out_turns(spark, medium_tables):
    predictions = {
        row.question_id: row
        for row in queries.question_intent_model(spark, medium_tables).collect()
    }
    questions = set(
        read_rows(medium_tables, "chat_questions", "question_id", "utterance", "intent")
    )
    assert len(predictions) == len(questions)
    assert len(
        {(text, predictions[question_id].score) for question_id, text, _ in questions}
    ) == len({text for _, text, _ in questions})
    held_out = [
        (predictions[question_id].predicted, intent)
        for question_id, _, intent in questions
        if intent and predictions[question_id].held_out
    ]
    assert 2 * sum(predicted != intent for predicted, intent in held_out) <= [
        intent for _, intent in held_out
    ].count("other")


def test_edge_case_turns_are_scored_exactly_once(spark, odd_tables):
    predictions = queries.question_intent_model(spark, odd_tables).collect()
    assert sorted(row.question_id for row in predictions) == list(range(1, 14))
    assert all(
        0 < row.score < 1 and (row.predicted == "distance") == (row.score >= 0.4)
        for row in predictions
    )


@pytest.mark.parametrize("pairs_per_row", [7, 1000])
def test_returns_distances_only_for_requested_pairs_in_graph(spark, pairs_per_row):
    path_graph = ",".join(f"c{n}->c{n + 1}" for n in range(40))
    graphs_df = literal_table(
        spark, [(1, path_graph), (2, path_graph)], "message_id BIGINT, graph STRING"
    )
    expected = [(1, f"c{n}", f"c{40 - n}", max(40 - 2 * n, -1)) for n in range(41)]
    requests = [row[:3] for row in expected] * 2 + [
        (1, "c1", "elsewhere"),
        (None, "c1", "c2"),
    ]
    requests_df = literal_table(
        spark, requests, "message_id BIGINT, source STRING, destination STRING"
    )
    assert to_multiset(
        compute_requested_distances(graphs_df, requests_df, pairs_per_row)
    ) == to_multiset(expected)
