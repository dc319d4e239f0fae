"""Intent classification: detect distance questions in free-text turns."""

from __future__ import annotations

import re
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.text import tokens
from hoptally.operators.classifier import TermClassifier, is_held_out
from hoptally.sources.tables import literal_table

CONFIDENCE_THRESHOLD = 0.40

# Sample utterances, with X and Y as city placeholders. They cover phrasings missing from the labelled data.
SAMPLE_UTTERANCES = {
    "distance": """what is the distance from X to Y; what is the distance from X; what is the distance; distance;
        distance from X; distance X to Y; distance between X and Y; how far is it from X to Y; how far is Y from X;
        how far is Y; I am in X how far away is Y; how far apart are X and Y; is Y far from X; how close is X to Y;
        is X near Y; how many stops to Y from X; X to Y how many stops; how many hops between X and Y;
        how many miles is it from X to Y; how many kilometres from X to Y; km from X to Y; number of hops from X to Y;
        how many changes to reach Y from X; what is the shortest route from X to Y; shortest way between X and Y;
        shortest path X to Y; quickest route to Y from X; how long is the trip from X to Y;
        length of the journey from X to Y; what separates X from Y; how do I get from X to Y""",
    "other": """; hm; wait; no; yes; not sure; help; cancel; good morning; what time is it; what is the weather in X;
        book a seat from X to Y; book a trip from X to Y; buy a ticket to Y; how much is a ticket from X to Y;
        what is the price from X to Y; when is the next train from X to Y; how far ahead can I book;
        how many bags can I take; how long is a pass valid; do you sell long distance tickets; where is my order;
        I want to talk to someone; is there a hotel in X; how do I get a refund""",
}
# Minimum total weight of the sample utterances, as a fraction of the number of labelled turns.
SAMPLE_SHARE = 0.25

_IS_LABELLED = "intent IN ('distance', 'other')"


def _hash_ngram_features(words: Column) -> Column:
    """Return the distinct hashes of the unigrams, their prefixes (robust to most typos) and the bigrams.

    Bigrams are padded with an empty token at the start and end of the text.
    """
    prefixes = F.transform(words, lambda word: F.substring(word, 1, 4))
    bigrams = F.zip_with(
        F.array_prepend(words, ""),
        F.array_append(words, ""),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.array_distinct(
        F.transform(F.concat(words, prefixes, bigrams), lambda term: F.hash(term))
    )


def _words(text_col: str) -> Column:
    return once(tokens(F.coalesce(text_col, F.lit(""))))


def _fit_classifier(training_df: DataFrame, weight: str = "1") -> TermClassifier:
    features = _hash_ngram_features(F.col("words"))
    label = F.col("intent") == "distance"
    return TermClassifier.fit(
        training_df, features, label, slots=1 << 14, penalty=1e-3, weight=weight
    )


def flag_distance_questions(
    turns: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add an `asks_distance` flag to `text, intent` rows, using a model trained on labelled rows and samples."""
    # Replace each placeholder with a unique token so the model learns the phrasing, not the city names.
    placeholder_ids = count()
    samples = [
        (re.sub("[XY]", lambda _: str(next(placeholder_ids)), text), intent)
        for intent, texts in SAMPLE_UTTERANCES.items()
        for text in texts.split(";") * 8
    ]
    labelled_df = turns.where(_IS_LABELLED).selectExpr("text", "intent", "1D AS weight")
    weight = max(1.0, SAMPLE_SHARE * labelled_df.count() / len(samples))
    training_df = labelled_df.union(
        literal_table(
            turns.sparkSession, [(*row, weight) for row in samples], labelled_df.schema
        )
    )
    classifier = _fit_classifier(
        training_df.withColumn("words", _words("text")), "weight"
    )
    tokenized_df = turns.withColumn("words", _words("text"))
    return tokenized_df.select(
        *turns.columns, (classifier.probability() >= threshold).alias("asks_distance")
    )


def score_intents(
    questions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return each turn's confidence `score` for the distance intent, and its `predicted` intent.

    A logistic regression on unigrams and bigrams is trained on the turns labelled 'distance' or 'other'
    that are not `held_out`. Stop words are kept because 'how far is' and 'from' signal the intent.
    """
    turns_df = (
        questions.select("question_id", "utterance", "intent")
        .distinct()
        .withColumn("held_out", is_held_out(F.col("question_id")))
        .withColumn("words", _words("utterance"))
    )
    classifier = _fit_classifier(turns_df.where(f"{_IS_LABELLED} AND NOT held_out"))
    predicted_intent = F.when(F.col("score") >= threshold, "distance").otherwise(
        "other"
    )
    scored_df = turns_df.select(
        "question_id", "held_out", classifier.probability().alias("score")
    )
    return scored_df.withColumn("predicted", predicted_intent)
