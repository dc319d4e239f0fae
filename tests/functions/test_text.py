import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from hoptally.functions.text import DELIMITERS, STOP_WORDS, casefold, words
from hoptally.sources.tables import literal_table
from tests.brute_force import tokenize


def apply_to_texts(spark, column_fn, texts):
    df = literal_table(spark, [(text,) for text in texts], "text STRING").repartition(2)
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def assigned_characters():
    return [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]


def test_tokenizes_known_lines(spark):
    expected = {
        "The Quick-Brown_fox, the FOX!": ["quick", "brown", "fox", "fox"],
        "Straße STRASSE": ["strasse", "strasse"],
        "ﬁn FIN µ": ["fin", "fin", "μ"],
        "don't don t": ["don't"],
        "x@y.org 3.14 #tag": ["x", "y", "org", "3", "14", "#tag"],
        "...": [],
        "": [],
        None: None,
    }
    assert apply_to_texts(spark, words, expected) == expected


def test_casefold_matches_python_for_all_characters(spark):
    actual = apply_to_texts(spark, casefold, assigned_characters())
    assert {
        text: result for text, result in actual.items() if result != text.casefold()
    } == {}


def test_tokenization_matches_python_for_all_characters(spark):
    actual = apply_to_texts(
        spark, words, [f"x{character}x" for character in assigned_characters()]
    )
    assert {
        text: result for text, result in actual.items() if result != tokenize(text)
    } == {}


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text(f"aiIS%01' \t\r\x1f\x85ßẞıİΣςᾳͅᏸꭰ{DELIMITERS}"), min_size=50))
def test_tokenization_handles_context_sensitive_casing(spark, texts):
    assert apply_to_texts(spark, words, texts) == {
        text: tokenize(text) for text in texts
    }


def test_stop_words_are_prefix_of_spark_english_list(spark):
    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")[:127]
