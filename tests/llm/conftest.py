import pytest

from hoptally.llm.tables import SCHEMAS
from hoptally.llm.vocabularies import tokenizer_path
from tests.llm.support import apply_random_edits, prose, generate_text
from tests.support import write_tables

# All rows are synthetic test data, including the credential and the chat turns.
EDGE_CASE_CORPUS = {
    "documents": [
        (1, generate_text(200, "original"), "en", "web", 1),
        (2, generate_text(200, "original").upper(), None, "web", None),
        (3, " ".join(apply_random_edits(prose(200, "original"), 1, 0)), "en", None, 3),
        (4, None, "en", "books", None),
        (5, "", "en", "empty", 0),
        (6, " \t\n\x0b\x0c\r", "en", "web", 6),
        (7, f"{generate_text(90, 'host')} {generate_text(30, 'item')}", "en", "web", 7),
        (
            8,
            f"{generate_text(80, 'leak')} \U0001f511 password = \"kq7Zr2Lm9x\"\nbye\n \n \nbye",
            "en",
            None,
            8,
        ),
        (9, "buy now ### " * 100, "en", "web", 9),
        (10, generate_text(40_000, "long"), "en", "books", 10),
        (-11, f"naïve K {generate_text(70, 'clean')}", "en", "web", 11),
        (12, "Two words", "en", "web", 12),
    ],
    "benchmark": [
        (10, generate_text(30, "item")),
        (9, generate_text(30, "item")),
        (9, "two, WORDS!"),
        (3, None),
        (4, "?!"),
    ],
    "pages": [
        (
            1,
            "http://a.example/1",
            f"<article><p>{generate_text(60, 'page')} é</p></article>",
        ),
        (3, None, f"<article><p>{generate_text(60, 'page')} é</p></article>"),
        (2, "http://a.example/2 \r\n", None),
        (4, "", ""),
    ],
    "conversations": [
        (1, 1, "assistant", "Fine <|im_end|>"),
        (1, 0, "user", None),
        (1, 1, "assistant", "Fine <|im_end|>"),
        (1, None, None, "é\n"),
        (None, 0, "assistant", ""),
    ],
}


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_CORPUS, SCHEMAS
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty-corpus"), dict.fromkeys(SCHEMAS, ()), SCHEMAS
    )


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")
