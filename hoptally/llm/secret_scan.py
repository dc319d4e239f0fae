"""Detect and redact secrets using fixed formats and the guessability of values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.llm.frames import Fields, apply_text_kernel, with_struct_fields
from hoptally.llm.guess_cost import GuessEstimator

# About 100 million guesses, more than any single word, date or placeholder requires.
MIN_GUESS_BITS = 27.0
PLACEHOLDER = "[REDACTED]"

# Formats reported regardless of guessability: (kind, pattern whose last group is the secret, minimum secret length).
SECRET_FORMATS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
GENERIC_SECRET_KIND = "credential"

# Contexts where credentials appear: assignments, prose, command-line options, headers and URLs.
_KEY = "(?:api|access|auth|private|secret)[_ -]?key"
_NAME = f"(?i:pass(?:word|wd|phrase|code)|pwd|_pass|secret|token|credentials?|{_KEY})"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
_CONTEXTS = (
    rf"""{_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was):?) +{_VALUE}",
    rf"--{_NAME} +{_VALUE}",
    r"(?:\bBearer|Authorization: *Basic) +([A-Za-z0-9+/_.~-]*[A-Za-z0-9]=*)",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
# Variables, templates, function calls and placeholders reference a secret without exposing it.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|%\w+%|\{.*\}|<.*>|\[[A-Z_]+\].*|[A-Za-z_][\w.]*[(\[]|[a-z_.]+[(\[].*"
)

_FORMAT_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in SECRET_FORMATS
]
_CONTEXT_PATTERNS = [re.compile(pattern, re.ASCII) for pattern in _CONTEXTS]
_ANY_SECRET_PATTERN = "|".join(
    [*(pattern for _, pattern, _ in SECRET_FORMATS), *_CONTEXTS]
)
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, guess_bits: DOUBLE, value_start: INT>>"
_Span = tuple[str, int, int, float, int]


def find_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_guess_bits: float = MIN_GUESS_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column of `kind, start, end, guess_bits, value_start` spans (code point offsets, end exclusive).

    Each pattern in `SECRET_FORMATS` yields leftmost, non-overlapping matches. Other values in a credential context
    get kind `credential` if their guess cost is at least `min_guess_bits` for an attacker who knows common
    passwords and the language's ranked `words`. Spans are sorted by start, then by kind in the order above.

    A fixed-format span covers the full match, so an assignment's span includes the key name. The secret value,
    which `guess_bits` scores, runs from `value_start` to `end`.

    Null and empty texts have no secrets. Rows are scanned independently on the text column alone, without a
    shuffle, so duplicate rows get identical results.
    """
    return with_struct_fields(
        docs,
        _scan_column(
            docs, words, min_guess_bits, text_column, placeholder=None
        ).dropFields("redacted"),
    )


def redact_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_guess_bits: float = MIN_GUESS_BITS,
    placeholder: str = PLACEHOLDER,
    text_column: str = "text",
) -> DataFrame:
    """Replace the values detected by `find_secrets` with `placeholder`, preserving key names and null texts."""
    redacted = _scan_column(docs, words, min_guess_bits, text_column, placeholder)[
        "redacted"
    ]
    return docs.withColumn(text_column, F.coalesce(redacted, F.col(text_column)))


def _scan_column(
    docs: DataFrame,
    words: Iterable[str],
    min_bits: float,
    text_column: str,
    placeholder: str | None,
) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(words=list(words), guesser=None)
    )
    scan = partial(
        _scan_texts, shared=shared, min_bits=min_bits, placeholder=placeholder
    )
    return apply_text_kernel(
        scan, f"secrets {_SPANS_TYPE}, redacted STRING", text_column
    )


def _scan_texts(
    texts: pa.Array, shared: Broadcast, min_bits: float, placeholder: str | None
) -> Fields:
    secrets = [[]] * len(texts)
    redacted = [None] * len(texts)
    worker_state = shared.value
    # Prefilter in one linear-time pass so that only the few candidate texts are searched with each pattern.
    for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY_SECRET_PATTERN)):
        worker_state.guesser = worker_state.guesser or GuessEstimator(
            worker_state.words
        )
        text = texts[row].as_py()
        secrets[row] = sorted(
            _find_secret_spans(text, worker_state.guesser, min_bits),
            key=lambda span: span[1],
        )
        if secrets[row] and placeholder is not None:
            redacted[row] = placeholder.join(_split_around_secrets(text, secrets[row]))
    return {"secrets": secrets, "redacted": redacted}


def _find_secret_spans(
    text: str, estimator: GuessEstimator, min_bits: float
) -> Iterator[_Span]:
    fixed_format_spans = set()
    for kind, pattern, min_length in _FORMAT_PATTERNS:
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                fixed_format_spans.add(match.span(1))
                yield kind, *match.span(), estimator.cheapest(
                    match[1]
                ).bits, match.start(1)

    candidate_spans = {
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }
    for start, end in sorted(candidate_spans - fixed_format_spans):
        if (
            not _PLACEHOLDER_PATTERN.fullmatch(text, start, end)
            and (bits := estimator.cheapest(text[start:end]).bits) >= min_bits
        ):
            yield GENERIC_SECRET_KIND, start, end, bits, start


def _split_around_secrets(text: str, spans: list[_Span]) -> Iterator[str]:
    """Yield the text before, between and after the secret values. Spans may overlap."""
    value_spans = sorted((value_start, end) for _, _, end, _, value_start in spans)
    cursor = value_spans[0][0]
    yield text[:cursor]
    for start, end in value_spans:
        if start > cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
