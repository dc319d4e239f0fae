"""Text tokenization: Unicode case folding, splitting and stop word removal."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoptally.functions.columns import is_one_of

# Punctuation that separates tokens. Apostrophes, quotes, digits and other symbols are part of the token.
DELIMITERS = ",;.?!-:@[](){}_*/"

# The 127 English stop words excluded from all rankings.
_STOP_LIST = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own same
    so than too very s t can will just don should now
"""
STOP_WORDS = tuple(_STOP_LIST.split())

_WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85 \p{Z}"
_TOKEN = f"[^{re.escape(DELIMITERS)}{_WHITE_SPACE}]++"

_DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))
_IRREGULAR_LETTERS = rf"[{_DOTLESS_I}\x{{13a0}}-\x{{13fd}}\x{{ab70}}-\x{{abbf}}]"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _casefold_regular(text: Column) -> Column:
    # Upper-casing expands ligatures and ß. Capital ß must be replaced between the two conversions,
    # because Catalyst simplifies a direct lower(upper(x)) to lower(x).
    uppercased = _replace(F.upper(text), "ẞ", "SS")
    return _replace(F.lower(uppercased), "ς", "σ")


def _casefold_irregular(text: Column) -> Column:
    # Dotless i folds to itself, so escape it during conversion. Cherokee folds to uppercase.
    escaped = _replace(_replace(text, "%", "%0"), _DOTLESS_I, "%1")
    folded = _replace(_replace(_casefold_regular(escaped), "%1", _DOTLESS_I), "%0", "%")
    return F.translate(folded, _CHEROKEE_CAPITALS.lower(), _CHEROKEE_CAPITALS)


def casefold(text: Column) -> Column:
    """Apply full Unicode case folding, matching `str.casefold`: 'Straße' and 'STRASSE' become equal."""
    return (
        F.when(F.octet_length(text) == F.length(text), F.lower(text))
        .when(text.rlike(_IRREGULAR_LETTERS), _casefold_irregular(text))
        .otherwise(_casefold_regular(text))
    )


def tokens(text: Column) -> Column:
    """Split text on delimiters and whitespace into case-folded tokens, including stop words."""
    return F.regexp_extract_all(casefold(text), F.lit(_TOKEN), 0)


def is_stop_word(column_name: str) -> Column:
    return is_one_of(column_name, STOP_WORDS)


def words(text: Column) -> Column:
    """Tokenize text and remove stop words, preserving order and duplicates."""
    return F.filter(tokens(text), lambda token: ~token.isin(*STOP_WORDS))
