"""Estimate password strength as the minimum-cost segmentation into patterns that an attacker tries first.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are measured in bits,
so they are additive and a single left-to-right pass finds the minimum.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, pairwise
from math import log2
from typing import NamedTuple

# Common passwords and placeholder secrets used in examples, most likely first.
COMMON_WORDS = """
password 123456 admin qwerty secret test example changeme letmein welcome default root user login pass token key
api your my the here none null true false empty dummy sample placeholder redacted hidden insert enter replace todo
foo bar baz abc123 iloveyou monkey dragon master hello shadow sunshine princess football baseball superman
trustno1 hunter summer winter spring autumn love god guest value string
""".split()

# US keyboard layout, unshifted and shifted. Each row is offset half a key to the right of the row above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEYS = {
    key: (y, x)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for y, row in enumerate(rows)
    for x, key in enumerate(row)
}
_KEY_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!0$57", "aaeiiosst")

_YEAR = r"(?:19|20)?\d\d"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATES = [
    (re.compile(rf"(?=({a}([-/._]?){b}\2{c}))", re.ASCII), log2(3 * 100 * 365))
    for a, b, c in _DATE_ORDERS
]
_DATES.append((re.compile(r"(?=((?:19|20)\d\d))", re.ASCII), log2(100)))
_REPEAT = re.compile(r"(?=(.{1,32})\1)\1+", re.DOTALL)

# Penalty per additional segment, since an attacker must also guess the boundary and the next pattern type.
_SEGMENT_PENALTY_BITS = 2.0
_MIN_PATTERN_LENGTH = 3
_SEPARATORS = " _-."


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class Guess(NamedTuple):
    bits: float
    segments: list[Segment]


class GuessEstimator:
    """Estimates guessing cost using a ranked dictionary of common passwords followed by `words`, in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(
            chain(
                COMMON_WORDS,
                (word for word in words if len(word) >= _MIN_PATTERN_LENGTH),
            )
        )
        self._word_bits = {
            word: log2(rank) for rank, word in enumerate(ranked_words, 2)
        }
        self._prefixes = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> Guess:
        """Split `value` at minimum cost into words, dates, repeats, keyboard walks, sequences and brute-force spans."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        # Track only the brute-force span that is cheapest to extend, to avoid trying every start position.
        costs = [-_SEGMENT_PENALTY_BITS]
        backpointers = []
        brute_force = Segment("brute_force", 0, 0, 0.0)
        for end, char in enumerate(value, 1):
            if costs[end - 1] < costs[brute_force.start] + brute_force.bits:
                brute_force = brute_force._replace(start=end - 1, bits=0.0)
            brute_force = brute_force._replace(
                end=end, bits=brute_force.bits + character_bits(char)
            )
            backpointers.append(
                min(
                    [*segments_by_end.pop(end, ()), brute_force],
                    key=lambda s: costs[s.start] + s.bits,
                )
            )
            costs.append(
                costs[backpointers[-1].start]
                + _SEGMENT_PENALTY_BITS
                + backpointers[-1].bits
            )

        segments = backpointers[-1:]
        while segments and segments[-1].start:
            segments.append(backpointers[segments[-1].start - 1])
        return Guess(max(costs[-1], 0.0), segments[::-1])

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches in `value` with their guessing costs."""
        matchers = (
            self._words,
            self._repeats,
            _match_dates,
            _match_keyboard_walks,
            _match_sequences,
            _match_separators,
        )
        return chain.from_iterable(matcher(value) for matcher in matchers)

    def _words(self, value: str) -> Iterator[Segment]:
        lowercased = "".join(char.lower()[0] for char in value)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_TRANSLATION)]
        ):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value) and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._word_bits:
                        token = value[start:end]
                        variation_bits = (
                            1
                            if token == word.upper()
                            else sum(map(str.__ne__, token, word))
                        )
                        yield Segment(
                            "word", start, end, self._word_bits[word] + variation_bits
                        )
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        pos = 0
        while match := _REPEAT.search(value, pos):
            base_token = match[1][: (match[1] * 2).index(match[1], 1)]
            pos = match.end()
            while value.startswith(base_token, pos):
                pos += len(base_token)
            repeat_count = (pos - match.start()) // len(base_token)
            yield Segment(
                "repeat",
                match.start(),
                pos,
                self.cheapest(base_token).bits + log2(repeat_count),
            )


def character_bits(char: str) -> float:
    """Return the brute-force cost of `char` in bits, based on its character class."""
    if not char.isascii():
        return log2(100)
    return log2(
        10 if char.isdigit() else 26 if char.islower() else 52 if char.isupper() else 33
    )


def _match_dates(value: str) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), bits)
        for pattern, bits in _DATES
        for match in pattern.finditer(value)
    )


def _match_separators(value: str) -> Iterator[Segment]:
    positions = (pos for pos, char in enumerate(value) if char in _SEPARATORS)
    return (
        Segment("separator", pos, pos + 1, log2(len(_SEPARATORS))) for pos in positions
    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Match runs of adjacent keys. The cost accounts for the starting key, length and direction changes."""
    coordinates = [_KEYS.get(char) for char in value]
    steps = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(coordinates)]
    cumulative_turns = list(accumulate((a != b for a, b in pairwise(steps)), initial=0))
    for start, end in _find_runs([step in _KEY_STEPS for step in steps]):
        num_directions = 1 + cumulative_turns[end - 2] - cumulative_turns[start]
        yield Segment(
            "keyboard_walk",
            start,
            end,
            log2(len(_KEYS) * (end - start)) + num_directions * log2(len(_KEY_STEPS)),
        )


def _match_sequences(value: str) -> Iterator[Segment]:
    steps = [ord(b) - ord(a) for a, b in pairwise(value)]
    for start, end in _find_runs([step if abs(step) == 1 else 0 for step in steps]):
        yield Segment(
            "sequence",
            start,
            end,
            character_bits(value[start]) + log2(2 * (end - start)),
        )


def _find_runs(transitions: list[int]) -> Iterator[tuple[int, int]]:
    """Yield character ranges for each run of equal nonzero `transitions`, including its prefixes and suffixes.

    `transitions` has one label per pair of adjacent characters. Ranges shorter than `_MIN_PATTERN_LENGTH` are skipped.
    """
    start = 0
    for label, run in groupby(transitions):
        end = start + sum(1 for _ in run)
        if label:
            yield from (
                (start, prefix_end)
                for prefix_end in range(start + _MIN_PATTERN_LENGTH, end + 2)
            )
            yield from (
                (suffix_start, end + 1)
                for suffix_start in range(start + 1, end + 2 - _MIN_PATTERN_LENGTH)
            )
        start = end
