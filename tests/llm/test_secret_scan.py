"""All credentials in this file are fake test values."""

import re
from random import Random

import pytest

from hoptally.llm.guess_cost import GuessEstimator, character_bits
from hoptally.llm.secret_scan import find_secrets, redact_secrets
from hoptally.llm.vocabularies import vocabulary_words
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987-04-23", ["word", "date"]),
        ("Summer2024#", ["word", "date", "brute_force"]),
        ("zq8zq8zq8zq8zq8", ["repeat"]),
        ("zxcvbnmklmnop", ["keyboard_walk", "sequence"]),
        ("x7Qm2monkeyLp9Vz", ["brute_force", "word", "brute_force"]),
        ("", []),
    ],
)
def test_minimum_cost_segmentation_detects_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessEstimator().cheapest(value).segments
    ] == patterns


def test_guess_cost_is_minimum_over_all_segmentations():
    estimator = GuessEstimator(["swordfish", "sword", "fish"])
    rng = Random(0)

    def compute_min_bits(value, start, pattern_matches):
        if start == len(value):
            return -2
        candidates = [
            (end, sum(map(character_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.bits)
            for segment in pattern_matches
            if segment.start == start
        ]
        return min(
            2 + bits + compute_min_bits(value, end, pattern_matches)
            for end, bits in candidates
        )

    for _ in range(60):
        value = "".join(
            rng.choices(
                ["pas", "sword", "fish", "1999", "Q", "7", "asd", "aa", "İ"], k=4
            )
        )[:11]
        estimate = estimator.cheapest(value)
        assert estimate.bits == pytest.approx(
            compute_min_bits(value, 0, list(estimator.patterns(value)))
        )
        assert (
            "".join(value[segment.start : segment.end] for segment in estimate.segments)
            == value
        )


def test_fixed_format_secrets_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
        "\n",
        "\U0001f511",
        "AKIA",
        "ABCD1234",
    ]
    fragments += ["0a1b2c3d4e5f", "0a1b2c3d4e5", "xy", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    seen_kinds = set()
    for row in find_secrets(documents(spark, texts)).collect():
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in REFERENCE_PATTERNS
            for match in re.finditer(pattern, row.text)
            if len(match[group]) >= min_length
        ]
        assert [tuple(s)[:3] for s in row.secrets if s.kind != "credential"] == sorted(
            spans, key=lambda span: span[1]
        )
        seen_kinds.update(secret.kind for secret in row.secrets)
    assert seen_kinds == {"assign", "access", "hex", "credential"}


def test_redacts_hard_to_guess_values_in_credential_contexts(spark, byte_bpe):
    secret_cases = [
        ("pwd={}", "Tr0ub4dor&3x"),
        ("\U0001f511 the password is {}.", "v9#Lq2!zKp"),
        ("postgres://app:{}@db.example/main", "r7Kp2xQ9vL"),
        ('passphrase: "{}"', "correct horse battery staple"),
        ("Authorization: Bearer {}", "eyJhbGciOi.J9x7Qk2"),
        ("run --api-key {} now", "Zk38dhQ1pw"),
        ("password={}", "kq7Zr2!Lm9x"),
        ("token = '{}'", "0123456789abcdef" * 2),
        ("password={}", "changeme"),
    ]
    benign_texts = [
        "The password is incorrect.",
        "pwd=qwerty123",
        "pwd=xxxxxxxxxxxxxxxx",
        "api key: your_key_here",
    ]
    benign_texts += [
        "pwd=${DATABASE_LOGIN_PW}",
        "passcode: <one-time code>",
        "The password was automatically reset.",
    ]
    texts = [template.format(value) for template, value in secret_cases] + benign_texts
    expected = [
        template.format("[REDACTED]") for template, _ in secret_cases
    ] + benign_texts
    words = vocabulary_words(byte_bpe)
    redacted_df = redact_secrets(documents(spark, texts), words)
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == expected
    assert find_secrets(redacted_df, words).where("size(secrets) > 0").isEmpty()


def test_handles_edge_case_rows(spark):
    hex_blob = Random(0).randbytes(20_000).hex()
    rows = [
        (None, None),
        (1, ""),
        *[(2, f"{generate_text(300_000, 0)} {hex_blob}")] * 2,
        (3, "pwd=" + "xq" * 50_000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "secrets", "redacted")
    scanned_df = find_secrets(docs_df)
    assert_columns_preserved(scanned_df)
    findings = [
        [(s.kind, s.end - s.start) for s in row.secrets]
        for row in scanned_df.orderBy("doc_id").collect()
    ]
    assert findings == [[], [], [("hex", 40_000)], [("hex", 40_000)], []]
    assert [row.text for row in redact_secrets(docs_df).orderBy("doc_id").take(2)] == [
        None,
        "",
    ]
    assert find_secrets(documents(spark, [])).isEmpty()
