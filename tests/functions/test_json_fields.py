"""Tests for JSON field extraction. All malformed messages are synthetic."""

import json
import random

from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.json_fields import json_member
from hoptally.plans.networks.messages import decode_messages
from hoptally.plans.registers.requests import decode_requests
from hoptally.sources.tables import literal_table


def members(spark, bodies):
    df = literal_table(spark, [(body,) for body in bodies], "body STRING")
    return dict(df.select("body", json_member(F.col("body"), "key")).collect())


def is_strict_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(body, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def test_json_member_returns_type_and_text(spark):
    expected = {
        r'{"key": "aé\n"}': ("STRING", "aé\n"),
        '{"key": "7"}': ("STRING", "7"),
        ' {"other": {"key": 1}, "key": 7}\n': ("BIGINT", "7"),
        '{"key": 1, "key": 2}': ("BIGINT", "2"),
        r'{"key": true}': ("BOOLEAN", "true"),
    }
    assert {
        body: (member.type, member.text)
        for body, member in members(spark, expected).items()
    } == expected


def test_missing_and_null_members_have_null_text(spark):
    for member in members(
        spark, ["{}", '{"Key": 1}', '{"key": null}', '{"a": {"key": 1}}']
    ).values():
        assert member.is_object and member.text is None


def test_is_object_matches_strict_json_parser(spark):
    bodies = {
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]}",
        '{},{"key":1}]}',
        '{"a":NaN}',
        '{"a":1,}',
    }
    rng = random.Random(0)
    valid_json = '{"a": [1, {"b": "x"}], "key": -1.5}'
    for _ in range(4000):
        pos = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices("{}[],:\"'\\ \t\n0e.-+/", k=rng.randrange(3)))
        bodies.add(valid_json[:pos] + noise + valid_json[pos + rng.randrange(3) :])
    assert [
        body
        for body, member in members(spark, bodies).items()
        if member.is_object != is_strict_object(body)
    ] == []


LONG_NUMBER = "9" * 1200
DEEP_LIST = "[" * 1100 + "]" * 1100
REPEATED_KEY = '{"a":1,"a":2}'


def test_extreme_values_invalidate_write_only_in_num_field(spark):
    expected = {
        f'{{"num":5,"x":{extra}}}': (5, None)
        for extra in (LONG_NUMBER, DEEP_LIST, REPEATED_KEY)
    }
    expected |= {
        f'{{"num":{value}}}': (None, "bad_num")
        for value in (LONG_NUMBER, DEEP_LIST, REPEATED_KEY, "1e2")
    }
    requests = literal_table(
        spark, [("POST", body) for body in expected], "method STRING, body STRING"
    )
    assert {
        row.body: (row.num, row.reason) for row in decode_requests(requests).collect()
    } == expected


def test_extreme_values_invalidate_message_only_in_graph_field(spark):
    expected = {
        f'{{"x":{extra},"graph":"A->B"}}': "ok"
        for extra in (LONG_NUMBER, DEEP_LIST, REPEATED_KEY)
    }
    expected |= {
        f'{{"graph":{value}}}': "no_graph"
        for value in (LONG_NUMBER, DEEP_LIST, REPEATED_KEY, '["A->B"]')
    }
    expected |= {
        '{"graph":"[A]->[B]"}': "ok",
        '{"graph":"{A}->{B}"}': "ok",
        '{"graph":"true"}': "bad_edge",
    }
    messages = literal_table(spark, [(body,) for body in expected], "body STRING")
    assert (
        dict(decode_messages(messages).select("body", "status").collect()) == expected
    )


def test_string_over_128_mib_is_not_truncated(spark):
    body = F.expr("""concat('{"key":"', repeat('A->B,', 27000000 + int(id)), '"}')""")
    df = spark.range(1, numPartitions=1).select(
        once(json_member(body, "key")).alias("member")
    )
    assert df.selectExpr(
        "member.is_object", "member.type", "length(member.text)"
    ).first() == (True, "STRING", 135e6)
