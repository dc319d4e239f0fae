"""All requests in this module, including malformed ones, are synthetic test data."""

from hoptally.operators.groups import ROWS_PER_WINDOW
from hoptally.plans.registers.requests import decode_requests, log_writes
from hoptally.plans.registers.values import replay_requests, value_history
from tests.support import at, to_multiset, create_input_df


def create_requests_df(spark, *requests):
    return create_input_df(
        spark,
        "register_requests",
        [(n, at(n), 1, *request, None) for n, request in enumerate(requests)],
    )


def test_register_defaults_to_zero_before_first_write(spark):
    requests = [("GET", None), ("POST", '{"num": 1000}'), ("POST", "{}"), ("GET", None)]
    assert sorted(
        replay_requests(create_requests_df(spark, *requests))
        .select("request_id", "status", "reply")
        .collect()
    ) == [
        (0, "ok", "0"),
        (1, "ok", '{"num":1000,"status":"ok"}'),
        (2, "error", None),
        (3, "ok", "1000"),
    ]


def test_validates_write_request_bodies(spark):
    valid_values = {
        "-0": 0,
        '"007"': 7,
        "100.0": 100,
        '"-3.00"': -3,
        "0.0000000": 0,
        f"5.{'0' * 60}": 5,
    }
    valid_values |= {f"{2**63 - 1}.0": 2**63 - 1, str(-(2**63)): -(2**63), r'"1"': 1}
    invalid_values = [
        "3.5",
        f"5.{'0' * 60}1",
        "1e2",
        "1.0E0",
        '"1e2"',
        '" 1"',
        '"+1"',
        '"1."',
        '""',
        "true",
        "[1]",
        "{}",
    ]
    invalid_values += [str(2**63), "9" * 60, r'"1\n"']
    invalid_json = [
        None,
        "",
        "7",
        "{'num': 1}",
        '{"num": 01}',
        '{"num": +1}',
        '{"num": 1} x',
        '{"num": 1',
        '{"num": NaN}',
    ]
    expected = {
        f'{{"num": {value}}}': (num, None) for value, num in valid_values.items()
    }
    expected |= {f'{{"num": {value}}}': (None, "bad_num") for value in invalid_values}
    expected |= dict.fromkeys(invalid_json, (None, "bad_json"))
    expected |= dict.fromkeys(
        ["{}", '{"num": null}', '{"NUM": 1}', '{"a": {"num": 1}}'],
        (None, "missing_num"),
    )
    decoded_df = decode_requests(
        create_requests_df(spark, *(("POST", body) for body in expected))
    )
    assert {row.body: (row.num, row.reason) for row in decoded_df.collect()} == expected


def test_invalid_writes_are_quarantined_with_request_body(spark, tmp_path):
    log_writes(
        create_requests_df(
            spark, ("POST", '{"num": 1}'), ("POST", "num=1"), ("GET", None)
        ),
        str(tmp_path),
    )
    assert spark.read.parquet(f"{tmp_path}/status=ok").select(
        "request_id", "num"
    ).collect() == [(0, 1)]
    assert spark.read.parquet(f"{tmp_path}/status=error").select(
        "body", "reason"
    ).collect() == [("num=1", "bad_json")]


def test_handles_skewed_register_exceeding_window_row_limit(spark):
    """Requests alternate between POST and GET; each POST writes the index of its 1,000-request block."""
    num_blocks = 2 * ROWS_PER_WINDOW // 1000 + 1
    requests_df = spark.range(num_blocks * 1000).selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ'2024-03-01' AS sent_at",
        "1L AS register_id",
        "if(id % 2 = 0, 'POST', 'GET') AS method",
        "to_json(named_struct('num', id div 1000)) AS body",
    )
    assert (
        replay_requests(requests_df).where("num = request_id div 1000").count()
        == num_blocks * 1000
    )
    assert to_multiset(
        value_history(requests_df).select("version", "num", "writes")
    ) == to_multiset((n + 1, n, 500) for n in range(num_blocks))
