"""Test the CLI commands on synthetic data."""

import json
import random
from datetime import datetime

import pytest

from hoptally.cli import main
from hoptally.sources.scratch import scratch_name
from tests.brute_force import top_k_words, word_counts
from tests.odd_tables import HEADER, EDGE_CASE_TABLES
from tests.support import at, read_part_files, settings, write_rows

ORDER = "1,7,Ball,Toys,20.5,2023-01-02,1,Hub,Cash,Shipped"
TOYS_FILTER_ARGS = [
    "--category",
    "Toys",
    "--price-above",
    "20",
    "--payment-method",
    "Cash",
]
FILE_START_OFFSETS = [("a.csv", 0), ("B.csv", 300), ("a b.csv", 600)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with `in` and `out` as its input and output folders."""
    (tmp_path / "in").mkdir()
    return lambda command, *options: main(
        [*command.split(), f"{tmp_path}/in", f"{tmp_path}/out", *options], spark
    )


def test_filter_orders(run, tmp_path, capsys):
    (tmp_path / "in/orders.csv").write_text(f"{HEADER}\n{ORDER}\n{ORDER},extra\n")
    run("filter-orders", f"{tmp_path}/published", *TOYS_FILTER_ARGS)
    assert capsys.readouterr().out == "published orders: 1\nrejected records: 1\n"
    assert read_part_files(tmp_path / "published") == f"{HEADER}\n{ORDER}\n"


def test_filter_orders_in_order(spark, run, tmp_path):
    files = {
        name: [f"{n * 7919 % 1000}{ORDER[1:]}" for n in range(start, start + 300)]
        for name, start in FILE_START_OFFSETS
    }
    for name, orders in files.items():
        (tmp_path / "in" / name).write_text(
            "\n".join([HEADER, *orders, ORDER.replace("Cash", "Card")])
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        run("filter-orders-in-order", *TOYS_FILTER_ARGS)
    lines = read_part_files(tmp_path / "out/orders").splitlines()
    assert lines.count(HEADER) > 1
    assert [line for line in lines if line != HEADER] == [
        order for name in sorted(files) for order in files[name]
    ]
    run("filter-orders-in-order")
    assert read_part_files(tmp_path / "out/orders") == f"{HEADER}\n"


def test_filter_csv_preserves_ids_when_column_has_nulls(run, tmp_path):
    text = "OrderID,Price,PaymentMethod,Category\n12345678,21,Cash,Toys\n,21,Cash,Toys\n9007199254740993,21,Cash,Toys\n"
    (tmp_path / "in/orders.csv").write_text(text)
    run("filter-csv", *TOYS_FILTER_ARGS)
    assert read_part_files(tmp_path / "out") == text


def test_filter_csv_preserves_arbitrary_columns_in_input_order(run, tmp_path):
    header = "Note,Price,PaymentMethod,Category,Count\n"
    (tmp_path / "in/orders.csv").write_text(
        f'{header}"a,b",21,Cash,Toys,3\nc,20,Cash,Toys,4\nd,NA,Cash,Toys,5\n'
    )
    run("filter-csv", *TOYS_FILTER_ARGS)
    assert read_part_files(tmp_path / "out") == f'{header}"a,b",21,Cash,Toys,3\n'


def test_top_words_reproduces_seeded_sample_from_fifty_thousand_lines(run, tmp_path):
    lines = [f"The W{n % 101}_(x{n % 53})" for n in range(50_010)]
    (tmp_path / "in/titles.txt").write_text("\n".join(lines))
    run("top-words", "--seed", "7", "--generator", "twister", "--population", "50000")
    rng = random.Random("7")
    expected = top_k_words(
        word_counts(lines[rng.randrange(50_000)] for _ in range(10_000)), 20
    )
    (folder,) = tmp_path.glob("out/words/corpus_id=*")
    assert read_part_files(folder).splitlines() == [word for _, word, _ in expected]


@pytest.mark.parametrize(
    ("command", "options", "message"),
    [("top-words", ["--draws", "-5"], "at least 1"), ("filter-csv", [], "not numbers")],
)
def test_validation_error_preserves_existing_output(
    run, tmp_path, command, options, message
):
    (tmp_path / "in/orders.csv").write_text(
        "Category,Price,PaymentMethod\nToys,cheap,Cash\n"
    )
    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-0").write_text("earlier")
    with pytest.raises(ValueError, match=message):
        run(command, *options)
    assert read_part_files(tmp_path / "out") == "earlier"


def test_refresh_distances(spark, run, tmp_path):
    write_rows(
        tmp_path / "in/messages.parquet",
        "route_messages",
        EDGE_CASE_TABLES["route_messages"][:1],
    )
    table = scratch_name("paths")
    run("refresh-distances", "--table", table)
    assert spark.table(table).count() == 16


def test_questions_are_answered_from_the_refreshed_table(spark, run, tmp_path):
    write_rows(
        tmp_path / "messages/1.parquet",
        "route_messages",
        [(1, at(0), 1, '{"graph": "A->B,B->C"}')],
    )
    main(
        [
            "refresh-distances",
            f"{tmp_path}/messages",
            f"{tmp_path}/table",
            "--table",
            scratch_name("paths"),
        ],
        spark,
    )
    question = (1, at(1), None, 1, "What is the distance from A to C?", None)
    write_rows(tmp_path / "in/1.parquet", "chat_questions", [question])
    run("answer-questions", f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/out").first().distance == 2
    run("stream question-answers", "--distances", f"{tmp_path}/table", "--export")
    assert spark.read.parquet(f"{tmp_path}/out/export").first().distance == 2


def test_refresh_distances_from_json_lines(spark, run, tmp_path):
    message = {
        "message_id": 1,
        "sent_at": "2024-03-01T12:00:00",
        "network_id": 1,
        "body": {"graph": "A->B"},
    }
    (tmp_path / "in/messages.json").write_text(json.dumps(message))
    table = scratch_name("paths")
    run("refresh-distances", "--table", table, "--format", "json")
    (row,) = spark.table(table).where("distance = 1").collect()
    assert row[:-1] == (1, "A", "B", 1, datetime(2024, 3, 1, 12), 1)


def test_stream_orders(spark, run, tmp_path):
    (tmp_path / "in/orders.csv").write_text(f"{HEADER}\n{ORDER}\n")
    run("stream-orders", *TOYS_FILTER_ARGS)
    assert spark.read.parquet(f"{tmp_path}/out/orders/*").count() == 1


def test_stream_with_static_table(spark, run, tmp_path, odd_tables):
    write_rows(
        tmp_path / "in/questions.parquet",
        "chat_questions",
        EDGE_CASE_TABLES["chat_questions"],
    )
    with pytest.raises(SystemExit, match="needs --data-dir"):
        run("stream question-answers")
    run("stream question-answers", "--data-dir", odd_tables, "--export")
    assert spark.read.parquet(f"{tmp_path}/out/export").count() == 13


def test_query(spark, run, tmp_path):
    write_rows(tmp_path / "in/route_links.parquet", "route_links", [(1, "A", "B")])
    run("query vertex_degrees")
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        ("A", 1, 0),
        ("B", 0, 1),
    ]


def test_list_describes_the_queries(capsys):
    main(["list"])
    assert (
        "trip_distances: The fewest hops of each requested trip."
        in capsys.readouterr().out
    )
