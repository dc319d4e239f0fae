"""All order records in this module, including malformed ones, are synthetic test data."""

import hashlib
import math
from collections import defaultdict
from statistics import mean

import pytest

from hoptally.operators import joins
from hoptally.plans.orders import queries
from hoptally.plans.orders.export import (
    OrderFilter,
    export_order_files,
    export_segments,
    publish_orders,
    sift_orders,
)
from hoptally.plans.orders.ingest import ingest_orders, merge_order_files
from hoptally.plans.orders.records import ORDER_COLUMNS, read_orders
from hoptally.plans.orders.reports import customers_per_segment
from hoptally.plans.orders.risk import score_return_risk
from hoptally.sources.scratch import scratch_name
from hoptally.sources.tables import literal_table, load_table
from tests.odd_tables import HEADER, EDGE_CASE_TABLES, order
from tests.support import to_multiset, read_part_files, create_input_df, read_rows

MATCHING_LINE = (
    '1,7," Lamp, ""big"" \\",Electronics,473.8,2023-01-02,3,New Town,PayPal,'
)
BAD_LINE = "3,7,Lamp,Electronics,$500,2023-01-02,3,New Town,PayPal,Shipped"


@pytest.fixture
def export(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        MATCHING_LINE,
        "2,7,Ball,Toys,20.0,2023-01-02,1,New Town,Cash,Shipped",
        BAD_LINE,
    ]
    (tmp_path / "in" / "may + june.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    paths = [str(tmp_path / name) for name in ("in", "out", "published")]
    return lambda *filter_args: export_order_files(spark, *paths, *filter_args)


def test_export_writes_records_verbatim_and_quarantines_invalid_ones(
    spark, tmp_path, export
):
    assert export().count() == 1
    assert read_part_files(tmp_path / "published") == f"{HEADER}\n{MATCHING_LINE}\n"
    assert spark.read.parquet(str(tmp_path / "out/rejected")).collect() == [
        ("may + june.csv", BAD_LINE, "bad_value")
    ]


def test_export_overwrites_previous_output_and_writes_header_when_empty(
    tmp_path, export
):
    export()
    assert [
        row.order_id for row in export(OrderFilter("Toys", 10, "Cash")).collect()
    ] == [2]
    assert export(OrderFilter(price_above=1000)).count() == 0
    assert (
        read_part_files(tmp_path / "out/orders")
        == read_part_files(tmp_path / "published")
        == f"{HEADER}\n"
    )


def test_category_filter_matches_escaped_and_unescaped_quotes(spark):
    lines = [
        '1,,,5" nails,400,,,,PayPal,',
        '2,,,"5"" nails",400,,,,PayPal,',
        '3,,5" nails,Tools,400,,,,PayPal,',
    ]
    lines_df = literal_table(
        spark, [("a.csv", line) for line in lines], "file_path STRING, line STRING"
    )
    with sift_orders(lines_df, OrderFilter(category='5" nails')) as (matching_df, _):
        assert sorted(row.order_id for row in matching_df.collect()) == [1, 2]


def test_export_rejects_output_path_overlapping_input(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        export_order_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "in")
        )


def test_publish_overwrites_previous_rows_and_preserves_empty_strings(spark, tmp_path):
    expected = [order(1, city=""), order(1, city=None), order(1, city=None)]
    orders_df = create_input_df(
        spark, "order_sheet", [*expected, order(2, price=200.0)]
    )
    paths = str(tmp_path / "working"), str(tmp_path / "published")
    assert publish_orders(orders_df, *paths, OrderFilter(price_above=100)).count() == 4
    assert to_multiset(publish_orders(orders_df, *paths)) == to_multiset(expected)


def test_segment_export_matches_manifest_and_removes_stale_partitions(spark, tmp_path):
    orders_df = create_input_df(
        spark,
        "order_sheet",
        [*EDGE_CASE_TABLES["order_sheet"], order(30, category="Cheap", price=5.0)],
    )
    export_segments(orders_df, str(tmp_path), price_above=0)
    manifest = export_segments(orders_df, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("orders/segment=*"))) == len(manifest) == 5
    for segment in manifest:
        segment_df = read_orders(spark, f"{tmp_path}/orders/segment={segment.segment}")
        assert to_multiset(segment_df.select("category", "payment_method")) == {
            segment[:2]: segment.orders
        }


def test_reingestion_appends_only_new_records(spark, tmp_path):
    lines_df = create_input_df(
        spark, "order_csv_lines", EDGE_CASE_TABLES["order_csv_lines"]
    )
    table_name = scratch_name("orders")
    ingest_orders(lines_df.where("file_name = 'a.csv'"), table_name, str(tmp_path))
    assert spark.table(table_name).count() == 6
    ingested_rows = to_multiset(ingest_orders(lines_df, table_name, str(tmp_path)))
    reingested_df = ingest_orders(lines_df, table_name, str(tmp_path))
    assert (
        to_multiset(reingested_df) == ingested_rows
        and spark.table(table_name).count() == 9
    )
    assert (
        reingested_df.where("status != 'ok'").count()
        == reingested_df.where("line IS NOT NULL").count()
        == 7
    )


def test_merging_order_files_is_idempotent(spark, tmp_path):
    orders_df, lines_df = (
        create_input_df(spark, name, EDGE_CASE_TABLES[name])
        for name in ("order_sheet", "order_csv_lines")
    )
    merged_df = merge_order_files(orders_df, lines_df, str(tmp_path / "once")).select(
        *ORDER_COLUMNS
    )
    assert to_multiset(
        merge_order_files(merged_df, lines_df, str(tmp_path / "twice")).select(
            *ORDER_COLUMNS
        )
    ) == to_multiset(merged_df)
    reason_counts = to_multiset(
        spark.read.parquet(str(tmp_path / "once/rejected")).select("reason")
    )
    assert reason_counts == {
        ("bad_quoting",): 2,
        ("too_many_fields",): 1,
        ("bad_value",): 4,
        ("no_order_id",): 1,
    }


def test_large_batch_is_merged_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 100)
    existing_ids = [*range(1000), *[7, 700, None] * 200]
    incoming_ids = [*range(500, 2100), *[700, 2000] * 200]
    orders_df = create_input_df(
        spark,
        "order_sheet",
        [order(order_id, customer_id=-1) for order_id in existing_ids],
    )
    records = [
        (line_id, "new.csv", f"{order_id},{line_id}")
        for line_id, order_id in enumerate(incoming_ids)
    ]
    merged_df = merge_order_files(
        orders_df, create_input_df(spark, "order_csv_lines", records), str(tmp_path)
    )

    latest_line_by_order = {
        order_id: line_id for line_id, order_id in enumerate(incoming_ids)
    }
    expected = [
        (order_id, -1, "kept")
        for order_id in existing_ids
        if order_id not in latest_line_by_order
    ]
    expected += [
        (
            order_id,
            latest_line_by_order[order_id],
            "updated" if order_id < 1000 else "inserted",
        )
        for order_id in latest_line_by_order
    ]
    assert to_multiset(
        merged_df.select("order_id", "customer_id", "origin")
    ) == to_multiset(expected)
    rows_per_task = to_multiset(
        merged_df.where("origin != 'kept'").select("_metadata.file_path")
    )
    assert max(rows_per_task.values()) <= 150


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_price_percentiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prices_by_category = defaultdict(list)
    for category, price in read_rows(data_dir, "order_sheet", "category", "price"):
        if price is not None and math.isfinite(price):
            prices_by_category[category].append(price)
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(prices_by_category)
    for row in rows:
        ranks = [
            rank
            for rank, price in enumerate(sorted(prices_by_category[row.category]), 1)
            if price == row.price
        ]
        assert row.prices == len(prices_by_category[row.category])
        assert (
            min(abs(rank - row.percent * row.prices / 100) for rank in ranks)
            <= 0.001 * row.prices + 1
        )


def test_distinct_customer_estimates_are_within_five_percent(spark):
    bulk_df = spark.range(300_000).selectExpr(
        "id % 100000 AS customer_id", "400D AS price", "'' AS category"
    )
    edge_case_df = create_input_df(
        spark, "order_sheet", [order(1, customer_id=None), order(2, price=math.nan)]
    )
    orders_df = edge_case_df.unionByName(
        bulk_df.selectExpr("*", "'Cash' AS payment_method"), allowMissingColumns=True
    )
    assert sorted(customers_per_segment(orders_df).collect()) == [
        ("", "Cash", 300_000, pytest.approx(100_000, rel=0.05)),
        ("Electronics", "PayPal", 1, 0),
    ]


def test_return_risk_outperforms_base_rate_on_held_out_orders(spark, medium_tables):
    predictions = queries.order_return_risk(spark, medium_tables).collect()
    assert all(
        row.held_out == (hashlib.md5(b"%d" % row.order_id).hexdigest()[0] in "0123")
        for row in predictions
    )
    labeled_rows = [
        (row, row.order_status == "Returned")
        for row in predictions
        if row.order_status in ("Delivered", "Returned")
    ]
    base_rate = mean(
        is_returned for row, is_returned in labeled_rows if not row.held_out
    )

    def compute_log_loss(predict_risk):
        return mean(
            -math.log(abs(predict_risk(row) - (not is_returned)))
            for row, is_returned in labeled_rows
            if row.held_out
        )

    assert compute_log_loss(lambda row: row.risk) < 0.95 * compute_log_loss(
        lambda _: base_rate
    )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, small_tables):
    orders_df = load_table(spark, small_tables, "order_sheet")
    status_expr = "if(md5(string(order_id)) < '4' AND order_status = 'Delivered', 'Returned', order_status) AS order_status"
    relabeled_df = orders_df.selectExpr(*ORDER_COLUMNS[:-1], status_expr)
    risks_before, risks_after = (
        sorted(row.risk for row in score_return_risk(df).collect())
        for df in (orders_df, relabeled_df)
    )
    assert risks_after == pytest.approx(risks_before)


def test_edge_case_orders_have_risk_strictly_between_0_and_1(spark, odd_tables):
    risks = [row.risk for row in queries.order_return_risk(spark, odd_tables).collect()]
    assert len(risks) == 15 and all(0 < risk < 1 for risk in risks)
