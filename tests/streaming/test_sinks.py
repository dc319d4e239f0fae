import re

import pytest

from hoptally.operators.partitioning import estimated_bytes, task_count
from hoptally.sources.tables import literal_table
from hoptally.streaming.sinks import AppendTable, UpsertTable, list_expired_folders
from tests.support import to_multiset, get_physical_plan, settings

SCHEMA = "key STRING, value INT"


def test_append_is_idempotent_and_read_skips_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2):
        table.append(literal_table(spark, [("a", batch_id)], SCHEMA), batch_id)
    (tmp_path / "batch-2/_SUCCESS").unlink()
    assert to_multiset(table.read()) == to_multiset([("a", 0), ("a", 1)])


@pytest.mark.parametrize("rows_per_key", [1, 2])
def test_upsert_keeps_latest_batch_per_key_across_snapshots(
    spark, tmp_path, rows_per_key
):
    def to_rows(values_by_key):
        return [row for row in values_by_key.items() for _ in range(rows_per_key)]

    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        one_row_per_key=rows_per_key == 1,
        snapshot_every=3,
    )
    expected = {"a": 0, None: 0, "untouched": 0}
    table.create_if_absent(literal_table(spark, to_rows(expected), SCHEMA))
    for batch_id, batch in enumerate(
        [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {}, {"b": 5, None: 5}]
    ):
        for _ in range(2):
            table.upsert(literal_table(spark, to_rows(batch), SCHEMA), batch_id)
        assert to_multiset(table.read(before=batch_id)) == to_multiset(
            to_rows(expected)
        )
        expected |= batch
        assert to_multiset(table.read()) == to_multiset(to_rows(expected))
    keys_df = literal_table(spark, [(None,), ("a",)], "key STRING")
    assert to_multiset(table.read(keys=keys_df)) == to_multiset(
        to_rows({None: 5, "a": None})
    )


def test_large_snapshot_and_upserted_keys_are_shuffled_once(
    spark, tmp_path, without_broadcast, capsys
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create_if_absent(literal_table(spark, [("a", 0), ("b", 0)], SCHEMA))
    for batch_id in range(2):
        table.upsert(literal_table(spark, [("a", batch_id)], SCHEMA), batch_id)
    table.read().explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    shuffled_columns = [
        sorted(re.findall(r"\b(_key|key|value)#", columns))
        for columns in exchange_inputs
    ]
    assert sorted(shuffled_columns) == [["_key"], ["_key", "value"], ["key"]]


def test_narrow_rows_do_not_trigger_broadcast_or_reduce_parallelism(
    spark, tmp_path, without_broadcast
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create_if_absent(literal_table(spark, [("a", 0), ("b", 0)], SCHEMA))
    table.upsert(
        spark.range(1000, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "1 AS value"
        ),
        0,
    )
    assert table.read().rdd.getNumPartitions() > task_count(spark)
    snapshot_bytes = estimated_bytes(spark.read.parquet(f"{tmp_path}/snapshot-*"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(snapshot_bytes)}):
        assert "Broadcast" not in get_physical_plan(table.read())


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_upsert_distinguishes_null_from_empty_keys_and_keeps_untouched_duplicates(
    spark, tmp_path, threshold
):
    schema = "value INT, name STRING, id BIGINT"
    table = UpsertTable(spark, str(tmp_path), schema, ["id", "name"])
    untouched = [(0, "", None), (0, None, 0), (0, "a", 1), (0, "a", 1), (None, "a", 1)]
    replaced = [(0, None, None), (0, "", 0), (0, "b", 1), (9, "b", 1)]
    table.create_if_absent(literal_table(spark, untouched + replaced, schema))
    for batch_id, batch in enumerate(
        [[(1, None, None), (1, "b", 1)], [], [(None, None, None), (3, "", 0)]]
    ):
        table.upsert(literal_table(spark, batch, schema), batch_id)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_multiset(table.read()) == to_multiset(
            [*untouched, (None, None, None), (3, "", 0), (1, "b", 1)]
        )


def test_expired_folders_are_not_needed_for_reads_or_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    assert list_expired_folders(spark, str(tmp_path)) == []
    for batch_id in range(6):
        table.upsert(
            literal_table(spark, [(str(batch_id), batch_id)], SCHEMA), batch_id
        )
    expired = {
        folder.rpartition("/")[2]
        for folder in list_expired_folders(spark, str(tmp_path))
    }
    assert expired == {"snapshot-1", "batch-0", "batch-1", "batch-2", "batch-3"}
    in_use = {
        file.split("/")[-2]
        for df in (table.read(), table.read(before=5))
        for file in df.inputFiles()
    }
    assert in_use.isdisjoint(expired)
