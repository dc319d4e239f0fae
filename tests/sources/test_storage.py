"""Tests for scratch storage and stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hoptally.sources.filesystem import require_disjoint_paths
from hoptally.sources.scratch import (
    materialize,
    scratch_name,
    scratch_scope,
    shared_folder,
)
from hoptally.sources.stored_table import StoredTable
from tests.support import to_multiset


def list_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.open(
        spark, scratch_name("numbers"), str(tmp_path / "table"), "id BIGINT"
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = list_input_files(materialize(spark.range(3), "numbers"))
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_files = list_input_files(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_files = list_input_files(materialize(spark.range(3), "inside"))
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


@pytest.mark.parametrize(
    "other", ["/data/in", "/data/in/", "/data/in/out", "/data", "file:/data/x/../in"]
)
def test_rejects_overlapping_paths(spark, other):
    require_disjoint_paths(spark, "/data/in", "/data/input")
    with pytest.raises(ValueError, match="must lie outside"):
        require_disjoint_paths(spark, "/data/in", other)


def test_open_creates_empty_table_then_reuses_it(spark, table):
    assert table.read().collect() == []
    table.replace(spark.range(2))
    assert (
        StoredTable.open(spark, table.name, table.folder, "id BIGINT").read().count()
        == 2
    )


def test_open_recovers_table_missing_from_catalog(spark, table):
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    spark.sql(f"DROP TABLE {table.name}")
    assert to_multiset(
        StoredTable.open(spark, table.name, table.folder, "id BIGINT").read()
    ) == to_multiset([(10,), (11,)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('lost executor'), id) AS id"
            )
        )
    assert table.read().count() == 2
    assert to_multiset(table.replace(spark.range(100))) == to_multiset(spark.range(100))


def test_clear_truncates_table_and_preserves_seed_files(spark, tmp_path):
    seed_path = str(tmp_path / "start")
    spark.range(5).write.parquet(seed_path)
    table = StoredTable.open(
        spark,
        scratch_name("numbers"),
        str(tmp_path / "table"),
        "id BIGINT",
        start_from=seed_path,
    )
    assert table.read().count() == 5
    assert (
        table.clear().count() == 0
        and table.read().columns == ["id"]
        and spark.table(table.name).isEmpty()
    )
    spark.sql(f"DROP TABLE {table.name}")
    assert spark.read.parquet(seed_path).count() == 5


def test_upsert_rewrites_only_affected_bucket(spark, table):
    files_before = set(list_input_files(table.replace(spark.range(1000))))
    upserts_df = spark.range(1000, 1001)
    files_after = set(
        list_input_files(table.replace_keys(["id"], upserts_df, upserts_df))
    )
    assert len({file.parent for file in files_before}) == table.buckets
    assert len({file.parent for file in files_before ^ files_after}) == 1 and not any(
        file.exists() for file in files_before - files_after
    )
    assert to_multiset(table.read()) == to_multiset(spark.range(1001))


def test_deleting_last_row_empties_bucket(spark, table):
    table.replace(spark.range(4))
    assert to_multiset(
        table.replace_keys(["id"], spark.range(3), spark.range(0))
    ) == to_multiset([(3,)])


def test_open_rejects_different_location_for_existing_table(spark, table, tmp_path):
    with pytest.raises(ValueError, match="is stored at"):
        StoredTable.open(spark, table.name, str(tmp_path / "other"), "id BIGINT")
    assert not (tmp_path / "other").exists()
