import gzip

from hoptally.sources.text_files import (
    read_numbered_lines,
    write_lines,
    write_lines_per_group,
)
from tests.support import to_multiset, read_part_files, settings


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, without_broadcast):
    large_file_lines = ["x" * (n % 37) for n in range(3000)]
    (tmp_path / "long.txt").write_text("\n".join(large_file_lines))
    (tmp_path / "returns.txt").write_bytes(b"a\r\n\r\nb\rc\n")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "empty.txt").touch()
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    expected = {
        "long.txt": large_file_lines,
        "returns.txt": ["a\r", "\r", "b\rc"],
        "packed.txt.gz": ["one", "two"],
    }
    assert to_multiset(lines_df) == to_multiset(
        (f"file:{tmp_path}/{name}", *line)
        for name, content in expected.items()
        for line in enumerate(content)
    )


def test_round_trip_preserves_line_order_across_part_files(spark, tmp_path):
    write_lines(
        spark.range(1000, numPartitions=12).selectExpr("string(id) AS text"),
        "text",
        str(tmp_path),
    )
    lines_df = read_numbered_lines(spark, str(tmp_path), per="folder")
    assert to_multiset(lines_df.select("line_no", "line")) == to_multiset(
        (n, str(n)) for n in range(1000)
    )


def test_writes_one_sorted_file_per_group_and_removes_stale_partitions(spark, tmp_path):
    df = spark.range(30).selectExpr(
        "id % 3 AS key", "-id AS place", "string(id) AS text"
    )
    write_lines_per_group(df, "key", "place", "text", str(tmp_path))
    write_lines_per_group(df.where("key = 1"), "key", "place", "text", str(tmp_path))
    assert [partition_dir.name for partition_dir in tmp_path.glob("key=*")] == ["key=1"]
    assert read_part_files(tmp_path / "key=1").split() == [
        str(n) for n in range(28, 0, -3)
    ]
