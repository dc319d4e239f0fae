import csv
import io
import itertools

import pandas as pd
import pytest

from hoptally.sources.csv_files import (
    read_csv,
    read_csv_with_inferred_schema,
    write_csv,
)
from hoptally.sources.tables import literal_table
from tests.support import to_multiset, read_part_files


def test_round_trip_preserves_special_characters_and_long_values(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product(' ,"\\\n\r#é\t', repeat=length)
    ]
    rows = [(text, n, text) for n, text in enumerate([*texts, "x" * 100_000])]
    schema = "a STRING, n INT, b STRING"
    write_csv(literal_table(spark, rows, schema).coalesce(1), str(tmp_path))
    assert to_multiset(read_csv(spark, str(tmp_path), schema)) == to_multiset(rows)
    header, *records = csv.reader(
        io.StringIO(read_part_files(tmp_path), newline=""), strict=True
    )
    assert header == ["a", "n", "b"] and to_multiset(records) == to_multiset(
        (a, str(n), b) for a, n, b in rows
    )


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    text = 'id,unit.price,with gap,day,name\r\n1,2.5,NA,2023-01-02," a,""b"""\r\n-2,3,4,2023-01-03,null\r\n'
    text += "3,-Infinity,.5,,\r\n4,inf,+5.,,\r\n"
    (tmp_path / "data.csv").write_bytes(text.encode())
    pd.testing.assert_frame_equal(
        read_csv_with_inferred_schema(spark, str(tmp_path)).toPandas().fillna(-1),
        pd.read_csv(io.StringIO(text)).fillna(-1),
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_with_inferred_schema(spark, str(tmp_path))


def test_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1\n")
    assert read_csv_with_inferred_schema(spark, str(tmp_path)).collect() == [(1, None)]
    (tmp_path / "b.csv").write_text("x,y\n1,,3\n")
    with pytest.raises(ValueError, match="more than 2 fields: 1,,3"):
        read_csv_with_inferred_schema(spark, str(tmp_path))
