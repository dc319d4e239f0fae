import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hoptally.functions.draws import hashed_draws
from hoptally.operators.numbering import number_rows
from hoptally.operators.sampling import sample_rows
from hoptally.operators.sequences import Sequences
from hoptally.sources.tables import literal_table
from tests.support import to_multiset

SCHEMA = "key INT, id BIGINT, text STRING"
SIZE_LIMITS = pytest.mark.parametrize(
    "limit", [0, 50, 1000], ids=["all large", "some large", "none large"]
)


def generate_skewed_ids(count, seed):
    """Generate sorted IDs that are dense around zero and include the minimum and maximum 64-bit values."""
    rng = random.Random(seed)
    ids = {-(2**63), 2**63 - 1}
    while len(ids) < count:
        ids.add(rng.choice([-1, 1]) * rng.getrandbits(rng.choice([8, 18, 41, 62])))
    return sorted(ids)


IDS_BY_KEY = {
    key: generate_skewed_ids(count, key)
    for key, count in {1: 200, 2: 80, 3: 30, 4: 2, 5: 60}.items()
}
END_MARKER_POSITIONS = {1: 150, 3: 10, 4: 0, 5: 0}
EXPECTED_IDS_BY_KEY = {
    key: ids[: END_MARKER_POSITIONS.get(key)] for key, ids in IDS_BY_KEY.items()
}


def build_truncated_sequences(spark, limit):
    rows = [
        (
            key,
            row_id,
            (
                "end"
                if key in END_MARKER_POSITIONS
                and position
                in (END_MARKER_POSITIONS[key], END_MARKER_POSITIONS[key] + 5)
                else f"{key}:{position}"
            ),
        )
        for key, ids in IDS_BY_KEY.items()
        for position, row_id in enumerate(ids)
    ]
    random.Random(0).shuffle(rows)
    return Sequences.of(
        literal_table(spark, rows, SCHEMA), "key", "id", F.col("text") == "end", limit
    )


@SIZE_LIMITS
def test_groups_are_truncated_and_numbered_consecutively(spark, limit):
    numbered_df = (
        build_truncated_sequences(spark, limit)
        .numbered("position")
        .select("key", "position", "id")
    )
    assert to_multiset(numbered_df) == to_multiset(
        (key, *indexed_id)
        for key, ids in EXPECTED_IDS_BY_KEY.items()
        for indexed_id in enumerate(ids)
    )


@SIZE_LIMITS
def test_each_group_is_sampled_by_position(spark, limit):
    sampler = hashed_draws("7", 100)
    expected = [
        (f"{key}:{position}", count)
        for key, ids in EXPECTED_IDS_BY_KEY.items()
        if ids
        for position, count in Counter(sampler(len(ids)).tolist()).items()
    ]
    assert to_multiset(
        build_truncated_sequences(spark, limit).sample(sampler).select("text", "times")
    ) == to_multiset(expected)


def test_out_of_range_sample_position_raises(spark):
    with pytest.raises(
        PythonException, match="Draw 10 is past the end of an input of 10 rows"
    ):
        build_truncated_sequences(spark, 1000).sample(
            lambda _: np.array([0, 10])
        ).collect()


def test_rows_are_numbered_across_full_id_range(spark):
    df = literal_table(
        spark, [(row_id,) for row_id in IDS_BY_KEY[1]], "id BIGINT"
    ).repartition(3)
    assert to_multiset(
        number_rows(df, [], "id", "position").select("position", "id")
    ) == to_multiset(enumerate(IDS_BY_KEY[1]))


@pytest.mark.parametrize(("draws", "count"), [(70, 70), (Fraction(1, 4), 8), (0, 0)])
def test_sample_rows_returns_exact_size_sample_with_replacement(
    spark, without_broadcast, draws, count
):
    df = literal_table(
        spark, [(3, row_id, str(row_id)) for row_id in IDS_BY_KEY[3]], SCHEMA
    )
    expected = [
        (seed, draw_no, str(IDS_BY_KEY[3][position]))
        for seed in "ab"
        for draw_no, position in enumerate(hashed_draws(seed, count)(30))
    ]
    assert to_multiset(
        sample_rows(df, "id", ["b", "a", "b"], draws).select("seed", "draw_no", "text")
    ) == to_multiset(expected)


@SIZE_LIMITS
def test_input_is_scanned_twice_regardless_of_group_size(
    spark, without_broadcast, limit
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(300).selectExpr(
        "int(id % 3 DIV 2) AS key", "id", "string(id) AS text"
    )
    df = df.mapInArrow(count_rows_read, SCHEMA)
    for operation in (
        lambda sequences: sequences.sample(hashed_draws("7", 100)),
        lambda sequences: sequences.numbered("n"),
        Sequences.rows,
    ):
        rows_read.value = 0
        assert operation(
            Sequences.of(df, "key", "id", F.col("text") == "250", limit)
        ).collect()
        assert rows_read.value == 2 * 300
