"""Text inputs as `corpus_id, line_id, line` rows. Each input is truncated before its first empty line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.draws import DrawFunction, draw_count
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary
from hoptally.operators.sequences import Sequences
from hoptally.sources.text_files import InputUnit, read_numbered_lines


def read_corpus_files(
    spark: SparkSession, path: str, input_unit: InputUnit = "file"
) -> DataFrame:
    """Read each text file or directory under `path` as one corpus, using its URI as the `corpus_id`.

    The result includes a consecutive `line_no`, so downstream steps can skip numbering the lines.
    """
    numbered_lines = read_numbered_lines(spark, path, input_unit)
    return numbered_lines.selectExpr(
        "input AS corpus_id", "line_no AS line_id", "line", "line_no"
    )


def build_corpus_sequences(lines: DataFrame) -> Sequences:
    """Return each corpus's lines before its first empty line. Whitespace-only lines do not count as empty."""
    return Sequences.of(lines, "corpus_id", "line_id", until=F.col("line") == "")


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign a consecutive, zero-based `line_no` to each corpus's lines, up to its first empty line."""
    return build_corpus_sequences(lines.drop("line_no")).numbered("line_no")


def sample_corpus_lines(lines: DataFrame, draw_fn: DrawFunction) -> DataFrame:
    """Sample each corpus's lines, with each line's draw count in `times`. Reuses `line_no` if present."""
    if "line_no" not in lines.columns:
        return build_corpus_sequences(lines).sample(draw_fn)
    population_size = F.coalesce(
        F.min(F.when(F.col("line") == "", F.col("line_no"))), F.count("*")
    ).alias("population")
    with_population = lookup_join(
        lines,
        materialize_summary(
            lines.groupBy("corpus_id").agg(population_size), "populations"
        ),
        ["corpus_id"],
    )
    # `once` stops the optimizer from evaluating the draw count before the filter that drops out-of-range lines.
    with_draw_counts = with_population.where("line_no < population").withColumn(
        "times", once(draw_count(draw_fn, "line_no", "population"))
    )
    return with_draw_counts.where("times > 0").drop("population")
