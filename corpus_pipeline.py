"""Build a training mix from raw documents in five stages, each consuming the previous stage's full output.

Run it with `spark-submit corpus_pipeline.py DATA_DIR DESTINATION`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm.decontamination import drop_contaminated
from hoptally.llm.frames import store
from hoptally.llm.mixing import mix_sources
from hoptally.llm.quality import drop_low_quality
from hoptally.llm.queries import MIX_CONFIG, corpus_rules, known_words
from hoptally.llm.secret_scan import redact_secrets
from hoptally.llm.similarity.jaccard import drop_near_duplicates
from hoptally.llm.tables import load
from hoptally.operators.partitioning import repartition_small_scan
from hoptally.session import build_session
from hoptally.sources.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including null and empty ones.

    The compression ratio bounds are calibrated on the labelled documents in `sf_dir`.
    """
    return drop_low_quality(repartition_small_scan(docs), corpus_rules(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of 5-word shingles, keeping each cluster's smallest id.

    Duplicate rows collapse to one. Documents without words never match, so they are kept.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents without words are kept."""
    return drop_contaminated(
        repartition_small_scan(docs), load(spark, sf_dir, "benchmark")
    )


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text stays null."""
    return _recompute_n_chars(
        redact_secrets(repartition_small_scan(docs), known_words())
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into shuffled shards of chunks. Null counts as a source; documents without words yield no chunks."""
    return _recompute_n_chars(mix_sources(repartition_small_scan(docs), MIX_CONFIG))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scans", secret_scans),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, materializing each result in shared storage for the next stage.

    Extra columns pass through every stage regardless of name, except that the last stage overwrites any that
    collide with its chunk columns. An empty table produces an empty mix.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, benchmark.parquet and any labels.parquet",
    )
    parser.add_argument("destination", help="new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
