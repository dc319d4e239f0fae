"""Queries that run each training-data operator on a directory of input tables and return one row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm.archives.reader import read_index, read_records, resolve_revisits
from hoptally.llm.archives.writer import write_archives
from hoptally.llm.chat import ChatFormat, digest_chats, format_chats, decode_chats
from hoptally.llm.decontamination import find_contamination
from hoptally.llm.extraction.layouts import generate_example_pages
from hoptally.llm.extraction.model import extract_main_text, fit_extractor
from hoptally.llm.mixing import MixConfig, plan_mix
from hoptally.llm.quality import QualityRules, assess_quality, calibrate_rules
from hoptally.llm.secret_scan import SECRET_FORMATS, GENERIC_SECRET_KIND, find_secrets
from hoptally.llm.similarity.jaccard import JaccardJoinConfig, group_near_duplicates
from hoptally.llm.similarity.passages import remove_repeated_passages
from hoptally.llm.tables import exists, load
from hoptally.llm.token_counts import count_tokens
from hoptally.llm.vocabularies import tokenizer_path, vocabulary_words
from hoptally.operators.partitioning import repartition_small_scan
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import literal_table

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_percent=150, max_epochs=2)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    extracted = extract_main_text(
        repartition_small_scan(load(spark, data_dir, "pages")),
        fit_extractor(generate_example_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_blocks_kept"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratio_cols = ["compression_ratio", "repetitive_share", "incompressible_share"]
    quality_df = assess_quality(
        _load_documents(spark, data_dir), corpus_rules(spark, data_dir)
    )
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejection", *ratio_cols
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir), tokenizer_path(TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    deduplicated = remove_repeated_passages(_load_documents(spark, data_dir))
    spans = _format_spans(F.col("removed_spans"), "start", "end").alias("removed_spans")
    return deduplicated.select(
        "doc_id", "shares_passages", "removed_words", "removed_chars", spans, "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching items."""
    overlaps = find_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity of at least 85% on 4-word shingles."""
    components = group_near_duplicates(
        _load_documents(spark, data_dir), JaccardJoinConfig(shingle_words=4, percent=85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted mix of the sources."""
    usage = plan_mix(_load_documents(spark, data_dir), MIX_CONFIG).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read back each page's record."""
    archive_dir = scratch_folder(spark, "web-archives")
    write_archives(repartition_small_scan(load(spark, data_dir, "pages")), archive_dir)
    records = resolve_revisits(
        read_records(read_index(spark, archive_dir)).drop("payload", "url")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, with counts and a digest of the fixed-format matches."""
    scanned = find_secrets(_load_documents(spark, data_dir), known_words())
    count_cols = [
        F.expr(f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind, _, _ in SECRET_FORMATS
    ]
    format_spans = F.filter(
        "secrets", lambda secret: secret["kind"] != GENERIC_SECRET_KIND
    )
    return scanned.select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(format_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and training targets, decoded from its token ids and loss mask."""
    return audit_chat_format(load(spark, data_dir, "conversations"))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    tokenizer_file = tokenizer_path(TOKENIZER)
    return digest_chats(
        decode_chats(format_chats(turns, ChatFormat(tokenizer_file)), tokenizer_file)
    )


def corpus_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return quality rules calibrated on the optional `labels` table in `data_dir`."""
    if exists(spark, data_dir, "labels"):
        labels = load(spark, data_dir, "labels")
    else:
        labels = literal_table(spark, [], "doc_id BIGINT, quality INT")
    return calibrate_rules(load(spark, data_dir, "documents"), labels)


def known_words() -> list[str]:
    return vocabulary_words(tokenizer_path(TOKENIZER))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
