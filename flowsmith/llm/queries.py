"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder that holds one Parquet table per
name (``documents``, ``labels``, ``pages`` and so on).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.llm import (
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    warc,
)

#: Token limit that a training context of the counted model has.
CONTEXT_TOKENS = 4096
MIX_SEED = 17


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; every executor must have it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel | None:
    """The quality classifier fitted on the labelled documents of the folder."""
    return quality.train_quality_model(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures, the classifier's probability and the verdict for every document."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.quality_verdicts(documents, quality_model(spark, tables_dir))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    sizes = mixing.weighted_sizes(table(spark, tables_dir, "documents"), MIX_SEED)
    plan = mix_plan(sizes)
    return mixing.with_repeats(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def mix_plan(sizes: DataFrame) -> DataFrame:
    """The plan that weighs sources 1, 2, 3, repeating, in code point order with null last."""
    from flowsmith.functions.ordering import number_rows

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "position")
    weighted = numbered.withColumn("weight", F.col("position") % 3 + 1).drop("position")
    return mixing.mix_plan(sizes, mixing.source_targets(weighted))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents")).drop("text_key")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stands for all documents with equal text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    archives = warc.archive_pages(table(spark, tables_dir, "pages"))
    return warc.read_archives(archives, payloads=False).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    text = F.coalesce("text", F.lit(""))
    base = table(spark, tables_dir, "documents").select(
        "doc_id", text.alias("text"), secret_scan.pattern_spans(text).alias("base"))
    more = base.select("doc_id", "base", secret_scan.entropy_spans(F.col("text"), F.col("base")).alias("more"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return more.select("doc_id", *[count(kind) for kind in secret_scan.KINDS],
                       F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
                       secret_scan.span_text(F.array_sort(F.concat("base", "more"))).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.align_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document by links between nearly equal sets of four-word shingles."""
    return jaccard_join.linked_documents(table(spark, tables_dir, "documents"))
