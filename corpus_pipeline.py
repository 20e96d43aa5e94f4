"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns the
documents that go on, with the columns of ``documents``; the last returns the
place of every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.llm import exact_dedup, mixing, packing, quality, queries, simhash
from flowsmith.llm.tables import free_name, kept_documents
from flowsmith.session import scratch_dir


def reject_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; labelled documents train the classifier."""
    model = quality.train_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    verdict = free_name(docs, "verdict")
    return quality.quality_verdicts(docs, model, verdict).filter(F.col(verdict)["kept"]).drop(verdict)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return kept_documents(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return kept_documents(docs, simhash.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and select documents so that the sources get their target weights."""
    plan = queries.mix_plan(mixing.weighted_sizes(docs, queries.MIX_SEED))
    return mixing.mix_documents(docs, plan, queries.MIX_SEED)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written as Parquet and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
