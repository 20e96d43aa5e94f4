"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.session import ensure_checkpoint_dir

#: Rows of keys and a few numbers that may be sent to every executor.
BROADCAST_ROWS = 200_000

#: Words are runs of characters outside this white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df`` of narrow rows, broadcast when its counted size allows, else shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_key():
    """With ``doc_id``, what tells one row of documents from another."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, text_key, kept) keeps.

    Of rows that are equal in id and text, one stays if any was kept.  Only such rows
    are shuffled with their text; all others stay where they are read.
    """
    rows = decisions.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    rows = stored(rows.filter(~F.col("kept") | (F.col("n") > 1)))
    key = free_name(docs, "key")
    out = docs.withColumn(key, text_key())

    def match(found: DataFrame, how: str) -> DataFrame:
        found = small_side(found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text")))
        return out.join(found, out["doc_id"].eqNullSafe(found["__id"]) & (out[key] == found["__text"]), how)

    once = match(rows, "left_anti")
    repeated = rows.filter("kept")
    if not repeated.isEmpty():
        once = once.unionByName(match(repeated, "left_semi").dropDuplicates(["doc_id", key]))
    return once.drop(key)
