"""Exact duplicates by a 128-bit content hash, confirmed by comparing bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.tables import small_side, stored, text_key


def without_white_space(text: Column) -> Column:
    """The text that is compared: null as empty, every ``[\\x20\\x09-\\x0D]`` deleted."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def half_sha256(text: Column) -> Column:
    """The first 128 bits of the text's SHA-256."""
    return F.substring(F.sha2(text, 256), 1, 32)


def _decide(rows: DataFrame, key: str) -> DataFrame:
    """Verdicts for rows that are equal exactly when ``key`` is."""
    order = F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    # Stored, so that the join deals both sides out anew and can split a huge group.
    groups = stored(rows.groupBy(F.col(key).alias("__key")).agg(F.min(order).alias("first"),
                                                               F.count("*").alias("group_size")))
    return rows.join(groups, rows[key] == groups["__key"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "text_key")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = half_sha256) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text), whichever other columns it has.

    Texts are equal when identical without white space.  Of equal texts the row
    with the most code points stays, then the smallest id (null ids last), then
    any one of the repeated rows.  A null text equals an empty one.

    Only hashes are shuffled for all documents.  Texts of groups with several
    members are compared through their least and greatest text, which partial
    aggregation finds where the texts are read, so a huge group of copies costs
    one text per task.  Groups in which different texts share a hash are
    regrouped by the texts themselves.
    """
    text = without_white_space(F.col("text"))
    rows = stored(docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_points"), content_hash(text).alias("content"),
        F.sha2(text, 256).alias("text_sha256"), text_key().alias("text_key"),
        F.monotonically_increasing_id().alias("row")))
    several = rows.groupBy(F.col("content").alias("several")).count().filter("count > 1").select("several")
    compared = docs.select(text.alias("same"), content_hash(text).alias("content"))
    several = small_side(stored(several))
    mixed = stored(compared.join(several, compared["content"] == several["several"], "left_semi")
                   .groupBy("content").agg(F.min("same").alias("least"), F.max("same").alias("greatest"))
                   .filter("least != greatest").select(F.col("content").alias("mixed")))
    if mixed.isEmpty():
        return _decide(rows, "content")
    clean = rows.join(mixed, rows["content"] == mixed["mixed"], "left_anti")
    apart = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
                        content_hash(text).alias("content"), F.sha2(text, 256).alias("text_sha256"),
                        text_key().alias("text_key"), text.alias("same"))
    apart = apart.join(mixed, apart["content"] == mixed["mixed"], "left_semi")
    apart = stored(apart.withColumn("row", F.monotonically_increasing_id()))
    return _decide(clean, "content").unionByName(_decide(apart, "same"))
