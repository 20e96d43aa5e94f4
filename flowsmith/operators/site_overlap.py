"""Addresses that sites have in common, estimated from one small summary per site and hour."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A summary holds up to 2**16 hashes (512 KB).  Up to that many addresses it is exact; beyond, the
#: standard error is about 0.4% of the addresses that two sites have together.
SUMMARY_BITS = 16


def write_address_summaries(packets: DataFrame, path: str) -> None:
    """Write a summary of the addresses in ``packets`` (site, ts, src_ip, dst_ip) for each site and hour.

    Summaries of further hours can be written beside these.
    """
    # Summaries leave out empty strings, which faulty lines can hold as addresses.
    seen = packets.select("site", F.date_trunc("hour", "ts").alias("hour"),
                          F.explode(F.array(*(F.concat(F.lit("="), c) for c in ("src_ip", "dst_ip")))).alias("address"))
    seen.groupBy("site", "hour").agg(F.theta_sketch_agg("address", SUMMARY_BITS).alias("addresses")).write.parquet(path)


def site_address_overlap(spark: SparkSession, path: str, hours: Collection[datetime] | None = None) -> DataFrame:
    """For every two sites, about how many addresses both have and only one has, in ``hours`` or at any time.

    Only the summaries under ``path`` are read.  Packets without a site count as one
    site, null, which comes first.
    """
    summaries = spark.read.parquet(path)
    if hours is not None:
        summaries = summaries.filter(F.col("hour").isin(list(hours)))
    # There are as many rows as sites from here on.
    sites = summaries.groupBy("site").agg(F.theta_union_agg("addresses", SUMMARY_BITS).alias("addresses"))
    sites = sites.withColumn("place", F.row_number().over(Window.orderBy(F.col("site").asc_nulls_first())))
    first = sites.select(F.col("place").alias("place_a"), F.col("site").alias("site_a"), F.col("addresses").alias("a"))
    second = sites.filter("place > 1").select(F.col("site").alias("site_b"), F.col("addresses").alias("b"),
                                              F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place_a"))
    return first.join(second, "place_a").select(
        "site_a", "site_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("only_b"))
