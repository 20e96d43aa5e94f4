"""Incremental per-flow totals, applied one delivery of capture lines at a time.

A delivery is the set of lines the collector received in one hour.  Each
delivery is folded into the stored totals with one full outer join on the
flow key (unique per side, so no key is hot) and written as a new version;
a ledger records which delivery produced which version, so reapplying a
delivery changes nothing.  After every delivery the stored totals equal a
full recount of everything received so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.operators import flows, ingest
from flowsmith.plans.jobs import read_if_present
from flowsmith.session import scratch_dir
from flowsmith.sources import tables

#: Length of one delivery of capture lines, in microseconds (one hour).
DELIVERY_US = 3_600_000_000

_TOTALS_SCHEMA = ("src_ip string, src_port string, dst_ip string, dst_port string, "
                  "packet_count long, last_seen timestamp")


def delivery_of(received_at: F.Column) -> F.Column:
    """Delivery number of a line: the UTC hour of its receive time."""
    return F.floor(F.unix_micros(received_at) / F.lit(DELIVERY_US)).cast("bigint")


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored totals after the last applied delivery."""
    return _totals_at(spark, state_dir, _ledger(spark, state_dir))


def _ledger(spark: SparkSession, state_dir: str) -> dict[int, int]:
    """Applied deliveries and the totals version each produced (one row per delivery)."""
    ledger = read_if_present(spark, os.path.join(state_dir, "ledger"))
    if ledger is None:
        return {}
    return {r["delivery"]: r["version"] for r in ledger.collect()}


def _totals_at(spark: SparkSession, state_dir: str, ledger: dict[int, int]) -> DataFrame:
    if not ledger:
        return spark.createDataFrame([], _TOTALS_SCHEMA)
    version = max(ledger.values())
    return spark.read.parquet(os.path.join(state_dir, "totals", f"version={version}"))


def apply_delivery(spark: SparkSession, state_dir: str, delivery: int, lines: DataFrame,
                   ledger: dict[int, int] | None = None) -> DataFrame:
    """Fold one delivery's valid packets into the totals; a no-op if already applied.

    ``ledger`` (delivery to version) may be passed in by a caller applying
    many deliveries in a row; it is updated in place.
    """
    if ledger is None:
        ledger = _ledger(spark, state_dir)
    if delivery in ledger:
        return _totals_at(spark, state_dir, ledger)
    fresh = flows.flow_counts(ingest.parse_packets(lines, with_seq=False))
    if not ledger:
        version, merged = 1, fresh
    else:
        version = max(ledger.values()) + 1
        before = _totals_at(spark, state_dir, ledger)
        merged = (before.alias("b").join(fresh.alias("f"), FLOW_KEY, "full_outer")
                  .select(*FLOW_KEY,
                          (F.coalesce("b.packet_count", F.lit(0))
                           + F.coalesce("f.packet_count", F.lit(0))).alias("packet_count"),
                          F.greatest("b.last_seen", "f.last_seen").alias("last_seen")))
    target = os.path.join(state_dir, "totals", f"version={version}")
    merged.write.mode("overwrite").parquet(target)
    # The ledger row is written after the totals, so it only names complete versions.
    spark.createDataFrame([(delivery, version)], "delivery long, version long").write.mode(
        "append").parquet(os.path.join(state_dir, "ledger"))
    ledger[delivery] = version
    return spark.read.parquet(target)


def incremental_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every hourly delivery in order and return the final totals."""
    state = scratch_dir(spark, "incremental-counts")
    landing = os.path.join(state, "deliveries")
    split_deliveries(tables.read_packet_lines(spark, tables_dir), landing)
    deliveries = spark.read.parquet(landing)
    # One value per hour of receive time: the list is as long as the span, not the data.
    hours = [r[0] for r in deliveries.select("delivery").distinct().orderBy("delivery").collect()]
    ledger = _ledger(spark, state)
    totals = _totals_at(spark, state, ledger)
    for hour in hours:
        batch = deliveries.where(F.col("delivery") == hour).drop("delivery")
        totals = apply_delivery(spark, state, hour, batch, ledger)
    return totals


def split_deliveries(lines: DataFrame, path: str) -> None:
    """Lay lines out by delivery hour, one folder each, as a collector lands them."""
    (lines.withColumn("delivery", delivery_of(F.col("received_at")))
     .write.mode("overwrite").partitionBy("delivery").parquet(path))
