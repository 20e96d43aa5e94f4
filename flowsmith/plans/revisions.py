"""The traffic curve by minute, restated after every hourly delivery of log lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.operators import ingest
from flowsmith.plans.jobs import read_if_present
from flowsmith.plans.reports import PACKETS_SQL, lines
from flowsmith.session import scratch_dir

COLUMNS = ["window_start", "revision_no", "delivery_hour", "added_packets", "packets", "flows"]


def publish_revisions(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Apply the deliveries in ``log`` that aren't applied yet and return all revisions.

    A delivery is all lines received in one hour; deliveries come in hour order.
    A window gets a new revision from each delivery that holds some of its
    packets, and earlier revisions stay.  ``out_dir/revisions`` also tells which
    deliveries were applied.  ``out_dir/flows`` holds each window's flows, stored
    by the run that first saw them, so a new delivery is never compared with old
    lines.  A run that was stopped writes the same folders again.
    """
    stored = read_if_present(spark, os.path.join(out_dir, "revisions"))
    packets = ingest.parse_packets(log, with_seq=False, keep_times=True).select(
        F.date_trunc("minute", "ts").alias("window_start"),
        F.date_trunc("hour", "received_at").alias("delivery_hour"), *FLOW_KEY)
    if stored is not None:
        packets = packets.join(stored.select("delivery_hour").distinct(), "delivery_hour", "left_anti")
    counts = packets.groupBy("window_start", "delivery_hour", *FLOW_KEY).agg(F.count(F.lit(1)).alias("n"))
    first_hour = packets.agg(F.unix_seconds(F.min("delivery_hour"))).first()[0]
    if first_hour is None:
        return stored.select(*COLUMNS) if stored is not None else _revised(counts, counts.drop("n")).select(*COLUMNS)

    flows = counts.groupBy("window_start", *FLOW_KEY).agg(F.min("delivery_hour").alias("delivery_hour"))
    if stored is not None:
        known = spark.read.parquet(os.path.join(out_dir, "flows")).where(F.col("run") < first_hour)
        flows = flows.join(known, ["window_start", *FLOW_KEY], "left_anti")
    run = f"run={first_hour}"
    flows_path = os.path.join(out_dir, "flows", run)
    flows.write.mode("overwrite").parquet(flows_path)
    revised = _revised(counts, spark.read.parquet(flows_path))
    if stored is not None:
        last = stored.groupBy("window_start").agg(
            F.max("revision_no").alias("r"), F.max("packets").alias("p"), F.max("flows").alias("f"))
        before = lambda column, start: F.coalesce(F.col(column), F.lit(start))
        revised = revised.join(last, "window_start", "left").withColumns({
            "revision_no": F.col("revision_no") + before("r", -1) + 1,
            "packets": F.col("packets") + before("p", 0), "flows": F.col("flows") + before("f", 0)})
    revised.select(*COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "revisions", run))
    return spark.read.parquet(os.path.join(out_dir, "revisions")).select(*COLUMNS)


def _revised(counts: DataFrame, flows: DataFrame) -> DataFrame:
    """Running packets and flows of every window over the deliveries that touch it."""
    key = ["window_start", "delivery_hour"]
    added = counts.groupBy(*key).agg(F.sum("n").alias("added_packets"))
    fresh = flows.groupBy(*key).agg(F.count(F.lit(1)).alias("fresh"))
    # A window has at most one row per delivery.
    order = Window.partitionBy("window_start").orderBy("delivery_hour")
    return added.join(fresh, key, "left").select(
        *key, "added_packets", (F.row_number().over(order) - 1).cast("bigint").alias("revision_no"),
        F.sum("added_packets").over(order).alias("packets"),
        F.sum(F.coalesce("fresh", F.lit(0))).over(order).cast("bigint").alias("flows"))


def late_window_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every published revision of the packets and flows per minute."""
    return publish_revisions(spark, lines(spark, tables_dir), out_dir or scratch_dir(spark, "window-revisions"))


LATE_WINDOW_REVISIONS_SQL = PACKETS_SQL + """
, delivered AS (
  SELECT p.*, date_trunc('minute', p.ts) AS window_start, date_trunc('hour', l.received_at) AS delivery_hour
  FROM packets p JOIN lines l USING (capture_file, line_no)),
added AS (
  SELECT window_start, delivery_hour, count(*) AS added_packets FROM delivered GROUP BY ALL)
SELECT a.window_start, row_number() OVER (PARTITION BY a.window_start ORDER BY a.delivery_hour) - 1 AS revision_no,
       a.delivery_hour, a.added_packets, count(*) AS packets,
       count(DISTINCT (d.src_ip, d.src_port, d.dst_ip, d.dst_port)) AS flows
FROM added a JOIN delivered d ON d.window_start = a.window_start AND d.delivery_hour <= a.delivery_hour
GROUP BY a.window_start, a.delivery_hour, a.added_packets
"""
