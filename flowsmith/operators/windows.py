"""Tumbling-window counts over packet time.

Windows are ``[k*W, (k+1)*W)`` aligned to the Unix epoch; a packet exactly on
a boundary belongs to the later window.  Window starts are computed with
integer microsecond arithmetic, so they do not depend on the session time
zone.  Grouping is by (flow, window) with map-side partial aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY, flow_id, window_start_micros


def _width_us(width: timedelta) -> int:
    us = int(width / timedelta(microseconds=1))
    if us <= 0:
        raise ValueError("window width must be positive")
    return us


def _bounds(width_us: int) -> list:
    return [F.timestamp_micros(F.col("_ws")).alias("window_start"),
            F.timestamp_micros(F.col("_ws") + F.lit(width_us)).alias("window_end")]


def tumbling_flow_counts(packets: DataFrame,
                         width: timedelta = timedelta(milliseconds=600)) -> DataFrame:
    """Packets per flow and window; counts restart in every window."""
    w = _width_us(width)
    counts = (packets.withColumn("_ws", window_start_micros(F.col("ts"), w))
              .groupBy(*FLOW_KEY, "_ws").agg(F.count(F.lit(1)).alias("packet_count")))
    return counts.select(flow_id().alias("flow_id"), *_bounds(w), "packet_count")


def cap_window_counts(counts: DataFrame, n: int = 101) -> DataFrame:
    """The first ``n`` window results by window start, then flow id, numbered from 0.

    ``orderBy().limit(n)`` keeps at most ``n`` rows per task before the final
    merge, so the cap costs a scan, not a global sort.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    order = [F.col("window_start").asc(), F.col("flow_id").asc()]
    capped = counts.orderBy(*order).limit(n)
    record_no = (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint")
    return capped.select(record_no.alias("record_no"), "flow_id", "window_start",
                         "window_end", "packet_count")


def window_traffic_totals(packets: DataFrame,
                          width: timedelta = timedelta(milliseconds=600)) -> DataFrame:
    """Packets and distinct flows in every window: the traffic curve."""
    w = _width_us(width)
    per_flow = (packets.withColumn("_ws", window_start_micros(F.col("ts"), w))
                .groupBy("_ws", *FLOW_KEY).agg(F.count(F.lit(1)).alias("_n")))
    totals = per_flow.groupBy("_ws").agg(F.sum("_n").cast("bigint").alias("packets"),
                                         F.count(F.lit(1)).alias("flows"))
    return totals.select(*_bounds(w), "packets", "flows")


def window_top_flows(packets: DataFrame, width: timedelta = timedelta(minutes=1),
                     k: int = 10) -> DataFrame:
    """The ``k`` busiest flows of every window, ties by flow id ascending."""
    counts = tumbling_flow_counts(packets, width)
    w = Window.partitionBy("window_start").orderBy(F.col("packet_count").desc(),
                                                   F.col("flow_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("window_start", "rank", "flow_id", "packet_count"))


def approx_window_distinct_flows(packets: DataFrame, width: timedelta = timedelta(minutes=1),
                                 lg_k: int = 14) -> DataFrame:
    """Exact packets and an estimate of distinct flows per window.

    Each window keeps a HyperLogLog sketch of at most ``2**lg_k`` registers, so
    memory per window does not grow with traffic.  While a window has few flows
    the sketch keeps their hashes themselves, so small counts come out exact.
    """
    w = _width_us(width)
    sketch = F.hll_sketch_agg(F.to_json(F.struct(*FLOW_KEY)), F.lit(lg_k))
    agg = (packets.withColumn("_ws", window_start_micros(F.col("ts"), w))
           .groupBy("_ws").agg(F.count(F.lit(1)).alias("packets"),
                               F.hll_sketch_estimate(sketch).cast("double").alias("flows_estimate")))
    return agg.select(F.timestamp_micros("_ws").alias("window_start"), "packets",
                      "flows_estimate")
