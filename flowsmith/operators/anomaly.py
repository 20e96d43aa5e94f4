"""Traffic anomaly scores per source host and minute.

Scans show up as one source reaching many destinations or ports; floods as a
packet rate far above normal.  For every (source address, one-minute window)
we compute packets, distinct destination endpoints and distinct destination
ports.  Normal behaviour is learned from all windows of the input: per
feature, the median and the median absolute deviation (MAD), from
``percentile_approx`` over the (host, window) table.  The score of a window is
its largest robust z-score, ``(x - median) / (1.4826 * MAD)``; windows above
``threshold`` are flagged.

All steps are aggregations: two grouped counts with map-side combine, one
global approximate quantile pass, and a projection.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.parsing import window_start_micros
from flowsmith.session import ensure_checkpoint_dir

#: The per-window features scored, in output order.
FEATURES = ["packets", "destinations", "dst_ports"]

#: Scale turning a MAD into a standard-deviation estimate for normal data.
MAD_SCALE = 1.4826


def host_windows(packets: DataFrame, width: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Packets, distinct destinations and distinct destination ports per source and window."""
    w = int(width / timedelta(microseconds=1))
    per_dst = (packets.withColumn("_ws", window_start_micros(F.col("ts"), w))
               .groupBy("src_ip", "_ws", "dst_ip", "dst_port")
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_dst.groupBy("src_ip", "_ws")
            .agg(F.sum("_n").cast("bigint").alias("packets"),
                 F.count(F.lit(1)).alias("destinations"),
                 F.count_distinct("dst_port").alias("dst_ports"))
            .withColumn("window_start", F.timestamp_micros("_ws")).drop("_ws"))


def flow_anomaly_scores(packets: DataFrame, width: timedelta = timedelta(minutes=1),
                        threshold: float = 6.0) -> DataFrame:
    """Robust z-score of every (source, window) against all windows of the input."""
    ensure_checkpoint_dir(packets.sparkSession)
    windows = host_windows(packets, width).checkpoint(eager=True)
    medians = windows.agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f) for f in FEATURES])
    med = medians.first()
    deviations = windows.agg(*[
        F.percentile_approx(F.abs(F.col(f) - F.lit(med[f])), 0.5, 10_000).alias(f)
        for f in FEATURES]).first()
    scored = windows
    zs = []
    for f in FEATURES:
        spread = max(float(deviations[f] or 0) * MAD_SCALE, 1.0)
        z = ((F.col(f) - F.lit(med[f])) / F.lit(spread)).alias(f"{f}_z")
        scored = scored.withColumn(f"{f}_z", z)
        zs.append(F.col(f"{f}_z"))
    score = F.greatest(*zs)
    return (scored.withColumn("score", score)
            .withColumn("flagged", F.col("score") > F.lit(threshold))
            .select("src_ip", "window_start", *FEATURES, *[f"{f}_z" for f in FEATURES],
                    "score", "flagged"))
