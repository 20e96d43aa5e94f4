"""Log validation reports: repeats, late lines, clock faults, per-file and per-sensor views.

These reports read the raw lines and the capture catalogue.  They group on
the line key or on the file; the line key is unique so it never skews, and
per-file aggregates are partial aggregates, so a huge file is pre-reduced on
every task.  Per-file ordered scans (clock faults) use the block-salted
helper on ``line_no``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions import parsing as P
from flowsmith.functions.keyed import keyed_sequence
from flowsmith.operators.ingest import LINE_KEY


def repeated_packet_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    return (lines.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("received_at"))
            .where(F.col("copies") > 1))


def late_packet_lines(lines: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Lines received more than ``lateness`` after capture (null capture time is never late)."""
    late_us = int(lateness / timedelta(microseconds=1))
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (lines.where(F.col("ts").isNotNull() & (delay_us > F.lit(late_us)))
            .select(*LINE_KEY, "ts", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
            .dropDuplicates(LINE_KEY))


def capture_order_breaks(lines: DataFrame) -> DataFrame:
    """Lines whose capture time is earlier than the previous timed line of their file."""
    timed = (lines.where(F.col("ts").isNotNull()).select(*LINE_KEY, "ts")
             .dropDuplicates(LINE_KEY))
    ranked = keyed_sequence(timed, ["capture_file"], seq_col="line_no", carry_cols=("ts",))
    back = ranked.where(F.col("prev_ts").isNotNull() & (F.col("ts") < F.col("prev_ts")))
    return back.select("capture_file", "line_no", "ts",
                       F.col("prev_seq").alias("prev_line_no"), "prev_ts",
                       (F.unix_micros("prev_ts") - F.unix_micros("ts")).alias("back_us"))


def capture_file_summary(lines: DataFrame, capture_files: DataFrame,
                         sensors: DataFrame) -> DataFrame:
    """Per capture file: lines, repeats, bad lines, time range, catalogue entry and site.

    Covers files that appear in the log, in the catalogue, or both.
    """
    per_line = (lines.select(*LINE_KEY, "ts",
                             (~P.is_valid_line(F.col("line"))).cast("int").alias("_bad"))
                .groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("_rows"), F.max("_bad").alias("_bad"),
                     F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    per_file = per_line.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("_bad").cast("bigint").alias("bad_lines"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
    catalogue = capture_files.select("capture_file", "sensor_id", F.lit(True).alias("_listed"))
    joined = per_file.join(catalogue, "capture_file", "full_outer")
    site = sensors.select("sensor_id", "site")
    return (joined.join(site, "sensor_id", "left")
            .select("capture_file",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
                    F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
                    "first_ts", "last_ts",
                    F.coalesce("_listed", F.lit(False)).alias("listed"),
                    "sensor_id", "site"))


def located_packets(packets: DataFrame, capture_files: DataFrame, sensors: DataFrame) -> DataFrame:
    """``packets`` with the ``sensor_id`` of their capture file and its ``site``; null where unknown."""
    return (packets.join(capture_files.select("capture_file", "sensor_id"), "capture_file", "left")
            .join(sensors.select("sensor_id", "site"), "sensor_id", "left"))


def sensor_traffic_summary(packets: DataFrame, capture_files: DataFrame,
                           sensors: DataFrame) -> DataFrame:
    """Packets, distinct flows and capture files per (site, sensor).

    Packets are first reduced to one row per (file, flow), then joined with
    the catalogue, so the join sees far fewer rows than the log.
    """
    per_file_flow = packets.groupBy("capture_file", *P.FLOW_KEY).agg(
        F.count(F.lit(1)).alias("_n"))
    located = located_packets(per_file_flow, capture_files, sensors)
    # Null site or sensor form their own groups, as grouping keys do.
    return (located.groupBy("site", "sensor_id")
            .agg(F.sum("_n").cast("bigint").alias("packets"),
                 F.count_distinct(F.struct(*P.FLOW_KEY)).alias("flows"),
                 F.count_distinct("capture_file").alias("capture_files")))
