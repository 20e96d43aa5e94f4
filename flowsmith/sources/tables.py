"""Declared schemas and readers for the packet-log tables.

Every reader passes an explicit schema, so Spark never infers types and a
file with an unexpected layout fails at read time instead of later.  Reads are
lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Raw log lines as the collector lands them.
PACKET_LINES_SCHEMA = T.StructType([
    T.StructField("capture_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: Catalogue of capture log files.
CAPTURE_FILES_SCHEMA = T.StructType([
    T.StructField("capture_file", T.StringType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("format", T.StringType()),
    T.StructField("pcap_bytes", T.LongType()),
])

#: Capture points.
SENSORS_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("interface", T.StringType()),
    T.StructField("snaplen", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

#: Frame length of each packet, from the capture index.
PACKET_LENGTHS_SCHEMA = T.StructType([
    T.StructField("capture_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("frame_bytes", T.IntegerType()),
])

#: Earlier per-flow totals (snapshots).
FLOW_HISTORY_SCHEMA = T.StructType([
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_port", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.StringType()),
    T.StructField("packet_count", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "packet_lines": PACKET_LINES_SCHEMA,
    "packet_lengths": PACKET_LENGTHS_SCHEMA,
    "capture_files": CAPTURE_FILES_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "flow_history": FLOW_HISTORY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the packet-log tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_packet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "packet_lines")


def read_capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_files")


def read_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensors")


def read_packet_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "packet_lengths")


def read_flow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_history")


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text capture logs (one packet per line) as packet lines.

    Each file becomes a ``capture_file`` and each line keeps its 1-based
    position within that file.  Text logs carry no clock, so ``ts`` and
    ``received_at`` are left for the caller (see ``stamp_ingest_time``).
    Line numbers come from the byte offset of each split plus a running
    count, so no file is funnelled through a single task.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    raw = (spark.read.text(path, lineSep="\n")
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("capture_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono")))
    # Lines of one split keep their order in the monotonically increasing id;
    # rank splits by block start within the file to get global positions.
    per_block = raw.groupBy("capture_file", "_block").agg(
        F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    w = (Window.partitionBy("capture_file").orderBy("_block")
         .rowsBetween(Window.unboundedPreceding, -1))
    per_block = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per split, so the lines need no exchange.
    return (raw.join(F.broadcast(per_block), ["capture_file", "_block"])
            .select("capture_file",
                    (F.col("_before") + F.col("_mono") - F.col("_first") + 1).alias("line_no"),
                    F.lit(None).cast("timestamp").alias("ts"),
                    F.lit(None).cast("timestamp").alias("received_at"),
                    "line"))
