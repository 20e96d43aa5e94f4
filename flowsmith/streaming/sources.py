"""Streaming sources for packet lines and the helpers every stream shares.

Collectors land packet lines as Parquet files, one folder per delivery.
:func:`unique_line_stream` is the source of every stream: it drops repeated
deliveries of a line, however late a copy comes, and keeps each line once in a
store that the other streams read.  Copies of a line are equal in every column,
so a new line is compared only with stored lines of the same receive hour.

:func:`replay_by_hour` lands a stretch of an existing table as one delivery,
which is how a historical day is pushed through the streaming jobs (backfills
and tests).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsmith.functions import parsing as P
from flowsmith.functions.ordering import one_per_key
from flowsmith.plans.jobs import read_if_present
from flowsmith.sources.tables import PACKET_LINES_SCHEMA

#: Hour of receive time, in microseconds.
HOUR_US = 3_600_000_000

_LINE = ["capture_file", "line_no", "received_at"]


def receive_hour() -> Column:
    """Hours from the epoch to the line's receive time."""
    return F.floor(F.unix_micros("received_at") / F.lit(HOUR_US)).cast("bigint")


def unique_lines_path(out_dir: str) -> str:
    return os.path.join(out_dir, "unique_lines")


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of the lines as they land, repeats included."""
    return spark.readStream.schema(PACKET_LINES_SCHEMA).parquet(os.path.join(landing_dir, "*", "*.parquet"))


def once_by_hour(lines: DataFrame) -> DataFrame:
    """Each line once with its receive ``hour``, in an order that suits one folder per hour."""
    return one_per_key(lines.withColumn("hour", receive_hour()).repartition(*_LINE), ["hour", *_LINE])


def keep_new_lines(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Store the lines of a micro-batch that no earlier one had, and return them.

    Lines go to one folder per micro-batch and receive hour; a replayed
    micro-batch overwrites its own folder.
    """
    fresh = once_by_hour(batch)
    if batch_id:
        hours = [r[0] for r in batch.select(receive_hour().alias("h")).distinct().collect()]
        known = read_if_present(batch.sparkSession, store)
        if known is not None:
            known = known.where((F.col("batch") < batch_id) & F.col("hour").isin(hours)).select("hour", *_LINE)
            fresh = fresh.join(known, ["hour", *_LINE], "left_anti")
    path = os.path.join(store, f"batch={batch_id}")
    fresh.select(*PACKET_LINES_SCHEMA.names, "hour").write.mode("overwrite").partitionBy("hour").parquet(path)
    return batch.sparkSession.read.schema(PACKET_LINES_SCHEMA).parquet(path)


def unique_line_stream(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Take up what has landed, then stream each line of ``landing_dir`` once."""
    store = unique_lines_path(out_dir)

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        keep_new_lines(batch, batch_id, store)

    run_available(landed_lines(spark, landing_dir).writeStream.foreachBatch(keep_new)
                  .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "unique-lines")))
    return spark.readStream.schema(PACKET_LINES_SCHEMA).parquet(os.path.join(store, "*", "*", "*.parquet"))


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add ``event_ts``: the capture time, or the receive time when it is missing."""
    return lines.withColumn("event_ts", P.event_time(F.col("ts"), F.col("received_at")))


def valid_packets(lines: DataFrame) -> DataFrame:
    """Parse valid lines (streaming-safe: no numbering, no exchange)."""
    return (lines.where(P.is_valid_line(F.col("line")))
            .select(*[c for c in lines.columns if c != "line"],
                    *P.packet_fields(F.col("line"))))


def replay_by_hour(lines: DataFrame, landing_dir: str, first_hour: int | None = None,
                   last_hour: int | None = None) -> str:
    """Land the ``lines`` received in some hours as one delivery of many files, and return its folder.

    ``first_hour`` and ``last_hour`` are hour numbers since the epoch, inclusive.
    """
    if first_hour is not None:
        lines = lines.where(receive_hour() >= first_hour)
    if last_hour is not None:
        lines = lines.where(receive_hour() <= last_hour)
    folder = os.path.join(landing_dir, f"hours-{first_hour}-{last_hour}")
    lines.write.mode("overwrite").parquet(folder)
    return folder


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the cluster's file system, in one step."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def hours_of(lines: DataFrame) -> list[int]:
    """The hours of receive time present in ``lines``, ascending."""
    return [r[0] for r in lines.select(receive_hour().alias("h")).distinct().orderBy("h").collect()]


def run_available(writer, query_name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; returns the finished query."""
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
