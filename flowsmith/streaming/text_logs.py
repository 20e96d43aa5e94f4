"""Per-flow packet totals from a watched folder of plain text logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions import parsing as P
from flowsmith.streaming.sources import run_available

#: Files count however much older they are than the newest one.
ANY_AGE = "36500d"


def run_text_log_counts(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Take up the log files that have landed in ``log_dir`` and return every flow's total.

    Each micro-batch of files writes ``out_dir/totals/batch_id=<id>``, the totals
    of all lines read so far, and ``out_dir/quarantine/batch_id=<id>``, its lines
    that don't parse.  Totals follow from those of the micro-batch before, so a
    micro-batch that is stopped and run again overwrites its own output and
    counts no line twice.
    """
    totals = os.path.join(out_dir, "totals")
    version = lambda batch_id: os.path.join(totals, f"batch_id={batch_id}")

    def add(batch: DataFrame, batch_id: int) -> None:
        valid = P.is_valid_line(F.col("line"))
        (batch.where(~valid).select("log_file", P.reject_reason(F.col("line")).alias("reason"), "line")
         .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch_id={batch_id}")))
        counts = (batch.where(valid).select(*P.packet_fields(F.col("line")))
                  .groupBy(*P.FLOW_KEY).agg(F.count(F.lit(1)).alias("packet_count")))
        if batch_id:
            counts = (counts.unionByName(batch.sparkSession.read.parquet(version(batch_id - 1)))
                      .groupBy(*P.FLOW_KEY).agg(F.sum("packet_count").alias("packet_count")))
        counts.write.mode("overwrite").parquet(version(batch_id))

    lines = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFileAge", ANY_AGE).text(log_dir)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("log_file")))
    run_available(lines.writeStream.foreachBatch(add)
                  .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "text-logs")))
    written = spark.read.parquet(totals)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
