"""End-to-end batch jobs: read, transform, write, and return what was written.

Every job takes its input location and an output folder, ``out_dir``.  A rerun
into the same folder replaces what it writes.  Without one, a fresh folder from
:func:`flowsmith.session.scratch_dir` is used (inside the session's shared output
or checkpoint location).  Jobs return the outputs read back, so callers see
exactly what landed on storage.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from flowsmith.operators import batches, catalog, export, flows, history, ingest, windows
from flowsmith.plans import reports
from flowsmith.session import ensure_checkpoint_dir, scratch_dir
from flowsmith.sinks import files
from flowsmith.sources import tables

# ---------------------------------------------------------------------------
# Ingest


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the packet table and the quarantine table; return both as written.

    Every distinct input line lands in exactly one of them.  Outputs are
    overwritten, so a rerun on the same input gives the same tables.
    """
    packets_path = os.path.join(out_dir, "packets")
    quarantine_path = os.path.join(out_dir, "quarantine")
    ingest.parse_packets(lines).select(*ingest.PACKET_COLUMNS).write.mode(
        "overwrite").parquet(packets_path)
    ingest.quarantine_bad_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(packets_path), spark.read.parquet(quarantine_path)


def ingest_packet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw lines into a clean packet table (bad lines quarantined)."""
    out = out_dir or scratch_dir(spark, "ingest")
    packets, _ = run_ingest(spark, tables.read_packet_lines(spark, tables_dir), out)
    return packets


# ---------------------------------------------------------------------------
# Flow export


def run_flow_export(spark: SparkSession, lines: DataFrame, out_dir: str,
                    timeout: timedelta = export.DEFAULT_TIMEOUT,
                    threshold: int = export.DEFAULT_THRESHOLD, include_open: bool = False) -> DataFrame:
    """The main job: packets, flow export, flow records split by reason.

    Bad lines go to ``out_dir/quarantine`` and never stop the job.  Flow
    records go to ``out_dir/records/reason=<reason>``.  Returns the export
    rows, read back from a table written next to the records.
    """
    ingest.quarantine_bad_lines(lines).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    packets = ingest.parse_packets(lines)
    exports = export.export_flows(packets, timeout, threshold, include_open)
    exports_path = os.path.join(out_dir, "exports")
    exports.write.mode("overwrite").parquet(exports_path)
    written = spark.read.parquet(exports_path)
    files.write_flow_records(written, os.path.join(out_dir, "records"))
    return written.select(*export.EXPORT_COLUMNS)


def run_text_log_export(spark: SparkSession, log_dir: str, out_dir: str,
                        timeout: timedelta = export.DEFAULT_TIMEOUT,
                        threshold: int = export.DEFAULT_THRESHOLD, include_open: bool = True) -> DataFrame:
    """The main job on a folder of plain text logs, which carry no clock.

    All packets get the time of this run, so their order is that of the files'
    paths and the lines in them, and no flow times out.
    """
    now = F.lit(datetime.now(timezone.utc))
    lines = tables.read_text_log(spark, log_dir).withColumn("received_at", now)
    return run_flow_export(spark, lines, out_dir, timeout, threshold, include_open).drop("last_seen")


def flow_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export flows with a 10 s timeout and a 10,000-flow threshold; write records."""
    out = out_dir or scratch_dir(spark, "flow-export")
    return run_flow_export(spark, tables.read_packet_lines(spark, tables_dir), out)


def write_flow_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the standard export as flow record lines and read them back."""
    out = out_dir or scratch_dir(spark, "flow-records")
    exports = export.export_flows(reports.packets(spark, tables_dir, with_seq=True))
    files.write_flow_records(exports, out)
    return files.read_flow_records(spark, out)


def latest_flow_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one line per reason and flow, the newest export; return these exports as written."""
    out = out_dir or scratch_dir(spark, "latest-records")
    exports = export.export_flows(reports.packets(spark, tables_dir, with_seq=True))
    latest = export.latest_export_per_flow(exports)
    latest = _written(spark, latest, os.path.join(out, "latest"))
    files.write_latest_flow_records(latest, os.path.join(out, "records"))
    return latest


# ---------------------------------------------------------------------------
# Window job


def run_window_count(spark: SparkSession, lines: DataFrame, out_dir: str,
                     width: timedelta = timedelta(milliseconds=600), n: int = 101) -> DataFrame:
    """Count packets per flow in tumbling windows, keep the first ``n``, write each."""
    ingest.quarantine_bad_lines(lines).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    counts = windows.tumbling_flow_counts(ingest.parse_packets(lines, with_seq=False), width)
    capped = windows.cap_window_counts(counts, n)
    capped_path = os.path.join(out_dir, "capped")
    capped.write.mode("overwrite").parquet(capped_path)
    written = spark.read.parquet(capped_path)
    files.write_window_records(written, os.path.join(out_dir, "records"))
    return written


def window_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """600 ms window counts, first 101 kept, one record output each."""
    out = out_dir or scratch_dir(spark, "window-count")
    return run_window_count(spark, tables.read_packet_lines(spark, tables_dir), out)


def write_window_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the capped window results as records and read them back."""
    out = out_dir or scratch_dir(spark, "window-records")
    files.write_window_records(reports.cap_window_counts(spark, tables_dir), out)
    return files.read_window_records(spark, out)


# ---------------------------------------------------------------------------
# Head samples

#: The two ordered samples the sampling job writes: name and line count.
HEAD_SAMPLES = (("head10000", 10_000), ("head2000000", 2_000_000))


def run_head_samples(spark: SparkSession, lines: DataFrame, out_dir: str,
                     samples=HEAD_SAMPLES) -> DataFrame:
    """Write each sample as one ordered text file; return ``sample, line_seq, line``.

    The largest sample is numbered once; smaller ones are its prefixes.
    """
    biggest = max(n for _, n in samples)
    head = ingest.head_lines(lines, biggest).select(
        "line_seq", F.coalesce(F.col("line"), F.lit("")).alias("line"))
    head_path = os.path.join(out_dir, "_head")
    head.write.mode("overwrite").parquet(head_path)
    head = spark.read.parquet(head_path)
    out = None
    for name, n in samples:
        sample = head.where(F.col("line_seq") < F.lit(n))
        files.write_ordered_text(sample, os.path.join(out_dir, name), "line_seq", "line")
        rows = sample.select(F.lit(name).alias("sample"), "line_seq", "line")
        out = rows if out is None else out.unionByName(rows)
    return out


def head_sample_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the first 10,000 and 2,000,000 lines in file order to two text files."""
    out = out_dir or scratch_dir(spark, "head-samples")
    return run_head_samples(spark, tables.read_packet_lines(spark, tables_dir), out)


# ---------------------------------------------------------------------------
# Keyed outputs

def _split_by_key(spark: SparkSession, rows: DataFrame, key: str, out_dir: str, is_new: bool) -> DataFrame:
    """Write ``rows`` to one output per value of ``key`` and read them back; a new folder has nothing to replace."""
    if is_new:
        ensure_checkpoint_dir(spark)
        written = files.add_by_key(rows, out_dir, key, ["seq"]).checkpoint()
        return files.read_files(written, out_dir, rows.schema)
    files.write_by_key(rows, out_dir, key)
    return files.read_by_key(spark, out_dir, rows.schema)


def run_keyed_sink(spark: SparkSession, packets: DataFrame, out_dir: str,
                   size: int = 1, key: str = "flow_id", replace_keys: bool = True) -> DataFrame:
    """Write full batches of ``size`` per key to one output per key value.

    A rerun into the same folder replaces only the keys it writes.  A new folder
    can do without ``replace_keys``, which is faster where keys are many.
    """
    keyed = ingest.key_packets(packets).select(key, "seq")
    full = batches.keyed_batches(keyed, key, size).select(key, "seq", "batch_no")
    return _split_by_key(spark, full, key, out_dir, not replace_keys)


def keyed_sink_job(spark: SparkSession, tables_dir: str, size: int = 1,
                   out_dir: str | None = None) -> DataFrame:
    """Split packets by flow into one output per flow, in full batches of ``size``."""
    out = out_dir or scratch_dir(spark, "keyed-sink")
    return run_keyed_sink(spark, reports.packets(spark, tables_dir, with_seq=True), out, size,
                          replace_keys=bool(out_dir))


def write_by_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write packets to one output per flow id and read the records back."""
    out = out_dir or scratch_dir(spark, "by-key")
    keyed = ingest.key_packets(reports.packets(spark, tables_dir, with_seq=True))
    return _split_by_key(spark, keyed.select("flow_id", "seq"), "flow_id", out, not out_dir)


def split_log_by_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      key: str = "site") -> DataFrame:
    """Write every site its own part of the log and read all parts back.

    ``key`` may be any packet column, or the ``sensor_id`` or ``site`` of the
    packet's capture file.  Packets without a key get an output of their own.
    """
    out = out_dir or scratch_dir(spark, "by-site")
    located = catalog.located_packets(reports.packets(spark, tables_dir, with_seq=True),
                                      tables.read_capture_files(spark, tables_dir),
                                      tables.read_sensors(spark, tables_dir))
    columns = ["site", "seq", "capture_file", "line_no"]
    records = located.select(*dict.fromkeys([*columns, key]))
    return _split_by_key(spark, records, key, out, not out_dir).select(*columns)


SPLIT_LOG_BY_SITE_SQL = reports.PACKETS_SQL + """
SELECT site, seq, capture_file, line_no
FROM packets LEFT JOIN capture_files USING (capture_file) LEFT JOIN sensors USING (sensor_id)
"""


# ---------------------------------------------------------------------------
# Quarantine and late lines


def quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines that can't become packets as a table of their own."""
    return _written(spark, reports.quarantine_bad_lines(spark, tables_dir), out_dir or scratch_dir(spark, "quarantine"))


def late_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines that arrived too late as a table of their own."""
    return _written(spark, reports.late_packet_lines(spark, tables_dir), out_dir or scratch_dir(spark, "late-lines"))


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Flow history maintenance


def apply_day_totals(spark: SparkSession, history_dir: str, day: str,
                     earlier: DataFrame, today: DataFrame) -> DataFrame:
    """Write ``earlier + today`` as history version ``day``; a repeated day is a no-op.

    ``history_dir/version=<day>`` holds the merged totals.  If that version is
    already present the stored rows are returned unchanged.
    """
    target = os.path.join(history_dir, f"version={day}")
    stored = read_if_present(spark, target)
    if stored is not None:
        return stored
    history.merge_flow_totals(earlier, today).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there.

    Any other failure to read is raised: taking it for an empty store would
    restart stored totals at zero.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_flow_totals_job(spark: SparkSession, tables_dir: str, day: str = "capture-day",
                          out_dir: str | None = None) -> DataFrame:
    """Upsert the day's flow totals into a new flow-history version."""
    out = out_dir or scratch_dir(spark, "flow-history")
    earlier = history.latest_flow_history(tables.read_flow_history(spark, tables_dir))
    today = flows.flow_counts(reports.packets(spark, tables_dir))
    return apply_day_totals(spark, out, day, earlier, today)

