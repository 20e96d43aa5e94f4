"""Streaming jobs run over a recorded day of packet lines.

Each function lands ``packet_lines`` of a tables folder in a few deliveries, by
hours of receive time, and runs the streaming job after each until everything
available is processed.  This is how a recorded day is backfilled through the
live pipeline; every run but the first resumes from the job's checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.operators import export, ingest
from flowsmith.session import scratch_dir
from flowsmith.sources import tables
from flowsmith.streaming import export_service, export_stream, jobs
from flowsmith.streaming import sources as S

#: Deliveries in which a recorded day is replayed.
DELIVERIES = 3


def _replay(spark: SparkSession, tables_dir: str, purpose: str,
            job: Callable[[str, str], DataFrame]) -> tuple[DataFrame, str]:
    """Run ``job(landing, out)`` after each delivery; its last result and ``out``."""
    base = scratch_dir(spark, purpose)
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    lines = tables.read_packet_lines(spark, tables_dir)
    hours = S.hours_of(lines) or [0]
    step = -(-len(hours) // DELIVERIES)
    for i in range(0, len(hours), step):
        S.replay_by_hour(lines, landing, hours[i], hours[min(i + step, len(hours)) - 1])
        result = job(landing, out)
    return result, out


def packet_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream lines into the packet table (repeats dropped, bad lines quarantined)."""
    tables_written, _ = _replay(spark, tables_dir, "packet-stream",
                                lambda landing, out: jobs.run_packet_ingest(spark, landing, out))
    return tables_written[0]


def flow_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-flow totals maintained by a stream."""
    return _replay(spark, tables_dir, "flow-counts-stream",
                   lambda landing, out: jobs.run_flow_counts(spark, landing, out))[0]


def running_flow_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One running-count update per arriving packet."""
    return _replay(spark, tables_dir, "running-stream",
                   lambda landing, out: jobs.run_running_counts(spark, landing, out))[0]


def tumbling_flow_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 600 ms event-time windows per flow; late lines to a side output."""
    return _replay(spark, tables_dir, "tumbling-stream",
                   lambda landing, out: jobs.run_tumbling_counts(spark, landing, out))[0]


def window_traffic_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute event-time windows: packets and distinct flows."""
    return _replay(spark, tables_dir, "totals-stream",
                   lambda landing, out: jobs.run_window_totals(spark, landing, out))[0]


def approx_distinct_flows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running distinct-flow estimate after the whole input."""
    rows = _replay(spark, tables_dir, "distinct-stream",
                   lambda landing, out: jobs.run_distinct_estimate(spark, landing, out))[0]
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).select("packets", "flows_estimate")


def keyed_batches_stream(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Full batches of ``size`` packets per flow released by a stream."""
    return _replay(spark, tables_dir, "batches-stream",
                   lambda landing, out: jobs.run_keyed_batches(spark, landing, out, size))[0]


def write_by_key_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets appended to one output per flow id, read back."""
    return _replay(spark, tables_dir, "by-key-stream",
                   lambda landing, out: jobs.run_write_by_key(spark, landing, out))[0]


def live_sensor_logs(spark: SparkSession, tables_dir: str, key: str = "sensor_name") -> DataFrame:
    """Packets appended to one growing log per sensor, or per value of another column, read back."""
    capture_files, sensors = tables.read_capture_files(spark, tables_dir), tables.read_sensors(spark, tables_dir)
    logs, _ = _replay(spark, tables_dir, "live-logs", lambda landing, out: jobs.run_live_logs(
        spark, landing, out, capture_files, sensors, key))
    return logs.select("sensor_name", "capture_file", "line_no")


def window_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 101 ingest-time window records, each written once."""
    _, out = _replay(spark, tables_dir, "window-records-stream",
                     lambda landing, out: jobs.run_window_records(spark, landing, out))
    return jobs.close_window_records(spark, out)


def _export(spark, tables_dir, purpose, timeout, threshold) -> DataFrame:
    return _replay(spark, tables_dir, purpose, lambda landing, out: export_stream.run_export_stream(
        spark, landing, out, timeout, threshold))[0]


def flow_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow export (10 s timeout, 10,000 flows) on the ingest clock."""
    return _export(spark, tables_dir, "export-stream", export.DEFAULT_TIMEOUT,
                   export.DEFAULT_THRESHOLD)


def flow_export_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports of a service that runs while a recorded day lands, until nothing is pending.

    Its clock stands still while lines are still to land, since they were received
    long ago; then it runs on, and the last flows leave without another packet.
    """
    base = scratch_dir(spark, "export-service")
    landing, staged, out = (os.path.join(base, name) for name in ("landing", "staged", "out"))
    lines = tables.read_packet_lines(spark, tables_dir)
    hours = S.hours_of(lines) or [0]
    step = -(-len(hours) // DELIVERIES)
    now = [datetime.fromtimestamp(0, timezone.utc)]
    service = None
    for i in range(0, len(hours), step):
        last = hours[min(i + step, len(hours)) - 1]
        # The running service sees a delivery at once or not at all.
        S.move_folder(spark, S.replay_by_hour(lines, staged, hours[i], last), os.path.join(landing, str(i)))
        service = service or export_service.ExportService(spark, landing, out, {"processingTime": "1 second"},
                                                          clock=lambda: now[0])
        landed = ingest.parse_packets(lines.where(S.receive_hour() <= last), with_seq=False).count()
        service.wait_until(lambda landed=landed: service.packets_done(spark) >= landed)
    now[0] = datetime.now(timezone.utc) + timedelta(days=1)
    service.wait_until(lambda: service.all_exported(spark))
    service.stop()
    return export_stream.read_exports(spark, out).drop("export_seq")


def timeout_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle-timeout exports on the ingest clock."""
    exports = _export(spark, tables_dir, "timeout-stream", export.DEFAULT_TIMEOUT, None)
    return exports.drop("export_seq")


def threshold_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold flushes of 10,000 distinct pending flows on a stream."""
    return _export(spark, tables_dir, "threshold-stream", None, export.DEFAULT_THRESHOLD)


def flow_export_restart(spark: SparkSession, tables_dir: str,
                        timeout: timedelta = export.DEFAULT_TIMEOUT,
                        threshold: int = export.DEFAULT_THRESHOLD) -> DataFrame:
    """Run the export stream on the first half of the day, stop, land the rest, resume.

    The second run restarts from the checkpoint of the first: pending
    updates, lifetime counts and ``seq`` carry over, and the union of both
    runs' exports is what one uninterrupted run writes.
    """
    base = scratch_dir(spark, "export-restart")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    lines = tables.read_packet_lines(spark, tables_dir)
    hours = S.hours_of(lines)
    middle = hours[len(hours) // 2] if hours else 0
    S.replay_by_hour(lines, landing, last_hour=middle - 1)
    export_stream.run_export_stream(spark, landing, out, timeout, threshold)
    S.replay_by_hour(lines, landing, first_hour=middle)
    return export_stream.run_export_stream(spark, landing, out, timeout, threshold)


# ---------------------------------------------------------------------------
# Reference SQL for the final outputs (DuckDB dialect).  Arrival order is
# receive time, then file, then line number.

ARRIVAL_PACKETS_SQL = """
WITH lines AS (
  SELECT DISTINCT capture_file, line_no, ts, received_at, line FROM packet_lines),
split_lines AS (
  SELECT *, CASE WHEN line IS NULL OR rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS tok
  FROM lines),
arrivals AS (
  SELECT capture_file, line_no, coalesce(ts, received_at) AS event_ts, received_at,
         tok[1] AS protocol, tok[2] AS src_ip, tok[3] AS src_port, tok[4] AS dst_ip,
         tok[5] AS dst_port,
         row_number() OVER (ORDER BY received_at, capture_file, line_no) - 1 AS seq
  FROM split_lines WHERE line IS NOT NULL AND len(tok) >= 5)
"""

PACKET_STREAM_INGEST_SQL = ARRIVAL_PACKETS_SQL + """
SELECT capture_file, line_no, event_ts AS ts, received_at, protocol,
       src_ip, src_port, dst_ip, dst_port
FROM arrivals
"""

RUNNING_FLOW_COUNTS_STREAM_SQL = ARRIVAL_PACKETS_SQL + """
SELECT capture_file, line_no, src_ip, src_port, dst_ip, dst_port,
       count(*) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS packet_count,
       received_at AS last_seen
FROM arrivals
"""

KEYED_BATCHES_STREAM_SQL = ARRIVAL_PACKETS_SQL + """
, ranked AS (
  SELECT concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id, capture_file,
         line_no,
         row_number() OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq) - 1
           AS i,
         count(*) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port) AS c
  FROM arrivals)
SELECT flow_id, capture_file, line_no, i // 3 AS batch_no, i % 3 AS pos
FROM ranked WHERE i // 3 < c // 3
"""

WRITE_BY_KEY_STREAM_SQL = ARRIVAL_PACKETS_SQL + """
SELECT concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id, capture_file, line_no
FROM arrivals
"""

WINDOW_RECORDS_STREAM_SQL = ARRIVAL_PACKETS_SQL + """
, tumbling AS (
  SELECT concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id,
         make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 600000) AS window_start,
         make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 600000 + 600000)
           AS window_end,
         count(*) AS packet_count
  FROM arrivals GROUP BY ALL)
SELECT row_number() OVER (ORDER BY window_start, flow_id) - 1 AS record_no,
       flow_id, window_start, window_end, packet_count
FROM tumbling QUALIFY record_no < 101
"""

TIMEOUT_EXPORT_STREAM_SQL = ARRIVAL_PACKETS_SQL + """
, r AS (
  SELECT *, lead(seq) OVER w AS next_seq, count(*) OVER w_run AS packet_count,
         received_at + INTERVAL 10 SECOND AS deadline
  FROM arrivals
  WINDOW w AS (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq),
         w_run AS (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
last_at AS (SELECT received_at, max(seq) AS last_seq FROM arrivals GROUP BY received_at),
d AS (
  SELECT r.*, m.last_seq + 1 AS due
  FROM r ASOF JOIN last_at m ON r.deadline >= m.received_at)
SELECT src_ip, src_port, dst_ip, dst_port, 'timeout' AS reason, packet_count,
       received_at AS last_seen, seq
FROM d
WHERE due < (SELECT count(*) FROM arrivals) AND due <= coalesce(next_seq, 9223372036854775807)
"""

LIVE_SENSOR_LOGS_SQL = ARRIVAL_PACKETS_SQL + """
SELECT sensor_name, capture_file, line_no
FROM arrivals LEFT JOIN capture_files USING (capture_file) LEFT JOIN sensors USING (sensor_id)
"""
