"""Batch reports over a folder of packet-log tables.

Each function takes a session and the folder holding ``packet_lines``,
``capture_files``, ``sensors`` and ``flow_history`` (one Parquet table each)
and returns a DataFrame.  They compose the operators of
:mod:`flowsmith.operators`; nothing is collected to the driver.

Beside most reports sits reference SQL (DuckDB dialect, tables registered as
views under their names) stating the same result in plain relational terms;
the test suite runs both and compares.  Reports whose answer is approximate
or comes from the sequential export rules are checked by properties and by a
plain loop instead.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowsmith.operators import (batches, beacons, catalog, change_points, flow_sample, flows, history, hosts, importance,
                                 ingest, patterns, prefixes, site_overlap, sketches, windows)
from flowsmith.session import ensure_checkpoint_dir, scratch_dir
from flowsmith.sources import tables

# ---------------------------------------------------------------------------
# Loading


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_packet_lines(spark, tables_dir)


def packets(spark: SparkSession, tables_dir: str, with_seq: bool = False) -> DataFrame:
    """Valid, de-duplicated packets; numbered by arrival when ``with_seq``."""
    return ingest.parse_packets(lines(spark, tables_dir), with_seq=with_seq)


# ---------------------------------------------------------------------------
# Reference SQL shared by the reports below: valid packets with their seq.

PACKETS_SQL = """
WITH lines AS (
  SELECT DISTINCT capture_file, line_no, ts, received_at, line FROM packet_lines),
split_lines AS (
  SELECT capture_file, line_no, ts AS capture_ts, received_at, line,
         CASE WHEN line IS NULL OR rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tok
  FROM lines),
packets AS (
  SELECT capture_file, line_no, coalesce(capture_ts, received_at) AS ts,
         tok[1] AS protocol, tok[2] AS src_ip, tok[3] AS src_port,
         tok[4] AS dst_ip, tok[5] AS dst_port,
         row_number() OVER (ORDER BY coalesce(capture_ts, received_at),
                                     capture_file, line_no) - 1 AS seq
  FROM split_lines WHERE line IS NOT NULL AND len(tok) >= 5),
flow_counts AS (
  SELECT src_ip, src_port, dst_ip, dst_port, count(*) AS packet_count,
         max(ts) AS last_seen
  FROM packets GROUP BY ALL)
"""

# ---------------------------------------------------------------------------
# Ingest


def read_packet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line in file order, verbatim, numbered by ``line_seq``."""
    return ingest.ordered_lines(lines(spark, tables_dir))


READ_PACKET_LINES_SQL = """
SELECT row_number() OVER (ORDER BY capture_file, line_no) - 1 AS line_seq,
       capture_file, line_no, line
FROM (SELECT DISTINCT capture_file, line_no, line FROM packet_lines)
"""


def head_lines(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` lines of the log in file order."""
    return ingest.head_lines(lines(spark, tables_dir), n)


HEAD_LINES_SQL = READ_PACKET_LINES_SQL.strip() + "\nQUALIFY line_seq < 10000"


def parse_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as packets with arrival position ``seq``."""
    return packets(spark, tables_dir, with_seq=True).select(*ingest.PACKET_COLUMNS)


PARSE_PACKETS_SQL = PACKETS_SQL + """
SELECT capture_file, line_no, seq, ts, protocol, src_ip, src_port, dst_ip, dst_port
FROM packets
"""


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become packets, with reason and token count."""
    return ingest.quarantine_bad_lines(lines(spark, tables_dir))


QUARANTINE_BAD_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT capture_file, line_no, line FROM packet_lines),
counted AS (
  SELECT *, CASE WHEN line IS NULL OR rtrim(line, ' ') = '' THEN 0
                 ELSE len(string_split(rtrim(line, ' '), ' ')) END AS token_count
  FROM lines)
SELECT capture_file, line_no,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'short_line' END AS reason,
       token_count, line
FROM counted WHERE line IS NULL OR token_count < 5
"""


def stamp_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid packet's processing time and its source."""
    return ingest.stamp_packets(lines(spark, tables_dir))


STAMP_PACKETS_SQL = PACKETS_SQL + """
SELECT p.capture_file, p.line_no, p.ts,
       CASE WHEN l.ts IS NOT NULL THEN 'capture' ELSE 'received' END AS time_source
FROM packets p JOIN (SELECT DISTINCT capture_file, line_no, ts FROM packet_lines) l
  USING (capture_file, line_no)
"""


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines stamped with the time this run reads them."""
    return ingest.stamp_ingest_time(lines(spark, tables_dir))


def key_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each packet's ``seq``, protocol and ``flow_id``."""
    return ingest.key_packets(packets(spark, tables_dir, with_seq=True)).select(
        "seq", "protocol", "flow_id")


KEY_PACKETS_SQL = PACKETS_SQL + """
SELECT seq, protocol, concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id
FROM packets
"""

# ---------------------------------------------------------------------------
# Flows


def flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets and last-seen time per directional flow."""
    return flows.flow_counts(packets(spark, tables_dir))


FLOW_COUNTS_SQL = PACKETS_SQL + "SELECT * FROM flow_counts"


def flow_byte_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets and bytes of every flow, by the capture index's frame lengths."""
    return flows.flow_byte_totals(packets(spark, tables_dir), tables.read_packet_lengths(spark, tables_dir))


FLOW_BYTE_TOTALS_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, count(*) AS packet_count,
       sum(frame_bytes) AS byte_count, count(*) - count(frame_bytes) AS unknown_lengths
FROM packets LEFT JOIN (SELECT DISTINCT capture_file, line_no, frame_bytes FROM packet_lengths)
  USING (capture_file, line_no)
GROUP BY ALL
"""


def host_traffic_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, peers and destinations of every address."""
    return hosts.host_traffic_profiles(packets(spark, tables_dir))


HOST_TRAFFIC_PROFILES_SQL = PACKETS_SQL + """
, ends AS (
  SELECT src_ip AS address, dst_ip AS peer, (dst_ip, dst_port) AS destination, 1 AS sent, ts FROM packets
  UNION ALL
  SELECT dst_ip, src_ip, NULL, 0, ts FROM packets)
SELECT address, sum(sent) AS packets_sent, sum(1 - sent) AS packets_received,
       count(DISTINCT peer) AS peers, count(DISTINCT destination) AS destinations,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM ends GROUP BY address
"""


def contact_trace(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Addresses reachable from ``start``, by default the source with the most destinations."""
    numbered = packets(spark, tables_dir, with_seq=True)
    start = hosts.busiest_source(numbered) if start is None else start
    return hosts.contact_trace(numbered, start or "")


def distinct_flow_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of distinct flows and of valid packets."""
    return flows.distinct_flow_count(packets(spark, tables_dir))


DISTINCT_FLOW_COUNT_SQL = PACKETS_SQL + """
SELECT count(*) AS flows, coalesce(sum(packet_count), 0) AS packets FROM flow_counts
"""


def latest_packet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest packet of every flow."""
    return flows.latest_packet(packets(spark, tables_dir, with_seq=True))


LATEST_PACKET_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, seq, ts, protocol, capture_file, line_no
FROM packets
QUALIFY row_number() OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port
                           ORDER BY ts DESC, seq DESC) = 1
"""


def running_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update per packet with its flow's running count."""
    return flows.running_flow_counts(packets(spark, tables_dir, with_seq=True))


RUNNING_FLOW_COUNTS_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, seq,
       count(*) OVER w AS packet_count, max(ts) OVER w AS last_seen
FROM packets
WINDOW w AS (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def compact_flow_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running updates reduced to the newest one per flow."""
    return flows.compact_flow_updates(running_flow_counts(spark, tables_dir))


COMPACT_FLOW_UPDATES_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, max(seq) AS seq, count(*) AS packet_count,
       max(ts) AS last_seen
FROM packets GROUP BY ALL
"""


def flow_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last time, duration and protocols of every flow."""
    return flows.flow_lifetimes(packets(spark, tables_dir))


FLOW_LIFETIMES_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, count(*) AS packet_count,
       min(ts) AS first_seen, max(ts) AS last_seen,
       epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us,
       list_sort(list(DISTINCT protocol)) AS protocols
FROM packets GROUP BY ALL
"""


def mixed_protocol_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows seen with more than one protocol token."""
    return flows.mixed_protocol_flows(packets(spark, tables_dir))


MIXED_PROTOCOL_FLOWS_SQL = PACKETS_SQL + """
SELECT src_ip, src_port, dst_ip, dst_port, protocol, count(*) AS packets
FROM packets GROUP BY src_ip, src_port, dst_ip, dst_port, protocol
QUALIFY count(*) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port) >= 2
"""


def top_flows(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` flows that carried the most packets."""
    return flows.top_flows(flows.flow_counts(packets(spark, tables_dir)), k)


TOP_FLOWS_SQL = PACKETS_SQL + """
SELECT row_number() OVER (ORDER BY packet_count DESC, src_ip, src_port, dst_ip, dst_port)
         AS rank, src_ip, src_port, dst_ip, dst_port, packet_count
FROM flow_counts QUALIFY rank <= 100
"""


def flow_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of flows per packet count."""
    return flows.flow_size_distribution(flows.flow_counts(packets(spark, tables_dir)))


FLOW_SIZE_DISTRIBUTION_SQL = PACKETS_SQL + """
SELECT packet_count, count(*) AS flows, packet_count * count(*) AS packets
FROM flow_counts GROUP BY packet_count
"""


def reverse_flow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way conversations: each flow with its reverse."""
    return flows.reverse_flow_pairs(flows.flow_counts(packets(spark, tables_dir)))


REVERSE_FLOW_PAIRS_SQL = PACKETS_SQL + """
SELECT a.src_ip AS a_ip, a.src_port AS a_port, a.dst_ip AS b_ip, a.dst_port AS b_port,
       a.packet_count AS a_packets, b.packet_count AS b_packets,
       greatest(a.last_seen, b.last_seen) AS last_seen
FROM flow_counts a JOIN flow_counts b
  ON a.src_ip = b.dst_ip AND a.src_port = b.dst_port
 AND a.dst_ip = b.src_ip AND a.dst_port = b.src_port
WHERE (a.src_ip, a.src_port, a.dst_ip, a.dst_port) < (b.src_ip, b.src_port, b.dst_ip, b.dst_port)
"""


def flow_sessions(spark: SparkSession, tables_dir: str,
                  timeout: timedelta = timedelta(seconds=10)) -> DataFrame:
    """Activity periods of every flow, split at idle gaps over the timeout."""
    return flows.flow_sessions(packets(spark, tables_dir, with_seq=True), timeout)


FLOW_SESSIONS_SQL = PACKETS_SQL + """
, marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 10000000
                 THEN 1 ELSE 0 END AS start
  FROM packets
  WINDOW w AS (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq)),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
            AS session_no
  FROM marked)
SELECT src_ip, src_port, dst_ip, dst_port, session_no, min(ts) AS first_seen,
       max(ts) AS last_seen, count(*) AS packet_count, min(seq) AS first_seq
FROM numbered GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Windows


def tumbling_flow_counts(spark: SparkSession, tables_dir: str,
                         width: timedelta = timedelta(milliseconds=600)) -> DataFrame:
    """Packets per flow in epoch-aligned tumbling windows."""
    return windows.tumbling_flow_counts(packets(spark, tables_dir), width)


def _tumbling_sql(width_us: int) -> str:
    return PACKETS_SQL + f"""
, tumbling AS (
  SELECT concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % {width_us}) AS window_start,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % {width_us} + {width_us}) AS window_end,
         count(*) AS packet_count
  FROM packets GROUP BY ALL)
"""


TUMBLING_FLOW_COUNTS_SQL = _tumbling_sql(600_000) + "SELECT * FROM tumbling"


def cap_window_counts(spark: SparkSession, tables_dir: str, n: int = 101) -> DataFrame:
    """The first ``n`` 600 ms window results, numbered from 0."""
    return windows.cap_window_counts(tumbling_flow_counts(spark, tables_dir), n)


CAP_WINDOW_COUNTS_SQL = _tumbling_sql(600_000) + """
SELECT row_number() OVER (ORDER BY window_start, flow_id) - 1 AS record_no,
       flow_id, window_start, window_end, packet_count
FROM tumbling QUALIFY record_no < 101
"""


def window_traffic_totals(spark: SparkSession, tables_dir: str,
                          width: timedelta = timedelta(milliseconds=600)) -> DataFrame:
    """Packets and distinct flows per window."""
    return windows.window_traffic_totals(packets(spark, tables_dir), width)


WINDOW_TRAFFIC_TOTALS_SQL = PACKETS_SQL + """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000) AS window_start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000 + 600000) AS window_end,
       count(*) AS packets,
       count(DISTINCT (src_ip, src_port, dst_ip, dst_port)) AS flows
FROM packets GROUP BY ALL
"""


def window_top_flows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest flows of every one-minute window."""
    return windows.window_top_flows(packets(spark, tables_dir), timedelta(minutes=1), k)


WINDOW_TOP_FLOWS_SQL = _tumbling_sql(60_000_000) + """
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY packet_count DESC, flow_id)
         AS rank, flow_id, packet_count
FROM tumbling QUALIFY rank <= 10
"""


def approx_window_distinct_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact packets and estimated distinct flows per one-minute window."""
    return windows.approx_window_distinct_flows(packets(spark, tables_dir))


# ---------------------------------------------------------------------------
# Keyed batches


def keyed_batches(spark: SparkSession, tables_dir: str, size: int = 1) -> DataFrame:
    """Full batches of ``size`` packets per flow, in arrival order."""
    keyed = ingest.key_packets(packets(spark, tables_dir, with_seq=True)).select("flow_id", "seq")
    return batches.keyed_batches(keyed, "flow_id", size).select("flow_id", "seq", "batch_no", "pos")


def _batches_sql(size: int) -> str:
    return PACKETS_SQL + f"""
, ranked AS (
  SELECT concat_ws(',', src_ip, src_port, dst_ip, dst_port) AS flow_id, seq,
         row_number() OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port ORDER BY seq) - 1
           AS i,
         count(*) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port) AS c
  FROM packets)
"""


KEYED_BATCHES_SQL = _batches_sql(1) + """
SELECT flow_id, seq, i // 1 AS batch_no, i % 1 AS pos FROM ranked WHERE i // 1 < c // 1
"""


def keyed_batch_remainders(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Each flow's trailing partial batch of ``size``."""
    keyed = ingest.key_packets(packets(spark, tables_dir, with_seq=True)).select("flow_id", "seq")
    return batches.keyed_batch_remainders(keyed, "flow_id", size).select("flow_id", "seq", "pos")


KEYED_BATCH_REMAINDERS_SQL = _batches_sql(3) + """
SELECT flow_id, seq, i - (c // 3) * 3 AS pos FROM ranked WHERE i >= (c // 3) * 3
"""

# ---------------------------------------------------------------------------
# Sketches


def approx_distinct_flow_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flows (HyperLogLog++) and exact packets."""
    return sketches.approx_distinct_flow_count(packets(spark, tables_dir))


def approx_flow_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of packets per flow."""
    return sketches.approx_flow_size_quantiles(flows.flow_counts(packets(spark, tables_dir)))


def approx_heavy_hitter_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows carrying at least 0.1% of packets, from mergeable summaries."""
    return sketches.approx_heavy_hitter_flows(packets(spark, tables_dir))


# ---------------------------------------------------------------------------
# Log validation


def repeated_packet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once."""
    return catalog.repeated_packet_lines(lines(spark, tables_dir))


REPEATED_PACKET_LINES_SQL = """
SELECT capture_file, line_no, count(*) AS copies, max(received_at) AS received_at
FROM packet_lines GROUP BY ALL HAVING count(*) > 1
"""


def late_packet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received more than an hour after capture."""
    return catalog.late_packet_lines(lines(spark, tables_dir))


LATE_PACKET_LINES_SQL = """
SELECT DISTINCT capture_file, line_no, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) // 1000000 AS delay_seconds
FROM packet_lines
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000
"""


def capture_order_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose capture time goes backwards within their file."""
    return catalog.capture_order_breaks(lines(spark, tables_dir))


CAPTURE_ORDER_BREAKS_SQL = """
WITH timed AS (
  SELECT DISTINCT capture_file, line_no, ts FROM packet_lines WHERE ts IS NOT NULL),
prev AS (
  SELECT *, lag(line_no) OVER w AS prev_line_no, lag(ts) OVER w AS prev_ts
  FROM timed WINDOW w AS (PARTITION BY capture_file ORDER BY line_no))
SELECT capture_file, line_no, ts, prev_line_no, prev_ts,
       epoch_us(prev_ts) - epoch_us(ts) AS back_us
FROM prev WHERE ts < prev_ts
"""


def capture_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report per capture file."""
    return catalog.capture_file_summary(lines(spark, tables_dir),
                                        tables.read_capture_files(spark, tables_dir),
                                        tables.read_sensors(spark, tables_dir))


CAPTURE_FILE_SUMMARY_SQL = """
WITH per_line AS (
  SELECT capture_file, line_no, count(*) AS n_rows,
         max(CASE WHEN line IS NULL OR rtrim(line, ' ') = ''
                    OR len(string_split(rtrim(line, ' '), ' ')) < 5 THEN 1 ELSE 0 END) AS bad,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM packet_lines GROUP BY ALL),
per_file AS (
  SELECT capture_file, count(*) AS lines, sum(n_rows) - count(*) AS repeated_rows,
         sum(bad) AS bad_lines, min(first_ts) AS first_ts, max(last_ts) AS last_ts
  FROM per_line GROUP BY ALL)
SELECT coalesce(p.capture_file, c.capture_file) AS capture_file,
       coalesce(p.lines, 0) AS lines, coalesce(p.repeated_rows, 0) AS repeated_rows,
       coalesce(p.bad_lines, 0) AS bad_lines, p.first_ts, p.last_ts,
       c.capture_file IS NOT NULL AS listed, c.sensor_id, s.site
FROM per_file p FULL OUTER JOIN capture_files c ON p.capture_file = c.capture_file
LEFT JOIN sensors s ON s.sensor_id = c.sensor_id
"""


def sensor_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets, flows and capture files per site and sensor."""
    return catalog.sensor_traffic_summary(packets(spark, tables_dir),
                                          tables.read_capture_files(spark, tables_dir),
                                          tables.read_sensors(spark, tables_dir))


SENSOR_TRAFFIC_SUMMARY_SQL = PACKETS_SQL + """
SELECT s.site, c.sensor_id, count(*) AS packets,
       count(DISTINCT (p.src_ip, p.src_port, p.dst_ip, p.dst_port)) AS flows,
       count(DISTINCT p.capture_file) AS capture_files
FROM packets p LEFT JOIN capture_files c ON p.capture_file = c.capture_file
LEFT JOIN sensors s ON s.sensor_id = c.sensor_id
GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# History


def latest_flow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current total per flow from the history snapshots."""
    return history.latest_flow_history(tables.read_flow_history(spark, tables_dir))


LATEST_FLOW_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM flow_history)
SELECT src_ip, src_port, dst_ip, dst_port, packet_count, last_seen, updated_at,
       count(*) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port) AS versions
FROM d
QUALIFY row_number() OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port
                           ORDER BY updated_at DESC, packet_count DESC,
                                    last_seen DESC NULLS LAST) = 1
"""


def merge_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's flow counts added to each flow's latest earlier total."""
    earlier = latest_flow_history(spark, tables_dir)
    return history.merge_flow_totals(earlier, flows.flow_counts(packets(spark, tables_dir)))


MERGE_FLOW_TOTALS_SQL = PACKETS_SQL + """
, history_rows AS (SELECT DISTINCT * FROM flow_history),
latest AS (
  SELECT * FROM history_rows
  QUALIFY row_number() OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port
                             ORDER BY updated_at DESC, packet_count DESC,
                                      last_seen DESC NULLS LAST) = 1)
SELECT coalesce(t.src_ip, e.src_ip) AS src_ip, coalesce(t.src_port, e.src_port) AS src_port,
       coalesce(t.dst_ip, e.dst_ip) AS dst_ip, coalesce(t.dst_port, e.dst_port) AS dst_port,
       coalesce(e.packet_count, 0) + coalesce(t.packet_count, 0) AS packet_count,
       CASE WHEN t.src_ip IS NOT NULL THEN t.last_seen ELSE e.last_seen END AS last_seen,
       t.src_ip IS NOT NULL AS seen_today
FROM flow_counts t FULL OUTER JOIN latest e
  ON t.src_ip = e.src_ip AND t.src_port = e.src_port
 AND t.dst_ip = e.dst_ip AND t.dst_port = e.dst_port
"""


def flow_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source, per-minute robust anomaly scores (scans and floods)."""
    from flowsmith.operators import anomaly

    return anomaly.flow_anomaly_scores(packets(spark, tables_dir))


def flow_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the flow history said of each packet's flow just before the packet."""
    return history.flow_history_as_of(packets(spark, tables_dir, with_seq=True),
                                      tables.read_flow_history(spark, tables_dir))


FLOW_HISTORY_AS_OF_SQL = PACKETS_SQL + """
, taken AS (
  SELECT src_ip, src_port, dst_ip, dst_port, updated_at, max(packet_count) AS packet_count
  FROM flow_history GROUP BY ALL)
SELECT p.seq, h.packet_count AS known_packets, h.updated_at AS known_at
FROM packets p ASOF LEFT JOIN taken h
  ON p.src_ip = h.src_ip AND p.src_port = h.src_port AND p.dst_ip = h.dst_ip AND p.dst_port = h.dst_port
     AND p.ts > h.updated_at
"""


def heavy_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks that send at least 1% of all packets, not counting their own heavy parts."""
    ensure_checkpoint_dir(spark)
    return prefixes.heavy_prefixes(packets(spark, tables_dir))


def beacon_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows that send at a steady rhythm, with their period."""
    return beacons.beacon_flows(packets(spark, tables_dir))


def weighted_flow_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 flows from which the traffic of any group of flows can be estimated."""
    return flow_sample.weighted_flow_sample(flow_counts(spark, tables_dir))


def scan_then_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that probe many destinations and soon afterwards hold a long exchange with one."""
    return patterns.scan_then_connection(packets(spark, tables_dir, with_seq=True))


def traffic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each site's packets per minute shifted, and how many there were between shifts."""
    return change_points.traffic_change_points(packets(spark, tables_dir), tables.read_capture_files(spark, tables_dir),
                                               tables.read_sensors(spark, tables_dir))


def host_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with how much the rest of the network depends on it."""
    return importance.host_importance(packets(spark, tables_dir))


def site_address_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many addresses any two sites have in common or to themselves, over the whole log."""
    located = catalog.located_packets(packets(spark, tables_dir), tables.read_capture_files(spark, tables_dir),
                                      tables.read_sensors(spark, tables_dir))
    path = os.path.join(scratch_dir(spark, "site-overlap"), "summaries")
    site_overlap.write_address_summaries(located, path)
    return site_overlap.site_address_overlap(spark, path)
