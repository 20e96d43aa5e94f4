"""From raw log lines to packets.

Lines arrive with repeats (a collector may deliver a line twice; copies are
equal in every column) and with junk.  Every operator here counts a repeated
line once and never fails on a bad line: bad lines go to a quarantine with the
reason instead.

Shuffle economy: the raw ``line`` can hold kilobytes of payload dump, so the
packet path parses first and drops the raw text before any exchange.  Only
the (small) quarantine and the verbatim line readers carry the text across a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions import parsing as P
from flowsmith.functions.ordering import number_rows
from flowsmith.session import ensure_checkpoint_dir

#: Columns that name one log line.
LINE_KEY = ["capture_file", "line_no"]

#: Packet table columns, in table order.
PACKET_COLUMNS = ["capture_file", "line_no", "seq", "ts", "protocol",
                  *P.FLOW_KEY]


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (capture_file, line_no): repeated deliveries collapse."""
    return lines.dropDuplicates(LINE_KEY)


def _parsed_valid(lines: DataFrame, keep_times: bool = False) -> DataFrame:
    """Valid lines parsed into packet fields, raw text dropped (not deduplicated)."""
    cols = [F.col("capture_file"), F.col("line_no"),
            P.event_time(F.col("ts"), F.col("received_at")).alias("ts")]
    if keep_times:
        cols += [F.col("ts").alias("capture_ts"), F.col("received_at")]
    return (lines.where(P.is_valid_line(F.col("line")))
            .select(*cols, *P.packet_fields(F.col("line"))))


def parse_packets(lines: DataFrame, with_seq: bool = True,
                  keep_times: bool = False) -> DataFrame:
    """Valid lines as packets: protocol, the four key tokens and event time.

    ``ts`` is the capture time, or ``received_at`` when the capture clock was
    not recorded.  With ``with_seq`` each packet gets ``seq``: its 0-based
    position among valid packets in arrival order (ts, then capture_file, then
    line_no).  Numbering range-partitions on that order and removes repeated
    lines in the same exchange; without it, repeats are removed by a hash
    exchange on the line key, which is never skewed because the key is unique.
    ``keep_times`` also returns the raw ``capture_ts`` and ``received_at``.
    """
    parsed = _parsed_valid(lines, keep_times)
    if with_seq:
        ensure_checkpoint_dir(lines.sparkSession)
        # Range partitioning samples its input before the shuffle.  Parsing the lines
        # again for that takes less time than storing the packets in between.
        return number_rows(parsed, ["ts", "capture_file", "line_no"], pos_col="seq",
                           dedupe=True)
    return parsed.dropDuplicates(LINE_KEY)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become packets, verbatim, with reason and token count."""
    bad = (lines.where(~P.is_valid_line(F.col("line")))
           .select("capture_file", "line_no",
                   P.reject_reason(F.col("line")).alias("reason"),
                   P.token_count(F.col("line")).alias("token_count"),
                   "line"))
    return bad.dropDuplicates(LINE_KEY)


def stamp_packets(lines: DataFrame) -> DataFrame:
    """The time each valid packet is processed by, and where that time came from."""
    valid = (lines.where(P.is_valid_line(F.col("line")))
             .select("capture_file", "line_no",
                     P.event_time(F.col("ts"), F.col("received_at")).alias("ts"),
                     F.when(F.col("ts").isNotNull(), F.lit("capture"))
                     .otherwise(F.lit("received")).alias("time_source")))
    return valid.dropDuplicates(LINE_KEY)


def stamp_ingest_time(lines: DataFrame) -> DataFrame:
    """Stamp valid lines with the time the job reads them.

    For logs that carry no capture clock.  ``current_timestamp`` is fixed once
    per query (once per micro-batch on a stream), so all rows of a run share
    one value.
    """
    return (lines.where(P.is_valid_line(F.col("line")))
            .select("capture_file", "line_no", F.current_timestamp().alias("ingest_ts"))
            .dropDuplicates(LINE_KEY))


def key_packets(packets: DataFrame) -> DataFrame:
    """Attach ``flow_id``: the four key tokens joined with commas."""
    return packets.withColumn("flow_id", P.flow_id())


def ordered_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line in file order with ``line_seq``, verbatim.

    File order is capture_file (binary order), then line_no.
    """
    return number_rows(lines.select("capture_file", "line_no", "line"),
                       ["capture_file", "line_no"], pos_col="line_seq", dedupe=True
                       ).select("line_seq", "capture_file", "line_no", "line")


def head_lines(lines: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` lines in file order, verbatim, with ``line_seq``.

    Only files that can hold one of the first ``n`` lines are numbered: a
    per-file line count (one row per file) and its running total in file order
    pick them, so the sort touches about ``n`` lines plus one file, not the
    whole log.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    keys = lines.select(*LINE_KEY).dropDuplicates(LINE_KEY)
    per_file = keys.groupBy("capture_file").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy("capture_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("capture_file",
                             F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    wanted = starts.where(F.col("_start") < F.lit(n)).select("capture_file")
    picked = lines.join(wanted, "capture_file", "left_semi")
    return ordered_lines(picked).where(F.col("line_seq") < F.lit(n))
