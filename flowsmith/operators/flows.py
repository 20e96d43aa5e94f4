"""Per-flow aggregates: the state a flow collector keeps for every flow.

A flow is the exact directional 4-tuple (src_ip, src_port, dst_ip, dst_port);
the protocol token is carried but is not part of the key.  All grouping here
uses built-in aggregates, which Spark splits into a map-side partial
aggregate and a final aggregate, so a bulk flow with a large share of all
packets is pre-reduced on every task before the shuffle.  Per-row running
values use the block-salted helpers of :mod:`flowsmith.functions.keyed`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.keyed import keyed_running_sum, keyed_sequence
from flowsmith.functions.parsing import FLOW_KEY

KEY = FLOW_KEY


def flow_counts(packets: DataFrame) -> DataFrame:
    """Packets and last-seen time per flow: the final state of a running count."""
    return packets.groupBy(*KEY).agg(F.count(F.lit(1)).alias("packet_count"),
                                     F.max("ts").alias("last_seen"))


def flow_byte_totals(packets: DataFrame, lengths: DataFrame) -> DataFrame:
    """Packets and bytes per flow, with frame lengths from the capture index.

    ``lengths`` has capture_file, line_no and frame_bytes; copies of an entry count
    once.  ``byte_count`` is null where no packet of the flow has a known length.
    """
    known = lengths.select("capture_file", "line_no", "frame_bytes").dropDuplicates(["capture_file", "line_no"])
    return packets.join(known, ["capture_file", "line_no"], "left").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("packet_count"), F.sum("frame_bytes").alias("byte_count"),
        F.count_if(F.col("frame_bytes").isNull()).alias("unknown_lengths"))


def distinct_flow_count(packets: DataFrame) -> DataFrame:
    """Exact number of distinct flows and of packets, as one row."""
    return flow_counts(packets).agg(F.count(F.lit(1)).alias("flows"),
                                    F.coalesce(F.sum("packet_count"), F.lit(0))
                                    .cast("bigint").alias("packets"))


def latest_packet(packets: DataFrame) -> DataFrame:
    """The newest packet of every flow; on equal ``ts`` the later ``seq`` wins."""
    newest = F.max_by(F.struct("seq", "ts", "protocol", "capture_file", "line_no"),
                      F.struct("ts", "seq")).alias("p")
    return packets.groupBy(*KEY).agg(newest).select(*KEY, "p.*")


def running_flow_counts(packets: DataFrame) -> DataFrame:
    """One update per packet: the flow's count and latest time so far.

    ``ts`` never decreases along ``seq``, so the latest time so far is the
    packet's own ``ts``.
    """
    ranked = keyed_sequence(packets.select(*KEY, "seq", "ts"), KEY)
    return ranked.select(*KEY, "seq", (F.col("key_rank") + 1).alias("packet_count"),
                         F.col("ts").alias("last_seen"))


def compact_flow_updates(updates: DataFrame) -> DataFrame:
    """One update per flow: the highest count, and on a tie the later ``seq``."""
    best = F.max_by(F.struct("seq", "packet_count", "last_seen"),
                    F.struct("packet_count", "seq")).alias("u")
    return updates.groupBy(*KEY).agg(best).select(*KEY, "u.*")


def flow_lifetimes(packets: DataFrame) -> DataFrame:
    """First and last time, duration and protocol tokens of every flow."""
    agg = packets.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("packet_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sort_array(F.collect_set("protocol")).alias("protocols"))
    return agg.select(*KEY, "packet_count", "first_seen", "last_seen",
                      (F.unix_micros("last_seen") - F.unix_micros("first_seen"))
                      .alias("duration_us"), "protocols")


def mixed_protocol_flows(packets: DataFrame) -> DataFrame:
    """Flows seen with two or more protocol tokens, one row per token."""
    per_proto = packets.groupBy(*KEY, "protocol").agg(F.count(F.lit(1)).alias("packets"))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return (per_proto.withColumn("_variants", variants)
            .where(F.col("_variants") >= 2).drop("_variants"))


def top_flows(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` flows with most packets; ties broken by the key, ascending.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so no task sorts the full flow table.
    """
    order = [F.col("packet_count").desc(), *[F.col(c).asc() for c in KEY]]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("bigint").alias("rank"), *KEY, "packet_count")


def flow_size_distribution(counts: DataFrame) -> DataFrame:
    """How many flows carried each number of packets."""
    return (counts.groupBy("packet_count").agg(F.count(F.lit(1)).alias("flows"))
            .select("packet_count", "flows",
                    (F.col("packet_count") * F.col("flows")).alias("packets")))


def reverse_flow_pairs(counts: DataFrame) -> DataFrame:
    """Each flow paired with its reverse direction, once per unordered pair.

    Side A is the lexicographically smaller 4-tuple.  The self-join is an
    equi-join on the full 4-tuple, which is unique per flow, so no key is hot.
    """
    a = counts.select(*[F.col(c).alias("a_" + c) for c in KEY],
                      F.col("packet_count").alias("a_packets"),
                      F.col("last_seen").alias("a_last"))
    b = counts.select(*[F.col(c).alias("b_" + c) for c in KEY],
                      F.col("packet_count").alias("b_packets"),
                      F.col("last_seen").alias("b_last"))
    cond = ((F.col("a_src_ip") == F.col("b_dst_ip")) & (F.col("a_src_port") == F.col("b_dst_port"))
            & (F.col("a_dst_ip") == F.col("b_src_ip")) & (F.col("a_dst_port") == F.col("b_src_port")))
    a_key = F.struct(*[F.col("a_" + c) for c in KEY])
    b_key = F.struct(*[F.col("b_" + c) for c in KEY])
    pairs = a.join(b, cond).where(a_key < b_key)
    return pairs.select(F.col("a_src_ip").alias("a_ip"), F.col("a_src_port").alias("a_port"),
                        F.col("a_dst_ip").alias("b_ip"), F.col("a_dst_port").alias("b_port"),
                        "a_packets", "b_packets",
                        F.greatest("a_last", "b_last").alias("last_seen"))


def flow_sessions(packets: DataFrame, timeout: timedelta = timedelta(seconds=10)) -> DataFrame:
    """Split each flow into activity periods at idle gaps longer than ``timeout``.

    A packet starts a session when it is its flow's first or follows the
    previous packet of the flow by more than the timeout (an equal gap does
    not split).  Counts restart in every session.
    """
    gap_us = int(timeout / timedelta(microseconds=1))
    rows = keyed_sequence(packets.select(*KEY, "seq", "ts"), KEY, carry_cols=("ts",))
    starts = (F.col("prev_seq").isNull()
              | ((F.unix_micros("ts") - F.unix_micros("prev_ts")) > F.lit(gap_us)))
    marked = rows.select(*KEY, "seq", "ts", starts.cast("bigint").alias("_start"))
    numbered = keyed_running_sum(marked, KEY, "_start", "_sessions")
    return (numbered.groupBy(*KEY, (F.col("_sessions") - 1).alias("session_no"))
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("packet_count"), F.min("seq").alias("first_seq")))
