"""Flow export: idle timeout and distinct-flow threshold over one pending set.

Packets are taken one at a time in ``seq`` order (``ts`` never decreases along
``seq``).  Every flow has a lifetime count, never reset, and at most one
pending update.  For each packet:

1. pending updates whose ``last_seen`` is more than ``T`` before this packet's
   ``ts`` are expired;
2. the packet's flow count rises by one and the packet becomes the flow's
   pending update (an expired previous update is kept aside for step 4);
3. if ``N`` flows now have a pending update, every pending update is exported
   as ``reach_N`` and the set is cleared;
4. otherwise expired updates are exported as ``timeout`` and dropped.

Updates still pending at the end are ``open``.

The rules are sequential, but they decompose into per-row facts that Spark
computes in parallel:

* ``next``/``prev``: neighbouring ``seq`` of the same flow (block-salted
  window, safe for a bulk flow).
* ``due``: the first ``seq`` whose ``ts`` exceeds ``ts + T``.  Because ``seq``
  follows ``ts``, it equals the number of packets with ``ts <= ts + T``, which is
  counted within the block of packets where the deadline falls.  Only a flow that
  falls silent for longer than ``T``, or for good, can expire, so only its last packet
  before the silence has a deadline.
* ``active(i)``: how many updates would be pending at ``i`` if nothing were
  flushed; row ``j`` counts on ``[j, min(next - 1, due)]``.  A prefix sum over
  dense positions.
* ``fill(s)``: the packet at which the ``N``-th distinct flow appears after a
  flush at ``s - 1``; the flush then happens at the first ``i >= fill(s)``
  with ``active(i) >= N`` (earlier rows still counted by ``active`` can only
  be live when no row since ``s`` has expired).

``fill`` for every start ``s`` of a block comes from one two-pointer pass
that needs only ``prev`` and ``next`` (a sliding distinct count), run per
block of positions with ``applyInPandas``; each block also gets the first
``N`` later rows that can enter its window.  Each block then maps every
possible entry point to the first start beyond the block, and the blocks are
chained by pointer doubling over those maps: ``log2(blocks)`` rounds of
joins, never a single task over the whole input.  A final per-block walk from
the real entry lists the flush points.

A row ``j`` with first flush at or after it ``cut``:

* ``timeout`` at ``due`` if ``due <= next`` and ``due < cut``;
* ``reach_N`` at ``cut`` if ``cut < next`` and ``cut <= due``;
* ``open`` if ``next``, ``due`` and ``cut`` are all absent.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions.keyed import keyed_sequence
from flowsmith.functions.ordering import (
    block_of,
    block_rows_for,
    number_rows,
    prefix_sum_by_position,
    suffix_min_by_position,
)
from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.session import ensure_checkpoint_dir, kept, ship_package

TIMEOUT = "timeout"
REACH_N = "reach_N"
OPEN = "open"

#: Idle timeout and distinct-flow threshold of the standard flow export.
DEFAULT_TIMEOUT = timedelta(seconds=10)
DEFAULT_THRESHOLD = 10_000

#: Output columns of every export, in order.
EXPORT_COLUMNS = [*FLOW_KEY, "reason", "packet_count", "last_seen", "seq", "export_seq"]

#: Packets among which one task looks for deadlines.
DEADLINE_ROWS = 1 << 16

#: Most positions that one task searches for flushes at once, unless the threshold needs more.
SEARCH_ROWS = 1 << 18

#: Most pending sets whose bounds are sent to every task.
BROADCAST_SETS = 1 << 20

# Sentinel for "no such position" inside the per-block passes.
_NONE = -1


def _timeout_us(timeout: timedelta | None) -> int | None:
    if timeout is None:
        return None
    us = int(timeout / timedelta(microseconds=1))
    if us < 0:
        raise ValueError("timeout must not be negative")
    return us


def _check_threshold(threshold: int | None) -> None:
    if threshold is not None and int(threshold) < 1:
        raise ValueError("threshold must be at least 1")


# ---------------------------------------------------------------------------
# Per-row facts


def flow_updates(packets: DataFrame, starts: DataFrame | None = None,
                 set_cols: tuple[str, ...] = ()) -> DataFrame:
    """Each packet as a flow update with lifetime count and flow neighbours.

    Returns ``seq, ts, KEY, packet_count, prev_seq, prev_ts, next_seq``.  ``starts``
    has the packets of each flow seen before this input (``KEY, start``), for a
    stream that continues earlier micro-batches.  ``set_cols`` tell several
    pending sets apart (see :func:`export_flows_by`) and are returned too.
    """
    key = [*set_cols[:1], *FLOW_KEY]
    ranked = keyed_sequence(packets.select(*set_cols, *FLOW_KEY, "seq", "ts"), key, carry_cols=("ts",), starts=starts)
    return ranked.select(*set_cols, "seq", "ts", *FLOW_KEY, (F.col("key_rank") + 1).alias("packet_count"),
                         "prev_seq", "prev_ts", "next_seq")


def turning_updates(updates: DataFrame, timeout: timedelta) -> DataFrame:
    """The updates at which a flow begins, ends or comes back after more than the timeout.

    These tell which updates expire and how many are pending; all others only
    replace the one before.
    """
    silence = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return updates.where(F.col("prev_seq").isNull() | F.col("next_seq").isNull() | (silence > _timeout_us(timeout)))


def blocks_by_time(packets: DataFrame, first: F.Column, block_rows: int) -> Callable[[F.Column, F.Column], F.Column]:
    """A function of a pending set and a time: the last block that starts in it by then.

    The first packet of every block is known to all tasks: one pair of numbers for
    each ``block_rows`` packets.
    """
    starts = (packets.groupBy(block_of(F.col("seq"), block_rows).alias("_blk"))
              .agg(F.min(F.struct(first.alias("set"), F.unix_micros("ts").alias("us"))).alias("_at"))
              .orderBy("_blk").select("_at.*").toPandas())
    # Complex numbers are in the order of their real, then of their imaginary parts.
    known = starts["set"].to_numpy("float64") + 1j * starts["us"].to_numpy("float64")

    @F.pandas_udf("bigint")
    def block(sets: pd.Series, us: pd.Series) -> pd.Series:
        wanted = sets.to_numpy("float64") + 1j * us.to_numpy("float64")
        return pd.Series(np.searchsorted(known, wanted, side="right") - 1)

    return block


def expiring_updates(updates: DataFrame, timeout: timedelta | None, packets: DataFrame | None = None) -> DataFrame:
    """The updates that their flow doesn't replace in time, with ``due``.

    These are the updates after which their flow is silent for longer than the
    timeout, or for good.  ``due`` is the first packet whose ``ts`` is past
    ``ts + timeout``, null where the pending set ends before.  All other updates are
    replaced before they are due.

    With ``packets``, which hold every ``seq`` and ``ts``, the :func:`turning_updates`
    are enough.
    """
    packets = updates if packets is None else packets
    sets = [c for c in ("first_seq", "last_seq") if c in updates.columns]
    columns = [*sets, "seq", "ts", *FLOW_KEY, "packet_count", "next_seq"]
    final = updates.where(F.col("next_seq").isNull()).select(*columns)
    if timeout is None:
        return final.withColumn("due", F.lit(None).cast("bigint"))
    us, t_us = F.unix_micros, F.lit(_timeout_us(timeout))
    # The packet that ends a silence tells all about the update before it.
    replaced = updates.where(us("ts") - us("prev_ts") > t_us).select(
        *sets, F.col("prev_seq").alias("seq"), F.col("prev_ts").alias("ts"), *FLOW_KEY,
        (F.col("packet_count") - 1).alias("packet_count"), F.col("seq").alias("next_seq"))
    first = F.col("first_seq") if sets else F.lit(0).cast("bigint")
    block = blocks_by_time(packets, first, DEADLINE_ROWS)
    silent = final.unionByName(replaced).select(
        first.alias("_set"), (us("ts") + t_us).alias("_t"), F.struct(*columns).alias("_update"))
    silent = silent.select(block("_set", "_t").alias("_blk"), "_set", "_t", F.lit(1).alias("_kind"), "_update")
    clock = packets.select(block_of(F.col("seq"), DEADLINE_ROWS).alias("_blk"), first.alias("_set"), us("ts").alias("_t"),
                           F.lit(0).alias("_kind"), F.lit(None).cast(silent.schema["_update"].dataType).alias("_update"))
    so_far = (Window.partitionBy("_blk").orderBy("_set", "_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    due = F.col("_blk") * DEADLINE_ROWS + F.sum(1 - F.col("_kind")).over(so_far)
    last = F.col("last_seq") if sets else F.lit(packets.count() - 1)
    return (clock.unionByName(silent).withColumn("due", due).where("_kind = 1").select("_update.*", "due")
            .withColumn("due", F.when(F.col("due") <= last, F.col("due"))))


# ---------------------------------------------------------------------------
# Flush points


def may_reach(updates: DataFrame, expiring: DataFrame, threshold: int) -> bool:
    """Whether ``threshold`` updates may be pending at once; if not, there is no flush.

    The number of pending updates changes only where a flow begins, expires or comes
    back.  Changes are added up for short stretches of packets, and a stretch counts
    all that enter before any that leave.
    """
    stretch = max(threshold // 8, 1)
    # A flow that comes back before its update is dropped stays, as one entering and one leaving.
    leaves = F.least("next_seq", F.col("due") + 1)
    if "last_seq" in expiring.columns:
        leaves = F.coalesce(leaves, F.col("last_seq") + 1)
    enters = (updates.where(F.col("prev_seq").isNull()).select("seq")
              .unionByName(expiring.where(F.col("next_seq").isNotNull()).select(F.col("next_seq").alias("seq"))))
    changes = (enters.select(block_of(F.col("seq"), stretch).alias("_p"), F.lit(1).alias("_in"), F.lit(0).alias("_out"))
               .unionByName(expiring.where(leaves.isNotNull())
                            .select(block_of(leaves, stretch).alias("_p"), F.lit(0).alias("_in"), F.lit(1).alias("_out"))))
    changes = kept(changes.groupBy("_p").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
                   .withColumn("_net", F.col("_in") - F.col("_out")))
    after = prefix_sum_by_position(changes, "_p", "_net", "_after")
    return not after.where(F.col("_after") + F.col("_out") >= threshold).isEmpty()


def _live_counts(rows: DataFrame, n: int, block_rows: int) -> DataFrame:
    """``_p, _active``: updates that would be pending at each position without flushes."""
    last = F.col("last_seq") if "last_seq" in rows.columns else F.lit(n - 1)
    end = F.least(F.coalesce(F.col("next_seq") - 1, last), F.coalesce(F.col("due"), last))
    starts = rows.select(F.col("seq").alias("_p"), F.lit(1).alias("_d"))
    stops = (rows.select((end + 1).alias("_p"), F.lit(-1).alias("_d"))
             .where(F.col("_p") < F.lit(n)))
    deltas = starts.unionByName(stops).groupBy("_p").agg(F.sum("_d").alias("_d"))
    return prefix_sum_by_position(deltas, "_p", "_d", "_active", block_rows=block_rows)


def _first_full_at(active: DataFrame, threshold: int, block_rows: int) -> DataFrame:
    """``seq, nxt``: the first position at or after ``seq`` with ``active >= N``."""
    marked = active.select("_p", F.when(F.col("_active") >= F.lit(threshold), F.col("_p"))
                           .alias("_hit"))
    return (suffix_min_by_position(marked, "_p", "_hit", "nxt", block_rows=block_rows)
            .select(F.col("_p").alias("seq"), "nxt"))


_PASS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ns", T.LongType()),
    T.StructField("is_entry", T.BooleanType()),
    T.StructField("exit", T.LongType()),
])


def _longs(values: np.ndarray) -> array:
    """``values`` for a plain loop, in a fifth of a list's memory."""
    return array("q", values.astype(np.int64).tobytes())


def _next_starts(threshold: int, block_rows: int, use_active: bool):
    """Per block: ``ns(s)`` for every start ``s`` and exits for its entry range."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        own = pdf[~pdf["_look"]]
        look = pdf[pdf["_look"]]
        b = int(own["_blk"].iloc[0])
        lo, hi = b * block_rows, b * block_rows + len(own) - 1
        pos, prev, nxt = (_longs(np.concatenate([own[c].to_numpy(), look[c].to_numpy()])) for c in ("seq", "prev", "nxt"))
        nexts = _longs(own["next"].to_numpy())
        m, total = len(own), len(pos)
        ns = array("q", [_NONE]) * m
        x, count = -1, 0
        for si in range(m):
            s = pos[si]
            # Window [s, pos[x]]; count = rows in it whose flow did not occur in [s, row).
            while count < threshold and x + 1 < total:
                x += 1
                if prev[x] < s:
                    count += 1
            if count >= threshold:
                cut = nxt[x] if use_active else pos[x]
                ns[si] = cut + 1 if cut != _NONE else _NONE
            count -= 1
            nx = nexts[si]
            if nx != _NONE and x >= 0 and nx <= pos[x]:
                count += 1
        # Exit of each start: the first start beyond the block on its chain.
        exits = array("q", [_NONE]) * m
        for si in range(m - 1, -1, -1):
            v = ns[si]
            if v == _NONE:
                exits[si] = _NONE
            elif v > hi:
                exits[si] = v
            else:
                exits[si] = exits[v - lo]
        first_ns = ns[0]
        entry_hi = hi if first_ns == _NONE else min(hi, first_ns)
        seqs = own["seq"].to_numpy()
        out = pd.DataFrame({"seq": seqs, "ns": np.array(ns, dtype="int64")})
        out["is_entry"] = seqs <= entry_hi
        out["exit"] = np.array(exits, dtype="int64")
        out["ns"] = out["ns"].where(out["ns"] != _NONE)
        out["exit"] = out["exit"].where(out["is_entry"] & (out["exit"] != _NONE))
        return out[["seq", "ns", "is_entry", "exit"]].astype(
            {"ns": "Int64", "exit": "Int64"})

    return run


_CUT_SCHEMA = T.StructType([T.StructField("cut", T.LongType())])


def _walk_cuts(block_rows: int):
    """Per block: the flush points on the chain from the block's real entry."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        entry = pdf["_entry"].dropna()
        if entry.empty:
            return pd.DataFrame({"cut": pd.Series([], dtype="int64")})
        lo = int(pdf["seq"].iloc[0])
        hi = int(pdf["seq"].iloc[-1])
        ns = pdf["ns"].tolist()
        s, cuts = int(entry.iloc[0]), []
        while lo <= s <= hi:
            v = ns[s - lo]
            if v is None or pd.isna(v):
                break
            cuts.append(int(v) - 1)
            s = int(v)
        return pd.DataFrame({"cut": pd.Series(cuts, dtype="int64")})

    return run


def _lookahead(rows: DataFrame, threshold: int, block_rows: int, blocks: int) -> DataFrame:
    """For every block, the first ``N`` later rows whose flow may enter its window.

    A row after a block's end can add a new flow to a window starting in the
    block only if its flow's previous row is at or before the block's end.

    Each round doubles the blocks looked at: the rows found for block ``b`` are
    joined by those found for the block where they end.  Those hold ``N``
    distinct flows, or all there are, and lose only flows that ``b`` already
    has, so the first ``N`` of both are exact.
    """
    block_end = (F.col("_b") + 1) * F.lit(block_rows)
    keep = Window.partitionBy("_b").orderBy("seq")

    def first_rows(found: DataFrame) -> DataFrame:
        return kept(found.where((F.col("_b") >= 0) & (F.col("prev") < block_end))
                    .withColumn("_r", F.row_number().over(keep))
                    .where(F.col("_r") <= threshold).drop("_r"))

    look = first_rows(rows.select((F.col("_blk") - 1).alias("_b"), "seq", "prev", "nxt"))
    span = 1
    while span < blocks - 1:
        unfinished = blocks - 1 - span
        full = (look.where(F.col("_b") < unfinished).groupBy("_b").count()
                .where(F.col("count") >= threshold).count())
        if full == unfinished:
            break
        look = first_rows(look.unionByName(look.withColumn("_b", F.col("_b") - span)))
        span *= 2
    return look


def led_to_entries(jump: DataFrame) -> DataFrame:
    """The rows of ``jump`` (``e, x``) whose ``e`` is 0 or the ``x`` of a row."""
    led_to = jump.where(F.col("x").isNotNull()).select(F.col("x").alias("_x")).distinct()
    return kept(jump.join(led_to, F.col("e") == F.col("_x"), "left").where("_x IS NOT NULL OR e = 0").drop("_x"))


def _reachable_entries(nodes: DataFrame) -> DataFrame:
    """Entry points on the chain from position 0, by pointer doubling.

    ``nodes`` maps each possible entry ``e`` of a block to ``x``, the first
    start beyond that block (null when the chain ends).  Round ``k`` extends
    the reached set by jumps of ``2^k``; the jump table doubles by a self-join.
    It holds only entries that some block leads to: chains soon meet, so these are
    few for each block, however many packets it takes to fill the set.
    """
    reached = nodes.sparkSession.range(1).select(F.col("id").alias("e"))
    jump = led_to_entries(nodes.select(F.col("seq").alias("e"), F.col("exit").alias("x")))
    while True:
        step = (reached.join(jump, "e").where(F.col("x").isNotNull())
                .select(F.col("x").alias("e")))
        grown = kept(reached.unionByName(step).distinct())
        if grown.count() == reached.count():
            return grown
        reached = grown
        a = jump.alias("a")
        b = jump.alias("b")
        jump = kept(a.join(b, F.col("a.x") == F.col("b.e"), "left")
                    .select(F.col("a.e").alias("e"),
                            F.when(F.col("a.x").isNotNull(), F.col("b.x")).alias("x")))


def flush_positions(rows: DataFrame, n: int, threshold: int, has_timeout: bool,
                    block_rows: int) -> DataFrame:
    """``cut``: every position at which the pending set reaches ``threshold`` flows.

    ``rows`` holds ``seq, prev_seq, next_seq`` and ``due``; ``last_seq`` where
    there are several pending sets, one after the other.
    """
    several = "last_seq" in rows.columns
    # An update leaves the set before its flow's next packet if it expires or the set ends.
    use_live = has_timeout or several
    if n == 0:
        return rows.sparkSession.createDataFrame([], "cut long")
    ship_package(rows.sparkSession)
    block_rows = max(int(block_rows), 1)
    blocks = (n + block_rows - 1) // block_rows
    spark = rows.sparkSession
    none = spark.createDataFrame([], "cut long")
    # A flush needs N distinct flows; with fewer in the whole input none can happen.
    if rows.where(F.col("prev_seq").isNull()).count() < threshold:
        return none
    base = rows.select("seq", F.coalesce("prev_seq", F.lit(_NONE)).alias("prev"),
                       F.coalesce("next_seq", F.lit(_NONE)).alias("next"),
                       *(["due", "next_seq"] if use_live else []), *(["last_seq"] if several else []))
    if use_live:
        active = kept(_live_counts(base, n, block_rows))
        # Every flush happens where N updates are live; if that never occurs, stop here.
        if active.where(F.col("_active") >= F.lit(threshold)).isEmpty():
            return none
        first_hit = _first_full_at(active, threshold, block_rows)
        base = base.join(first_hit, "seq").withColumn("nxt", F.coalesce("nxt", F.lit(_NONE)))
    else:
        base = base.withColumn("nxt", F.lit(_NONE).cast("bigint"))
    base = kept(base.select("seq", "prev", "next", "nxt",
                            F.floor(F.col("seq") / F.lit(block_rows)).cast("bigint").alias("_blk")))
    look = _lookahead(base, threshold, block_rows, blocks)
    own = base.select("_blk", F.lit(False).alias("_look"), "seq", "prev", "next", "nxt")
    ahead = look.select(F.col("_b").alias("_blk"), F.lit(True).alias("_look"), "seq", "prev",
                        F.lit(_NONE).cast("bigint").alias("next"), "nxt")
    starts = kept(own.unionByName(ahead).groupBy("_blk")
                  .applyInPandas(_next_starts(threshold, block_rows, use_live), _PASS_SCHEMA))
    if blocks == 1:
        entries = rows.sparkSession.createDataFrame([(0,)], "e long")
    else:
        entries = _reachable_entries(starts.where(F.col("is_entry")))
    with_entry = (starts.select("seq", "ns")
                  .join(entries.select(F.col("e").alias("seq"), F.col("e").alias("_entry")),
                        "seq", "left")
                  .withColumn("_blk", F.floor(F.col("seq") / F.lit(block_rows)).cast("bigint")))
    return with_entry.groupBy("_blk").applyInPandas(_walk_cuts(block_rows), _CUT_SCHEMA)


# ---------------------------------------------------------------------------
# Exports


def export_flows(packets: DataFrame, timeout: timedelta | None = DEFAULT_TIMEOUT,
                 threshold: int | None = DEFAULT_THRESHOLD, include_open: bool = False,
                 block_rows: int | None = None, starts: DataFrame | None = None,
                 by_clock: bool = False) -> DataFrame:
    """Export flow updates under the idle-timeout and distinct-flow-threshold rules.

    ``packets`` needs ``seq`` (dense from 0, ``ts`` non-decreasing along it),
    ``ts`` and the four key columns.  ``timeout=None`` disables expiry,
    ``threshold=None`` disables flushing.  One row per exported update with
    ``reason`` ``timeout``, ``reach_N`` or (with ``include_open``) ``open``;
    ``export_seq`` is the packet at which the export happens.  ``block_rows``
    sets how many positions one task scans at once; by default it follows
    the input size and the threshold, capped at :data:`SEARCH_ROWS`.  ``starts``
    is described at :func:`flow_updates`.

    With ``by_clock`` an update leaves as soon as it is past its deadline, as if a
    clock ran between the packets: the next packet finds it gone, so it doesn't
    count towards the threshold any more.
    """
    _check_threshold(threshold)
    ensure_checkpoint_dir(packets.sparkSession)
    updates = flow_updates(packets, starts)
    if timeout is None:
        # Without expiry, a log with enough flows always has flushes.
        updates = kept(updates)
        return export_updates(updates, kept(expiring_updates(updates, timeout)), False, threshold,
                              include_open, block_rows, by_clock)
    # Most packets only replace their flow's update; they are stored only if there may be a flush.
    turning = kept(turning_updates(updates, timeout))
    expiring = kept(expiring_updates(turning, timeout, packets))
    if threshold is None or not may_reach(turning, expiring, int(threshold)):
        return _unflushed(expiring, include_open, by_clock)
    return _flushed_updates(kept(updates), expiring, True, int(threshold), include_open, block_rows, by_clock)


def with_set_bounds(placed: DataFrame) -> DataFrame:
    """Add the ``first_seq`` and ``last_seq`` of each packet's pending set, named by ``_value``."""
    sets = placed.groupBy("_value").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    sets = sets.withColumnRenamed("_value", "_of").checkpoint(eager=True)
    # Joined by exchange, all packets of a large set would go to one task.
    known = F.broadcast(sets) if sets.count() <= BROADCAST_SETS else sets
    return placed.join(known, placed["_value"].eqNullSafe(sets["_of"]))


def export_flows_by(packets: DataFrame, set_col: str, timeout: timedelta | None = DEFAULT_TIMEOUT,
                    threshold: int | None = DEFAULT_THRESHOLD, include_open: bool = False,
                    block_rows: int | None = None) -> DataFrame:
    """:func:`export_flows` with one pending set per value of ``set_col``; nulls share one.

    All sets are searched in one pass.  Their packets are numbered one set after
    the other, and what is pending at the end of a set doesn't count in the next.
    The window of a start may reach into later sets: it can only be full too
    early there, and a flush also needs as many live updates.  A set of any size
    is spread over blocks, like the whole log.  ``seq`` and ``export_seq`` are those
    of ``packets``.
    """
    _check_threshold(threshold)
    ensure_checkpoint_dir(packets.sparkSession)
    placed = number_rows(packets.select(F.col(set_col).alias("_value"), *FLOW_KEY, "ts", F.col("seq").alias("_seq")),
                         ["_value", "_seq"]).checkpoint(eager=True)
    updates = flow_updates(with_set_bounds(placed), set_cols=("first_seq", "last_seq")).checkpoint(eager=True)
    expiring = expiring_updates(updates, timeout).checkpoint(eager=True)
    found = export_updates(updates, expiring, timeout is not None, threshold, include_open, block_rows)
    own = placed.select("seq", F.col("_value").alias(set_col), "_seq")
    at = placed.select(F.col("seq").alias("export_seq"), F.col("_seq").alias("_export_seq"))
    return (found.join(own, "seq").join(at, "export_seq", "left")
            .select(set_col, *FLOW_KEY, "reason", "packet_count", "last_seen", F.col("_seq").alias("seq"),
                    F.col("_export_seq").alias("export_seq")))


def export_updates(updates: DataFrame, expiring: DataFrame, has_timeout: bool, threshold: int | None,
                   include_open: bool = False, block_rows: int | None = None,
                   by_clock: bool = False) -> DataFrame:
    """The export over prepared updates (:func:`flow_updates` and :func:`expiring_updates`).

    Lets several threshold settings share one set of updates.
    """
    _check_threshold(threshold)
    ensure_checkpoint_dir(updates.sparkSession)
    if threshold is None or not may_reach(updates, expiring, int(threshold)):
        return _unflushed(expiring, include_open, by_clock)
    return _flushed_updates(updates, expiring, has_timeout, int(threshold), include_open, block_rows, by_clock)


def _unflushed(expiring: DataFrame, include_open: bool, by_clock: bool) -> DataFrame:
    """The export where the threshold is never reached."""
    return classify(expiring.withColumn("cut", F.lit(None).cast("bigint")), include_open, by_clock)


def _flushed_updates(updates: DataFrame, expiring: DataFrame, has_timeout: bool, threshold: int,
                     include_open: bool, block_rows: int | None, by_clock: bool) -> DataFrame:
    """The export where the threshold may be reached."""
    n = updates.count()
    if block_rows is None:
        least = 4 * threshold
        block_rows = min(block_rows_for(updates.sparkSession, n, least), max(SEARCH_ROWS, least))
    rows = kept(updates.join(expiring.select("seq", "due"), "seq", "left"))
    # By the clock, an update isn't pending any more where its deadline is first passed.
    live = rows.withColumn("due", F.col("due") - 1) if by_clock else rows
    cuts = kept(flush_positions(live, n, threshold, has_timeout, block_rows))
    if cuts.isEmpty():
        return _unflushed(expiring, include_open, by_clock)
    marks = rows.select("seq").join(cuts.select(F.col("cut").alias("seq"),
                                                F.col("cut").alias("_c")), "seq", "left")
    first_cut = suffix_min_by_position(marks, "seq", "_c", "cut", block_rows=block_rows)
    rows = rows.join(first_cut.select("seq", "cut"), "seq")
    if "last_seq" in rows.columns:
        rows = rows.withColumn("cut", F.when(F.col("cut") <= F.col("last_seq"), F.col("cut")))
    return classify(rows, include_open, by_clock)


def classify(rows: DataFrame, include_open: bool = False, by_clock: bool = False) -> DataFrame:
    """Turn per-row ``next_seq``, ``due`` and ``cut`` into export rows."""
    inf = F.lit(np.iinfo(np.int64).max)
    nxt = F.coalesce("next_seq", inf)
    due = F.coalesce("due", inf)
    cut = F.coalesce("cut", inf)
    first = due <= cut if by_clock else due < cut
    reason = (F.when((due <= nxt) & first & F.col("due").isNotNull(), F.lit(TIMEOUT))
              .when((cut < nxt) & (cut <= due) & F.col("cut").isNotNull(), F.lit(REACH_N)))
    if include_open:
        reason = reason.when(F.col("next_seq").isNull() & F.col("due").isNull()
                             & F.col("cut").isNull(), F.lit(OPEN))
    export_seq = (F.when(F.col("_reason") == TIMEOUT, F.col("due"))
                  .when(F.col("_reason") == REACH_N, F.col("cut")))
    return (rows.withColumn("_reason", reason).where(F.col("_reason").isNotNull())
            .select(*FLOW_KEY, F.col("_reason").alias("reason"), "packet_count",
                    F.col("ts").alias("last_seen"), "seq",
                    export_seq.cast("bigint").alias("export_seq")))


def timeout_export(packets: DataFrame, timeout: timedelta = DEFAULT_TIMEOUT,
                   include_open: bool = False) -> DataFrame:
    """Export a flow's update once a packet arrives more than ``timeout`` after it."""
    return export_flows(packets, timeout=timeout, threshold=None, include_open=include_open)


def threshold_export(packets: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                     include_open: bool = False,
                     block_rows: int | None = None) -> DataFrame:
    """Flush every pending update whenever ``threshold`` distinct flows are pending."""
    if threshold is None:
        raise ValueError("threshold must be at least 1")
    return export_flows(packets, timeout=None, threshold=threshold,
                        include_open=include_open, block_rows=block_rows)


def open_flows_at_end(exports: DataFrame) -> DataFrame:
    """The updates still pending when the input ends (the ``open`` exports)."""
    return (exports.where(F.col("reason") == OPEN)
            .select(*FLOW_KEY, "seq", "packet_count", "last_seen"))


def flush_points(exports: DataFrame, packets: DataFrame) -> DataFrame:
    """One row per threshold flush, numbered in ``seq`` order.

    ``timeouts_before`` counts ``timeout`` exports since the previous flush.
    Both sides are keyed by the flush position, so this is a join and a
    prefix computation over a table with one row per flush.
    """
    flushes = (exports.where(F.col("reason") == REACH_N).groupBy("export_seq")
               .agg(F.min("seq").alias("first_seq")))
    flush_seqs = flushes.select(F.col("export_seq").alias("seq"),
                                F.col("export_seq").alias("_c"))
    at_ts = packets.select("seq", F.col("ts").alias("at_ts"))
    timeouts = exports.where(F.col("reason") == TIMEOUT).select(F.col("export_seq").alias("seq"))
    # Each timeout belongs to the first flush at or after it; positions are
    # dense, so a suffix minimum over packets finds that flush.
    marks = packets.select("seq").join(flush_seqs, "seq", "left")
    blocks = block_rows_for(packets.sparkSession, packets.count())
    owner = suffix_min_by_position(marks, "seq", "_c", "_owner", block_rows=blocks)
    per_flush = (timeouts.join(owner.select("seq", "_owner"), "seq")
                 .where(F.col("_owner").isNotNull())
                 .groupBy("_owner").agg(F.count(F.lit(1)).alias("timeouts_before")))
    numbered = flushes.join(at_ts.withColumnRenamed("seq", "export_seq"), "export_seq")
    numbered = numbered.join(per_flush.withColumnRenamed("_owner", "export_seq"),
                             "export_seq", "left")
    numbered = number_rows(numbered, ["export_seq"], pos_col="flush_no")
    return numbered.select("flush_no", "export_seq", "at_ts",
                           "first_seq",
                           F.coalesce("timeouts_before", F.lit(0)).cast("bigint")
                           .alias("timeouts_before"))


def export_reason_totals(exports: DataFrame) -> DataFrame:
    """Exports, distinct flows and largest count per reason."""
    return exports.groupBy("reason").agg(
        F.count(F.lit(1)).alias("exports"),
        F.count_distinct(*FLOW_KEY).alias("flows"),
        F.max("packet_count").alias("max_count"))


def latest_export_per_flow(exports: DataFrame) -> DataFrame:
    """The last export of each flow per reason (what a per-flow file would end with)."""
    last = F.max_by(F.struct("packet_count", "last_seen", "seq"),
                    F.struct("export_seq", "seq")).alias("e")
    return (exports.groupBy("reason", *FLOW_KEY).agg(last)
            .select("reason", *FLOW_KEY, "e.packet_count", "e.last_seen", "e.seq"))
