"""Flow history: earlier per-flow totals and their merge with a new day.

Snapshots of lifetime totals arrive over time; a flow may have several and
some rows are repeated exactly.  The current total of a flow is its snapshot
with the greatest ``updated_at``, then ``packet_count``, then ``last_seen``
(null lowest).  ``max_by`` over a struct runs as a partial aggregate, so a
flow with many snapshots is pre-reduced on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.ordering import DEFAULT_BLOCK_ROWS, block_of
from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.operators.export import blocks_by_time


def latest_flow_history(history: DataFrame) -> DataFrame:
    """One current row per flow, with the number of distinct snapshot rows."""
    distinct = history.select(*FLOW_KEY, "packet_count", "last_seen", "updated_at").distinct()
    best = F.max_by(F.struct("packet_count", "last_seen", "updated_at"),
                    F.struct("updated_at", "packet_count", "last_seen")).alias("h")
    return (distinct.groupBy(*FLOW_KEY)
            .agg(best, F.count(F.lit(1)).alias("versions"))
            .select(*FLOW_KEY, "h.packet_count", "h.last_seen", "h.updated_at", "versions"))


def merge_flow_totals(earlier: DataFrame, today: DataFrame) -> DataFrame:
    """Add today's per-flow counts to each flow's latest earlier total.

    ``earlier`` has one row per flow (see :func:`latest_flow_history`);
    ``today`` is a flow count table.  Flows match on the four key strings
    exactly.  The full outer join is on the unique flow key, so no key is hot.
    """
    e = earlier.select(*FLOW_KEY, F.col("packet_count").alias("_e_count"),
                       F.col("last_seen").alias("_e_last"))
    t = today.select(*FLOW_KEY, F.col("packet_count").alias("_t_count"),
                     F.col("last_seen").alias("_t_last"), F.lit(True).alias("_today"))
    merged = e.join(t, FLOW_KEY, "full_outer")
    seen_today = F.coalesce("_today", F.lit(False))
    return merged.select(
        *FLOW_KEY,
        (F.coalesce("_e_count", F.lit(0)) + F.coalesce("_t_count", F.lit(0)))
        .cast("bigint").alias("packet_count"),
        F.when(seen_today, F.col("_t_last")).otherwise(F.col("_e_last")).alias("last_seen"),
        seen_today.alias("seen_today"))


def flow_history_as_of(packets: DataFrame, history: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each packet with its flow's newest snapshot from before the packet's ``ts``.

    Returns ``seq, known_packets, known_at``, null where no snapshot is that old.
    A snapshot taken at the packet's own time isn't known yet; of several taken
    at once, the greatest count is used.

    ``packets`` have a dense ``seq`` in order of ``ts``.  Each flow is read in blocks
    of it, and a snapshot belongs to the last block that starts by its time.  A block
    takes over the newest snapshot of the blocks before, so a bulk flow is spread
    over many tasks.
    """
    block = blocks_by_time(packets, F.lit(0).cast("bigint"), block_rows)
    taken = history.groupBy(*FLOW_KEY, "updated_at").agg(F.max("packet_count").alias("_count"))
    none = F.lit(None)
    events = packets.select(*FLOW_KEY, F.col("ts").alias("_at"), F.lit(0).alias("_kind"), "seq",
                            block_of(F.col("seq"), block_rows).alias("_blk"),
                            none.cast("struct<at:timestamp,n:bigint>").alias("_known")).unionByName(
        taken.select(*FLOW_KEY, F.col("updated_at").alias("_at"), F.lit(1).alias("_kind"), none.cast("bigint").alias("seq"),
                     block(F.lit(0).cast("bigint"), F.unix_micros("updated_at")).alias("_blk"),
                     F.struct(F.col("updated_at").alias("at"), F.col("_count").alias("n")).alias("_known")))
    part = [*FLOW_KEY, "_blk"]
    # Sorting compares one number where flows differ, instead of texts that begin alike.
    so_far = Window.partitionBy(F.xxhash64(*part), *part).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*FLOW_KEY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*part).agg(F.max("_known").alias("_last"))
               .select(*part, F.max("_last").over(earlier).alias("_before")).where(F.col("_before").isNotNull()))
    known = F.coalesce("_known", "_before")
    return (events.withColumn("_known", F.max("_known").over(so_far)).where(F.col("_kind") == 0)
            .join(carried, part, "left")
            .select("seq", known["n"].alias("known_packets"), known["at"].alias("known_at")))
