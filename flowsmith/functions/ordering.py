"""Dense positions and prefix sums over a total order, without a global window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  These
helpers give the same answers with every partition doing an equal share:

* :func:`number_rows` range-partitions on the order columns (the sampled
  bounds balance partitions even when one time value is hot), sorts within
  partitions, writes a reliable checkpoint so the layout is fixed, then adds
  each partition's offset.  The offset table has one row per partition, so
  broadcasting it is safe at any data size.
* :func:`prefix_sum_by_position` works on columns that already are dense
  positions: blocks of consecutive positions are equal in size by
  construction, so a per-block window plus a small per-block summary gives an
  exact running total.  The per-block carry table has one row per block;
  it is joined without a broadcast hint so adaptive execution picks a
  broadcast only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import ensure_checkpoint_dir, kept

#: Positions per block for block-wise scans over dense positions.  A block is
#: one window partition, so this bounds the rows one task sorts at once.
DEFAULT_BLOCK_ROWS = 1 << 20


def block_rows_for(spark, n: int, floor_rows: int = 4096) -> int:
    """Block size for ``n`` dense positions: enough blocks for every core, capped.

    At least ``floor_rows`` and at most ``DEFAULT_BLOCK_ROWS`` positions per
    block, aiming at two blocks per core of the session.
    """
    cores = max(int(spark.sparkContext.defaultParallelism), 1)
    want = -(-max(n, 1) // (2 * cores))
    return int(min(DEFAULT_BLOCK_ROWS, max(floor_rows, want)))


def _order_exprs(order_cols):
    return [c if isinstance(c, Column) else F.col(c) for c in order_cols]


def one_per_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row of each key.  ``df`` must be partitioned by the key, which is then sorted only once.

    ``dropDuplicates`` sorts before its exchange too and copies every text column twice.
    """
    same = Window.partitionBy(*key_cols).orderBy(*key_cols)
    return df.withColumn("__ocopy", F.row_number().over(same)).where(F.col("__ocopy") == 1).drop("__ocopy")


def number_rows(df: DataFrame, order_cols: list, pos_col: str = "seq",
                num_partitions: int | None = None,
                dedupe: bool = False) -> DataFrame:
    """Add ``pos_col``: 0-based dense position of each row in ``order_cols`` order.

    ``order_cols`` must identify a row uniquely (include tie-breakers).  With
    ``dedupe=True`` rows equal in all ``order_cols`` are collapsed first; this
    happens inside the range exchange, so it costs no extra shuffle.  Without
    ``num_partitions``, adaptive execution fits the partitions to the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [c if isinstance(c, str) else None for c in order_cols]
    exprs = _order_exprs(order_cols)
    ranged = df.repartitionByRange(num_partitions, *exprs) if num_partitions else df.repartitionByRange(*exprs)
    if dedupe:
        if any(n is None for n in names):
            raise ValueError("dedupe needs order columns given by name")
        ranged = one_per_key(ranged, names)
    ranged = (ranged.sortWithinPartitions(*_order_exprs(order_cols))
              .withColumn("__opart", F.spark_partition_id())
              .withColumn("__olocal", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # The checkpoint fixes which rows sit in which partition; without it the
    # offsets below could be computed over a different range split.
    fixed = kept(ranged)
    sizes = fixed.groupBy("__opart").agg(F.count(F.lit(1)).alias("__on"))
    before = Window.orderBy("__opart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__opart", F.coalesce(F.sum("__on").over(before), F.lit(0)).alias("__ooffset"))
    return (fixed.join(F.broadcast(offsets), "__opart")
            .withColumn(pos_col, (F.col("__ooffset") + F.col("__olocal")).cast("bigint"))
            .drop("__opart", "__olocal", "__ooffset"))


def block_of(pos: Column, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block number of a dense position."""
    return F.floor(pos / F.lit(block_rows)).cast("bigint")


def prefix_sum_by_position(df: DataFrame, pos_col: str, value_col: str, out_col: str,
                           inclusive: bool = True,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running total of ``value_col`` in ``pos_col`` order.

    ``pos_col`` must be a dense position (distinct integers from 0) so that
    blocks of ``block_rows`` consecutive positions are balanced.
    """
    blk = block_of(F.col(pos_col), block_rows)
    with_blk = df.withColumn("__oblk", blk)
    totals = with_blk.groupBy("__oblk").agg(F.sum(value_col).alias("__oblk_total"))
    earlier = Window.orderBy("__oblk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select("__oblk", F.coalesce(F.sum("__oblk_total").over(earlier), F.lit(0))
                            .alias("__ocarry"))
    upper = Window.currentRow if inclusive else -1
    within = (Window.partitionBy("__oblk").orderBy(pos_col)
              .rowsBetween(Window.unboundedPreceding, upper))
    local = F.coalesce(F.sum(value_col).over(within), F.lit(0))
    return (with_blk.join(carries, "__oblk")
            .withColumn(out_col, (F.col("__ocarry") + local).cast("bigint"))
            .drop("__oblk", "__ocarry"))


def suffix_min_by_position(df: DataFrame, pos_col: str, value_col: str, out_col: str,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Least ``value_col`` at this position or later, in ``pos_col`` order.

    Null values are ignored; the result is null when every later value is null.
    """
    with_blk = df.withColumn("__oblk", block_of(F.col(pos_col), block_rows))
    mins = with_blk.groupBy("__oblk").agg(F.min(value_col).alias("__oblk_min"))
    # Frames ending at "unbounded following" are recomputed for every row;
    # a running frame over the descending order is linear.
    later = Window.orderBy(F.col("__oblk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = mins.select("__oblk", F.min("__oblk_min").over(later).alias("__ocarry"))
    within = (Window.partitionBy("__oblk").orderBy(F.col(pos_col).desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = F.min(value_col).over(within)
    return (with_blk.join(carries, "__oblk")
            .withColumn(out_col, F.least(local, F.col("__ocarry")))
            .drop("__oblk", "__ocarry"))
