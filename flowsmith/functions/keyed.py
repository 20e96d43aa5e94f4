"""Per-key order statistics that survive a hot key.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in one task.
One bulk flow can hold a large share of a whole day's packets, so these
helpers salt the window by a block of the dense ``seq``: each (key, block)
window is bounded by the block size, and a small per-(key, block) summary
carries counts and neighbours across block borders.  :func:`keyed_sequence` does
so only for keys with about a block of rows; all others take a single window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.ordering import DEFAULT_BLOCK_ROWS, block_of
from flowsmith.session import kept

#: Rows of a sample that a key with a full block of rows has on average.
_SAMPLE_ROWS = 1024


def _large_keys(df: DataFrame, key_cols: list[str], seq_col: str, block_rows: int) -> DataFrame:
    """Keys that may have a quarter of a block of rows or more, found in a sample.

    The sample decides only how a key's rows are spread, never the result.
    """
    step = max(block_rows // _SAMPLE_ROWS, 1)
    sample = df.where(F.pmod(F.xxhash64(seq_col), F.lit(step)) == 0)
    return kept(sample.groupBy(*key_cols).count().where(F.col("count") * step * 4 >= block_rows).select(*key_cols))


def keyed_sequence(df: DataFrame, key_cols: list[str], seq_col: str = "seq",
                   carry_cols: tuple[str, ...] = (),
                   block_rows: int = DEFAULT_BLOCK_ROWS,
                   starts: DataFrame | None = None) -> DataFrame:
    """Add, per row, its place among the rows of its key in ``seq_col`` order.

    Adds ``key_rank`` (0-based index within the key), ``key_total`` (rows of
    the key), ``prev_seq`` and
    ``next_seq`` (``seq_col`` of the neighbouring rows of the same key, null at
    the ends) and, for each name ``c`` in ``carry_cols``, ``prev_c``: the value
    of ``c`` on the previous row of the key.

    ``starts`` holds at most one row per key, with a column ``start``: rows of
    the key that came before this input, which ``key_rank`` and ``key_total``
    then include.

    ``df`` is read several times, so it should be stored.
    """
    large = _large_keys(df, key_cols, seq_col, block_rows)
    if large.isEmpty():
        return _in_one_window(df, key_cols, seq_col, carry_cols, starts)
    large = F.broadcast(large.select(*[F.col(c).alias(f"_large_{c}") for c in key_cols]))
    same = [F.col(c).eqNullSafe(F.col(f"_large_{c}")) for c in key_cols]
    small = _in_one_window(df.join(large, same, "left_anti"), key_cols, seq_col, carry_cols, starts)
    return small.unionByName(
        _across_blocks(df.join(large, same, "left_semi"), key_cols, seq_col, carry_cols, block_rows, starts))


def _in_one_window(df: DataFrame, key_cols: list[str], seq_col: str, carry_cols: tuple[str, ...],
                   starts: DataFrame | None) -> DataFrame:
    """:func:`keyed_sequence` for keys whose rows fit a task."""
    start = F.lit(0)
    if starts is not None:
        df = df.join(starts.select(*key_cols, F.col("start").alias("_start")), key_cols, "left")
        start = F.coalesce("_start", F.lit(0))
    # Sorting compares one number where keys differ, instead of texts that begin alike.
    part = Window.partitionBy(F.xxhash64(*key_cols), *key_cols)
    w = part.orderBy(seq_col)
    return df.select(
        "*", (F.row_number().over(w) - 1 + start).cast("bigint").alias("key_rank"),
        (F.count(F.lit(1)).over(part) + start).alias("key_total"),
        F.lag(seq_col).over(w).alias("prev_seq"), F.lead(seq_col).over(w).alias("next_seq"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry_cols]).drop("_start")


def _across_blocks(df: DataFrame, key_cols: list[str], seq_col: str, carry_cols: tuple[str, ...],
                   block_rows: int, starts: DataFrame | None) -> DataFrame:
    """:func:`keyed_sequence` for keys of any size: each task has one block of a key."""
    keyed = df.withColumn("_kblk", block_of(F.col(seq_col), block_rows))
    part = [*key_cols, "_kblk"]
    w = Window.partitionBy(*part).orderBy(seq_col)
    local = (keyed
             .withColumn("_rn", F.row_number().over(w) - 1)
             .withColumn("_prev_in", F.lag(seq_col).over(w))
             .withColumn("_next_in", F.lead(seq_col).over(w))
             .withColumn("_n_in", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    for c in carry_cols:
        local = local.withColumn(f"_prev_in_{c}", F.lag(c).over(w))

    aggs = [F.count(F.lit(1)).alias("_bn"), F.min(seq_col).alias("_bfirst"),
            F.max(seq_col).alias("_blast")]
    aggs += [F.max_by(c, seq_col).alias(f"_blast_{c}") for c in carry_cols]
    summary = keyed.groupBy(*part).agg(*aggs)
    wb = Window.partitionBy(*key_cols).orderBy("_kblk")
    whole_key = Window.partitionBy(*key_cols)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_before"),
             F.sum("_bn").over(whole_key).alias("_total"),
             (F.count(F.lit(1)).over(whole_key) > 1).alias("_carries"),
             F.lag("_blast").over(wb).alias("_prev_blk"),
             F.lead("_bfirst").over(wb).alias("_next_blk")]
    carry += [F.lag(f"_blast_{c}").over(wb).alias(f"_prev_blk_{c}") for c in carry_cols]
    summary = summary.select(*part, *carry)
    if starts is not None:
        start = F.coalesce("_start", F.lit(0))
        summary = (summary.join(starts.select(*key_cols, F.col("start").alias("_start")), key_cols, "left")
                   .withColumn("_before", F.col("_before") + start)
                   .withColumn("_total", F.col("_total") + start)
                   .withColumn("_carries", F.col("_carries") | (start > 0)).drop("_start"))
    # A key within one block carries nothing over, and most keys are such.
    summary = summary.where("_carries").drop("_carries")

    out = (local.join(summary, part, "left")
           .withColumn("key_rank", (F.coalesce("_before", F.lit(0)) + F.col("_rn")).cast("bigint"))
           .withColumn("key_total", F.coalesce("_total", "_n_in"))
           .withColumn("prev_seq", F.coalesce("_prev_in", "_prev_blk"))
           .withColumn("next_seq", F.coalesce("_next_in", "_next_blk")))
    for c in carry_cols:
        # The first row of a block takes its predecessor from the summary.
        out = out.withColumn(f"prev_{c}", F.when(F.col("_prev_in").isNotNull(),
                                                 F.col(f"_prev_in_{c}"))
                             .otherwise(F.col(f"_prev_blk_{c}")))
    drop = ["_kblk", "_rn", "_prev_in", "_next_in", "_n_in", "_before", "_total", "_prev_blk", "_next_blk"]
    drop += [f"_prev_in_{c}" for c in carry_cols] + [f"_prev_blk_{c}" for c in carry_cols]
    return out.drop(*drop)


def keyed_running_sum(df: DataFrame, key_cols: list[str], value_col: str, out_col: str,
                      seq_col: str = "seq",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` over the key's rows up to this one.

    Salted by ``seq`` block like :func:`keyed_sequence`.
    """
    keyed = df.withColumn("_kblk", block_of(F.col(seq_col), block_rows))
    part = [*key_cols, "_kblk"]
    w = Window.partitionBy(*part).orderBy(seq_col).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_run_in", F.sum(value_col).over(w))
    summary = keyed.groupBy(*part).agg(F.sum(value_col).alias("_bsum"))
    earlier = (Window.partitionBy(*key_cols).orderBy("_kblk")
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*part, F.coalesce(F.sum("_bsum").over(earlier), F.lit(0))
                             .alias("_carry"))
    return (local.join(summary, part)
            .withColumn(out_col, F.col("_run_in") + F.col("_carry"))
            .drop("_kblk", "_run_in", "_carry"))
