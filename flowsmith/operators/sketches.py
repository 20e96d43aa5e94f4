"""Approximate flow statistics with stated error bounds.

* Distinct flows: HyperLogLog++ (``approx_count_distinct``); a fixed-size
  register array per group whatever the number of flows, mergeable across
  tasks and independent of row order and input split.
* Flow size quantiles: Greenwald-Khanna style ``percentile_approx`` with an
  accuracy parameter that bounds the rank error by ``1/accuracy``.
* Heavy hitters: mergeable Misra-Gries summaries.  Every task reduces its
  rows to at most ``k`` counters; the merged counters are cut by their
  ``(k+1)``-th largest value.  Each estimate lies between the true count minus
  ``n/(k+1)`` and the true count (Agarwal et al., *Mergeable Summaries*, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.session import ensure_checkpoint_dir, ship_package

#: Relative standard deviation requested from HyperLogLog++ for flow counts.
#: 0.008 gives 2^15 registers (24 KB), about 0.6% standard error, so a 2%
#: bound holds at 3.5 standard deviations.
FLOW_COUNT_RSD = 0.008


def approx_distinct_flow_count(packets: DataFrame, rsd: float = FLOW_COUNT_RSD) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct flows and the exact packet count."""
    return packets.agg(
        F.approx_count_distinct(F.struct(*FLOW_KEY), rsd).cast("double").alias("flows_estimate"),
        F.count(F.lit(1)).alias("packets"))


def approx_flow_size_quantiles(counts: DataFrame,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate packets-per-flow quantiles with rank error at most ``1/accuracy``."""
    qs = [float(q) for q in quantiles]
    values = F.percentile_approx("packet_count", qs, accuracy).alias("_v")
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (counts.agg(values)
            .select(F.explode(pairs).alias("_p"))
            .select(F.col("_p.q").alias("q"), F.col("_p.v").cast("bigint").alias("packet_count")))


_SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLOW_KEY]
                               + [T.StructField("_c", T.LongType())])

#: Packets that a task counts at once.
_COUNTED_ROWS = 1 << 18


def _misra_gries(k: int, counted_rows: int = _COUNTED_ROWS):
    columns = [*FLOW_KEY, "_c"]

    def cut(totals: pa.Table) -> pa.Table:
        # Subtract the (k+1)-th largest count from every counter: k or fewer stay.
        counts = totals["_c"].to_numpy()
        least = int(np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1])
        return (totals.set_column(len(FLOW_KEY), "_c", pa.array(counts - least))
                .filter(pa.array(counts > least)))

    def add(totals: pa.Table | None, packets: list[pa.RecordBatch]) -> pa.Table:
        counts = pa.Table.from_batches(packets).group_by(FLOW_KEY).aggregate([([], "count_all")])
        counts = counts.select([*FLOW_KEY, "count_all"]).rename_columns(columns)
        if totals is not None:
            counts = pa.concat_tables([totals, counts]).group_by(FLOW_KEY).aggregate([("_c", "sum")])
            counts = counts.select([*FLOW_KEY, "_c_sum"]).rename_columns(columns)
        # Every cut takes its value from more than k counters, so all cuts
        # together take at most rows / (k + 1) from any one of them.
        return cut(counts) if counts.num_rows > 2 * k else counts

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows, waiting, n_waiting = None, 0, [], 0
        for batch in batches:
            waiting.append(batch)
            n_waiting += batch.num_rows
            rows += batch.num_rows
            if n_waiting >= counted_rows:
                totals, waiting, n_waiting = add(totals, waiting), [], 0
        if n_waiting:
            totals = add(totals, waiting)
        if totals is None:
            return
        if totals.num_rows > k:
            totals = cut(totals)
        yield from totals.to_batches()
        # One extra row with a null key carries this task's packet count.
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.string())] * len(FLOW_KEY), pa.array([rows])], names=columns)
    return summarise


def approx_heavy_hitter_flows(packets: DataFrame, phi: float = 0.001,
                              eps: float = 0.0001) -> DataFrame:
    """Flows with at least ``phi`` of all packets, estimates within ``eps`` of them.

    Reports every flow whose count is at least ``phi * n``, none below
    ``(phi - eps) * n``, and ``est_packets`` within ``[true - eps*n, true]``.
    Per task the state is at most ``k = ceil(1/eps)`` counters after the cut,
    so the shuffle carries ``k`` rows per task, not one row per flow.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = int(math.ceil(1.0 / eps))
    ship_package(packets.sparkSession)
    ensure_checkpoint_dir(packets.sparkSession)
    summaries = packets.select(*FLOW_KEY).mapInArrow(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = (summaries.groupBy(*FLOW_KEY).agg(F.sum("_c").alias("_c"))
              .checkpoint(eager=True))
    n = merged.where(F.col("src_ip").isNull()).agg(F.sum("_c")).first()[0] or 0
    merged = merged.where(F.col("src_ip").isNotNull())
    # Merging keeps the error bound only after cutting by the (k+1)-th largest
    # merged counter; the top k+1 values are a bounded set.
    top = merged.select("_c").orderBy(F.col("_c").desc()).limit(k + 1)
    m, kth = top.agg(F.count(F.lit(1)), F.min("_c")).first()
    cut = int(kth) if m > k else 0
    est = merged.withColumn("est_packets", (F.col("_c") - F.lit(cut)).cast("bigint"))
    return (est.where(F.col("est_packets") >= F.lit((phi - eps) * n))
            .select(*FLOW_KEY, "est_packets"))
