"""A weighted sample of flows from which any group's traffic can be estimated.

Priority sampling: each flow gets its packet count divided by a number drawn
from (0, 1], and the k greatest stay.  The next one is the threshold: a sampled
flow stands for that many packets, or for its own if it has more.  Samples of
parts of a log can be merged by the same rule, so tasks pass on no more than
k + 1 flows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY


def weighted_flow_sample(flows: DataFrame, k: int = 1000, seed: int = 0) -> DataFrame:
    """``k`` flows of ``flows`` (flow key, packet_count) with the packets each stands for.

    All flows are returned with their own counts if there are no more than
    ``k``.  The draw depends on the seed and the flow key alone.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *FLOW_KEY), 11) + 1) / F.lit(float(1 << 53))
    order = [F.col("priority").desc(), *FLOW_KEY]
    top = flows.select(*FLOW_KEY, "packet_count", (F.col("packet_count") / drawn).alias("priority")).orderBy(
        *order).limit(k + 1)
    # These windows see k + 1 rows at most.
    everything = Window.partitionBy(F.lit(0))
    placed = top.select("*", F.row_number().over(everything.orderBy(*order)).alias("place"),
                        F.count("*").over(everything).alias("n"), F.min("priority").over(everything).alias("threshold"))
    weight = F.when(F.col("n") <= k, F.col("packet_count").cast("double")).otherwise(
        F.greatest(F.col("packet_count").cast("double"), "threshold"))
    return placed.filter(F.col("place") <= k).select(*FLOW_KEY, "packet_count", weight.alias("weight"))
