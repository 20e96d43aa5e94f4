"""How much the rest of the network depends on each host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.session import scratch_dir

#: Steps after which the accelerated iteration must be at least as good as the plain one.
PATIENCE = 8


def host_importance(packets: DataFrame, damping: float = 0.85, error: float = 1e-6) -> DataFrame:
    """PageRank of all addresses, each within a relative ``error``, with their numbers of links.

    Hosts without outgoing links pass their rank to all hosts alike.  That only scales
    the result, so x = 1 + damping * (what links bring) is solved and then divided by its
    sum.  If no x changes by more than e in a step, each is within a share e of the solution.

    Traffic mostly has replies, and on such graphs Chebyshev's iteration needs about a
    third of the steps.  Where it does worse than plain steps would, plain steps go on.
    """
    spark = packets.sparkSession
    folder = scratch_dir(spark, "host-importance")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = stored(packets.select("src_ip", "dst_ip").distinct(), "pairs")
    linked = F.col("src_ip") != F.col("dst_ip")
    links = pairs.filter(linked)
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("src_ip").alias("address"), F.lit(0).alias("to"), linked.cast("int").alias("from")),
        F.struct(F.col("dst_ip").alias("address"), linked.cast("int").alias("to"), F.lit(0).alias("from")))))
    hosts = ends.groupBy("address").agg(F.sum("to").alias("links_in"), F.sum("from").alias("links_out"))
    one = F.lit(1.0)
    hosts = stored(hosts.select("*", one.alias("x"), one.alias("earlier"), one.alias("next")), "hosts")

    gaps, weight, plain = [], 1.0, False
    while True:
        brought = hosts.join(links, F.col("address") == F.col("src_ip")).groupBy("dst_ip").agg(
            F.sum(F.col("x") / F.col("links_out")).alias("brought"))
        following = 1 + damping * F.coalesce("brought", F.lit(0.0))
        # The step's own result is kept beside the x from which the next step starts.
        start = F.col("next") if plain else F.col("earlier") + weight * (F.col("next") - F.col("earlier"))
        hosts = hosts.join(brought, F.col("address") == F.col("dst_ip"), "left").select(
            "address", "links_in", "links_out", "x", "earlier", following.alias("next"))
        hosts = stored(hosts.select("address", "links_in", "links_out", start.alias("x"), F.col("x").alias("earlier"),
                                    "next", F.abs(F.col("next") - F.col("x")).alias("gap")), f"step-{len(gaps)}")
        gap, total = hosts.agg(F.max("gap"), F.sum("next")).first()
        # Dividing by the sum can double the error.
        if gap is None or gap <= error / 2:
            return hosts.select("address", (F.col("next") / F.lit(total)).alias("importance"), "links_in", "links_out")
        gaps.append(gap)
        plain = plain or len(gaps) > PATIENCE and gap > gaps[-1 - PATIENCE] * damping ** PATIENCE
        weight = 1 / (1 - damping ** 2 * (weight / 4 if len(gaps) > 1 else 1 / 2))
