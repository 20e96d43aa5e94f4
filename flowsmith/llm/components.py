"""Connected components by random contraction, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (a, b); one root per component.

    In each round every node moves onto the neighbour, or itself, that comes
    first in a new random order, and the edges move along.  The expected number
    of nodes falls by a constant factor each round, also for long chains, and a
    node with very many neighbours takes one partial aggregate.  The moves of all
    rounds are then followed, from the last round to the first.

    Each round's tables are written and read again.  A checkpoint would keep the
    estimated size of its plan, which every join multiplies, and after some
    rounds planning would take longer than the work.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ordered = lambda df: df.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = written(ordered(edges), "edges-0")
    rounds = []
    while not edges.isEmpty():
        turn = len(rounds) + 1
        rank = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = written(both.groupBy("a").agg(F.min(rank("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", rank("a"))["to"].alias("root")), f"moves-{turn}")
        rounds.append(moves)
        left = edges.join(moves, edges["a"] == moves["node"]).select(F.col("root").alias("a"), "b")
        edges = written(ordered(left.join(moves, left["b"] == moves["node"]).select("a", F.col("root").alias("b"))),
                        f"edges-{turn}")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("at"), F.col("root").alias("end"))
        moves = rounds.pop()
        roots = written(moves.join(later, moves["root"] == later["at"], "left").select(
            "node", F.coalesce("end", "root").alias("root")), f"roots-{len(rounds)}")
    return roots
