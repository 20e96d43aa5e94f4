"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than a
maximum number of passes over it.  What a clamped source can't take is shared
among the others by weight, until no target is above its limit.  A source's
target is then reached by whole passes over its documents and one partial pass
over a seeded selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.llm.tables import WORD, free_name, small_side, stored

#: Passes over one source, at most.
MAX_EPOCHS = 3
#: Slices of a source's documents between which the partial pass is cut; only
#: the slice with the cut is ordered row by row.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def seeded_draw(seed: int) -> Column:
    """A number below 2**63 for each document row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit(""))), 1)


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS, share: float = 1.0) -> DataFrame:
    """Add ``target`` words to ``sources`` (source, source_size, weight).

    The targets add up to ``share`` of all words, unless every source is at its
    limit.  Each step is one aggregate over the table of sources.
    """
    sources = stored(sources)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        full = weight * F.lit(level) > limit
        taken, free, n = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                     F.sum(F.when(full, 0.0).otherwise(weight)), F.count_if(full)).first()
        if n == clamped or not free:
            break
        level, clamped = (total - taken) / free, n
    target = F.least(weight * F.lit(level), limit) if free else F.when(weight > 0, limit).otherwise(0.0)
    return sources.withColumn("target", target)


def mix_plan(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source is passed over, and where its partial pass ends.

    ``rows`` has source, size and draw; ``targets`` source, source_size and
    target.  A document is taken ``passes`` times, and once more when its draw
    is at most ``last_draw``.  The cut is the one nearest to the target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("int")).withColumn(
        "part", F.col("target") - F.col("passes") * F.col("source_size"))
    part = plan.select(F.col("source").alias("__source"), "part")
    slices = (rows.withColumn("slice", F.shiftright("draw", 63 - SLICE_BITS))
              .groupBy("source", "slice").agg(F.sum("size").alias("words")))
    running = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("before", F.sum("words").over(running) - F.col("words"))
    cut = (slices.join(part, slices["source"].eqNullSafe(part["__source"]))
           .filter("before <= part and part < before + words")
           .select("__source", F.col("slice").alias("__slice"), "before", "part"))
    cut = small_side(stored(cut))
    inside = rows.join(cut, rows["source"].eqNullSafe(cut["__source"])
                       & (F.shiftright(rows["draw"], 63 - SLICE_BITS) == cut["__slice"]))
    inside = inside.groupBy("source", "draw").agg(
        F.sum("size").alias("words"), F.first("before").alias("before"), F.first("part").alias("part"))
    reached = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) + F.col("before")
    chosen = (inside.withColumn("reached", reached)
              .filter(F.col("reached") - F.col("words") / 2 <= F.col("part"))
              .groupBy("source").agg(F.max("draw").alias("last")))
    start = cut.select("__source", (F.shiftleft("__slice", 63 - SLICE_BITS) - 1).alias("start"))
    ends = start.join(chosen, start["__source"].eqNullSafe(chosen["source"]), "left").select(
        "__source", F.coalesce("last", "start").alias("last_draw"))
    return (plan.join(ends, plan["source"].eqNullSafe(ends["__source"]), "left")
            .select("source", "source_size", "target", "passes",
                    F.coalesce("last_draw", F.lit(-1)).alias("last_draw")))


def with_repeats(rows: DataFrame, plan: DataFrame, into: str = "repeats") -> DataFrame:
    """``rows`` (source, draw) with the number of times that the mix takes each."""
    plan = small_side(plan.withColumnRenamed("source", "__source"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["__source"]))
            .withColumn(into, F.col("passes") + (F.col("draw") <= F.col("last_draw")).cast("int"))
            .drop("__source", "passes", "last_draw"))


def weighted_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Id, source, size in words and draw of every document, computed once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              seeded_draw(seed).alias("draw")))


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Every document as often as the plan takes it, with the columns of ``docs``.

    Rows that are equal in id and text are taken together.
    """
    draw, copy = free_name(docs, "draw"), free_name(docs, "copy")
    drawn = docs.withColumn(draw, seeded_draw(seed))
    plan = small_side(plan.select(F.col("source").alias("__source"), "passes", "last_draw"))
    times = plan["passes"] + (drawn[draw] <= plan["last_draw"]).cast("int")
    return (drawn.join(plan, drawn["source"].eqNullSafe(plan["__source"]))
            .select(*[drawn[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times)).alias(copy))
            .drop(copy))
