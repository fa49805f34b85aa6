"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies it should have on average. Of all rates
that give each source its target of words, the balanced ones stay as close as
possible (in relative entropy) to the same rate everywhere. They have the form
``limit * sigmoid(base + tilt * trait)``, where the trait grows slowly with the
document's size. The tilt of each source is the root of a convex dual, found by
Newton steps over sums that Spark has made beforehand. The rates are then
rounded to whole copies, the largest documents first: what rounding them adds or
lacks is balanced again over the smaller ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
PASSES = 4
# Size classes per doubling of the size, and cells that split each class.
CLASSES = 8
CELLS = 64


def capped_targets(sources: DataFrame, limit: int) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size`` and ``weight``.

    Targets share the sum of all sizes by weight. None exceeds ``limit`` times
    its source's size; the excess is shared again by weight. The capped sources
    are the first ones in order of size per weight, so running sums in that
    order settle all rounds at once.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    ceiling = F.col("source_size") * F.lit(float(limit))
    level = (total - F.coalesce(before, F.lit(0)) * limit) / weights
    ranked = sources.select("*", F.row_number().over(order).alias("at"), level.alias("level"))
    fits = F.when(F.col("weight") * F.col("level") <= ceiling, F.struct("at", "level"))
    return (ranked.withColumn("final", F.min(fits).over(Window.partitionBy()))
            .withColumn("target", F.least(ceiling, F.coalesce(F.col("weight") * F.col("final.level"), ceiling)))
            .drop("at", "level", "final"))


def balanced_rate(tilt: Column, trait: Column, limit: int) -> Column:
    """Copies per document: 1 for no tilt, between 0 and ``limit`` for any."""
    return F.lit(float(limit)) / (1 + F.exp(F.lit(math.log(limit - 1)) - tilt * trait))


def solve_tilt(classes: Column, target: Column, limit: int) -> Column:
    """The tilt at which the classes' words times their rates give the target.

    Newton steps on the dual's gradient; a step that leaves the interval known
    to hold the root is replaced by the interval's middle.
    """
    def total(term) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda sum_, c: sum_ + term(c))

    def step(state: Column, _) -> Column:
        tilt = state["tilt"]
        rate = lambda c: balanced_rate(tilt, c["trait"], limit)
        gap = total(lambda c: c["words"] * rate(c)) - target
        slope = total(lambda c: c["words"] * c["trait"] * rate(c) * (1 - rate(c) / limit))
        low, high = F.when(gap > 0, state["low"]).otherwise(tilt), F.when(gap > 0, tilt).otherwise(state["high"])
        newton = tilt - F.try_divide(gap, slope)
        inside = (newton > low) & (newton < high)
        return F.struct(F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                        low.alias("low"), high.alias("high"))

    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]


def _round_largest(cells: DataFrame, goals: DataFrame, limit: int, last: bool) -> DataFrame:
    """Rates and running sums of rates for the size classes to be rounded next.

    Takes the largest classes that hold half of the words still open (all of
    them in the last pass). ``before`` sums the rates of earlier cells.
    """
    by_source = Window.partitionBy("source")
    classes = (cells.groupBy("source", "class").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs"))
               .withColumn("larger", F.sum("words").over(by_source.orderBy(F.desc("class"))) - F.col("words"))
               .withColumn("open", F.sum("words").over(by_source))
               .withColumn("mean", F.col("open") / F.sum("docs").over(by_source))
               .withColumn("trait", F.log2(2 + F.col("words") / F.col("docs") / F.col("mean"))))
    tilts = (classes.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
                 "class", F.col("words").cast("double").alias("words"), "trait"))).alias("classes"), F.first("open").alias("open"))
             .join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
             .select("goal_source", F.when(F.col("goal") >= F.col("open") * (limit - 1e-9), None).otherwise(
                 solve_tilt(F.col("classes"), F.col("goal"), limit)).alias("tilt")))
    rated = (classes.where(F.lit(last) | (F.col("larger") * 2 < F.col("open")))
             .join(tilts, F.col("source").eqNullSafe(F.col("goal_source")))
             .select(F.col("source").alias("s"), F.col("class").alias("c"), F.coalesce(
                 balanced_rate(F.col("tilt"), F.col("trait"), limit), F.lit(float(limit))).alias("rate")))
    earlier = Window.partitionBy("source").orderBy(F.desc("class"), "cell").rowsBetween(Window.unboundedPreceding, -1)
    return (cells.join(rated, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
            .select("source", "class", "cell", "rate", F.coalesce(
                F.sum(F.col("docs") * F.col("rate")).over(earlier), F.lit(0.0)).alias("before")))


def mix_sources(docs: DataFrame, weights: DataFrame, limit: int = 3) -> DataFrame:
    """Copies of every document that bring each source near its share of words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``weights`` one row with
    ``source`` and a positive ``weight`` for each source, null included; other
    columns are ignored. A size is the number of words between ASCII white
    space. The mix is as large as the input, and no document comes more than
    ``limit`` times. Returns one row for each input row: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words that
    the mix takes). Texts without words have no copies. The same input gives
    the same mix. The table of sources must fit one task; documents need not.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stage(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.col("source").alias("w_source"), "weight")
    targets = stage(capped_targets(sources.join(
        weighed, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source"), limit), "targets")
    cell = Window.partitionBy("source", "class", "cell").orderBy("doc_id", "size")
    placed = stage(sized.where("size > 0")
                   .withColumn("class", F.floor(F.log2("size") * CLASSES))
                   .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)))
                   .withColumn("place", F.row_number().over(cell)), "placed")
    cells = stage(placed.groupBy("source", "class", "cell").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")), "cells")
    goals = targets.select(F.col("source").alias("goal_source"), F.col("target").alias("goal"))
    rounded = None
    for number in range(PASSES):
        rates = stage(_round_largest(cells, goals, limit, number == PASSES - 1), "rates")
        key = ["source", "class", "cell"]
        same = [F.col(f"p.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key]
        running = lambda n: F.floor(F.col("before") + F.col("rate") * n + 0.5)
        part = stage(placed.alias("p").join(rates.alias("r"), same).select(
            "p.doc_id", "p.source", "p.size",
            F.least(F.lit(limit), running(F.col("place")) - running(F.col("place") - 1)).alias("copies")), "copies")
        rounded = part if rounded is None else rounded.unionByName(part)
        taken = part.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        goals = stage(goals.join(taken, F.col("source").eqNullSafe(F.col("goal_source")), "left").select(
            "goal_source", F.greatest(F.lit(0.0), F.col("goal") - F.coalesce("taken", F.lit(0))).alias("goal")), "goals")
        done = rates.select("source", "class").distinct().alias("r")
        cells = cells.alias("p").join(done, same[:2], "left_anti")
    empty = sized.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("copies"))
    return (rounded.unionByName(empty)
            .join(F.broadcast(targets.withColumnRenamed("source", "t_source")),
                  F.col("source").eqNullSafe(F.col("t_source")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, 3 and again from 1 for the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by ``cycled_weights``."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
