"""Mixing sources to target weights by capped water-filling.

Every source may be repeated only so often.  Targets follow the weights; a source
whose target would exceed its cap stops there, and the excess goes to the others
by weight until no cap is exceeded.  A target of 2.4 times a source's size means
two whole repetitions of all its documents and a seeded sample that holds 40 % of
its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir

#: Cells per size class into which a source's documents are hashed for sampling.
BINS = 64


def _cell(key: Column, size: Column, seed: int) -> Column:
    """Sampling cell of a document: its size class (by bit length), then a seeded hash."""
    size_class = F.length(F.conv(F.hex(size), 16, 2))
    return (size_class * BINS + F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BINS))).cast("int")


def targets(sources: DataFrame, weights: list[float], max_epochs: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``, one row each) with ``target``.

    The sources take ``weights`` in turn by code point order, NULL last.  The water
    level is found in closed form: with the sources ordered by the level at which
    each reaches its cap, it is the first level that the remaining sources bear.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(max_epochs).cast("double")
    ranked = sources.withColumns({"_weight": F.array(*map(F.lit, map(float, weights)))[F.pmod(turn, F.lit(len(weights)))]})
    ranked = ranked.withColumns({"_cap": cap, "_full": cap / F.col("_weight")})
    order = everything.orderBy("_full", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(onwards)
    ranked = ranked.withColumn("_level", level).withColumn("_rank", F.row_number().over(order))
    borne = F.when(F.col("_level") <= F.col("_full"), F.struct("_rank", "_level"))
    ranked = ranked.withColumn("_water", F.min(borne).over(everything)["_level"])
    target = F.when(F.col("_water").isNull(), F.col("_cap")).otherwise(
        F.least(F.col("_cap"), F.col("_weight") * F.col("_water"))
    )
    return ranked.select("source", "source_size", target.alias("target"))


def plan(docs: DataFrame, key: Column, weights: list[float], max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """What the mix takes of each source: ``source``, ``source_size``, ``target``,
    ``whole`` repetitions of every document, and the ``cells`` taken once more.

    ``docs`` has ``source`` and ``size``.  The cells are chosen from the largest to
    the smallest; whatever one cell takes too much or too little is carried on to
    the next, so a source misses its target by about half its smallest cell.
    """
    cells = docs.groupBy("source", _cell(key, F.col("size"), seed).alias("cell")).agg(F.sum("size").alias("size"))
    sources = cells.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("size", "cell")), asc=False).alias("cells"),
    )
    aimed = targets(sources.select("source", "source_size"), weights, max_epochs).withColumnRenamed("source", "_s")
    known = sources.drop("source_size").join(aimed, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = known.withColumn("whole", F.floor(ratio)).withColumn("_part", ratio - F.col("whole"))
    part = F.col("_part")
    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("taken"))

    def step(state: Column, cell: Column) -> Column:
        due = state["carry"] + part * cell["size"]
        take = (part > 0) & (due >= cell["size"] / 2) & (cell["size"] > 0)
        return F.struct(
            F.when(take, due - cell["size"]).otherwise(due).alias("carry"),
            F.when(take, F.concat(state["taken"], F.array(cell["cell"]))).otherwise(state["taken"]).alias("taken"),
        )

    taken = F.aggregate("cells", start, step)["taken"]
    return known.select("source", "source_size", "target", F.col("whole").cast("long"), taken.alias("cells"))


def mix(docs: DataFrame, key: Column, weights: list[float], max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and
    ``copies``, how many times the mix takes each document.

    ``key`` identifies a document for the seeded sample; equal keys share their
    fate, and the same rows give the same mix on every run.  A NULL source is a
    source of its own, an empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix")
    # One row per source, written so that Spark knows how small it is.
    shares = materialize(plan(docs, key, weights, max_epochs, seed), f"{folder}/plan", spark)
    shares = shares.select(F.col("source").alias("_s"), "source_size", "target", "whole", "cells")
    rest = docs.drop("source_size", "target", "copies")
    extra = F.array_contains("cells", _cell(key, F.col("size"), seed)).cast("long")
    return (
        rest.join(shares, F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("copies", F.col("whole") + extra)
        .drop("_s", "whole", "cells")
    )
