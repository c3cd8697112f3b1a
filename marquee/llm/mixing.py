"""Mixing sources to target weights by Pareto order sampling.

Sources get targets, in words, by weight; a source that would have to repeat
its documents more often than allowed stops there, and the others share what
it leaves.  A document's expected number of copies is its source's target over
its size, raised or lowered by an optional preference.  The whole part is
taken for certain.  For the fraction, documents are ranked by random odds
divided by their own odds of inclusion, and taken in that order until the
source's target is full; the gap that the next document no longer fits is
filled by later, shorter ones.

The random numbers are hashes of the ids, so a rerun takes the same copies.
Ranks are binned and summed inside each task, and only the bin in which a
source's target ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.staging import new_work_dir, stage_table

WORD = r"[^\x20\x09-\x0D]+"
#: Bins of the ranks of a source, and passes that fill the gap before its target.
BINS, PASSES = 2048, 5


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most_copies: int
) -> DataFrame:
    """Share ``share`` times all words among the sources (columns ``source``, ``source_size``).

    Sources in order of their names, null last, weigh ``weights``, repeating.
    No target exceeds ``most_copies`` times its source; the excess is shared
    by weight among the others.  The table has one row per source.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", listed[(F.row_number().over(order) - 1) % len(weights)])
    ranked = ranked.withColumn("cap", most_copies * F.col("source_size").cast("double"))
    ranked = ranked.withColumn("fill", F.col("cap") / F.col("weight"))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weighing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # If the sources before this one, in the order in which they fill up, are full, this is what a
    # unit of weight gets.  It rises up to the last full source and falls after it.
    ranked = ranked.withColumn("level", left / weighing)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    preference_col: str | None = None,
    seed: int = 1,
    draw_by: str | None = None,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns one row per document: the id column, ``size`` (words of its text,
    0 for null), ``source_size``, ``target`` (its source's), ``copies`` and
    ``taken`` (copies times size).  ``preference_col`` names a positive number
    by which a document is preferred within its source; null counts as 1.
    ``draw_by`` names the column whose values decide the random draw, by default
    the id; equal values give equal draws.  A null source is a source of its own.  Documents without words take part
    with a size of 0.
    """
    work_dir = new_work_dir(docs.sparkSession, "mix")
    prefer = F.lit(1.0) if preference_col is None else F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        prefer.alias("prefer"),
        *([] if draw_by is None else [F.col(draw_by).alias("draw_by")]),
    )
    sized = stage_table(sized, f"{work_dir}/sized")
    sums = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("prefer")).alias("preferred")
    )
    sums = stage_table(sums, f"{work_dir}/sources")
    targets = source_targets(sums.select("source", "source_size"), weights, share, most_copies)
    targets = targets.join(
        sums.select(F.col("source").alias("_source"), "preferred"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    targets = stage_table(targets.withColumnRenamed("source", "_source"), f"{work_dir}/targets")

    expected = F.coalesce(F.col("target") * F.col("prefer") / F.nullif("preferred", F.lit(0.0)), F.lit(0.0))
    expected = F.least(expected, F.lit(float(most_copies)))
    chance = F.least(F.greatest(F.col("expected") - F.floor("expected"), F.lit(1e-6)), F.lit(1 - 1e-6))
    number = (F.pmod(F.xxhash64(F.lit(seed), "id" if draw_by is None else "draw_by"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    odds = number / (1 - number) / (F.col("chance") / (1 - F.col("chance")))
    mixed = (
        sized.join(targets, sized["source"].eqNullSafe(targets["_source"]))
        .withColumn("expected", expected)
        .withColumn("chance", chance)
        .withColumn("place", odds / (1 + odds))
        .select("id", "source", "size", "source_size", "target", "place", F.floor("expected").alias("copies"), F.lit(False).alias("drawn"))
    )
    for turn in range(PASSES):
        mixed = _fill(stage_table(mixed, f"{work_dir}/mixed-{turn}"), most_copies, f"{work_dir}/ends-{turn}")
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _fill(mixed: DataFrame, most_copies: int, path: str) -> DataFrame:
    """Take one more copy of documents, in order of rank, up to each source's target."""
    spark = mixed.sparkSession
    taken = mixed.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("room")
    )
    rooms = stage_table(taken.withColumnRenamed("source", "_source"), f"{path}-rooms")
    mixed = mixed.join(rooms, mixed["source"].eqNullSafe(rooms["_source"])).drop("_source")
    mixed = mixed.withColumn("bin", F.floor(F.col("place") * BINS))
    fits = ~F.col("drawn") & (F.col("copies") < most_copies) & (F.col("size") <= F.col("room")) & (F.col("size") > 0)
    mixed = mixed.withColumn("fits", fits)
    bins = mixed.filter("fits").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.max("room").alias("room"))
    up_to = Window.partitionBy("source").orderBy("bin")
    ends = (
        bins.withColumn("through", F.sum("words").over(up_to))
        .filter("through > room")
        .groupBy("source")
        .agg(F.min("bin").alias("last"), F.min_by(F.col("room") - F.col("through") + F.col("words"), "bin").alias("left"))
    )
    ends = stage_table(ends.withColumnRenamed("source", "_source"), path)
    mixed = mixed.join(ends, mixed["source"].eqNullSafe(ends["_source"]), "left").drop("_source")
    in_last = mixed.filter("fits and bin = last")
    order = Window.partitionBy("source", "bin").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    in_last = in_last.withColumn("draw", F.sum("size").over(order) <= F.col("left"))
    rest = mixed.filter("not (fits and bin <=> last)").withColumn(
        "draw", F.col("fits") & (F.col("last").isNull() | (F.col("bin") < F.col("last")))
    )
    return rest.unionByName(in_last).select(
        "id", "source", "size", "source_size", "target", "place",
        (F.col("copies") + F.col("draw").cast("bigint")).alias("copies"),
        (F.col("drawn") | F.col("draw")).alias("drawn"),
    )
