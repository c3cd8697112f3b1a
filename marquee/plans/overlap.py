"""How many buyers shows and years have in common, from stored summaries.

Each population is summarised once as a theta sketch, a sample of hashed
emails of bounded size.  Sketches can be united and intersected, so any later
question about two populations reads two small rows and not the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Emails that a summary keeps at most, as a power of two: errors stay near 0.8 % of both populations together.
SUMMARY_SIZE = 14
#: Populations are compared in blocks; each meets every block once.
BLOCKS = 16


def summarise_buyers(facts: DataFrame) -> DataFrame:
    """One row per show and per year of attendance: ``population`` and ``buyers``, a sketch of its emails."""
    lines = facts.filter("email_key is not null and event_key <> '' and attend_date is not null")
    day, year = F.date_format("attend_date", "yyyy-MM-dd"), F.date_format("attend_date", "yyyy")
    names = F.array(year, F.concat_ws(" ", "event_key", day))
    named = lines.select("email_key", F.explode(names).alias("population"))
    # Distinct buyers first: a buyer with a large share of all lines is reduced before the shuffle.
    named = named.distinct()
    return named.groupBy("population").agg(F.theta_sketch_agg("email_key", SUMMARY_SIZE).alias("buyers"))


def population_overlap(summaries: DataFrame) -> DataFrame:
    """Every pair of populations with estimates of their shared buyers and of the buyers of either."""
    block = F.pmod(F.xxhash64("population"), F.lit(BLOCKS)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    side = lambda name, own, other: summaries.select(
        F.col("population").alias(f"population_{name}"), F.col("buyers").alias(f"_{name}"), block.alias(own), met.alias(other)
    )
    pairs = side("a", "_own", "_met").join(side("b", "_met", "_own"), ["_own", "_met"]).filter("population_a < population_b")
    return pairs.select(
        "population_a", "population_b",
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_estimate"),
        F.theta_sketch_estimate(F.theta_union("_a", "_b", SUMMARY_SIZE)).alias("either_estimate"),
    )
