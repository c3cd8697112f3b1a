"""Stratified sampling with an exact per-stratum size and a repeatable seed.

Each row gets a uniform number from a hash of (seed, row key), so the same
seed always gives the same sample.  A stratum of n rows keeps its k rows with
the smallest numbers, k = max(1, round(fraction * n)).  To keep that exact
selection cheap, rows are first pre-filtered with a generous per-stratum
rate (k plus six standard deviations plus twenty, over n); only the
survivors are ranked, through the range-partitioned numbering operator, so a
stratum holding a large share of the data is still split across tasks.  A
stratum that survives with fewer than k rows (vanishingly rare) is simply
re-ranked without the pre-filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import number_by_ranges

_UNIT = float(1 << 53)


def hash_uniform(seed: int, key: Column) -> Column:
    """A repeatable number in [0, 1) from (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def _null_safe(cols: Sequence[str], other: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"{other}{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Rows of ``df`` sampled per stratum: exactly max(1, round(fraction * n)) per stratum."""
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("bigint")
    ).withColumn(
        "_rate",
        F.least(F.lit(1.0), (F.col("_k") + F.lit(6.0) * F.sqrt("_k") + F.lit(20.0)) / F.col("_n")),
    )
    s = sizes.select(*[F.col(c).alias(f"_s_{c}") for c in strata], "_k", "_rate")
    scored = df.withColumn("_u", hash_uniform(seed, F.col(key))).join(s, _null_safe(strata, "_s_"))
    survivors = scored.filter(F.col("_u") < F.col("_rate"))
    # Judged from all strata, so that one that lost every row is found too.
    got = survivors.groupBy(*[F.col(c).alias(f"_g_{c}") for c in strata]).agg(F.count(F.lit(1)).alias("_got"))
    short = (
        sizes.join(got, _null_safe(strata, "_g_"), "left")
        .filter(F.coalesce("_got", F.lit(0)) < F.col("_k"))
        .select(*[F.col(c).alias(f"_x_{c}") for c in strata])
    )
    if short.limit(1).count() > 0:
        redo = scored.join(short, _null_safe(strata, "_x_"), "left_semi")
        survivors = survivors.join(short, _null_safe(strata, "_x_"), "left_anti").unionByName(redo)
    order = [*[F.col(c).asc_nulls_first() for c in strata], F.col("_u").asc(), F.col(key).asc()]
    numbered = number_by_ranges(survivors, order, "_pos")
    first = numbered.groupBy(*strata).agg(F.min("_pos").alias("_first"))
    f = first.select(*[F.col(c).alias(f"_f_{c}") for c in strata], "_first")
    return (
        numbered.join(f, _null_safe(strata, "_f_"))
        .filter(F.col("_pos") - F.col("_first") < F.col("_k"))
        .drop(*[c for c in numbered.columns if c.startswith("_")], *f.columns)
    )
