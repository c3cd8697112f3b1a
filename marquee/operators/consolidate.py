"""Record consolidation: choosing rows per group without global sorts.

All choices are aggregations of packed structs (``min``/``max`` compare
field by field), so each task reduces its rows before the shuffle and a key
holding a large share of the rows is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row that sorts first by ``order`` (ascending sort keys)."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in cols]
    )


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``; ``order`` should end in a unique column."""
    others = [c for c in df.columns if c not in keys]
    return first_by(df, keys, order, others).select(*df.columns)


def groupwise_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals their group's maximum; ties stay, NULL keys drop."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    top = present.groupBy(*keys).agg(F.max(measure).alias(measure))
    # Joining on the measure too spreads a large key's rows over many partitions.
    return present.join(top, [*keys, measure])


def rows_at_latest(df: DataFrame, keys: Sequence[str], time: str, where: Column) -> DataFrame:
    """All rows of each key at the latest ``time`` among rows satisfying ``where``, qualifying or not."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    latest = present.filter(where & F.col(time).isNotNull()).groupBy(*keys).agg(F.max(time).alias(time))
    return present.join(latest, [*keys, time])


def most_frequent(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[Column], tiebreak: str, out: Sequence[str]
) -> DataFrame:
    """Per key, the ``out`` values of the commonest ``group_cols`` combination.

    Ties go to the combination holding the smallest ``tiebreak``; the values
    come from that combination's row with the smallest ``tiebreak``.
    """
    per_group = df.groupBy(*keys, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col(tiebreak).alias("_t"), *[F.col(c) for c in out])).alias("_rep"),
    )
    best = F.max(F.struct(F.col("_n"), (-F.col("_rep._t")).alias("_t"), *[F.col(f"_rep.{c}").alias(c) for c in out]))
    return per_group.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in out]
    )
