"""Approximate aggregates in bounded memory, all built-in Spark sketches.

* distinct counts: HyperLogLog++ (``approx_count_distinct``),
* quantiles: Greenwald-Khanna summaries (``percentile_approx``),
* heavy hitters: the frequent-items sketch behind ``approx_top_k``.

Each sketch is merged from per-task partial sketches, so memory per group is
fixed by the accuracy setting, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: Sequence[Column], value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, one column ``q{i}`` per probability: an actual value of rank error <= n / accuracy."""
    q = F.percentile_approx(value, list(probs), accuracy)
    return df.groupBy(*groups).agg(q.alias("_q")).select(
        *groups, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]
    )


def heavy_hitters(
    df: DataFrame, value: str, min_share: float, max_items: int = 10_000
) -> DataFrame:
    """Non-NULL values holding at least about ``min_share`` of all rows, with estimated counts.

    The frequent-items sketch tracks ``max_items`` counters, so its count
    error is at most a few rows per ``max_items`` of the total; the cut-off
    sits halfway between ``min_share`` and ``min_share / 2`` so that every
    value above ``min_share`` is reported and none below half of it.
    """
    k = int(2 / min_share)
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({value}, {k}, {max_items}) FILTER (WHERE {value} IS NOT NULL)").alias("_top"),
    )
    return (
        summary.select("_n", F.explode("_top").alias("_t"))
        .filter(F.col("_t.count") >= F.col("_n") * F.lit(0.75 * min_share))
        .select(F.col("_t.item").alias(value), F.col("_t.count").alias("estimate"))
    )
