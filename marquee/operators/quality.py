"""Data-quality checks that return findings as DataFrames.

Every check aggregates before it joins: per-key counts on each side are
joined, so a check never builds the fan-out it is looking for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile_counts(expected: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` on both sides, NULL a group matching NULL, with loaded minus expected."""
    e = expected.groupBy(F.col(key).alias("_ek")).agg(F.count(F.lit(1)).alias("expected"))
    lo = loaded.groupBy(F.col(key).alias("_lk")).agg(F.count(F.lit(1)).alias("loaded"))
    exp = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    got = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    return e.join(lo, F.col("_ek").eqNullSafe(F.col("_lk")), "full_outer").select(
        F.coalesce("_ek", "_lk").alias(key),
        exp.alias("expected"),
        got.alias("loaded"),
        (got - exp).alias("difference"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns as JSON; NULL fields are omitted, so NULL and '' differ."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def identical_groups(df: DataFrame, id_col: str, ignore: Sequence[str], first: str, size: str, ids: str) -> DataFrame:
    """Groups of two or more rows equal in every column but ``ignore``, NULL equal to NULL.

    Rows are compared by fingerprint, and only IDs of rows that have an equal
    are gathered.  The ID list of a group is the output itself, sorted ascending.
    """
    keys = [c for c in df.columns if c not in set(ignore) | {id_col}]
    prints = df.select(row_fingerprint(keys).alias("_key"), id_col)
    repeated = prints.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_key")
    return (
        prints.join(repeated, "_key", "left_semi")
        .groupBy("_key")
        .agg(
            F.min(id_col).alias(first),
            F.count(F.lit(1)).alias(size),
            F.array_sort(F.collect_list(id_col)).alias(ids),
        )
        .select(first, size, ids)
    )


def first_lines(df: DataFrame, id_col: str, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per group of rows equal in ``columns``: the smallest ``id_col`` and its ``keep`` columns."""
    return (
        df.groupBy(row_fingerprint(columns).alias("_key"))
        .agg(F.min(F.struct(id_col, *keep)).alias("_first"))
        .select("_first.*")
    )


def key_coverage(left: DataFrame, right: DataFrame, key: str, names=("left_only", "right_only")) -> DataFrame:
    """Keys present on one side only, with the side they are on."""
    lk = left.select(F.col(key).alias("_l")).filter(F.col("_l").isNotNull()).distinct()
    rk = right.select(F.col(key).alias("_r")).filter(F.col("_r").isNotNull()).distinct()
    return (
        lk.join(rk, F.col("_l") == F.col("_r"), "full_outer")
        .filter(F.col("_l").isNull() | F.col("_r").isNull())
        .select(
            F.coalesce("_l", "_r").alias(key),
            F.when(F.col("_r").isNull(), F.lit(names[0])).otherwise(F.lit(names[1])).alias("side"),
        )
    )


def join_cardinality(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows, joined rows, unmatched and multiplied left rows of an equi-join, without joining rows."""
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*[F.col(c).alias(f"_r_{c}") for c in on]).agg(F.count(F.lit(1)).alias("_r"))
    cond = None
    for c in on:
        eq = F.col(c) == F.col(f"_r_{c}")
        cond = eq if cond is None else cond & eq
    m = F.coalesce(F.col("_r"), F.lit(0))
    return lc.join(rc, cond, "left").agg(
        F.sum("_l").cast("bigint").alias("left_rows"),
        F.sum(F.col("_l") * m).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(m == 0, F.col("_l"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(m > 1, F.col("_l"))), F.lit(0)).cast("bigint").alias("multiplied_rows"),
    )
