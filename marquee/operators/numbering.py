"""Dense, repeatable row numbers at scale.

A global ``row_number()`` window moves every row into one partition.  Instead:

* ``number_by_ranges`` range-partitions rows on the full order and stages them
  as Parquet with their partition and their position in it, both taken from
  ``monotonically_increasing_id()`` while writing.  The running total of the
  earlier partitions' counts is then added to each position.  Only the small
  table of partition counts is broadcast.
* ``number_by_buckets`` does the same for one integer order column (such as a
  line number) with fixed-width buckets, without staging.

Both give the same numbers for any partitioning, because the numbers are
ranks in a total order; callers make the order total with a unique column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.staging import new_work_dir, stage_table

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _offsets(counts: DataFrame, key: str) -> DataFrame:
    """Start offset of each group: total count of all earlier groups (a small table)."""
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))


def number_by_ranges(
    df: DataFrame,
    order: Sequence[Column],
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1..N by ``order`` (ascending sort keys), dense and repeatable.

    The input is staged, because finding the ranges reads it a second time, and
    staged again in order with each row's place.
    """
    work_dir = new_work_dir(df.sparkSession, "numbering")
    staged = stage_table(df, f"{work_dir}/rows")
    ranges = staged.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    placed = stage_table(ranges.withColumn("_pos", F.monotonically_increasing_id()), f"{work_dir}/placed")
    positioned = placed.withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: bounded by the partition count, safe to broadcast.
    offsets = F.broadcast(_offsets(counts, "_part"))
    number = F.col("_start") + F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK)) + 1
    return positioned.join(offsets, "_part").select(*df.columns, number.alias(out_col))


def number_by_buckets(
    df: DataFrame, order_col: str, out_col: str, rows_per_bucket: int = 2_000_000
) -> DataFrame:
    """Add ``out_col`` = 1..N by one unique integer column, using fixed-width value buckets.

    Buckets split the value range evenly, so each window partition holds a
    bounded slice of the rows; the bucket counts (one row per bucket, about
    N / ``rows_per_bucket`` rows) are broadcast to offset each bucket.
    """
    bucketed, _ = value_buckets(df, order_col, rows_per_bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(F.broadcast(_offsets(counts, "_bucket")), "_bucket")
        .withColumn(out_col, (F.col("_start") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_start")
    )


def value_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = 2_000_000) -> tuple[DataFrame, int]:
    """Tag rows with an order-preserving ``_bucket`` of their integer ``order_col``."""
    lo, hi, total = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if not total:
        return df.withColumn("_bucket", F.lit(0).cast("bigint")), 1
    buckets = max(1, math.ceil(total / rows_per_bucket))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width))), buckets
