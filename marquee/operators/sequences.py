"""Runs ("gaps and islands") and carried values in ordered rows per key, for keys of any size.

A run is a maximal stretch of a key's consecutive rows (by ``order``) whose
``value`` is equal, NULL equal to NULL; runs are numbered 1, 2, ... per key.

No task holds a whole key: rows get dense global positions from the
range-partitioned numbering and are scanned once in fixed-width buckets of
positions.  What a bucket takes over from those before it is a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import number_by_ranges, value_buckets
from marquee.sources.staging import new_work_dir, stage_table


def number_runs(
    df: DataFrame, key: str, order: Sequence[str], value: Column, out: str = "run", rows_per_bucket: int = 500_000
) -> DataFrame:
    """Add ``out``: the run number of each row within its key (``order`` must be unique per key)."""
    positioned = number_by_ranges(df.withColumn("_value", value), [F.col(key), *[F.col(c) for c in order]], "_p")
    bucketed, _ = value_buckets(positioned, "_p", rows_per_bucket)
    within = Window.partitionBy("_bucket").orderBy("_p")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    # The row before a bucket is the last one of the bucket before it.
    last = F.max_by(F.struct(F.col(key).alias("key"), F.col("_value").alias("value")), "_p").alias("_end")
    ends = bucketed.groupBy((F.col("_bucket") + 1).alias("_bucket")).agg(last)
    before = F.coalesce(F.lag(F.struct(F.col(key).alias("key"), F.col("_value").alias("value"))).over(within), F.col("_end"))
    flagged = bucketed.join(F.broadcast(ends), "_bucket", "left").withColumn("_before", before)
    new_key = F.col("_before").isNull() | ~F.col("_before.key").eqNullSafe(F.col(key))
    starts = new_key | ~F.col("_before.value").eqNullSafe(F.col("_value"))
    counted = (
        flagged.withColumns({"_new_key": new_key, "_start": starts.cast("int")})
        .withColumn("_runs", F.sum("_start").over(so_far))
        .withColumn("_first", F.max(F.when(F.col("_new_key"), F.col("_runs"))).over(so_far))
        .select(*df.columns, "_bucket", "_runs", "_first")
    )
    counted = stage_table(counted, f"{new_work_dir(df.sparkSession, 'runs')}/counted")
    # Keys that began in an earlier bucket go on from there: one row per bucket.
    totals = counted.groupBy("_bucket").agg(F.max("_runs").alias("_all"), F.max("_first").alias("_last_first"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_skipped", F.coalesce(F.sum("_all").over(earlier), F.lit(0)))
    carried = totals.select("_bucket", "_skipped", F.max(F.col("_skipped") + F.col("_last_first")).over(earlier).alias("_carried"))
    first = F.coalesce(F.col("_first"), F.col("_carried") - F.col("_skipped"))
    return (
        counted.join(F.broadcast(carried), "_bucket")
        .withColumn(out, (F.col("_runs") - first + 1).cast("int"))
        .select(*df.columns, out)
    )


def carry_forward(df: DataFrame, key: str, order: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of each row's key up to and including the row.

    ``order`` must be unique per key.  Each bucket of positions is scanned by
    itself and starts from the last value before it, one row per bucket.
    """
    positioned = number_by_ranges(df.withColumn("_value", value), [F.col(key), F.col(order)], "_p")
    bucketed, _ = value_buckets(positioned, "_p")
    # Positions are unique, so the greatest struct is the last value, whatever its key and content.
    marked = bucketed.withColumn("_last", F.when(F.col("_value").isNotNull(), F.struct("_p", F.col(key).alias("key"), "_value")))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("_bucket").agg(F.max("_last").alias("_bucket_last"))
    carried = F.broadcast(carried.select("_bucket", F.max("_bucket_last").over(earlier).alias("_carry")))
    within = Window.partitionBy("_bucket").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    found = F.coalesce(F.max("_last").over(within), F.col("_carry"))
    return (
        marked.join(carried, "_bucket")
        .withColumn("_found", found)
        .withColumn(out, F.when(F.col("_found.key") == F.col(key), F.col("_found._value")))
        .drop("_p", "_bucket", "_value", "_last", "_carry", "_found")
    )
