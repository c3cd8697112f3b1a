"""Sold tickets that the CRM hasn't confirmed in time, while both keep arriving.

Sales and confirmations are two streams, each with a checkpoint of its own, so
either may lag behind, stop or restart.  Every batch keeps only a line's number
and its deadline or time of confirmation.  No state is held between batches and
no watermark drops anything: a line or a confirmation that arrives months late
still counts, and the report brings both sides together by line number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from marquee.functions.text import sale_instant, utc_day
from marquee.streaming.common import read_batches, run_to_completion, sales_stream, write_batch

HOURS_TO_CONFIRM = 48
CONFIRMATION_SCHEMA = StructType([StructField("line_no", LongType()), StructField("confirmed_at", TimestampType())])
_DUE = StructType([StructField("line_no", LongType()), StructField("due_at", TimestampType())])


def due_lines_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> None:
    """Note each arriving line's deadline; lines without a readable sale time have none."""
    sold = sales_stream(spark, landing).select("line_no", sale_instant("sale_date").alias("_sold"))
    due = sold.filter("_sold is not null").select("line_no", F.expr(f"_sold + interval {HOURS_TO_CONFIRM} hours").alias("due_at"))
    run_to_completion(due, lambda batch, n: write_batch(batch, f"{out_dir}/due", n), checkpoint)


def confirmations_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> None:
    """Note the arriving confirmations (``line_no``, ``confirmed_at``); a line may be confirmed more than once."""
    arrived = sales_stream(spark, landing, CONFIRMATION_SCHEMA).dropna()
    run_to_completion(arrived, lambda batch, n: write_batch(batch, f"{out_dir}/confirmed", n), checkpoint)


def read_unconfirmed(spark: SparkSession, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Lines not confirmed by their deadline: ``line_no`` and ``due_day``, each once.

    With ``as_of``, only those that were due by then; otherwise all, as if
    nothing more could arrive.
    """
    due = read_batches(spark, f"{out_dir}/due", _DUE)
    if due is None:
        return spark.createDataFrame([], "line_no bigint, due_day date")
    sides = due.select("line_no", "due_at", F.lit(None).cast("timestamp").alias("confirmed_at"))
    confirmed = read_batches(spark, f"{out_dir}/confirmed", CONFIRMATION_SCHEMA)
    if confirmed is not None:
        sides = sides.unionByName(confirmed.select("line_no", "confirmed_at"), allowMissingColumns=True)
    lines = sides.groupBy("line_no").agg(F.min("due_at").alias("due_at"), F.min("confirmed_at").alias("confirmed_at"))
    late = lines.filter("due_at is not null and (confirmed_at is null or confirmed_at > due_at)")
    if as_of is not None:
        late = late.filter(F.col("due_at") <= F.lit(as_of))
    return late.select("line_no", utc_day("due_at").alias("due_day"))
