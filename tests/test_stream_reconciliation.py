"""Unconfirmed tickets over two streams that stop, restart and overtake each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.sources.schemas import RAW_SALES_SCHEMA
from marquee.streaming import reconciliation


def test_lines_are_reported_once_and_late_arrivals_count(spark, scratch):
    out = f"{scratch}/out"

    def sell(*lines):
        rows = spark.createDataFrame(lines, "line_no bigint, sale_date string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SALES_SCHEMA if f.name not in rows.columns]
        rows.select("*", *missing).write.mode("append").parquet(f"{scratch}/sales")
        reconciliation.due_lines_stream(spark, f"{scratch}/sales", out, f"{scratch}/checkpoint-sales")

    def confirm(*lines):
        rows = spark.createDataFrame(lines, "line_no bigint, at string").select("line_no", F.to_timestamp("at").alias("confirmed_at"))
        rows.write.mode("append").parquet(f"{scratch}/confirmations")
        reconciliation.confirmations_stream(spark, f"{scratch}/confirmations", out, f"{scratch}/checkpoint-confirmations")

    def report(as_of=None):
        return sorted((r.line_no, str(r.due_day)) for r in reconciliation.read_unconfirmed(spark, out, as_of).collect())

    assert report() == []
    confirm((3, "2020-01-02 09:00:00"))  # before its sale arrives
    sell((1, "1/1/2020 9:00"), (2, "1/1/2020 9:00"), (3, "1/1/2020 9:00"), (4, None), (5, "soon"))
    assert report() == [(1, "2020-01-03"), (2, "2020-01-03")]
    assert report(dt.datetime(2020, 1, 3, 8, 59)) == []
    confirm((1, "2020-01-03 09:00:00"), (2, "2020-01-03 09:01:00"))  # on the minute, and a minute late
    assert report() == [(2, "2020-01-03")]
    sell((6, "12/31/2018 23:30"), (7, "2/28/2020 10:00"))  # one line more than a year late
    confirm((6, "2019-01-01 00:00:00"), (6, "2019-02-01 00:00:00"), (2, "2020-02-01 00:00:00"))
    sell((8, "2/28/2020 10:00"))
    assert report() == [(2, "2020-01-03"), (7, "2020-03-01"), (8, "2020-03-01")]
