"""Dates and times read from raw text with few pattern matches a line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.text import attendance_date, sale_instant, sale_time


def test_sale_times_and_dates(spark):
    # Made-up texts, some of them deliberately unreadable.
    texts = {
        "2/9/2012 7:05": dt.datetime(2012, 2, 9, 7, 5), "12/31/2019 23:59": dt.datetime(2019, 12, 31, 23, 59),
        "2/30/2012 7:05": None, "2/9/2012 24:00": None, "2/9/2012 7:5": None, "2/9/12 7:05": None, " 2/9/2012 7:05": None,
        "2/9/2012": None, "": None, None: None,
    }
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = table.select("t", sale_time("t").alias("a"), F.unix_seconds(sale_instant("t")).alias("b")).collect()
    assert {row.t: row.a for row in rows} == texts
    seconds = {t: at and int(at.replace(tzinfo=dt.timezone.utc).timestamp()) for t, at in texts.items()}
    assert {row.t: row.b for row in rows} == seconds
    dates = {"2/9/2012": dt.date(2012, 2, 9), "2012-02-09": dt.date(2012, 2, 9), "2/30/2012": None, "2012-2-9": None, None: None}
    table = spark.createDataFrame([(t,) for t in dates], "t string")
    assert {row.t: row.d for row in table.select("t", attendance_date("t").alias("d")).collect()} == dates


def test_times_and_dates_match_each_pattern_once():
    for parsed, patterns in ((sale_instant("t"), 1), (sale_time("t"), 1), (attendance_date("t"), 2)):
        assert str(parsed).lower().count("regexp_extract") == 0
        assert str(parsed).lower().count("rlike") == patterns
