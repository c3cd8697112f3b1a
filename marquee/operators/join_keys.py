"""Columns by which tables can be joined, found from their values.

Names and documentation of exchanged files can't be trusted, so every column is
compared with every column that could serve as a key.  Tables are read once and
reduced to one row per column and value, so a value meets at most one row of
each other column however often it occurs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import match_key

FOUND_SCHEMA = (
    "table_name string, column_name string, key_table string, key_column string, coverage double, used double"
)


def column_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows (``n``) per ``column``, the place in ``columns`` of a table's column, and ``value``.

    Missing and blank values are left out.
    """
    place = {column: i for i, column in enumerate(columns)}
    counted = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(place[name, c]).alias("column"), match_key(df[c].cast("string")).alias("value")) for c in df.columns]
        counted.append(df.select(F.inline(F.array(*cells))).filter("value <> ''"))
    return reduce(DataFrame.unionByName, counted).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def shared_values(values: DataFrame) -> DataFrame:
    """Totals over the values that a ``column`` and a ``key`` column share, itself included.

    ``covered`` and ``used`` are the rows of the column and of the key column
    with such values, ``different`` is the number of values.
    """
    holder = F.struct(F.col("column").alias("key"), F.col("n").alias("key_n"))
    # Every row of a value gets all columns that hold it, at most one entry a column.
    held = values.select("column", "n", F.collect_list(holder).over(Window.partitionBy("value")).alias("_holders"))
    return held.select("column", "n", F.inline("_holders")).groupBy("column", "key").agg(
        F.sum("n").alias("covered"), F.sum("key_n").alias("used"), F.count(F.lit(1)).alias("different")
    )


def find_join_keys(tables: Mapping[str, DataFrame], percent: int = 90) -> DataFrame:
    """Pairs of a column and a key column of another table that holds most of its values.

    A column is a key if its distinct values number at least ``percent`` of its
    filled rows, and joins another table's column if it covers as many of that
    column's filled rows.  ``coverage`` is that share and ``used`` the share of
    the key's filled rows that occur in the column, which is low where numbers
    agree by chance.  Values compare as text, ignoring case and trailing spaces.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    # One row a pair of columns, however large the tables are. A column also meets itself, in all of its values.
    pairs = shared_values(column_values(tables, columns)).collect()
    own = {r.column: r for r in pairs if r.column == r.key}
    keys = {c for c, r in own.items() if r.different * 100 >= r.covered * percent}
    found = [
        (*columns[r.column], *columns[r.key], r.covered / own[r.column].covered, r.used / own[r.key].covered)
        for r in pairs
        if r.key in keys and columns[r.column][0] != columns[r.key][0]
        and r.covered * 100 >= own[r.column].covered * percent
    ]
    return spark.createDataFrame(found, FOUND_SCHEMA)
