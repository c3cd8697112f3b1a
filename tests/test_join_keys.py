"""Join keys found from values, against a comparison of whole columns."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import marquee.jobs as jobs
from marquee.operators.join_keys import column_values, find_join_keys, shared_values
from marquee.sources.tables import read_table
from tests.conftest import data_root
from tests.test_plans import plan_text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_keys_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    columns = {}
    for name in jobs.JOINABLE_TABLES:
        df = read_table(spark, data_dir, name)
        rows = df.selectExpr(*[f"cast(`{c}` as string) as `{c}`" for c in df.columns]).collect()
        for i, column in enumerate(df.columns):
            values = Counter(row[i].rstrip(" ").lower() for row in rows if row[i] is not None)
            values.pop("", None)
            if values:
                columns[name, column] = values
    expected = {}
    for key, held in columns.items():
        if len(held) * 100 < held.total() * 90:
            continue
        for column, values in columns.items():
            covered = sum(n for v, n in values.items() if v in held)
            if column[0] != key[0] and covered * 100 >= values.total() * 90:
                expected[(*column, *key)] = (covered / values.total(), sum(n for v, n in held.items() if v in values) / held.total())
    got = jobs.find_join_keys(spark, data_dir).collect()
    assert len(got) == len(expected) and {tuple(r[:4]) for r in got} == expected.keys()
    assert all(tuple(r[4:]) == pytest.approx(expected[tuple(r[:4])]) for r in got)


def test_finds_the_date_and_rejects_the_broken_id(spark):
    shows = spark.createDataFrame([(91, "1/2/2020 "), (92, "1/3/2020"), (93, None)], "id int, day string")
    sales = spark.createDataFrame([(1, "1/2/2020"), (1, "1/2/2020"), (2, "1/3/2020"), (2, " ")], "show int, attended string")
    found = find_join_keys({"shows": shows, "sales": sales}).collect()
    assert [tuple(r) for r in found] == [("sales", "attended", "shows", "day", 1.0, 1.0)]
    assert find_join_keys({"shows": shows.limit(0), "sales": sales}).isEmpty()


def test_values_are_grouped_by_column_number(spark):
    shows = spark.createDataFrame([(1, "A "), (2, "a")], "id int, name string")
    counted = column_values({"shows": shows}, [("shows", "id"), ("shows", "name")])
    assert {tuple(r) for r in counted.collect()} == {(0, "1", 1), (0, "2", 1), (1, "a", 2)}


def test_tables_are_read_once(spark, small_dir):
    tables = {name: read_table(spark, small_dir, name) for name in ("show_list", "crm_campaigns")}
    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    met = shared_values(column_values(tables, columns))
    text = plan_text(met)
    assert text.count("FileScan") == len(tables) and "Join" not in text
    assert all(row.different <= row.covered and row.different <= row.used for row in met.collect())


def test_blank_and_repeated_values_count_as_rows_not_as_values(spark):
    # Made-up tables: one column without a value, one value in both columns of a table.
    left = spark.createDataFrame([("a", None), ("a", " "), ("B ", None)], "x string, nothing string")
    right = spark.createDataFrame([("A", "a"), ("b", "c")], "k string, other string")
    found = find_join_keys({"left": left, "right": right}).collect()
    assert {tuple(r) for r in found} == {("left", "x", "right", "k", 1.0, 1.0)}
