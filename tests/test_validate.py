"""Lines judged by type and width."""

from __future__ import annotations

from marquee.functions.text import legacy_id
from marquee.operators.validate import enforce_schema


def test_reasons_are_gathered_only_for_lines_that_fail(spark):
    # Made-up lines.
    table = spark.createDataFrame([(1, "7", "ab"), (2, "x", "abcd"), (3, None, None), (4, "8", "abcd")], "n int, id string, name string")
    judged = enforce_schema(table, {"id": legacy_id}, {"name": 3})
    assert {row.n: row.reasons for row in judged.collect()} == {1: [], 2: ["id", "width:name"], 3: [], 4: ["width:name"]}
    assert "CASE WHEN" in judged.select("reasons")._jdf.queryExecution().optimizedPlan().toString().split("array_sort")[0]
