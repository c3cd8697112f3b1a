"""Linking ticket lines to orders on their full grain."""

from __future__ import annotations

from marquee.plans.orders import GRAIN, link_lines_to_opportunities


def test_lines_without_contact_or_campaign_skip_the_join(spark):
    lines = spark.createDataFrame(
        [(1, "a", "c1", "k1", None, None), (2, "a", "c1", "k1", 5, "1/1/2020"), (3, None, None, "k1", None, None),
         (4, None, "c1", None, None, None), (5, "a", "c1", "k2", None, None)],
        "line_no bigint, account_id string, contact_id string, campaign_id string, legacy_order_id bigint, date string",
    )
    orders = spark.createDataFrame(
        [("c1", "k1", None, None, 7, "OP7"), ("c1", "k1", 5, "1/1/2020", 8, None), (None, None, None, None, 9, "OP9")],
        "contact_id string, campaign_id string, legacy_order_id bigint, date string, order_id bigint, opportunity_id string",
    )
    linked = link_lines_to_opportunities(lines, orders)
    assert linked.columns == ["line_no", "order_id", "opportunity_id", "account_id", *GRAIN]
    got = {row.line_no: (row.order_id, row.opportunity_id) for row in linked.collect()}
    assert got == {1: (7, "OP7"), 2: (8, None), 3: (None, None), 4: (None, None), 5: (None, None)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = linked.join(orders.select("order_id").limit(0), "order_id", "left_anti")._jdf.queryExecution().optimizedPlan().toString()
        join = next(line for line in plan.splitlines() if "LeftOuter" in line)
        assert "(contact_id" in join and "<=> _o_contact_id" not in join
        assert "isnotnull(contact_id" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
