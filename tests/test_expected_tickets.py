"""Orders are looked up by email without gathering those that have none."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans.crm_sync import expected_by_buyer


def test_numbered_orders_do_not_meet_in_one_task(spark):
    # Made-up orders: most have a number, a few only a buyer.
    facts = spark.range(2000).select(
        F.when(F.col("id") % 100 > 0, F.col("id")).alias("legacy_order_id"),
        F.concat(F.lit("b"), F.col("id").cast("string"), F.lit("@example.com")).alias("email_key"),
        F.lit("2020-01-01").cast("date").alias("attend_date"),
    )
    crm = spark.createDataFrame([("c1", "a1", "b100@example.com")], "contact_id string, account_id string, email string")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        found = expected_by_buyer(facts, crm).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 2000 and sum(row.expected for row in found) == 2000
    assert [row.account_id for row in found if row.email == "b100@example.com"] == ["a1"]
    tasks = [row.task for row in found]
    assert max(map(tasks.count, set(tasks))) < 1000
