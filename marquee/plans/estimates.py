"""Dashboard estimates and audit samples over very large exports.

These answer within a stated error in bounded memory per group, using
Spark's built-in sketches, or draw a repeatable stratified sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.sampling import stratified_sample
from marquee.operators.sketches import approx_quantiles, heavy_hitters


def approx_distinct_buyers_by_show(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer emails per show; the set of shows is exact."""
    return facts.groupBy(
        F.col("event_key").alias("event_name"), F.col("date_key").alias("date_attending")
    ).agg(F.approx_count_distinct("email_key", rsd).alias("buyers_estimate"))


def approx_amount_quantiles_by_class(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive amounts per admission class."""
    paid = facts.filter(F.col("ticket_class").isNotNull() & (F.col("amount") > 0)).select(
        F.col("ticket_class").alias("ticket_type"), "amount"
    )
    return approx_quantiles(paid, ["ticket_type"], "amount", [0.5, 0.9, 0.99], accuracy).select(
        "ticket_type",
        F.col("q0").alias("p50"),
        F.col("q1").alias("p90"),
        F.col("q2").alias("p99"),
    )


def approx_top_emails(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Emails holding at least ``min_share`` of all lines, with estimated line counts."""
    return heavy_hitters(facts.select("email_key"), "email_key", min_share).select(
        F.col("email_key").alias("email"), F.col("estimate").alias("lines_estimate")
    )


def sample_sales_by_show(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each show's lines, at least one per show, repeatable by seed."""
    return stratified_sample(
        facts.select("line_no", "event_name", "date_attending", "event_key", "date_key"),
        ["event_key", "date_key"],
        "line_no",
        fraction,
        seed,
    ).select("line_no", "event_name", "date_attending")
