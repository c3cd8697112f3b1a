"""What single ticket lines don't say: where their buyer lived, and which lines were bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import is_present, sale_instant, sale_time
from marquee.operators.sequences import carry_forward
from marquee.plans.loading import DUCK_SALE_TIME, FIRST_LINES_SQL, SALES_KEYS_SQL, without_repeats
from marquee.sources.schemas import ADDRESS_COLUMNS

#: Lines of one purchase follow each other within half an hour.  Sale times have no seconds.
PURCHASE_GAP = "30 minutes 1 second"


def address_at_sale(facts: DataFrame) -> DataFrame:
    """Each line with the address that its buyer had last given by the time of the sale.

    Lines are first reduced to one row per buyer and minute, over which the
    latest address is carried forward in buckets, so a buyer with a large share
    of all lines is never one task's work.  Lines without a buyer or a sale time
    have no address and take no part in the joins.
    """
    found = ["address_line_no", *ADDRESS_COLUMNS]
    timed = facts.withColumn("_time", sale_time("sale_date"))
    known = F.col("email_key").isNotNull() & F.col("_time").isNotNull()
    recorded = F.when(is_present("address_line_1"), F.struct(F.col("line_no").alias("address_line_no"), *ADDRESS_COLUMNS))
    times = timed.filter(known).groupBy("email_key", "_time").agg(F.min(recorded).alias("_recorded"))
    times = carry_forward(times, "email_key", "_time", F.col("_recorded"), "_address")
    times = times.filter("_address is not null").select("email_key", "_time", *[f"_address.{c}" for c in found])
    dated = timed.filter(known).select("line_no", "email_key", "_time").join(times, ["email_key", "_time"], "left")
    nothing = [F.lit(None).cast(dated.schema[c].dataType).alias(c) for c in found]
    return dated.select("line_no", *found).unionByName(timed.filter(~known).select("line_no", *nothing))


def unnumbered_orders(facts: DataFrame) -> DataFrame:
    """Lines without a usable order number, split into purchases.

    A purchase is a buyer's lines for one show, each at most half an hour after
    the one before.  Lines are counted by minute before sessions are formed, so
    a session's work is bounded by its minutes and not by its lines.
    """
    columns = ["email_key", "event_key", "attend_date", "amount", "sale_date"]
    unnumbered = facts.filter("coalesce(legacy_order_id, 0) = 0 and email_key is not null")
    lines = without_repeats(unnumbered, columns).withColumn("_time", sale_instant("sale_date")).filter("_time is not null")
    show = ["email_key", "event_key", "attend_date"]
    totals = lambda lines, tickets, amount: (
        F.min(lines).alias("first_line_no"), F.sum(tickets).alias("tickets"), F.sum(amount).alias("amount")
    )
    minutes = lines.groupBy(*show, "_time").agg(*totals("line_no", F.lit(1), "amount"))
    bought = minutes.groupBy(*show, F.session_window("_time", PURCHASE_GAP)).agg(*totals("first_line_no", "tickets", "amount"))
    return bought.select(
        "first_line_no",
        F.col("email_key").alias("email"),
        F.col("event_key").alias("event_name"),
        F.col("attend_date").alias("show_date"),
        "tickets",
        F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


# The same results as SQL (DuckDB dialect) over the input tables registered as views.
ADDRESS_AT_SALE_SQL = f"""
WITH s AS (SELECT *, {DUCK_SALE_TIME} AS sale_time FROM ({SALES_KEYS_SQL})),
a AS (SELECT * FROM s WHERE email_key IS NOT NULL AND sale_time IS NOT NULL AND trim(address_line_1) <> '')
SELECT s.line_no, a.line_no AS address_line_no, {", ".join(f"a.{c}" for c in ADDRESS_COLUMNS)}
FROM s LEFT JOIN a ON a.email_key = s.email_key AND a.sale_time <= s.sale_time
QUALIFY row_number() OVER (PARTITION BY s.line_no ORDER BY a.sale_time DESC NULLS LAST, a.line_no) = 1
"""

UNNUMBERED_ORDERS_SQL = f"""
WITH l AS (SELECT * FROM ({FIRST_LINES_SQL})
           WHERE coalesce(legacy_order_id, 0) = 0 AND email_key IS NOT NULL AND sale_time IS NOT NULL),
g AS (SELECT *, coalesce(sale_time - lag(sale_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
      FROM l WINDOW w AS (PARTITION BY email_key, event_key, attend_date ORDER BY sale_time, line_no)),
p AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY email_key, event_key, attend_date
             ORDER BY sale_time, line_no ROWS UNBOUNDED PRECEDING) AS purchase FROM g)
SELECT min(line_no) AS first_line_no, email_key AS email, event_key AS event_name, attend_date AS show_date,
       count(*) AS tickets, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM p GROUP BY email_key, event_key, attend_date, purchase
"""
