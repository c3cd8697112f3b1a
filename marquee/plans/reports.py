"""Reports over the ticket export: shows, buyers, households, orders and export quality.

Every report reads the lines with the typed helpers of ``loading.sales_facts``
and aggregates with map-side partial aggregation; per-email and per-show
tables are pre-aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import is_present, match_key, sale_time
from marquee.operators.graph import hub_components
from marquee.operators.numbering import value_buckets
from marquee.operators.quality import identical_groups
from marquee.operators.sequences import number_runs
from marquee.plans.campaigns import BUILD_CAMPAIGNS_SQL, EVENT_TRIPLE, _EVENTS_CTE, _triple_join
from marquee.plans.contacts import LINK_CONTACTS_TO_SALES_SQL
from marquee.plans.loading import SALES_KEYS_SQL, SALES_REJECTS_SQL, duck_recode
from marquee.sources.schemas import ADDRESS_COLUMNS, SALES_TEXT_COLUMNS

SHOW = ["event_key", "date_key"]


def _money(c: str = "amount") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def _show_cols() -> list[F.Column]:
    return [F.col("event_key").alias("event_name"), F.col("date_key").alias("date_attending")]


def distinct_buyers_per_show(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_show_cols()).agg(
        F.count_distinct("email_key").alias("buyers"), F.count(F.lit(1)).alias("lines")
    )


def show_attendance_summary(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Per re-keyed event: tickets, distinct buyers, checked-in tickets and money."""
    lines = _triple_join(
        facts.select(*EVENT_TRIPLE, "email_key", "attendee_status", "amount"), events
    )
    return lines.groupBy(F.col("new_event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("email_key").alias("buyers"),
        F.count(F.when(match_key("attendee_status") == "checked in", 1)).alias("checked_in"),
        _money().alias("amount"),
    )


def production_revenue_by_class(facts: DataFrame) -> DataFrame:
    """Tickets and money per production title and recoded ticket type (needs ``ticket_class``)."""
    return facts.groupBy(
        F.col("event_key").alias("title"), F.col("ticket_class").alias("ticket_type")
    ).agg(F.count(F.lit(1)).alias("tickets"), _money().alias("amount"))


def buyer_history(facts: DataFrame) -> DataFrame:
    """Per buyer email: first and last show dates, shows, orders, tickets and money."""
    real_order = F.when(F.col("legacy_order_id") != 0, F.col("legacy_order_id"))
    return (
        facts.filter(F.col("email_key").isNotNull())
        .groupBy(F.col("email_key").alias("email"))
        .agg(
            F.min("attend_date").alias("first_date"),
            F.max("attend_date").alias("last_date"),
            F.count_distinct(F.struct(*SHOW)).alias("shows"),
            F.count_distinct(real_order).alias("orders"),
            F.count(F.lit(1)).alias("tickets"),
            _money().alias("amount"),
        )
    )


def repeat_buyers(facts: DataFrame) -> DataFrame:
    """Emails with tickets for two or more distinct production titles."""
    return (
        facts.filter(F.col("email_key").isNotNull() & F.col("event_key").isNotNull())
        .groupBy(F.col("email_key").alias("email"))
        .agg(F.count_distinct("event_key").alias("productions"))
        .filter(F.col("productions") >= 2)
    )


def household_rollup(facts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Per CRM account: its contacts, and the tickets and money of their emails.

    Lines are aggregated per email first, so the join is between per-email
    totals and the account's distinct email keys, never between raw lines.
    """
    crm = crm_contacts.filter(F.col("account_id").isNotNull()).withColumn(
        "_k", F.nullif(match_key("email"), F.lit(""))
    )
    members = crm.groupBy("account_id").agg(F.count(F.lit(1)).alias("contacts"))
    account_keys = crm.filter(F.col("_k").isNotNull()).select("account_id", "_k").distinct()
    per_email = (
        facts.filter(F.col("email_key").isNotNull())
        .groupBy(F.col("email_key").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_t"), F.sum("amount").alias("_a"))
    )
    totals = account_keys.join(per_email, "_k").groupBy("account_id").agg(
        F.sum("_t").alias("_t"), F.sum("_a").alias("_a")
    )
    return members.join(totals, "account_id", "left").select(
        "account_id",
        "contacts",
        F.coalesce("_t", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("_a", F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


def address_history(facts: DataFrame) -> DataFrame:
    """Each email's addresses as dated spells, one row per change, in attendance order.

    Spells are runs of equal addresses (``operators.sequences.number_runs``),
    so an email with a very large number of lines is never one task.
    """
    lines = facts.filter(
        F.col("email_key").isNotNull() & is_present("address_line_1") & F.col("attend_date").isNotNull()
    )
    address = F.struct(*[match_key(c).alias(c) for c in ADDRESS_COLUMNS])
    lines = lines.select("email_key", "attend_date", "line_no", *ADDRESS_COLUMNS)
    spells = number_runs(lines, "email_key", ["attend_date", "line_no"], address, "spell")
    first = F.struct("attend_date", "line_no", *ADDRESS_COLUMNS)
    return (
        spells.groupBy(F.col("email_key").alias("email"), "spell")
        .agg(F.min(first).alias("_first"), F.max("attend_date").alias("valid_to"))
        .select(
            "email",
            "spell",
            *[F.col(f"_first.{c}").alias(c) for c in ADDRESS_COLUMNS],
            F.col("_first.attend_date").alias("valid_from"),
            "valid_to",
        )
    )


def order_size_distribution(facts: DataFrame) -> DataFrame:
    """Orders by number of lines, over (email, legacy order ID) with a real order ID."""
    orders = (
        facts.filter(
            F.col("email_key").isNotNull()
            & F.col("legacy_order_id").isNotNull()
            & (F.col("legacy_order_id") != 0)
        )
        .groupBy("email_key", "legacy_order_id")
        .agg(F.count(F.lit(1)).alias("tickets_per_order"))
    )
    return orders.groupBy("tickets_per_order").agg(F.count(F.lit(1)).alias("orders"))


def refund_lines_by_show(facts: DataFrame) -> DataFrame:
    """Lines with a negative amount, and their sum, per show."""
    return (
        facts.filter(F.col("amount") < 0)
        .groupBy(*_show_cols())
        .agg(F.count(F.lit(1)).alias("refunds"), _money().alias("refunded"))
    )


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines equal in all 38 fields, with their line numbers."""
    return identical_groups(
        sales.select("line_no", *SALES_TEXT_COLUMNS), "line_no", [], "first_line_no", "lines", "line_nos"
    )


def crm_ticket_duplicates(crm_tickets: DataFrame) -> DataFrame:
    """Groups of CRM tickets equal in everything but record ID and auto-number."""
    return identical_groups(crm_tickets, "ticket_id", ["name"], "first_ticket_id", "copies", "ticket_ids")


def late_sales_lines(sales: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Lines whose sale time is before the latest sale time of any earlier line.

    The running maximum over line order is computed per line-number bucket
    and completed with the maximum of all earlier buckets, taken from the
    small table of bucket maxima, so no step needs a single global window.
    """
    timed = sales.select("line_no", sale_time("sale_date").alias("sale_time")).filter(
        F.col("sale_time").isNotNull()
    )
    bucketed, _ = value_buckets(timed, "line_no", rows_per_bucket)
    bucket_max = bucketed.groupBy("_bucket").agg(F.max("sale_time").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket (about N / rows_per_bucket rows): bounded, broadcast.
    carried = F.broadcast(bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_carry")))
    within = Window.partitionBy("_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    marked = bucketed.join(carried, "_bucket").withColumn(
        "_high", F.greatest(F.col("_carry"), F.max("sale_time").over(within))
    )
    return marked.filter(F.col("sale_time") < F.col("_high")).select(
        "line_no",
        "sale_time",
        F.timestamp_diff("MINUTE", F.col("sale_time"), F.col("_high")).cast("bigint").alias("lag_minutes"),
    )


# Oracle SQL (DuckDB dialect) over the input tables registered as views.
_S = f"s AS ({SALES_KEYS_SQL})"

DISTINCT_BUYERS_PER_SHOW_SQL = f"""
WITH {_S}
SELECT event_key AS event_name, date_key AS date_attending, count(DISTINCT email_key) AS buyers,
       count(*) AS lines FROM s GROUP BY ALL
"""

SHOW_ATTENDANCE_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE}
SELECT ev.event_id, count(*) AS tickets, count(DISTINCT s.email_key) AS buyers,
       count(*) FILTER (WHERE lower(rtrim(s.attendee_status)) = 'checked in') AS checked_in,
       coalesce(sum(s.amount), 0)::DECIMAL(22,2) AS amount
FROM s LEFT JOIN ev ON s.event_key IS NOT DISTINCT FROM ev.event_name
                   AND s.date_key IS NOT DISTINCT FROM ev.date_attending
                   AND s.legacy_event_id IS NOT DISTINCT FROM ev.legacy_event_id
GROUP BY ev.event_id
"""

PRODUCTION_REVENUE_BY_CLASS_SQL = f"""
WITH {_S}
SELECT event_key AS title, {duck_recode('ticket_type')} AS ticket_type, count(*) AS tickets,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM s GROUP BY ALL
"""

BUYER_HISTORY_SQL = f"""
WITH {_S}
SELECT email_key AS email, min(attend_date) AS first_date, max(attend_date) AS last_date,
       count(DISTINCT (event_key, date_key)) AS shows,
       count(DISTINCT CASE WHEN legacy_order_id <> 0 THEN legacy_order_id END) AS orders,
       count(*) AS tickets, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM s WHERE email_key IS NOT NULL GROUP BY ALL
"""

REPEAT_BUYERS_SQL = f"""
WITH {_S}
SELECT email_key AS email, count(DISTINCT event_key) AS productions FROM s
WHERE email_key IS NOT NULL AND event_key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT event_key) >= 2
"""

HOUSEHOLD_ROLLUP_SQL = f"""
WITH {_S},
acc AS (SELECT account_id, count(*) AS contacts FROM crm_contacts WHERE account_id IS NOT NULL GROUP BY ALL),
ak AS (SELECT DISTINCT account_id, nullif(lower(rtrim(email)), '') AS k FROM crm_contacts
       WHERE account_id IS NOT NULL AND nullif(lower(rtrim(email)), '') IS NOT NULL),
t AS (SELECT ak.account_id, count(*) AS tickets, sum(s.amount) AS amount
      FROM ak JOIN s ON s.email_key = ak.k GROUP BY ALL)
SELECT acc.account_id, acc.contacts, coalesce(t.tickets, 0) AS tickets,
       coalesce(t.amount, 0)::DECIMAL(22,2) AS amount
FROM acc LEFT JOIN t USING (account_id)
"""

ADDRESS_HISTORY_SQL = f"""
WITH {_S},
l AS (SELECT *, (lower(rtrim(address_line_1)), lower(rtrim(address_line_2)), lower(rtrim(city)),
                 lower(rtrim(state)), lower(rtrim(zip))) AS a
      FROM s WHERE email_key IS NOT NULL AND address_line_1 IS NOT NULL AND trim(address_line_1) <> ''
                AND attend_date IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(a) OVER w IS NOT DISTINCT FROM a THEN 0 ELSE 1 END AS new_spell
      FROM l WINDOW w AS (PARTITION BY email_key ORDER BY attend_date, line_no)),
g AS (SELECT *, sum(new_spell) OVER (PARTITION BY email_key ORDER BY attend_date, line_no
                                     ROWS UNBOUNDED PRECEDING)::INT AS spell FROM f)
SELECT email_key AS email, spell,
       arg_min(address_line_1, (attend_date, line_no)) AS address_line_1,
       arg_min(address_line_2, (attend_date, line_no)) AS address_line_2,
       arg_min(city, (attend_date, line_no)) AS city,
       arg_min(state, (attend_date, line_no)) AS state,
       arg_min(zip, (attend_date, line_no)) AS zip,
       min(attend_date) AS valid_from, max(attend_date) AS valid_to
FROM g GROUP BY email_key, spell
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH {_S},
o AS (SELECT email_key, legacy_order_id, count(*) AS n FROM s
      WHERE email_key IS NOT NULL AND legacy_order_id IS NOT NULL AND legacy_order_id <> 0 GROUP BY ALL)
SELECT n AS tickets_per_order, count(*) AS orders FROM o GROUP BY ALL
"""

REFUND_LINES_BY_SHOW_SQL = f"""
WITH {_S}
SELECT event_key AS event_name, date_key AS date_attending, count(*) AS refunds,
       sum(amount)::DECIMAL(22,2) AS refunded
FROM s WHERE amount < 0 GROUP BY ALL
"""

DUPLICATE_SALES_LINES_SQL = f"""
SELECT min(line_no) AS first_line_no, count(*) AS lines, list_sort(list(line_no)) AS line_nos
FROM ticket_sales GROUP BY {", ".join(SALES_TEXT_COLUMNS)} HAVING count(*) >= 2
"""

CRM_TICKET_DUPLICATES_SQL = """
SELECT min(ticket_id) AS first_ticket_id, count(*) AS copies, list_sort(list(ticket_id)) AS ticket_ids
FROM crm_tickets GROUP BY processing_fees, campaign_id, contact_id, opportunity_id, email, first_name,
     last_name, price, ticket_type HAVING count(*) >= 2
"""

LATE_SALES_LINES_SQL = """
WITH t AS (SELECT line_no,
                  CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                       THEN try_strptime(sale_date, '%m/%d/%Y %H:%M') END AS sale_time
           FROM ticket_sales),
h AS (SELECT line_no, sale_time, max(sale_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING) AS high
      FROM t WHERE sale_time IS NOT NULL)
SELECT line_no, sale_time, date_diff('minute', sale_time, high)::BIGINT AS lag_minutes
FROM h WHERE sale_time < high
"""


def household_components(facts: DataFrame) -> DataFrame:
    """Emails grouped into households: connected through shared (address line 1, zip)."""
    keyed = facts.filter(F.col("email_key").isNotNull())
    has_address = is_present("address_line_1") & is_present("zip")
    memberships = keyed.filter(has_address).select(
        F.col("email_key").alias("node"),
        F.struct(match_key("address_line_1").alias("a"), match_key("zip").alias("z")).alias("hub"),
    )
    labels = hub_components(keyed.select(F.col("email_key").alias("node")), memberships)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("email"), F.col("component").alias("household"), "members"
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Quarantined lines per rejection reason, for the owners of the export."""
    return (
        rejects.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def campaign_ticket_totals(line_links: DataFrame) -> DataFrame:
    """Per performance campaign (NULL for lines without one): tickets, distinct contacts and money."""
    return line_links.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("contact_id").alias("contacts"),
        _money().alias("amount"),
    )


def buyer_retention_by_year(facts: DataFrame) -> DataFrame:
    """How many buyers of each first year come back in each later year, and their share."""
    years = (
        facts.filter(F.col("email_key").isNotNull() & F.col("attend_date").isNotNull())
        .groupBy("email_key")
        .agg(F.collect_set(F.year("attend_date")).alias("_years"))
        .select(F.array_min("_years").alias("first_year"), F.explode("_years").alias("year"))
    )
    counts = years.groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("buyers"))
    # Everyone attends in their first year, so that row holds the size of the whole group.
    first = counts.filter("year = first_year").select("first_year", F.col("buyers").alias("_all"))
    return counts.join(first, "first_year").select(
        "first_year", "year", "buyers", (F.col("buyers") / F.col("_all")).alias("share")
    )


def productions_sharing_buyers(facts: DataFrame) -> DataFrame:
    """Pairs of productions with common buyers, and how much more often than by chance.

    Buyers with the same set of titles are counted together first, so the pairs
    made grow with the different sets of titles, not with the buyers.
    """
    sets = (
        facts.filter(F.col("email_key").isNotNull() & (F.col("event_key") != ""))
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_set("event_key")).alias("titles"))
        .groupBy("titles")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    buyers = sets.select(F.explode("titles").alias("title"), "n").groupBy("title").agg(F.sum("n").alias("buyers"))
    everyone = sets.agg(F.sum("n").alias("_all"))
    pairs = (
        sets.select("titles", "n", F.posexplode("titles").alias("_at", "title_a"))
        .select("title_a", "n", F.explode(F.expr("slice(titles, _at + 2, size(titles))")).alias("title_b"))
        .groupBy("title_a", "title_b")
        .agg(F.sum("n").alias("shared"))
    )
    return (
        pairs.join(buyers.select(F.col("title").alias("title_a"), F.col("buyers").alias("buyers_a")), "title_a")
        .join(buyers.select(F.col("title").alias("title_b"), F.col("buyers").alias("buyers_b")), "title_b")
        .join(F.broadcast(everyone))
        .select("title_a", "title_b", "buyers_a", "buyers_b", "shared",
                (F.col("shared").cast("double") * F.col("_all")
                 / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))
    )


BUYER_RETENTION_BY_YEAR_SQL = f"""
WITH {_S},
y AS (SELECT DISTINCT email_key, year(attend_date)::INT AS year FROM s
      WHERE email_key IS NOT NULL AND attend_date IS NOT NULL),
f AS (SELECT email_key, min(year) AS first_year FROM y GROUP BY ALL),
g AS (SELECT first_year, count(*) AS everyone FROM f GROUP BY ALL)
SELECT first_year, year, count(*) AS buyers, count(*) / any_value(everyone)::DOUBLE AS share
FROM y JOIN f USING (email_key) JOIN g USING (first_year) GROUP BY first_year, year
"""

PRODUCTIONS_SHARING_BUYERS_SQL = f"""
WITH {_S},
b AS (SELECT DISTINCT email_key, event_key AS title FROM s WHERE email_key IS NOT NULL AND event_key <> ''),
n AS (SELECT title, count(*) AS buyers FROM b GROUP BY ALL)
SELECT p.title_a, p.title_b, x.buyers AS buyers_a, y.buyers AS buyers_b, shared,
       shared::DOUBLE * (SELECT count(DISTINCT email_key) FROM b) / (x.buyers::DOUBLE * y.buyers) AS lift
FROM (SELECT a.title AS title_a, c.title AS title_b, count(*) AS shared
      FROM b a JOIN b c ON c.email_key = a.email_key AND a.title < c.title GROUP BY ALL) p
JOIN n x ON x.title = p.title_a JOIN n y ON y.title = p.title_b
"""

REJECTS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS lines
FROM (SELECT unnest(reasons) AS reason FROM ({SALES_REJECTS_SQL}))
GROUP BY ALL
"""

CAMPAIGN_TICKET_TOTALS_SQL = f"""
WITH {_S}, bc AS ({BUILD_CAMPAIGNS_SQL}), lk AS ({LINK_CONTACTS_TO_SALES_SQL})
SELECT bc.campaign_id, count(*) AS tickets, count(DISTINCT lk.contact_id) AS contacts,
       coalesce(sum(s.amount), 0)::DECIMAL(22,2) AS amount
FROM s JOIN bc USING (line_no) JOIN lk USING (line_no)
GROUP BY bc.campaign_id
"""
