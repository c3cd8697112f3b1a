"""Stages 4 and 5: opportunities (orders), CRM links and ticket records.

Lines collapse to one opportunity per (contact, performance campaign, legacy
order ID, date); order ID 0 ("unknown") therefore never merges unrelated
buyers.  Opportunities are numbered 1..N with the dense, repeatable numbering
operator and staged before export, because the number leaves in the upload
file and comes back as the join key for the CRM's IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import MigrationConfig
from marquee.operators.numbering import number_by_ranges
from marquee.operators.quality import reconcile_counts
from marquee.plans.campaigns import BUILD_CAMPAIGNS_SQL, EVENT_TRIPLE, stamp_sales
from marquee.plans.contacts import LINK_CONTACTS_TO_SALES_SQL, link_contacts_to_sales
from marquee.plans.loading import SALES_KEYS_SQL, duck_recode
from marquee.sources.csv_files import csv_export_header

GRAIN = ["contact_id", "campaign_id", "legacy_order_id", "date"]

OPPORTUNITY_COLUMNS = [
    "account_id", "order_id", "campaign_id", "amount", "date", "description",
    "name", "stage_name", "record_type_id",
]
OPPORTUNITY_LABELS = [
    "AccountId", "OrderID", "CampaignId", "Amount", "Date", "Description",
    "Name", "stage_name", "RecordTypeID",
]
TICKET_COLUMNS = [
    "account_id", "contact_id", "opportunity_id", "campaign_id", "ticket_type",
    "date", "first_name", "last_name", "amount", "email",
]
TICKET_LABELS = [
    "AccountID", "ContactID", "OpportunityID", "CampaignID", "Ticket Type",
    "Date", "FirstName", "LastName", "Amount", "Email",
]


LINE_FACTS = ["legacy_order_id", "amount", "ticket_class", "date_attending", "date"]


def line_links(
    facts: DataFrame, contacts_with_ids: DataFrame, events: DataFrame, shows: DataFrame
) -> DataFrame:
    """Every line with its contact, CRM IDs, event and campaign, and the facts orders need.

    One shuffle join brings each line its contact (by email key); the event
    and campaign come through broadcast joins of the small event and show
    tables.  Orders, opportunity links and tickets all read this one table,
    so no later stage joins large tables on the line number.
    """
    linked = link_contacts_to_sales(
        facts.withColumn("date", F.col("date_key")), contacts_with_ids, keep=[*EVENT_TRIPLE, *LINE_FACTS]
    )
    # Orders and tickets need names and IDs; addresses and phones stay in the contact table.
    carried = ["email", "first_name", "last_name", "contact_id", "account_id", *LINE_FACTS]
    return stamp_sales(linked, events, shows, keep=carried)


def order_lines(links: DataFrame) -> DataFrame:
    """Every line with the columns orders are built from."""
    return links.select(
        "line_no", "legacy_order_id", "amount", "ticket_class", "date_attending", "date",
        "contact_id", "account_id", "campaign_id",
    )


def order_grain_comparison(lines: DataFrame) -> DataFrame:
    """Distinct groups under each candidate order grain; NULL counts as a value."""
    grains = {
        "campaign_order": ["campaign_id", "legacy_order_id"],
        "account_campaign_order_date": ["account_id", "campaign_id", "legacy_order_id", "date"],
        "contact_campaign_order_date": ["contact_id", "campaign_id", "legacy_order_id", "date"],
    }
    counts = lines.agg(
        *[F.count_distinct(F.struct(*cols)).alias(name) for name, cols in grains.items()]
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in grains)
    return counts.selectExpr(f"stack({len(grains)}, {stacked}) AS (grain, groups)")


def build_opportunities(lines: DataFrame, config: MigrationConfig = MigrationConfig()) -> DataFrame:
    """One numbered opportunity per order grain over lines with a contact and a campaign."""
    rep = F.min(F.struct("line_no", "amount", "ticket_class")).alias("_rep")
    aggs = [rep, F.max("account_id").alias("account_id")]
    if config.amount == "sum":
        aggs.append(F.sum("amount").cast("decimal(12,2)").alias("_sum"))
    groups = (
        lines.filter(F.col("contact_id").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy(*GRAIN)
        .agg(*aggs)
    )
    order = [
        F.col("contact_id").asc_nulls_first(),
        F.col("campaign_id").asc_nulls_first(),
        F.col("legacy_order_id").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
    ]
    numbered = number_by_ranges(groups, order, "order_id")
    amount = F.col("_sum") if config.amount == "sum" else F.col("_rep.amount")
    return numbered.select(
        "order_id",
        "legacy_order_id",
        "contact_id",
        "account_id",
        "campaign_id",
        amount.alias("amount"),
        "date",
        F.col("_rep.ticket_class").alias("description"),
        F.lit(config.opportunity_name).alias("name"),
        F.lit(config.opportunity_stage).alias("stage_name"),
        F.lit(config.opportunity_record_type).alias("record_type_id"),
    )


def export_opportunities(opportunities: DataFrame, path: str) -> None:
    """Write the upload file: header labels, quoted text, NULL as ``\\N``."""
    csv_export_header(opportunities, path, OPPORTUNITY_COLUMNS, OPPORTUNITY_LABELS)


def remap_accounts(df: DataFrame, remap: dict[str, str], column: str = "account_id") -> DataFrame:
    """Point account IDs at replacement accounts; other IDs are unchanged."""
    if not remap:
        return df
    mapping = F.create_map(*[F.lit(x) for kv in remap.items() for x in kv])
    return df.withColumn(column, F.coalesce(F.try_element_at(mapping, F.col(column)), F.col(column)))


def attach_opportunity_ids(
    opportunities: DataFrame, crm_opportunities: DataFrame, remap: dict[str, str] | None = None
) -> DataFrame:
    """Opportunities with the CRM's ID for their order number (NULL if none came back)."""
    returned = crm_opportunities.groupBy(F.col("order_id").alias("_oid")).agg(
        F.min("opportunity_id").alias("opportunity_id")
    )
    linked = opportunities.join(returned, F.col("order_id") == F.col("_oid"), "left").drop("_oid")
    return remap_accounts(linked, remap or {})


def unresolved_ids(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Rows that received no ID in any of ``id_cols``."""
    cond = None
    for c in id_cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return df.filter(cond)


def link_lines_to_opportunities(
    lines: DataFrame, opportunities: DataFrame, remap: dict[str, str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each line with the order number and CRM ID of the opportunity on its full grain.

    ``keep`` names further line columns to carry (the ticket record's).  Only
    lines with a contact and a campaign belong to an opportunity; the others
    take no part in the join, where they would all meet on a few keys.
    """
    o = opportunities.select(*[F.col(c).alias(f"_o_{c}") for c in GRAIN], "order_id", "opportunity_id")
    extra = [c for c in (keep or []) if c not in ("line_no", "account_id", *GRAIN)]
    columns = ["line_no", "order_id", "opportunity_id", "account_id", *GRAIN, *extra]
    lines = lines.select("line_no", "account_id", *GRAIN, *extra)
    linkable = F.col("contact_id").isNotNull() & F.col("campaign_id").isNotNull()
    same = (F.col("contact_id") == F.col("_o_contact_id")) & (F.col("campaign_id") == F.col("_o_campaign_id"))
    for c in GRAIN[2:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    linked = lines.filter(linkable).join(o, same, "left").select(columns)
    nothing = {c: F.lit(None).cast(o.schema[c].dataType) for c in ("order_id", "opportunity_id")}
    out = linked.unionByName(lines.filter(~linkable).withColumns(nothing))
    return remap_accounts(out, remap or {})


TICKET_SOURCE_COLUMNS = ["ticket_class", "date_attending", "amount", "first_name", "last_name", "email"]


def build_tickets(sales_opportunities: DataFrame) -> DataFrame:
    """One ticket record per line with every CRM link; quantity is not expanded.

    ``sales_opportunities`` is the line table with opportunity links and the
    ticket columns carried (``link_lines_to_opportunities`` with
    ``keep=TICKET_SOURCE_COLUMNS``), so this is a projection.
    """
    return sales_opportunities.select(
        "line_no", "account_id", "contact_id", "opportunity_id", "campaign_id",
        F.col("ticket_class").alias("ticket_type"), F.col("date_attending").alias("date"),
        "first_name", "last_name", "amount", "email",
    )


def export_tickets(tickets: DataFrame, path: str) -> None:
    csv_export_header(tickets, path, TICKET_COLUMNS, TICKET_LABELS)


def reconcile_tickets_by_campaign(sales_campaigns: DataFrame, crm_tickets: DataFrame) -> DataFrame:
    return reconcile_counts(sales_campaigns, crm_tickets, "campaign_id")


def sales_without_crm_ids(line_links: DataFrame) -> DataFrame:
    """Lines missing a CRM contact ID or a performance campaign ID."""
    return (
        line_links.filter(F.col("contact_id").isNull() | F.col("campaign_id").isNull())
        .select(
            "line_no",
            F.col("contact_id").isNull().alias("no_contact"),
            F.col("campaign_id").isNull().alias("no_campaign"),
        )
    )


# Oracle SQL (DuckDB dialect) over the input tables registered as views.
_ORDER_LINES_CTE = f"""
s AS (SELECT *, {duck_recode('ticket_type')} AS ticket_class FROM ({SALES_KEYS_SQL})),
lk AS ({LINK_CONTACTS_TO_SALES_SQL}),
bc AS ({BUILD_CAMPAIGNS_SQL}),
ol AS (SELECT s.line_no, s.legacy_order_id, s.amount, s.ticket_class, s.date_attending, s.date_key AS date,
              lk.contact_id, lk.account_id, bc.campaign_id
       FROM s JOIN lk USING (line_no) JOIN bc USING (line_no))"""

ORDER_GRAIN_COMPARISON_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT 'campaign_order' AS grain, (SELECT count(*) FROM (SELECT DISTINCT campaign_id, legacy_order_id FROM ol))
  AS groups
UNION ALL SELECT 'account_campaign_order_date',
  (SELECT count(*) FROM (SELECT DISTINCT account_id, campaign_id, legacy_order_id, date FROM ol))
UNION ALL SELECT 'contact_campaign_order_date',
  (SELECT count(*) FROM (SELECT DISTINCT contact_id, campaign_id, legacy_order_id, date FROM ol))
"""

_OPPS_CTE = f"""{_ORDER_LINES_CTE},
g AS (SELECT contact_id, campaign_id, legacy_order_id, date, min(line_no) AS first_line, max(account_id) AS account_id
      FROM ol WHERE contact_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL),
opp AS (SELECT row_number() OVER (ORDER BY g.contact_id NULLS FIRST, g.campaign_id NULLS FIRST,
                                   g.legacy_order_id NULLS FIRST, g.date NULLS FIRST) AS order_id,
               g.legacy_order_id, g.contact_id, g.account_id, g.campaign_id, r.amount, g.date,
               r.ticket_class AS description, 'Ticket Sale' AS name, 'Closed' AS stage_name,
               'RT00000000000OPPTY' AS record_type_id
        FROM g JOIN ol r ON r.line_no = g.first_line)"""

BUILD_OPPORTUNITIES_SQL = f"WITH {_OPPS_CTE} SELECT * FROM opp"

OPPORTUNITY_UPLOAD_FILE_SQL = f"""
WITH {_OPPS_CTE}
SELECT account_id AS AccountId, order_id AS OrderID, campaign_id AS CampaignId, amount AS Amount,
       date AS Date, description AS Description, name AS Name, stage_name, record_type_id AS RecordTypeID
FROM opp
"""

RECONCILE_TICKETS_BY_CAMPAIGN_SQL = f"""
WITH e AS (SELECT campaign_id, count(*) AS n FROM ({BUILD_CAMPAIGNS_SQL}) GROUP BY ALL),
l AS (SELECT campaign_id, count(*) AS n FROM crm_tickets GROUP BY ALL)
SELECT coalesce(e.campaign_id, l.campaign_id) AS campaign_id, coalesce(e.n, 0) AS expected,
       coalesce(l.n, 0) AS loaded, coalesce(l.n, 0) - coalesce(e.n, 0) AS difference
FROM e FULL OUTER JOIN l ON e.campaign_id IS NOT DISTINCT FROM l.campaign_id
"""

SALES_WITHOUT_CRM_IDS_SQL = f"""
WITH lk AS ({LINK_CONTACTS_TO_SALES_SQL}), bc AS ({BUILD_CAMPAIGNS_SQL})
SELECT line_no, lk.contact_id IS NULL AS no_contact, bc.campaign_id IS NULL AS no_campaign
FROM lk JOIN bc USING (line_no) WHERE lk.contact_id IS NULL OR bc.campaign_id IS NULL
"""

CAMPAIGN_MEMBERS_SQL = f"""
WITH lk AS ({LINK_CONTACTS_TO_SALES_SQL}), bc AS ({BUILD_CAMPAIGNS_SQL})
SELECT DISTINCT bc.campaign_id, lk.contact_id FROM lk JOIN bc USING (line_no)
WHERE bc.campaign_id IS NOT NULL AND lk.contact_id IS NOT NULL
"""
