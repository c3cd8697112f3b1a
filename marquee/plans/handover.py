"""The whole migration from the files handed over, through to the ticket upload.

Everything comes from files: the ticket export, the lists made by hand, what
the CRM exported and the orders it returned.  Corrections typed by hand are
applied first, so that corrected names take part in all matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import attendance_date, identity_key, match_key
from marquee.operators.merge import update_from
from marquee.plans import campaigns, contacts, orders
from marquee.plans.crm_sync import (
    ACCOUNT_BY_EMAIL_SQL,
    RETURNED_ORDERS_SQL,
    _duck_date,
    real_order,
    returned_orders,
)
from marquee.plans.loading import SALES_KEYS_SQL, duck_recode
from marquee.plans.run import MigrationRun
from marquee.sources.csv_files import csv_export

TICKET_FIELDS = ["ticket_class", "date_attending", "amount", "legacy_order_id", "attend_date", "event_key", "date"]
#: What the upload files say of a line; addresses and phones are in the contact file.
LINE_COLUMNS = [
    "line_no", "account_id", "contact_id", "campaign_id", "opportunity_id", "legacy_order_id", "date",
    *orders.TICKET_SOURCE_COLUMNS,
]


def patch_records(df: DataFrame, patches: DataFrame, record_type: str, key: str, fields: list[str]) -> DataFrame:
    """Set the patched ``fields`` of the records that hand patches name by ``key``.

    The patch with the highest number wins; patches of unknown records change nothing.
    """
    mine = patches.filter(F.col("record_type") == record_type).select(
        (identity_key("record_key") if key == "email" else F.col("record_key")).alias("_key"),
        "field", "new_value", "patch_id",
    )
    for field in fields:
        df = update_from(
            df, mine.filter(F.col("field") == field), {key: "_key"}, {field: "new_value"}, order=[-F.col("patch_id")]
        )
    return df


def campaign_of_show(show_list: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    """The performance campaign of each title and date: shows are named ``YYYY Title``."""
    shows = campaigns.resolve_campaign_ids(show_list, crm_campaigns)
    return (
        shows.filter(F.col("parent_name").rlike("^[0-9]{4} "))
        .groupBy(
            match_key(F.expr("substring(parent_name, 6)")).alias("_title"),
            attendance_date("show_date").alias("_date"),
        )
        .agg(F.min("child_campaign_id").alias("campaign_id"))
    )


def _order_key(number: Column, account: Column, date: Column) -> Column:
    """One text per order: its number, else account and date; NULL if it has neither number nor account."""
    by_account = F.concat(F.lit("account "), account, F.lit(" "), F.coalesce(date.cast("string"), F.lit("")))
    return F.coalesce(F.concat(F.lit("order "), number.cast("string")), by_account)


def migrate(run: MigrationRun) -> DataFrame:
    """Migrate the run's inputs: upload files of every kind, and one ticket record per export line."""
    inputs = run.inputs
    if inputs.crm_opportunities is None:
        raise ValueError("the CRM's returned opportunity file is needed to link tickets to orders")
    golden, crm_campaigns = run.golden_contacts(), inputs.crm_campaigns
    if inputs.hand_patches is not None:
        golden = patch_records(golden, inputs.hand_patches, "contact", "email", ["first_name", "last_name"])
        crm_campaigns = patch_records(crm_campaigns, inputs.hand_patches, "campaign", "campaign_id", ["name"])
    merged = run.stage("patched_contacts", lambda: contacts.attach_crm_contact_ids(
        contacts.merge_extra_contacts(golden, run.extra_contacts()), inputs.crm_contacts))
    shows = run.stage("show_campaigns", lambda: campaign_of_show(inputs.show_list, crm_campaigns))

    facts = run.facts(with_class=True).withColumn("date", F.col("date_key"))
    on_show = (F.col("event_key") == F.col("_title")) & (F.col("attend_date") == F.col("_date"))
    order_ids = (
        returned_orders(inputs.crm_opportunities)
        .groupBy(_order_key(F.col("order_no"), F.col("account_id"), F.col("date")).alias("_order"))
        .agg(F.min("opportunity_id").alias("opportunity_id"))
        .filter(F.col("_order").isNotNull())
    )
    of_line = _order_key(real_order(F.col("legacy_order_id")), F.col("account_id"), F.col("attend_date"))
    lines = run.stage("ticket_lines", lambda: (
        contacts.link_contacts_to_sales(facts, merged, keep=TICKET_FIELDS)
        .join(shows, on_show, "left")
        .join(order_ids, of_line == F.col("_order"), "left")
        .select(LINE_COLUMNS)
    ))

    csv_export(merged.drop("contact_id", "account_id"), run.export_path("contacts_csv"), header=True)
    csv_export(campaigns.campaign_members(lines), run.export_path("campaign_members_csv"))
    orders.export_opportunities(orders.build_opportunities(lines, run.config), run.export_path("opportunities_csv"))
    tickets = orders.build_tickets(lines)
    orders.export_tickets(tickets, run.export_path("tickets_csv"))
    run.stage("unlinked_lines", lambda: orders.unresolved_ids(
        lines.select("line_no", "contact_id", "campaign_id", "opportunity_id"),
        ["contact_id", "campaign_id", "opportunity_id"]))
    return tickets


# The same result as SQL (DuckDB dialect) over the input tables registered as views.
def _patched(record_type: str, key: str, field: str, old: str) -> str:
    return f"""coalesce((SELECT arg_max(new_value, patch_id) FROM hand_patches
        WHERE record_type = '{record_type}' AND field = '{field}' AND {key}), {old})"""


_EMAIL_KEY = "lower(rtrim(record_key)) = g0.email"
_USABLE = "({c} IS NOT NULL AND lower(rtrim({c})) NOT IN ('anonymous', 'unknown', ''))"

MIGRATE_FROM_FILES_SQL = f"""
WITH s AS (SELECT *, {duck_recode('ticket_type')} AS ticket_class FROM ({SALES_KEYS_SQL})),
g AS (SELECT g0.email, {_patched('contact', _EMAIL_KEY, 'first_name', 'g0.first_name')} AS first_name,
             {_patched('contact', _EMAIL_KEY, 'last_name', 'g0.last_name')} AS last_name
      FROM ({contacts.GOLDEN_CONTACTS_SQL}) g0),
e AS ({contacts.DEDUPE_EXTRA_CONTACTS_SQL}),
m AS (SELECT g.email,
             CASE WHEN {_USABLE.format(c='e.first_name')} THEN e.first_name ELSE g.first_name END AS first_name,
             CASE WHEN {_USABLE.format(c='e.last_name')} THEN e.last_name ELSE g.last_name END AS last_name
      FROM g LEFT JOIN e ON e.email = g.email),
ids AS ({ACCOUNT_BY_EMAIL_SQL}),
cid AS (SELECT nullif(lower(rtrim(email)), '') AS k, min(contact_id) AS contact_id FROM crm_contacts GROUP BY 1),
c AS (SELECT c0.campaign_id, c0.parent_id,
             {_patched('campaign', 'record_key = c0.campaign_id', 'name', 'c0.name')} AS name FROM crm_campaigns c0),
child AS (SELECT lower(rtrim(name)) AS n, min(campaign_id) AS id FROM c WHERE parent_id IS NOT NULL GROUP BY 1),
sh AS (SELECT lower(rtrim(substr(parent_name, 6))) AS title, {_duck_date('show_date')} AS d, min(child.id) AS id
       FROM show_list LEFT JOIN child ON child.n = lower(rtrim(child_name))
       WHERE regexp_matches(parent_name, '^[0-9]{{4}} ') GROUP BY ALL),
o AS (SELECT order_no, account_id, date, min(opportunity_id) AS id FROM ({RETURNED_ORDERS_SQL})
      WHERE order_no IS NOT NULL OR account_id IS NOT NULL GROUP BY ALL)
SELECT s.line_no, ids.account AS account_id, cid.contact_id, coalesce(o1.id, o2.id) AS opportunity_id,
       sh.id AS campaign_id, s.ticket_class AS ticket_type, s.date_attending AS date,
       CASE WHEN m.email IS NULL THEN s.first_name ELSE m.first_name END AS first_name,
       CASE WHEN m.email IS NULL THEN s.last_name ELSE m.last_name END AS last_name, s.amount, m.email
FROM s LEFT JOIN m ON m.email = s.email_key LEFT JOIN ids ON ids.k = s.email_key LEFT JOIN cid ON cid.k = s.email_key
LEFT JOIN sh ON sh.title = s.event_key AND sh.d = s.attend_date
LEFT JOIN o o1 ON o1.order_no = nullif(s.legacy_order_id, 0)
LEFT JOIN o o2 ON nullif(s.legacy_order_id, 0) IS NULL AND o2.order_no IS NULL AND o2.account_id = ids.account
              AND o2.date IS NOT DISTINCT FROM s.attend_date
"""
