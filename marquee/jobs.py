"""Runnable jobs: each takes a SparkSession and the folder of input tables.

A job opens a migration run over ``{data_dir}/{table}.parquet``, runs the
stages it needs (staging their outputs under the session's checkpoint
folder) and returns the result as a DataFrame.  Stage logic lives in
``marquee.plans``; these functions only wire inputs, stages and exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import campaigns, contacts, crm_sync, estimates, handover, loading, matching, models, next_export, orders, overlap, purchases, repairs, reports
from marquee.operators.join_keys import find_join_keys as _find_join_keys
from marquee.plans.run import MigrationRun
from marquee.sources.csv_files import csv_export, csv_load, csv_load_headerless
from marquee.sources.schemas import (
    CONTACT_COLUMNS,
    RAW_SALES_SCHEMA,
)
from marquee.sources.staging import new_work_dir
from marquee.sources.tables import INPUT_TABLES, MigrationInputs, read_table
from marquee.streaming.contacts import ContactTable
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _run(spark: SparkSession, data_dir: str, **kwargs) -> MigrationRun:
    return MigrationRun.open(spark, data_dir, **kwargs)


# Stage 1 ----------------------------------------------------------------------
def load_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed export lines; rejected lines are quarantined with reasons."""
    return _run(spark, data_dir).loaded()


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).rejects()


def number_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.number_lines(read_table(spark, data_dir, "ticket_sales"))


def clean_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).cleaned()


def repair_ticket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.repair_labels(read_table(spark, data_dir, "ticket_sales"),
                                 read_table(spark, data_dir, "label_rules"))


def classify_ticket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.classify_labels(read_table(spark, data_dir, "ticket_sales"),
                                   read_table(spark, data_dir, "label_rules"))


def unmapped_ticket_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.unmapped_ticket_types(read_table(spark, data_dir, "ticket_sales"),
                                         read_table(spark, data_dir, "label_rules"))


def ticket_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.ticket_type_counts(read_table(spark, data_dir, "ticket_sales"),
                                      read_table(spark, data_dir, "label_rules"))


def csv_round_trip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV in the project's dialect and read it back by position."""
    run = _run(spark, data_dir)
    path = run.export_path("ticket_sales_csv")
    csv_export(run.inputs.ticket_sales.select(*RAW_SALES_SCHEMA.fieldNames()), path, header=True)
    return csv_load(spark, path, RAW_SALES_SCHEMA, header=True)


# Stage 2 ----------------------------------------------------------------------
def golden_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).golden_contacts()


def contact_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_name_candidates(_run(spark, data_dir).facts())


def latest_address_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.latest_address(_run(spark, data_dir).facts())


def latest_phone_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.latest_phone(_run(spark, data_dir).facts())


def rows_at_latest_address_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.rows_at_latest_address_date(_run(spark, data_dir).facts())


def email_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.email_spelling_variants(_run(spark, data_dir).facts())


def last_attended_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.last_attended(_run(spark, data_dir).facts())


def fill_placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.fill_placeholder_names(read_table(spark, data_dir, "extra_contacts"))


def dedupe_extra_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).extra_contacts()


def extra_list_new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return contacts.extra_list_new_contacts(run.extra_contacts(), run.golden_contacts())


def merge_extra_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).merged_contacts()


def attach_crm_contact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).contacts_with_ids()


def link_contacts_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).linked_sales()


CONTACT_FILE_ORDER = ["first_name", "last_name", "email", *CONTACT_COLUMNS[3:]]
CONTACT_FILE_SCHEMA = StructType([StructField(c, StringType(), True) for c in CONTACT_FILE_ORDER])


def contact_upload_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged contacts as a headerless CSV folder and return the file read back."""
    run = _run(spark, data_dir)
    path = run.export_path("contacts_csv")
    csv_export(run.merged_contacts().select(*CONTACT_FILE_ORDER), path, header=False)
    return csv_load_headerless(spark, path, CONTACT_FILE_SCHEMA)


def contact_crm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return contacts.contact_crm_coverage(run.merged_contacts(), run.inputs.crm_contacts)


def duplicate_crm_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.duplicate_crm_emails(read_table(spark, data_dir, "crm_contacts"))


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return contacts.population_counts(run.inputs.ticket_sales, run.merged_contacts(), run.inputs.crm_contacts)


def crm_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return contacts.crm_name_mismatches(run.merged_contacts(), run.inputs.crm_contacts)


# Stage 3 ----------------------------------------------------------------------
def rekey_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new event numbers; the lines are staged with them beside it."""
    run = _run(spark, data_dir)
    run.rekeyed_lines()
    return run.event_keys()


def repair_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return campaigns.repair_show_ids(run.inputs.show_list, run.event_keys())


def fix_campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).campaign_lookup()


def resolve_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return campaigns.resolve_campaign_ids(run.inputs.show_list, run.inputs.crm_campaigns)


def build_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).sales_campaigns()


CHILD_CAMPAIGN_SCHEMA = StructType(
    [StructField("id", LongType(), True)]
    + [StructField(c, StringType(), True) for c in (
        "parent_name", "show_date", "child_name", "parent_campaign_id", "parent_campaign_name",
        "parent_start_date", "parent_end_date", "parent_venue")]
)


def child_campaign_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the performances to create, with their production's record, and read the file back."""
    run = _run(spark, data_dir)
    path = run.export_path("child_campaigns_csv")
    campaigns.export_child_campaigns(
        campaigns.child_campaign_rows(run.inputs.show_list, run.inputs.crm_campaigns), path
    )
    return csv_load_headerless(spark, path, CHILD_CAMPAIGN_SCHEMA)


MEMBER_SCHEMA = StructType([StructField("campaign_id", StringType(), True),
                            StructField("contact_id", StringType(), True)])


def campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct (campaign, contact) pairs as a headerless CSV folder and read it back."""
    run = _run(spark, data_dir)
    path = run.export_path("campaign_members_csv")
    csv_export(campaigns.campaign_members(run.line_links()), path)
    return csv_load_headerless(spark, path, MEMBER_SCHEMA)


def event_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return campaigns.event_join_cardinality(run.facts(), run.event_keys())


def show_join_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return campaigns.show_join_key_comparison(run.inputs.show_list, run.event_keys())


def campaign_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_hierarchy_check(read_table(spark, data_dir, "show_list"),
                                              read_table(spark, data_dir, "crm_campaigns"))


# Stages 4 and 5 -----------------------------------------------------------------
def order_grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_grain_comparison(_run(spark, data_dir).order_lines())


def build_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).opportunities()


OPPORTUNITY_FILE_SCHEMA = StructType([
    StructField("AccountId", StringType(), True),
    StructField("OrderID", LongType(), True),
    StructField("CampaignId", StringType(), True),
    StructField("Amount", DecimalType(12, 2), True),
    StructField("Date", StringType(), True),
    StructField("Description", StringType(), True),
    StructField("Name", StringType(), True),
    StructField("stage_name", StringType(), True),
    StructField("RecordTypeID", StringType(), True),
])


def opportunity_upload_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged opportunities with the CRM's labels and return the file read back."""
    run = _run(spark, data_dir)
    path = run.export_path("opportunities_csv")
    orders.export_opportunities(run.opportunities(), path)
    return csv_load(spark, path, OPPORTUNITY_FILE_SCHEMA, header=True)


def reconcile_tickets_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return orders.reconcile_tickets_by_campaign(run.sales_campaigns(), run.inputs.crm_tickets)


def sales_without_crm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return orders.sales_without_crm_ids(run.line_links())


# Reports ------------------------------------------------------------------------
def distinct_buyers_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_buyers_per_show(_run(spark, data_dir).facts())


def show_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.show_attendance_summary(run.facts(), run.event_keys())


def production_revenue_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.production_revenue_by_class(_run(spark, data_dir).facts(with_class=True))


def buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_history(_run(spark, data_dir).facts())


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_buyers(_run(spark, data_dir).facts())


def household_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.household_rollup(run.facts(), run.inputs.crm_contacts)


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.address_history(_run(spark, data_dir).facts())


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_distribution(_run(spark, data_dir).facts())


def refund_lines_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.refund_lines_by_show(_run(spark, data_dir).facts())


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_sales_lines(read_table(spark, data_dir, "ticket_sales"))


def crm_ticket_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crm_ticket_duplicates(read_table(spark, data_dir, "crm_tickets"))


def late_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_sales_lines(read_table(spark, data_dir, "ticket_sales"))


# Estimates and samples ------------------------------------------------------------
def approx_distinct_buyers_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_by_show(_run(spark, data_dir).facts())


def approx_amount_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_amount_quantiles_by_class(_run(spark, data_dir).facts(with_class=True))


def approx_top_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_emails(_run(spark, data_dir).facts())


def sample_sales_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sample_sales_by_show(_run(spark, data_dir).facts())


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.household_components(_run(spark, data_dir).facts())


# Learned helpers ------------------------------------------------------------------
def ticket_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ticket_label_classifier(read_table(spark, data_dir, "ticket_sales"),
                                          read_table(spark, data_dir, "label_rules"))


def repeat_buyer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.repeat_buyer_propensity(_run(spark, data_dir).facts())


def incremental_contact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact table from lines up to the median line number, then merge the rest."""
    sales = read_table(spark, data_dir, "ticket_sales")
    cutoff = sales.agg(F.percentile_approx("line_no", 0.5, 10_000)).first()[0]
    table = ContactTable(spark, new_work_dir(spark, "contact-table"))
    table.merge(sales.filter(F.col("line_no") <= cutoff), f"lines<={cutoff}")
    return table.merge(sales.filter(F.col("line_no") > cutoff), f"lines>{cutoff}")


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejects_by_reason(_run(spark, data_dir).rejects())


def campaign_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.campaign_ticket_totals(run.line_links())


def buyer_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_retention_by_year(_run(spark, data_dir).facts())


def productions_sharing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.productions_sharing_buyers(_run(spark, data_dir).facts())


# Keeping the CRM in step ------------------------------------------------------------
def reconcile_tickets_by_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and loaded tickets per order, from the CRM's returned opportunity file."""
    run = _run(spark, data_dir)
    return crm_sync.reconcile_tickets_by_opportunity(
        run.facts(), run.inputs.crm_contacts, read_table(spark, data_dir, "crm_opportunities"), run.inputs.crm_tickets
    )


def ticket_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket lines to load again and surplus CRM tickets to delete."""
    run = _run(spark, data_dir)
    return crm_sync.ticket_repair_plan(
        run.facts(with_class=True), read_table(spark, data_dir, "crm_opportunities"), run.inputs.crm_tickets
    )


def contact_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts to create and to update in the CRM, each written as an upload file."""
    run = _run(spark, data_dir)
    plan = run.stage("contact_sync_plan", lambda: crm_sync.contact_sync_plan(
        run.contacts_with_ids(), run.inputs.crm_contacts, read_table(spark, data_dir, "crm_contact_details")))
    csv_export(plan.filter("action = 'create'").drop("contact_id", "action"),
               run.export_path("contacts_to_create_csv"), header=True)
    csv_export(plan.filter("action = 'update'").drop("action"), run.export_path("contacts_to_update_csv"), header=True)
    return plan


def merge_duplicate_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts to merge away; the CRM's tickets are written with their new contact IDs."""
    run = _run(spark, data_dir)
    moves = run.stage("duplicate_contact_moves", lambda: crm_sync.duplicate_contact_moves(
        run.inputs.crm_contacts, read_table(spark, data_dir, "crm_contact_details"), run.inputs.crm_tickets))
    csv_export(crm_sync.move_tickets(run.inputs.crm_tickets, moves), run.export_path("moved_tickets_csv"), header=True)
    return moves


def migrate_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole migration over a folder of CSV files; returns the ticket records it wrote for upload."""
    return handover.migrate(MigrationRun(spark, MigrationInputs.from_csv(spark, data_dir)))


def migrate_next_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later half of the ticket lines as the next export, on top of the migrated earlier half."""
    inputs, work_dir = MigrationInputs.from_parquet(spark, data_dir), new_work_dir(spark, "next-export")
    numbered = loading.number_lines(inputs.ticket_sales)
    cutoff = numbered.filter(F.col("pkey") <= (inputs.ticket_sales.count() + 1) // 2).agg(F.max("line_no")).first()[0]
    migrated = F.col("line_no") <= F.lit(cutoff)
    next_export.migrate_export(inputs, inputs.ticket_sales.filter(migrated), "first", work_dir)
    changes = next_export.migrate_export(inputs, inputs.ticket_sales.filter(~migrated), "next", work_dir)
    return changes.select("order_no", "action", "tickets", "added", "amount", "description")


def address_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket line with the address its buyer had at the time of the sale."""
    return purchases.address_at_sale(_run(spark, data_dir).facts())


def unnumbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket lines without an order number, split into separate purchases."""
    return purchases.unnumbered_orders(_run(spark, data_dir).facts())


def contact_match_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts that bought nothing under their email, with the buyers they may be."""
    run = _run(spark, data_dir)
    details = read_table(spark, data_dir, "crm_contact_details")
    return run.stage("contact_matches", lambda: matching.match_contacts(run.golden_contacts(), run.inputs.crm_contacts, details))


def repair_ambiguous_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated shows with their events, told apart by title where a date has several."""
    run = _run(spark, data_dir)
    return repairs.repair_ambiguous_shows(run.inputs.show_list, run.event_keys())


def repair_unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket labels that no rule names, with the known label each most resembles."""
    return repairs.repair_unseen_labels(read_table(spark, data_dir, "ticket_sales"), read_table(spark, data_dir, "label_rules"))


def population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated buyers in common of any two shows or years; the summaries are stored first."""
    run = _run(spark, data_dir)
    return overlap.population_overlap(run.stage("buyer_summaries", lambda: overlap.summarise_buyers(run.facts())))


#: All tables that the ticketing system, people and the CRM hand over.
JOINABLE_TABLES = (*INPUT_TABLES, "crm_opportunities", "crm_contact_details", "hand_patches")


def find_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns by which the migration's tables can be joined."""
    return _find_join_keys({name: read_table(spark, data_dir, name) for name in JOINABLE_TABLES})
