"""Every library query against SQL that states the same result, run by DuckDB.

Both engines read the same Parquet tables; rows are compared as multisets.
The queries run on the smallest scale and on the ``odd`` tables, which hold
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import marquee.jobs as jobs
from marquee.plans import campaigns, contacts, crm_sync, loading, next_export, orders, purchases, reports
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    ("load_ticket_sales", loading.LOAD_TICKET_SALES_SQL),
    ("sales_rejects", loading.SALES_REJECTS_SQL),
    ("number_sales_lines", loading.NUMBER_SALES_LINES_SQL),
    ("clean_ticket_sales", loading.CLEAN_TICKET_SALES_SQL),
    ("repair_ticket_labels", loading.REPAIR_TICKET_LABELS_SQL),
    ("classify_ticket_labels", loading.CLASSIFY_TICKET_LABELS_SQL),
    ("unmapped_ticket_types", loading.UNMAPPED_TICKET_TYPES_SQL),
    ("ticket_type_counts", loading.TICKET_TYPE_COUNTS_SQL),
    ("csv_round_trip_sales", loading.CSV_ROUND_TRIP_SALES_SQL),
    ("golden_contacts", contacts.GOLDEN_CONTACTS_SQL),
    ("contact_name_candidates", contacts.CONTACT_NAME_CANDIDATES_SQL),
    ("latest_address_per_email", contacts.LATEST_ADDRESS_PER_EMAIL_SQL),
    ("latest_phone_per_email", contacts.LATEST_PHONE_PER_EMAIL_SQL),
    ("rows_at_latest_address_date", contacts.ROWS_AT_LATEST_ADDRESS_DATE_SQL),
    ("email_spelling_variants", contacts.EMAIL_SPELLING_VARIANTS_SQL),
    ("last_attended_per_email", contacts.LAST_ATTENDED_PER_EMAIL_SQL),
    ("fill_placeholder_names", contacts.FILL_PLACEHOLDER_NAMES_SQL),
    ("dedupe_extra_contacts", contacts.DEDUPE_EXTRA_CONTACTS_SQL),
    ("extra_list_new_contacts", contacts.EXTRA_LIST_NEW_CONTACTS_SQL),
    ("merge_extra_contacts", contacts.MERGE_EXTRA_CONTACTS_SQL),
    ("attach_crm_contact_ids", contacts.ATTACH_CRM_CONTACT_IDS_SQL),
    ("link_contacts_to_sales", contacts.LINK_CONTACTS_TO_SALES_SQL),
    ("contact_upload_file", contacts.CONTACT_UPLOAD_FILE_SQL),
    ("contact_crm_coverage", contacts.CONTACT_CRM_COVERAGE_SQL),
    ("duplicate_crm_emails", contacts.DUPLICATE_CRM_EMAILS_SQL),
    ("population_counts", contacts.POPULATION_COUNTS_SQL),
    ("crm_name_mismatches", contacts.CRM_NAME_MISMATCHES_SQL),
    ("rekey_events", campaigns.REKEY_EVENTS_SQL),
    ("repair_show_ids", campaigns.REPAIR_SHOW_IDS_SQL),
    ("fix_campaign_dates", campaigns.FIX_CAMPAIGN_DATES_SQL),
    ("resolve_campaign_ids", campaigns.RESOLVE_CAMPAIGN_IDS_SQL),
    ("build_campaigns", campaigns.BUILD_CAMPAIGNS_SQL),
    ("child_campaign_upload", campaigns.CHILD_CAMPAIGN_UPLOAD_SQL),
    ("campaign_members", orders.CAMPAIGN_MEMBERS_SQL),
    ("event_join_cardinality", campaigns.EVENT_JOIN_CARDINALITY_SQL),
    ("show_join_key_comparison", campaigns.SHOW_JOIN_KEY_COMPARISON_SQL),
    ("campaign_hierarchy_check", campaigns.CAMPAIGN_HIERARCHY_CHECK_SQL),
    ("order_grain_comparison", orders.ORDER_GRAIN_COMPARISON_SQL),
    ("build_opportunities", orders.BUILD_OPPORTUNITIES_SQL),
    ("opportunity_upload_file", orders.OPPORTUNITY_UPLOAD_FILE_SQL),
    ("reconcile_tickets_by_campaign", orders.RECONCILE_TICKETS_BY_CAMPAIGN_SQL),
    ("sales_without_crm_ids", orders.SALES_WITHOUT_CRM_IDS_SQL),
    ("distinct_buyers_per_show", reports.DISTINCT_BUYERS_PER_SHOW_SQL),
    ("show_attendance_summary", reports.SHOW_ATTENDANCE_SUMMARY_SQL),
    ("production_revenue_by_class", reports.PRODUCTION_REVENUE_BY_CLASS_SQL),
    ("buyer_history", reports.BUYER_HISTORY_SQL),
    ("repeat_buyers", reports.REPEAT_BUYERS_SQL),
    ("household_rollup", reports.HOUSEHOLD_ROLLUP_SQL),
    ("address_history", reports.ADDRESS_HISTORY_SQL),
    ("order_size_distribution", reports.ORDER_SIZE_DISTRIBUTION_SQL),
    ("refund_lines_by_show", reports.REFUND_LINES_BY_SHOW_SQL),
    ("duplicate_sales_lines", reports.DUPLICATE_SALES_LINES_SQL),
    ("crm_ticket_duplicates", reports.CRM_TICKET_DUPLICATES_SQL),
    ("late_sales_lines", reports.LATE_SALES_LINES_SQL),
    ("incremental_contact_upsert", contacts.GOLDEN_CONTACTS_SQL),
    ("rejects_by_reason", reports.REJECTS_BY_REASON_SQL),
    ("campaign_ticket_totals", reports.CAMPAIGN_TICKET_TOTALS_SQL),
    ("buyer_retention_by_year", reports.BUYER_RETENTION_BY_YEAR_SQL),
    ("productions_sharing_buyers", reports.PRODUCTIONS_SHARING_BUYERS_SQL),
    ("reconcile_tickets_by_opportunity", crm_sync.RECONCILE_TICKETS_BY_OPPORTUNITY_SQL),
    ("ticket_repair_plan", crm_sync.TICKET_REPAIR_PLAN_SQL),
    ("contact_sync_plan", crm_sync.CONTACT_SYNC_PLAN_SQL),
    ("merge_duplicate_crm_contacts", crm_sync.MERGE_DUPLICATE_CRM_CONTACTS_SQL),
    ("migrate_next_export", next_export.MIGRATE_NEXT_EXPORT_SQL),
    ("address_at_sale", purchases.ADDRESS_AT_SALE_SQL),
    ("unnumbered_orders", purchases.UNNUMBERED_ORDERS_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_oracle(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, sql, data_dir)


def test_ticket_type_counts_order(spark, small_dir):
    rows = jobs.ticket_type_counts(spark, small_dir).collect()
    keys = [(-r.tickets, r.ticket_type is not None, r.ticket_type or "") for r in rows]
    assert keys == sorted(keys)
