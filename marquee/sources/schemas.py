"""Declared schemas of the migration's inputs and outputs.

The ticket export is bound by position, so the column order below is the
export's field order.  ``SALES_TEXT_COLUMNS`` are the 38 fields as text; the
load stage types three of them and checks the declared widths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The export's 38 fields, in file order.
SALES_TEXT_COLUMNS = [
    "source_file", "sale_date", "billing_name", "billing_first", "billing_last",
    "purchased_by", "patron_name", "full_name", "first_name", "middle_name",
    "last_name", "email", "quantity", "ticket_type", "event_id", "order_id",
    "order_type", "company", "address_line_1", "address_line_2", "city", "state",
    "zip", "phone_type", "phone", "attendee_status", "venue_name",
    "date_attending", "event_name", "payment_channel", "amt_paid",
    "payment_method", "fees1", "fees2", "discount", "how_heard", "notes",
    "venue_name_2",
]

# Declared widths in characters; every other text column is limited to 255.
DECLARED_WIDTHS = {"quantity": 5, "zip": 5, "fees1": 6, "fees2": 6}
DEFAULT_WIDTH = 255

# Columns the load stage types, with their declared types.
TYPED_COLUMNS = {
    "event_id": LongType(),
    "order_id": LongType(),
    "amt_paid": DecimalType(12, 2),
}

RAW_SALES_SCHEMA = StructType(
    [StructField("line_no", LongType(), False)]
    + [StructField(c, StringType(), True) for c in SALES_TEXT_COLUMNS]
)

TYPED_SALES_SCHEMA = StructType(
    [StructField("line_no", LongType(), False)]
    + [StructField(c, TYPED_COLUMNS.get(c, StringType()), True) for c in SALES_TEXT_COLUMNS]
)

CONTACT_COLUMNS = [
    "email", "first_name", "last_name", "address_line_1", "address_line_2",
    "city", "state", "zip", "phone",
]
ADDRESS_COLUMNS = ["address_line_1", "address_line_2", "city", "state", "zip"]

EXTRA_CONTACTS_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ("email", "first_name", "last_name")]
)

CRM_CONTACTS_SCHEMA = StructType(
    [StructField(c, StringType(), True)
     for c in ("contact_id", "account_id", "email", "last_name", "first_name")]
)

SHOW_LIST_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("parent_name", StringType(), True),
    StructField("show_date", StringType(), True),
    StructField("child_name", StringType(), True),
])

CRM_CAMPAIGNS_SCHEMA = StructType(
    [StructField(c, StringType(), True)
     for c in ("campaign_id", "parent_id", "description", "end_date", "name",
               "start_date", "venue", "record_type_id")]
    + [StructField("is_active", IntegerType(), True), StructField("status", StringType(), True)]
)

# The file the CRM returns for uploaded orders; ``order_id`` is the ticketing system's.
CRM_OPPORTUNITIES_SCHEMA = StructType(
    [StructField(c, StringType(), True)
     for c in ("opportunity_id", "account_id", "order_id", "campaign_id", "amount", "date",
               "description", "name", "stage_name", "record_type_id", "status")]
)

HAND_PATCHES_SCHEMA = StructType(
    [StructField("patch_id", LongType(), True)]
    + [StructField(c, StringType(), True) for c in ("record_type", "record_key", "field", "new_value")]
)

CRM_TICKETS_SCHEMA = StructType(
    [StructField(c, StringType(), True)
     for c in ("ticket_id", "name", "processing_fees", "campaign_id", "contact_id",
               "opportunity_id", "email", "first_name", "last_name", "price", "ticket_type")]
)

LABEL_RULES_SCHEMA = StructType([
    StructField("rule_id", LongType(), False),
    StructField("pass", IntegerType(), False),
    StructField("match_kind", StringType(), False),
    StructField("pattern", StringType(), False),
    StructField("new_label", StringType(), False),
])
