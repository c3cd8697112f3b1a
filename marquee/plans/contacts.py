"""Stage 2: one contact per email, the extra list merged in, CRM IDs attached.

Identity is the email key alone (``functions.identity_key``).  The golden
contact takes the email's commonest (first, last) name pair, and the address
and the phone each from the latest line that has one.  All three choices are
computed in one two-level aggregation: first per (email, name pair), then per
email, with map-side partial aggregation at both levels.  An email holding a
large share of all lines (a box-office address) is therefore reduced inside
each task before any shuffle, and never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import identity_key, is_blank, is_present, match_key
from marquee.operators.consolidate import groupwise_max, rows_at_latest
from marquee.plans.loading import SALES_KEYS_SQL
from marquee.sources.schemas import ADDRESS_COLUMNS, CONTACT_COLUMNS

PLACEHOLDER = "Unknown"
UNUSABLE_NAMES = ("anonymous", "unknown", "")


def _latest(present: Column, fields: list[str]) -> Column:
    """Candidate struct ordered by (attendance date, lowest line); NULL when not present.

    ``max`` over it picks the latest dated line (NULL dates rank lowest in
    struct order) and, on equal dates, the lowest line number.
    """
    return F.when(
        present,
        F.struct(
            F.col("attend_date").alias("d"),
            (-F.col("line_no")).alias("n"),
            F.col("line_no").alias("line_no"),
            *[F.col(c) for c in fields],
        ),
    )


def line_states(sales: DataFrame) -> DataFrame:
    """Each line with an email key as a contact state of its own (see ``contact_state``)."""
    return sales.filter(F.col("email_key").isNotNull()).select(
        "email_key",
        match_key("first_name").alias("_nf"),
        match_key("last_name").alias("_nl"),
        F.lit(1).cast("bigint").alias("_lines"),
        F.struct("line_no", "first_name", "last_name").alias("_spelling"),
        _latest(is_present("address_line_1"), ADDRESS_COLUMNS).alias("_address"),
        _latest(is_present("phone"), ["phone"]).alias("_phone"),
    )


def contact_state(sales: DataFrame) -> DataFrame:
    """Mergeable per-(email, name pair) state behind the golden contact choice.

    Columns: ``email_key``, ``_nf``, ``_nl`` (the normalised pair), ``_lines``,
    ``_spelling`` (the pair's lowest line and its raw names), and the best
    address and phone candidates among the group's lines.  Two states merge by
    grouping on the pair again (``merge_contact_state``), so contacts can be
    maintained from batches without rereading history.
    """
    return merge_contact_state(line_states(sales))


def merge_contact_state(*states: DataFrame) -> DataFrame:
    """Combine contact states built from disjoint sets of lines."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy("email_key", "_nf", "_nl").agg(
        F.sum("_lines").cast("bigint").alias("_lines"),
        F.min("_spelling").alias("_spelling"),
        F.max("_address").alias("_address"),
        F.max("_phone").alias("_phone"),
    )


def contacts_from_state(state: DataFrame) -> DataFrame:
    """One contact per email key: the commonest pair (ties to the lowest line), latest address and phone."""
    per_email = state.groupBy("email_key").agg(
        F.max(
            F.struct(
                F.col("_lines"),
                (-F.col("_spelling.line_no")).alias("n"),
                F.col("_spelling.first_name").alias("first_name"),
                F.col("_spelling.last_name").alias("last_name"),
            )
        ).alias("_name"),
        F.max("_address").alias("_address"),
        F.max("_phone").alias("_phone"),
    )
    return per_email.select(
        F.col("email_key").alias("email"),
        F.col("_name.first_name").alias("first_name"),
        F.col("_name.last_name").alias("last_name"),
        *[F.col(f"_address.{c}").alias(c) for c in ADDRESS_COLUMNS],
        F.col("_phone.phone").alias("phone"),
    )


def golden_contacts(sales: DataFrame) -> DataFrame:
    """One row per email key from ``sales_facts`` lines: best name, address and phone."""
    return contacts_from_state(contact_state(sales))


def contact_name_candidates(sales: DataFrame) -> DataFrame:
    """Every normalised name pair tying for the most lines of its email."""
    pairs = (
        sales.filter(F.col("email_key").isNotNull())
        .groupBy(
            F.col("email_key").alias("email"),
            match_key("first_name").alias("first_name"),
            match_key("last_name").alias("last_name"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return groupwise_max(pairs, ["email"], "lines").select("email", "first_name", "last_name", "lines")


def latest_present(sales: DataFrame, value: str, fields: list[str]) -> DataFrame:
    """Per email, the latest line whose ``value`` is present: its line, date and ``fields``."""
    cand = _latest(is_present(value), ["attend_date", *fields])
    return (
        sales.filter(F.col("email_key").isNotNull() & is_present(value))
        .groupBy(F.col("email_key").alias("email"))
        .agg(F.max(cand).alias("_best"))
        .select("email", "_best.line_no", "_best.attend_date", *[f"_best.{c}" for c in fields])
    )


def latest_address(sales: DataFrame) -> DataFrame:
    return latest_present(sales, "address_line_1", ADDRESS_COLUMNS)


def latest_phone(sales: DataFrame) -> DataFrame:
    return latest_present(sales, "phone", ["phone"])


def rows_at_latest_address_date(sales: DataFrame) -> DataFrame:
    """All lines of an email on its latest dated line with an address, qualifying or not."""
    return rows_at_latest(sales, ["email_key"], "attend_date", is_present("address_line_1")).select(
        "line_no", F.col("email_key").alias("email"), "attend_date", "address_line_1"
    )


def email_spelling_variants(sales: DataFrame) -> DataFrame:
    """Email keys written with two or more distinct raw texts."""
    return (
        sales.filter(F.col("email_key").isNotNull())
        .groupBy(F.col("email_key").alias("email"))
        .agg(
            F.count_distinct("email").alias("spellings"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("spellings") >= 2)
    )


def last_attended(sales: DataFrame) -> DataFrame:
    """Per email key: latest attendance date and number of lines."""
    return (
        sales.filter(F.col("email_key").isNotNull())
        .groupBy(F.col("email_key").alias("email"))
        .agg(F.max("attend_date").alias("last_date"), F.count(F.lit(1)).alias("lines"))
    )


def fill_placeholder_names(extra: DataFrame) -> DataFrame:
    """Blank last names and 'Anonymous' first names become 'Unknown'; rows kept as they are."""
    return extra.select(
        "email",
        F.when(match_key("first_name") == F.lit("anonymous"), F.lit(PLACEHOLDER))
        .otherwise(F.col("first_name"))
        .alias("first_name"),
        F.when(is_blank("last_name"), F.lit(PLACEHOLDER)).otherwise(F.col("last_name")).alias("last_name"),
    )


def usable_name(c: str | Column) -> Column:
    """A name is usable unless NULL, '' or a placeholder, ignoring case and trailing spaces."""
    k = match_key(c)
    return k.isNotNull() & ~k.isin(*UNUSABLE_NAMES)


def dedupe_extra_contacts(filled: DataFrame) -> DataFrame:
    """One extra row per email key, preferring usable names, then the smallest names."""
    rank = F.struct(
        (~usable_name("first_name")).alias("a"),
        (~usable_name("last_name")).alias("b"),
        F.col("first_name").isNull().alias("c"),
        F.col("first_name").alias("d"),
        F.col("last_name").isNull().alias("e"),
        F.col("last_name").alias("f"),
    )
    return (
        filled.withColumn("_k", identity_key("email"))
        .filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min(rank).alias("_best"))
        .select(
            F.col("_k").alias("email"),
            F.col("_best.d").alias("first_name"),
            F.col("_best.f").alias("last_name"),
        )
    )


def merge_extra_contacts(contacts: DataFrame, extras: DataFrame) -> DataFrame:
    """Upsert deduplicated extras: usable names overwrite, new emails are appended."""
    e = extras.select(
        F.col("email").alias("_ek"), F.col("first_name").alias("_ef"), F.col("last_name").alias("_el")
    )
    joined = contacts.join(e, contacts["email"] == e["_ek"], "full_outer")
    known = F.col("email").isNotNull()
    return joined.select(
        F.coalesce("email", "_ek").alias("email"),
        F.when(known & ~usable_name("_ef"), F.col("first_name")).otherwise(
            F.when(F.col("_ek").isNotNull(), F.col("_ef")).otherwise(F.col("first_name"))
        ).alias("first_name"),
        F.when(known & ~usable_name("_el"), F.col("last_name")).otherwise(
            F.when(F.col("_ek").isNotNull(), F.col("_el")).otherwise(F.col("last_name"))
        ).alias("last_name"),
        *[F.col(c) for c in CONTACT_COLUMNS[3:]],
    )


def extra_list_new_contacts(extras: DataFrame, contacts: DataFrame) -> DataFrame:
    """Deduplicated extras whose email key is not a golden contact."""
    return extras.join(contacts.select("email"), "email", "left_anti")


def crm_ids_by_email(crm_contacts: DataFrame) -> DataFrame:
    """One (contact_id, account_id) per CRM email key: the smallest contact_id."""
    return (
        crm_contacts.withColumn("_k", identity_key("email"))
        .filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min(F.struct("contact_id", "account_id")).alias("_ids"))
        .select(
            F.col("_k").alias("email"),
            F.col("_ids.contact_id").alias("contact_id"),
            F.col("_ids.account_id").alias("account_id"),
        )
    )


def attach_crm_contact_ids(contacts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Merged contacts with the CRM's contact and account IDs by email key (NULL if none)."""
    return contacts.join(crm_ids_by_email(crm_contacts), "email", "left")


def link_contacts_to_sales(
    sales: DataFrame, contacts_with_ids: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Each line with its contact's name, address, phone and CRM IDs (plus ``keep`` columns).

    ``contacts_with_ids`` has one row per email key, so the join never
    multiplies lines; adaptive execution splits the partition of a hot email.
    """
    c = contacts_with_ids.select(
        F.col("email").alias("_ck"),
        *[F.col(x).alias(f"_c_{x}") for x in CONTACT_COLUMNS + ["contact_id", "account_id"]],
    )
    joined = sales.join(c, F.col("email_key") == F.col("_ck"), "left")
    matched = F.col("_ck").isNotNull()
    cols = [
        F.when(matched, F.col("_c_email"))
        .when(F.col("email_key").isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("email"))
        .alias("email")
    ]
    cols += [
        F.when(matched, F.col(f"_c_{x}")).otherwise(F.col(x)).alias(x) for x in CONTACT_COLUMNS[1:]
    ]
    return joined.select("line_no", *cols, F.col("_c_contact_id").alias("contact_id"),
                         F.col("_c_account_id").alias("account_id"), *(keep or []))


def contact_crm_coverage(contacts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Email keys found only among the contacts or only in the CRM."""
    left = contacts.select(F.col("email").alias("_l")).distinct()
    right = (
        crm_contacts.select(identity_key("email").alias("_r"))
        .filter(F.col("_r").isNotNull())
        .distinct()
    )
    return (
        left.join(right, F.col("_l") == F.col("_r"), "full_outer")
        .filter(F.col("_l").isNull() | F.col("_r").isNull())
        .select(
            F.coalesce("_l", "_r").alias("email"),
            F.when(F.col("_r").isNull(), F.lit("contacts_only")).otherwise(F.lit("crm_only")).alias("side"),
        )
    )


def duplicate_crm_emails(crm_contacts: DataFrame) -> DataFrame:
    """CRM email keys held by two or more contacts, with their contact IDs sorted."""
    return (
        crm_contacts.withColumn("_k", identity_key("email"))
        .filter(F.col("_k").isNotNull())
        .groupBy(F.col("_k").alias("email"))
        .agg(F.count(F.lit(1)).alias("contacts"), F.array_sort(F.collect_list("contact_id")).alias("contact_ids"))
        .filter(F.col("contacts") >= 2)
    )


def _population(df: DataFrame, name: str, email: Column) -> DataFrame:
    k = identity_key(email)
    return df.select(
        k.alias("_k"), match_key("first_name").alias("_f"), match_key("last_name").alias("_l")
    ).agg(
        F.count_distinct("_k").alias("distinct_emails"),
        F.count_distinct("_f", "_l", "_k").alias("distinct_people"),
    ).select(F.lit(name).alias("population"), "distinct_emails", "distinct_people")


def population_counts(sales: DataFrame, contacts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Distinct emails and people in the sales, the merged contacts and the CRM."""
    return (
        _population(sales, "sales", F.col("email"))
        .unionByName(_population(contacts, "contacts", F.col("email")))
        .unionByName(_population(crm_contacts, "crm", F.col("email")))
    )


def crm_name_mismatches(contacts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Contact and CRM rows with equal email keys whose first names differ."""
    crm = crm_contacts.select(
        identity_key("email").alias("email"),
        F.col("first_name").alias("crm_first_name"),
        "contact_id",
    ).filter(F.col("email").isNotNull())
    return (
        contacts.select("email", "first_name")
        .join(crm, "email")
        .filter(~match_key("first_name").eqNullSafe(match_key("crm_first_name")))
        .select("email", "first_name", "crm_first_name", "contact_id")
    )


# Oracle SQL (DuckDB dialect) over the input tables registered as views.

_KEYED = f"k AS (SELECT * FROM ({SALES_KEYS_SQL}) WHERE email_key IS NOT NULL)"
_PRESENT = "({c} IS NOT NULL AND trim({c}) <> '')"


def _duck_latest(value: str, fields: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
        SELECT email_key, line_no, attend_date, {fields},
               row_number() OVER (PARTITION BY email_key ORDER BY attend_date DESC NULLS LAST, line_no) AS rn
        FROM k WHERE {_PRESENT.format(c=value)}) WHERE rn = 1)"""


_ADDR = "address_line_1, address_line_2, city, state, zip"

GOLDEN_CONTACTS_SQL = f"""
WITH {_KEYED},
pairs AS (SELECT email_key, lower(rtrim(first_name)) AS nf, lower(rtrim(last_name)) AS nl,
                 count(*) AS n, min(line_no) AS first_line FROM k GROUP BY ALL),
names AS (SELECT email_key, first_line FROM (
    SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY n DESC, first_line) AS rn FROM pairs)
    WHERE rn = 1),
addr AS {_duck_latest('address_line_1', _ADDR)},
phone AS {_duck_latest('phone', 'phone')}
SELECT n.email_key AS email, l.first_name, l.last_name,
       a.address_line_1, a.address_line_2, a.city, a.state, a.zip, p.phone
FROM names n JOIN k l ON l.line_no = n.first_line
LEFT JOIN addr a ON a.email_key = n.email_key
LEFT JOIN phone p ON p.email_key = n.email_key
"""

CONTACT_NAME_CANDIDATES_SQL = f"""
WITH {_KEYED},
pairs AS (SELECT email_key AS email, lower(rtrim(first_name)) AS first_name,
                 lower(rtrim(last_name)) AS last_name, count(*) AS lines FROM k GROUP BY ALL)
SELECT * FROM pairs QUALIFY lines = max(lines) OVER (PARTITION BY email)
"""

LATEST_ADDRESS_PER_EMAIL_SQL = f"""
WITH {_KEYED}
SELECT email_key AS email, line_no, attend_date, {_ADDR} FROM {_duck_latest('address_line_1', _ADDR)}
"""

LATEST_PHONE_PER_EMAIL_SQL = f"""
WITH {_KEYED}
SELECT email_key AS email, line_no, attend_date, phone FROM {_duck_latest('phone', 'phone')}
"""

ROWS_AT_LATEST_ADDRESS_DATE_SQL = f"""
WITH {_KEYED},
latest AS (SELECT email_key, max(attend_date) AS d FROM k
           WHERE {_PRESENT.format(c='address_line_1')} AND attend_date IS NOT NULL GROUP BY ALL)
SELECT k.line_no, k.email_key AS email, k.attend_date, k.address_line_1
FROM k JOIN latest l ON l.email_key = k.email_key AND k.attend_date = l.d
"""

EMAIL_SPELLING_VARIANTS_SQL = f"""
WITH {_KEYED}
SELECT email_key AS email, count(DISTINCT email) AS spellings, count(*) AS lines
FROM k GROUP BY ALL HAVING count(DISTINCT email) >= 2
"""

LAST_ATTENDED_PER_EMAIL_SQL = f"""
WITH {_KEYED}
SELECT email_key AS email, max(attend_date) AS last_date, count(*) AS lines FROM k GROUP BY ALL
"""

FILL_PLACEHOLDER_NAMES_SQL = """
SELECT email,
       CASE WHEN lower(rtrim(first_name)) = 'anonymous' THEN 'Unknown' ELSE first_name END AS first_name,
       CASE WHEN last_name IS NULL OR trim(last_name) = '' THEN 'Unknown' ELSE last_name END AS last_name
FROM extra_contacts
"""

_USABLE = "({c} IS NOT NULL AND lower(rtrim({c})) NOT IN ('anonymous', 'unknown', ''))"

DEDUPE_EXTRA_CONTACTS_SQL = f"""
SELECT email, first_name, last_name FROM (
  SELECT nullif(lower(rtrim(email)), '') AS email, first_name, last_name,
         row_number() OVER (PARTITION BY nullif(lower(rtrim(email)), '')
             ORDER BY {_USABLE.format(c='first_name')} DESC, {_USABLE.format(c='last_name')} DESC,
                      first_name ASC NULLS LAST, last_name ASC NULLS LAST) AS rn
  FROM ({FILL_PLACEHOLDER_NAMES_SQL}))
WHERE rn = 1 AND email IS NOT NULL
"""

MERGE_EXTRA_CONTACTS_SQL = f"""
WITH g AS ({GOLDEN_CONTACTS_SQL}), e AS ({DEDUPE_EXTRA_CONTACTS_SQL})
SELECT coalesce(g.email, e.email) AS email,
       CASE WHEN g.email IS NULL THEN e.first_name
            WHEN {_USABLE.format(c='e.first_name')} THEN e.first_name ELSE g.first_name END AS first_name,
       CASE WHEN g.email IS NULL THEN e.last_name
            WHEN {_USABLE.format(c='e.last_name')} THEN e.last_name ELSE g.last_name END AS last_name,
       g.address_line_1, g.address_line_2, g.city, g.state, g.zip, g.phone
FROM g FULL OUTER JOIN e ON g.email = e.email
"""

EXTRA_LIST_NEW_CONTACTS_SQL = f"""
WITH g AS ({GOLDEN_CONTACTS_SQL}), e AS ({DEDUPE_EXTRA_CONTACTS_SQL})
SELECT e.* FROM e ANTI JOIN g ON g.email = e.email
"""

_CRM_BEST = """(SELECT email, contact_id, account_id FROM (
    SELECT nullif(lower(rtrim(email)), '') AS email, contact_id, account_id,
           row_number() OVER (PARTITION BY nullif(lower(rtrim(email)), '') ORDER BY contact_id) AS rn
    FROM crm_contacts) WHERE rn = 1 AND email IS NOT NULL)"""

ATTACH_CRM_CONTACT_IDS_SQL = f"""
WITH m AS ({MERGE_EXTRA_CONTACTS_SQL})
SELECT m.*, c.contact_id, c.account_id FROM m LEFT JOIN {_CRM_BEST} c ON c.email = m.email
"""

LINK_CONTACTS_TO_SALES_SQL = f"""
WITH m AS ({ATTACH_CRM_CONTACT_IDS_SQL}), s AS ({SALES_KEYS_SQL})
SELECT s.line_no,
       CASE WHEN m.email IS NOT NULL THEN m.email WHEN s.email_key IS NULL THEN NULL ELSE s.email END AS email,
       CASE WHEN m.email IS NOT NULL THEN m.first_name ELSE s.first_name END AS first_name,
       CASE WHEN m.email IS NOT NULL THEN m.last_name ELSE s.last_name END AS last_name,
       CASE WHEN m.email IS NOT NULL THEN m.address_line_1 ELSE s.address_line_1 END AS address_line_1,
       CASE WHEN m.email IS NOT NULL THEN m.address_line_2 ELSE s.address_line_2 END AS address_line_2,
       CASE WHEN m.email IS NOT NULL THEN m.city ELSE s.city END AS city,
       CASE WHEN m.email IS NOT NULL THEN m.state ELSE s.state END AS state,
       CASE WHEN m.email IS NOT NULL THEN m.zip ELSE s.zip END AS zip,
       CASE WHEN m.email IS NOT NULL THEN m.phone ELSE s.phone END AS phone,
       m.contact_id, m.account_id
FROM s LEFT JOIN m ON m.email = s.email_key
"""

CONTACT_UPLOAD_FILE_SQL = f"""
SELECT first_name, last_name, email, address_line_1, address_line_2, city, state, zip, phone
FROM ({MERGE_EXTRA_CONTACTS_SQL})
"""

CONTACT_CRM_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT email FROM ({MERGE_EXTRA_CONTACTS_SQL})),
c AS (SELECT DISTINCT nullif(lower(rtrim(email)), '') AS email FROM crm_contacts
      WHERE nullif(lower(rtrim(email)), '') IS NOT NULL)
SELECT email, 'contacts_only' AS side FROM m WHERE email NOT IN (SELECT email FROM c)
UNION ALL
SELECT email, 'crm_only' AS side FROM c WHERE email NOT IN (SELECT email FROM m)
"""

DUPLICATE_CRM_EMAILS_SQL = """
SELECT nullif(lower(rtrim(email)), '') AS email, count(*) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM crm_contacts WHERE nullif(lower(rtrim(email)), '') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def _duck_population(name: str, source: str) -> str:
    return f"""SELECT '{name}' AS population,
        count(DISTINCT nullif(lower(rtrim(email)), '')) AS distinct_emails,
        count(DISTINCT CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL
                             AND nullif(lower(rtrim(email)), '') IS NOT NULL
                       THEN (lower(rtrim(first_name)), lower(rtrim(last_name)), lower(rtrim(email))) END)
            AS distinct_people
      FROM {source}"""


POPULATION_COUNTS_SQL = f"""
{_duck_population('sales', 'ticket_sales')}
UNION ALL {_duck_population('contacts', f'({MERGE_EXTRA_CONTACTS_SQL})')}
UNION ALL {_duck_population('crm', 'crm_contacts')}
"""

CRM_NAME_MISMATCHES_SQL = f"""
WITH m AS ({MERGE_EXTRA_CONTACTS_SQL})
SELECT m.email, m.first_name, c.first_name AS crm_first_name, c.contact_id
FROM m JOIN crm_contacts c ON nullif(lower(rtrim(c.email)), '') = m.email
WHERE lower(rtrim(m.first_name)) IS DISTINCT FROM lower(rtrim(c.first_name))
"""
