"""Keeping the CRM and the ticket export in step after a load.

Orders are compared by the ticketing system's order number.  Number 0 means
"unknown" and is shared by unrelated sales, so such an order is identified by
the buyer's account and the show's date instead.  All checks count rows per
order before they join, so one busy order or buyer never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import attendance_date, identity_key, is_present, legacy_id, match_key
from marquee.operators.graph import hub_components
from marquee.operators.numbering import number_by_ranges
from marquee.operators.quality import first_lines
from marquee.plans.contacts import ATTACH_CRM_CONTACT_IDS_SQL, crm_ids_by_email
from marquee.plans.loading import SALES_KEYS_SQL, duck_recode
from marquee.sources.schemas import ADDRESS_COLUMNS, CONTACT_COLUMNS, SALES_TEXT_COLUMNS
from marquee.sources.staging import new_work_dir, stage_table

ORDER = ["order_no", "account_id", "date"]


def real_order(number: Column) -> Column:
    """A legacy order number, or NULL for 0, which stands for an unknown order."""
    return F.when(number != 0, number)


def _by_order(df: DataFrame, number: Column, account: Column, date: Column) -> DataFrame:
    """Add the three columns that identify an order: its number, else account and date."""
    unnumbered = number.isNull()
    return df.withColumns({
        "order_no": number, "account_id": F.when(unnumbered, account), "date": F.when(unnumbered, date),
    })


def returned_orders(crm_opportunities: DataFrame) -> DataFrame:
    """The CRM's returned opportunities with the columns that identify their order."""
    return _by_order(
        crm_opportunities.select("opportunity_id", "order_id", "account_id", F.col("date").alias("_date")),
        real_order(legacy_id("order_id")), F.col("account_id"), attendance_date("_date"),
    ).select("opportunity_id", *ORDER)


def expected_by_buyer(facts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Ticket lines per order number, or per email and date where there is none, with the email's CRM account.

    Only emails are looked up: the many orders without one would all meet in one task of the join.
    """
    number = real_order(F.col("legacy_order_id"))
    lines = (
        facts.select(
            number.alias("_no"),
            F.when(number.isNull(), F.col("email_key")).alias("email"),
            F.when(number.isNull(), F.col("attend_date")).alias("_date"),
        )
        .groupBy("_no", "email", "_date")
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    by_email = lines.filter("email is not null").join(crm_ids_by_email(crm_contacts), "email", "left")
    return by_email.unionByName(lines.filter("email is null"), allowMissingColumns=True)


def reconcile_tickets_by_opportunity(
    facts: DataFrame, crm_contacts: DataFrame, crm_opportunities: DataFrame, crm_tickets: DataFrame
) -> DataFrame:
    """Ticket lines expected and tickets loaded per order, with the order's CRM opportunities.

    Tickets whose opportunity the CRM did not return, and lines without order
    number, account and date, are counted under the order whose columns are NULL.
    """
    lines = expected_by_buyer(facts, crm_contacts)
    orders = returned_orders(crm_opportunities)
    tickets = crm_tickets.groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("loaded"))
    parts = [
        _by_order(lines, F.col("_no"), F.col("account_id"), F.col("_date")).select(*ORDER, "expected"),
        orders.select(*ORDER, "opportunity_id", F.lit(1).alias("opportunities")),
        tickets.join(orders, "opportunity_id", "left").select(*ORDER, "loaded"),
    ]
    united = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return (
        united.groupBy(*ORDER)
        .agg(F.min("opportunity_id").alias("opportunity_id"), total("opportunities"), total("expected"),
             total("loaded"))
        .withColumn("difference", F.col("loaded") - F.col("expected"))
    )


def ticket_repair_plan(facts: DataFrame, crm_opportunities: DataFrame, crm_tickets: DataFrame) -> DataFrame:
    """Ticket lines to load again and surplus CRM tickets to delete, per order and ticket class.

    ``facts`` carry ``ticket_class``.  Lines that repeat an earlier line are
    ignored, as are orders the CRM did not return.  Where lines outnumber
    tickets, the last lines are to be loaded; where tickets outnumber lines,
    the last tickets are to be deleted.
    """
    returned = returned_orders(crm_opportunities).filter(F.col("order_no").isNotNull())
    per_order = returned.groupBy("order_no").agg(F.min("opportunity_id").alias("opportunity_id"))
    lines = (
        first_lines(facts, "line_no", SALES_TEXT_COLUMNS, ["legacy_order_id", "ticket_class"])
        .join(per_order, real_order(F.col("legacy_order_id")) == F.col("order_no"))
        .select("order_no", match_key("ticket_class").alias("_class"), "line_no", "opportunity_id")
    )
    tickets = crm_tickets.join(returned.select("opportunity_id", "order_no"), "opportunity_id").select(
        "order_no", match_key("ticket_type").alias("_class"), "ticket_id", "opportunity_id"
    )
    work_dir = new_work_dir(facts.sparkSession, "ticket-repair")
    records = stage_table(lines.unionByName(tickets, allowMissingColumns=True), f"{work_dir}/records")
    is_line = F.col("ticket_id").isNull()
    surplus = (
        records.groupBy("order_no", "_class")
        .agg(F.sum(F.when(is_line, 1).otherwise(-1)).alias("_surplus"))
        .filter("_surplus <> 0")
        .select(F.col("order_no").alias("_o"), F.col("_class").alias("_c"), "_surplus")
    )
    same_group = (F.col("order_no") == F.col("_o")) & F.col("_class").eqNullSafe(F.col("_c"))
    candidates = records.join(surplus, same_group).filter(is_line == (F.col("_surplus") > 0)).drop("_o", "_c")
    # Positions over all candidates, counted from each group's first, rank a group of any size.
    ranked = stage_table(
        number_by_ranges(
            candidates,
            [F.col("order_no"), F.col("_class").asc_nulls_first(), F.desc("line_no"), F.desc("ticket_id")],
            "_position",
        ),
        f"{work_dir}/ranked",
    )
    starts = ranked.groupBy(F.col("order_no").alias("_o"), F.col("_class").alias("_c")).agg(
        F.min("_position").alias("_start")
    )
    return (
        ranked.join(starts, same_group)
        .filter(F.col("_position") - F.col("_start") < F.abs("_surplus"))
        .select(
            F.when(is_line, F.lit("load")).otherwise(F.lit("delete")).alias("action"),
            F.coalesce(F.col("line_no").cast("string"), "ticket_id").alias("record_id"),
            "order_no",
            "opportunity_id",
        )
    )


PLACEHOLDER_NAMES = ("anonymous", "unknown")


def _real_name(c: str) -> Column:
    return is_present(c) & ~match_key(c).isin(*PLACEHOLDER_NAMES)


def _digits(c: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(c), F.lit("")), "[^0-9]", "")


def contact_sync_plan(contacts_with_ids: DataFrame, crm_contacts: DataFrame, crm_details: DataFrame) -> DataFrame:
    """Contacts to create in the CRM, and the values to change on those it has.

    A missing value of ours (blank, or a placeholder name) never replaces a
    value of the CRM: NULL in the result means "leave as it is".
    """
    crm = crm_contacts.select(
        F.col("contact_id").alias("_id"), F.col("first_name").alias("_first"), F.col("last_name").alias("_last")
    )
    details = crm_details.select(
        F.col("contact_id").alias("_did"), "mailing_street", "mailing_city", "mailing_state",
        F.col("phone").alias("_phone"),
    )
    joined = contacts_with_ids.join(crm, F.col("contact_id") == F.col("_id"), "left").join(
        details, F.col("contact_id") == F.col("_did"), "left"
    )

    def differs(ours: str, theirs: str) -> Column:
        return F.coalesce(match_key(ours), F.lit("")) != F.coalesce(match_key(theirs), F.lit(""))

    new = F.col("contact_id").isNull()
    send = {
        "first_name": _real_name("first_name") & (new | differs("first_name", "_first")),
        "last_name": _real_name("last_name") & (new | differs("last_name", "_last")),
        "address": is_present("address_line_1") & (
            new | differs("address_line_1", "mailing_street") | differs("city", "mailing_city")
            | differs("state", "mailing_state")
        ),
        "phone": is_present("phone") & (new | (_digits("phone") != _digits("_phone"))),
    }
    flagged = joined.withColumns({f"_send_{item}": condition for item, condition in send.items()})
    item_of = {c: "address" if c in ADDRESS_COLUMNS else c for c in CONTACT_COLUMNS[1:]}
    return flagged.filter(new | F.greatest(*[F.col(f"_send_{item}") for item in send])).select(
        "email",
        "contact_id",
        F.when(new, F.lit("create")).otherwise(F.lit("update")).alias("action"),
        *[F.when(F.col(f"_send_{item}"), F.col(c)).alias(c) for c, item in item_of.items()],
    )


def duplicate_contact_moves(crm_contacts: DataFrame, crm_details: DataFrame, crm_tickets: DataFrame) -> DataFrame:
    """CRM contacts to merge away, each with the surviving contact of the same person.

    Contacts are one person if they share an email, or both names and the
    phone, directly or through others.  The contact with most tickets survives.
    """
    phones = crm_details.select("contact_id", _digits("phone").alias("_phone"))
    people = crm_contacts.join(phones, "contact_id", "left")
    email = people.filter(is_present("email")).select(
        F.col("contact_id").alias("node"),
        F.struct(identity_key("email").alias("email"), F.lit("").alias("first"), F.lit("").alias("last"),
                 F.lit("").alias("phone")).alias("hub"),
    )
    name_and_phone = people.filter(_real_name("first_name") & _real_name("last_name") & (F.col("_phone") != "")).select(
        F.col("contact_id").alias("node"),
        F.struct(F.lit("").alias("email"), match_key("first_name").alias("first"),
                 match_key("last_name").alias("last"), F.col("_phone").alias("phone")).alias("hub"),
    )
    persons = hub_components(people.select(F.col("contact_id").alias("node")), email.unionByName(name_and_phone))
    tickets = crm_tickets.groupBy("contact_id").agg(F.count(F.lit(1)).alias("tickets"))
    members = stage_table(
        persons.withColumnRenamed("node", "contact_id")
        .join(crm_contacts.select("contact_id", "account_id"), "contact_id")
        .join(tickets, "contact_id", "left")
        .withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("bigint")),
        f"{new_work_dir(crm_contacts.sparkSession, 'duplicate-contacts')}/members",
    )
    survivors = members.groupBy("component").agg(
        F.min(F.struct((-F.col("tickets")).alias("n"), "contact_id", "account_id")).alias("_s")
    )
    return (
        members.join(survivors, "component")
        .filter(F.col("contact_id") != F.col("_s.contact_id"))
        .select("contact_id", "account_id", F.col("_s.contact_id").alias("new_contact_id"),
                F.col("_s.account_id").alias("new_account_id"), "tickets")
    )


def move_tickets(crm_tickets: DataFrame, moves: DataFrame) -> DataFrame:
    """The CRM's tickets with the contacts that were merged away replaced by their survivors."""
    new = moves.select(F.col("contact_id").alias("_old"), "new_contact_id")
    return crm_tickets.join(new, F.col("contact_id") == F.col("_old"), "left").withColumn(
        "contact_id", F.coalesce("new_contact_id", "contact_id")
    ).select(*crm_tickets.columns)


# The same results as SQL (DuckDB dialect) over the input tables registered as views.
def _duck_date(c: str) -> str:
    return f"""CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime({c}, '%m/%d/%Y')::DATE
         WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END"""


RETURNED_ORDERS_SQL = f"""
SELECT opportunity_id, n AS order_no, CASE WHEN n IS NULL THEN account_id END AS account_id,
       CASE WHEN n IS NULL THEN {_duck_date('date')} END AS date
FROM (SELECT *, nullif(CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+')
                            THEN try_cast(trim(order_id) AS BIGINT) END, 0) AS n FROM crm_opportunities)
"""

ACCOUNT_BY_EMAIL_SQL = """
SELECT nullif(lower(rtrim(email)), '') AS k, arg_min(struct_pack(a := account_id), contact_id).a AS account
FROM crm_contacts WHERE nullif(lower(rtrim(email)), '') IS NOT NULL GROUP BY 1
"""

RECONCILE_TICKETS_BY_OPPORTUNITY_SQL = f"""
WITH o AS ({RETURNED_ORDERS_SQL}), a AS ({ACCOUNT_BY_EMAIL_SQL}), s AS ({SALES_KEYS_SQL}),
l AS (SELECT nullif(legacy_order_id, 0) AS n, a.account, attend_date FROM s LEFT JOIN a ON a.k = s.email_key),
u AS (SELECT order_no, account_id, date, opportunity_id, 1 AS opps, 0 AS lines, 0 AS tickets FROM o
      UNION ALL SELECT n, CASE WHEN n IS NULL THEN account END, CASE WHEN n IS NULL THEN attend_date END,
                       NULL, 0, 1, 0 FROM l
      UNION ALL SELECT o.order_no, o.account_id, o.date, NULL, 0, 0, 1
                FROM crm_tickets t LEFT JOIN o ON o.opportunity_id = t.opportunity_id)
SELECT order_no, account_id, date, min(opportunity_id) AS opportunity_id, sum(opps)::BIGINT AS opportunities,
       sum(lines)::BIGINT AS expected, sum(tickets)::BIGINT AS loaded,
       (sum(tickets) - sum(lines))::BIGINT AS difference
FROM u GROUP BY ALL
"""

TICKET_REPAIR_PLAN_SQL = f"""
WITH o AS (SELECT * FROM ({RETURNED_ORDERS_SQL}) WHERE order_no IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(SALES_TEXT_COLUMNS)} ORDER BY line_no) AS copy
      FROM ticket_sales),
l AS (SELECT line_no, legacy_order_id AS n, lower(rtrim({duck_recode('ticket_type')})) AS c
      FROM ({SALES_KEYS_SQL}) WHERE line_no IN (SELECT line_no FROM f WHERE copy = 1)
        AND legacy_order_id IN (SELECT order_no FROM o)),
t AS (SELECT t.ticket_id, o.opportunity_id, o.order_no AS n, lower(rtrim(t.ticket_type)) AS c
      FROM crm_tickets t JOIN o USING (opportunity_id)),
g AS (SELECT n, c, sum(x) AS d FROM (SELECT n, c, 1 AS x FROM l UNION ALL SELECT n, c, -1 FROM t) GROUP BY ALL)
SELECT 'load' AS action, line_no::VARCHAR AS record_id, n AS order_no,
       (SELECT min(opportunity_id) FROM o WHERE o.order_no = r.n) AS opportunity_id
FROM (SELECT l.*, d, row_number() OVER (PARTITION BY l.n, l.c ORDER BY line_no DESC) AS rn
      FROM l JOIN g ON g.n = l.n AND g.c IS NOT DISTINCT FROM l.c) r WHERE rn <= d
UNION ALL
SELECT 'delete', ticket_id, n, opportunity_id
FROM (SELECT t.*, d, row_number() OVER (PARTITION BY t.n, t.c ORDER BY ticket_id DESC) AS rn
      FROM t JOIN g ON g.n = t.n AND g.c IS NOT DISTINCT FROM t.c) WHERE rn <= -d
"""


def _duck_name(c: str) -> str:
    return f"(coalesce(trim({c}), '') <> '' AND lower(rtrim({c})) NOT IN ('anonymous', 'unknown'))"


def _duck_differs(a: str, b: str) -> str:
    return f"coalesce(lower(rtrim({a})), '') <> coalesce(lower(rtrim({b})), '')"


CONTACT_SYNC_PLAN_SQL = f"""
WITH j AS (
  SELECT m.*, m.contact_id IS NULL AS new,
         {_duck_name('m.first_name')} AND (m.contact_id IS NULL OR {_duck_differs('m.first_name', 'c.first_name')})
           AS sf,
         {_duck_name('m.last_name')} AND (m.contact_id IS NULL OR {_duck_differs('m.last_name', 'c.last_name')})
           AS sl,
         coalesce(trim(m.address_line_1), '') <> '' AND (m.contact_id IS NULL
           OR {_duck_differs('m.address_line_1', 'd.mailing_street')} OR {_duck_differs('m.city', 'd.mailing_city')}
           OR {_duck_differs('m.state', 'd.mailing_state')}) AS sa,
         coalesce(trim(m.phone), '') <> '' AND (m.contact_id IS NULL
           OR regexp_replace(m.phone, '[^0-9]', '', 'g') <> regexp_replace(coalesce(d.phone, ''), '[^0-9]', '', 'g'))
           AS sp
  FROM ({ATTACH_CRM_CONTACT_IDS_SQL}) m LEFT JOIN crm_contacts c ON c.contact_id = m.contact_id
  LEFT JOIN crm_contact_details d ON d.contact_id = m.contact_id)
SELECT email, contact_id, CASE WHEN new THEN 'create' ELSE 'update' END AS action,
       CASE WHEN sf THEN first_name END AS first_name, CASE WHEN sl THEN last_name END AS last_name,
       {", ".join(f"CASE WHEN sa THEN {c} END AS {c}" for c in ADDRESS_COLUMNS)}, CASE WHEN sp THEN phone END AS phone
FROM j WHERE new OR sf OR sl OR sa OR sp
"""

MERGE_DUPLICATE_CRM_CONTACTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT c.contact_id, c.account_id, nullif(lower(rtrim(email)), '') AS e,
         CASE WHEN {_duck_name('first_name')} AND {_duck_name('last_name')}
               AND regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') <> ''
              THEN lower(rtrim(first_name)) || '|' || lower(rtrim(last_name)) || '|'
                   || regexp_replace(phone, '[^0-9]', '', 'g') END AS k
  FROM crm_contacts c LEFT JOIN crm_contact_details d ON d.contact_id = c.contact_id),
n AS (SELECT a.contact_id AS a, b.contact_id AS b FROM p a JOIN p b ON a.e = b.e
      UNION SELECT a.contact_id, b.contact_id FROM p a JOIN p b ON a.k = b.k),
r AS (SELECT contact_id AS a, contact_id AS b FROM p UNION SELECT r.a, n.b FROM r JOIN n ON n.a = r.b),
t AS (SELECT p.contact_id, p.account_id, count(ticket_id) AS tickets
      FROM p LEFT JOIN crm_tickets USING (contact_id) GROUP BY ALL),
w AS (SELECT r.a, s.contact_id, s.account_id,
             row_number() OVER (PARTITION BY r.a ORDER BY s.tickets DESC, s.contact_id) AS rn
      FROM r JOIN t s ON s.contact_id = r.b)
SELECT t.contact_id, t.account_id, w.contact_id AS new_contact_id, w.account_id AS new_account_id, t.tickets
FROM t JOIN w ON w.a = t.contact_id AND rn = 1 WHERE w.contact_id <> t.contact_id
"""
