"""Migrating later ticket exports on top of a finished migration.

Order numbers leave in the upload file and come back as the CRM's join key, so
an order keeps its number for good.  ``OrderBook`` is the table that remembers
them: each export adds the orders it touched, and nothing written before is
changed.  An export that was loaded already, whole or in part, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.numbering import number_by_buckets
from marquee.operators.quality import row_fingerprint
from marquee.plans import contacts
from marquee.plans.handover import campaign_of_show
from marquee.plans.loading import FIRST_LINES_SQL, duck_recode, sales_facts, without_repeats
from marquee.sources.csv_files import csv_export
from marquee.sources.staging import stage_table
from marquee.sources.tables import MigrationInputs
from marquee.streaming.common import read_batches
from marquee.streaming.contacts import ContactTable

#: What makes lines one order; NULL equals NULL.
ORDER_KEY = ["email_key", "event_key", "date_key", "legacy_order_id"]
LINE_COLUMNS = [*ORDER_KEY, "amount", "ticket_class", "attend_date", "date_attending"]
BOOK_SCHEMA = "version bigint, export string, orders bigint"


def _order_mark() -> Column:
    """A 128-bit checksum of what makes lines one order, which joins them with less data than the texts."""
    return F.substring(F.unhex(row_fingerprint(ORDER_KEY)), 1, 16)


class OrderBook:
    """Order numbers that last, on plain files: one folder of order changes and one of lines per export.

    The book is committed by one small file per export, written last.  A load
    stopped before that leaves the book as it was and can be repeated.  One
    writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exports(self) -> dict[str, int]:
        """The version that each loaded export made, by name."""
        book = read_batches(self.spark, f"{self.path}/book")
        return {} if book is None else {row.export: row.version for row in book.collect()}

    def _read(self, name: str, versions: list[int]) -> DataFrame | None:
        paths = [f"{self.path}/{name}/version={version}" for version in sorted(versions)]
        return self.spark.read.parquet(*paths) if paths else None

    def lines(self, version: int) -> DataFrame:
        """The lines that an export brought, without those that repeat a line of it or of an earlier export."""
        return self._read("lines", [version])

    def orders(self, until: int | None = None) -> DataFrame | None:
        """Every order so far, or as of a version: key, number, first line and number of tickets."""
        changes = self._read("orders", [v for v in self.exports().values() if until is None or v <= until])
        return changes and changes.groupBy("order_no").agg(
            *[F.min(c).alias(c) for c in (*ORDER_KEY, "first")], F.sum("added").alias("tickets")
        )

    def load(self, facts: DataFrame, export: str) -> int:
        """Take in an export of lines with facts and classes; returns its version in the book."""
        loaded = self.exports()
        if export in loaded:
            return loaded[export]
        version = max(loaded.values(), default=0) + 1
        lines, seen = without_repeats(facts, LINE_COLUMNS), self._read("lines", list(loaded.values()))
        if seen is not None:
            lines = lines.join(seen.select("fingerprint"), "fingerprint", "left_anti")
        lines = stage_table(lines, f"{self.path}/lines/version={version}")

        # Known orders and the new lines meet in one grouping, which finds each touched order's number and totals.
        touched = lines.filter("email_key is not null").select(
            *ORDER_KEY, F.struct("line_no", "amount", "ticket_class", "attend_date").alias("first"),
            F.lit(1).alias("tickets"), F.lit(1).alias("added"), F.lit(None).cast("bigint").alias("order_no"),
        )
        known = self._read("orders", list(loaded.values()))
        if known is not None:
            earlier = known.select(*ORDER_KEY, "first", F.col("added").alias("tickets"), F.lit(0).alias("added"), "order_no")
            touched = touched.unionByName(earlier)
        totals = [F.sum(c).cast("bigint").alias(c) for c in ("tickets", "added")]
        touched = touched.groupBy(*ORDER_KEY).agg(F.min("first").alias("first"), *totals, F.max("order_no").alias("order_no"))
        touched = touched.filter("added > 0")
        touched = stage_table(touched, f"{self.path}/touched/version={version}")
        numbered = 0 if known is None else known.agg(F.coalesce(F.max("order_no"), F.lit(0))).first()[0]
        new = touched.filter("order_no is null").drop("order_no").withColumn("_line", F.col("first.line_no"))
        new = number_by_buckets(new, "_line", "order_no").withColumn("order_no", F.col("order_no") + numbered)
        changes = touched.filter("order_no is not null").unionByName(new.drop("_line"))
        orders = stage_table(changes, f"{self.path}/orders/version={version}").count()
        entry = self.spark.createDataFrame([(version, export, orders)], BOOK_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/book")
        return version

    def changes(self, version: int) -> DataFrame:
        """The orders that an export created or added tickets to."""
        return self._read("orders", [version]).select(
            "order_no",
            F.when(F.col("added") < F.col("tickets"), "update").otherwise("create").alias("action"),
            "tickets",
            "added",
            F.col("first.amount").alias("amount"),
            F.col("first.ticket_class").alias("description"),
            F.col("email_key").alias("email"),
            "event_key",
            F.col("first.attend_date").alias("attend_date"),
            _order_mark().alias("order_mark"),
        )


def migrate_export(inputs: MigrationInputs, lines: DataFrame, export: str, work_dir: str) -> DataFrame:
    """Migrate one export of raw lines into the order book and contact table below ``work_dir``.

    Writes what the CRM has to be told, as gzipped CSV files below
    ``{work_dir}/exports/{version}``: ``orders_csv`` (new and changed orders)
    and ``tickets_csv`` (the export's tickets), each with the contact and
    campaign IDs known so far.  Returns the new and changed orders.  Give every
    export a name of its own; loading one again changes nothing and writes the
    same files.
    """
    spark = lines.sparkSession
    book = OrderBook(spark, f"{work_dir}/orders")
    version = book.load(sales_facts(lines, inputs.label_rules), export)
    golden = ContactTable(spark, f"{work_dir}/contacts").merge(lines, export)
    extras = contacts.dedupe_extra_contacts(contacts.fill_placeholder_names(inputs.extra_contacts))
    people = contacts.attach_crm_contact_ids(contacts.merge_extra_contacts(golden, extras), inputs.crm_contacts)
    people = people.select("email", "account_id", "contact_id", "first_name", "last_name")
    shows = campaign_of_show(inputs.show_list, inputs.crm_campaigns)

    def with_campaign(df: DataFrame) -> DataFrame:
        of_show = (F.col("event_key") == F.col("_title")) & (F.col("attend_date") == F.col("_date"))
        return df.join(shows, of_show, "left")

    # An order has one buyer, so contacts are looked up once per order and reach its tickets with the order number.
    changes, to = book.changes(version), f"{work_dir}/exports/{version}"
    orders = stage_table(changes.join(people, "email", "left"), f"{work_dir}/upload/version={version}")
    order_columns = ["order_no", "action", "account_id", "contact_id", "campaign_id", "amount", "attend_date", "description"]
    csv_export(with_campaign(orders).select(order_columns), f"{to}/orders_csv", header=True, compression="gzip")
    tickets = with_campaign(book.lines(version)).select(
        "line_no", "campaign_id", "ticket_class", "date_attending", "amount",
        F.when(F.col("email_key").isNotNull(), _order_mark()).alias("order_mark"),
    )
    buyers = orders.select("order_mark", "order_no", "account_id", "contact_id", "first_name", "last_name", "email")
    of_orders = tickets.filter("order_mark is not null").join(buyers, "order_mark", "left")
    tickets = of_orders.unionByName(tickets.filter("order_mark is null"), allowMissingColumns=True)
    ticket_columns = [
        "line_no", "order_no", "account_id", "contact_id", "campaign_id", "ticket_class", "date_attending",
        "first_name", "last_name", "amount", "email",
    ]
    csv_export(tickets.select(ticket_columns), f"{to}/tickets_csv", header=True, compression="gzip")
    return changes


# The later half of the export on top of the earlier one, as SQL (DuckDB dialect) over the input tables.
MIGRATE_NEXT_EXPORT_SQL = f"""
WITH half AS (SELECT line_no AS cutoff FROM ticket_sales
              QUALIFY row_number() OVER (ORDER BY line_no) = (count(*) OVER () + 1) // 2),
l AS (SELECT *, {duck_recode('ticket_type')} AS ticket_class, line_no > (SELECT cutoff FROM half) AS is_new
      FROM ({FIRST_LINES_SQL}) WHERE email_key IS NOT NULL),
o AS (SELECT row_number() OVER (ORDER BY min(line_no)) AS order_no, count(*) AS tickets,
             count(*) FILTER (is_new) AS added, min(line_no) AS first_line
      FROM l GROUP BY {", ".join(ORDER_KEY)})
SELECT o.order_no, CASE WHEN o.added < o.tickets THEN 'update' ELSE 'create' END AS action, o.tickets, o.added,
       l.amount, l.ticket_class AS description
FROM o JOIN l ON l.line_no = o.first_line WHERE o.added > 0
"""
