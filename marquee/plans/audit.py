"""End-to-end audit of a migration run, and comparison of two runs.

The audit runs all five stages and gathers every check into one report with
the columns ``stage``, ``check``, ``subject``, ``expected``, ``actual`` and
``difference`` (actual minus expected).  Each row is a small aggregation over
a staged table; the final rows reconcile ticket counts per performance
campaign against the CRM's ticket file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marquee.operators.quality import reconcile_counts
from marquee.plans import campaigns, contacts, orders
from marquee.plans.run import MigrationRun

REPORT_COLUMNS = ["stage", "check", "subject", "expected", "actual", "difference"]


def _row(df: DataFrame, stage: str, check: str, expected: Column, actual: Column,
         subject: Column | None = None) -> DataFrame:
    subj = subject if subject is not None else F.lit(None).cast("string")
    e, a = expected.cast("bigint"), actual.cast("bigint")
    return df.select(
        F.lit(stage).alias("stage"), F.lit(check).alias("check"), subj.alias("subject"),
        e.alias("expected"), a.alias("actual"), (a - e).alias("difference"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _side_by_side(stage: str, check: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One report row from two one-row counts, combined by union and aggregation."""
    rows = expected.select(F.col("n").alias("e"), F.lit(None).cast("bigint").alias("a")).unionByName(
        actual.select(F.lit(None).cast("bigint").alias("e"), F.col("n").alias("a"))
    )
    return _row(rows.agg(F.max("e").alias("e"), F.max("a").alias("a")), stage, check, F.col("e"), F.col("a"))


def migration_audit(run: MigrationRun) -> DataFrame:
    """Run every stage of ``run`` and report its checks as one DataFrame."""
    run.run_all()
    sales = _count(run.inputs.ticket_sales)
    accepted = _count(run.loaded())
    reasons = run.rejects().select(F.explode("reasons").alias("reason")).groupBy("reason").count()

    coverage = contacts.contact_crm_coverage(run.merged_contacts(), run.inputs.crm_contacts)
    side_counts = coverage.groupBy("side").count()
    dup_crm = _count(contacts.duplicate_crm_emails(run.inputs.crm_contacts))

    cardinality = campaigns.event_join_cardinality(run.facts(), run.event_keys())
    show_status = run.show_rows().groupBy("status").count()
    unresolved_shows = _count(run.show_rows().filter(F.col("child_campaign_id").isNull()))

    lines_without = orders.sales_without_crm_ids(run.line_links()).agg(
        F.count(F.when(F.col("no_contact"), 1)).alias("no_contact"),
        F.count(F.when(F.col("no_campaign"), 1)).alias("no_campaign"),
    )
    opps_unlinked = _count(orders.unresolved_ids(run.linked_opportunities(), ["opportunity_id"]))
    lines_unlinked = _count(run.sales_opportunities().filter(F.col("order_id").isNull()))
    tickets = _count(run.tickets())
    by_campaign = reconcile_counts(run.line_links(), run.inputs.crm_tickets, "campaign_id")

    zero = F.lit(0)
    parts = [
        _side_by_side("load", "accepted_lines", sales, accepted),
        _row(reasons, "load", "rejects_by_reason", zero, F.col("count"), F.col("reason")),
        _row(side_counts, "contacts", "email_coverage", zero, F.col("count"), F.col("side")),
        _row(dup_crm, "contacts", "duplicate_crm_emails", zero, F.col("n")),
        _row(cardinality, "campaigns", "event_join_rows", F.col("sales_lines"), F.col("joined_rows")),
        _row(cardinality, "campaigns", "unmatched_lines", zero, F.col("unmatched_lines")),
        _row(show_status, "campaigns", "show_id_repair", zero, F.col("count"), F.col("status")),
        _row(unresolved_shows, "campaigns", "shows_without_campaign", zero, F.col("n")),
        _row(lines_without, "opportunities", "lines_without_contact", zero, F.col("no_contact")),
        _row(lines_without, "opportunities", "lines_without_campaign", zero, F.col("no_campaign")),
        _row(opps_unlinked, "opportunities", "opportunities_without_crm_id", zero, F.col("n")),
        _row(lines_unlinked, "opportunities", "lines_without_opportunity", zero, F.col("n")),
        _side_by_side("tickets", "ticket_records", sales, tickets),
        _row(by_campaign, "tickets", "tickets_by_campaign", F.col("expected"), F.col("loaded"),
             F.col("campaign_id")),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and sum of 64-bit row hashes: equal multisets give equal fingerprints."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash_sum"))


def compare_runs(first: MigrationRun, second: MigrationRun, stages: list[str] | None = None) -> DataFrame:
    """Per stage: rows in each run and rows found in only one of them (as a multiset).

    Stages are compared by fingerprint in one pass; only stages whose
    fingerprints differ are diffed row by row.
    """
    names = stages or list(MigrationRun.STAGES)
    prints = None
    for name in names:
        for side, run in (("first", first), ("second", second)):
            row = fingerprint(run.staged(name)).select(F.lit(name).alias("stage"), F.lit(side).alias("side"), "*")
            prints = row if prints is None else prints.unionByName(row)
    found = {(r.stage, r.side): (r.rows, r.hash_sum) for r in prints.collect()}
    rows = [
        Row(stage=n, rows_first=found[(n, "first")][0], rows_second=found[(n, "second")][0],
            _h1=found[(n, "first")][1], _h2=found[(n, "second")][1])
        for n in names
    ]
    parts = []
    for r in rows:
        if r.rows_first == r.rows_second and r._h1 == r._h2:
            only_first = only_second = 0
        else:
            a, b = first.staged(r.stage), second.staged(r.stage)
            only_first, only_second = a.exceptAll(b).count(), b.exceptAll(a).count()
        parts.append((r.stage, r.rows_first, r.rows_second, only_first, only_second))
    report = first.spark.createDataFrame(
        parts, "stage string, rows_first bigint, rows_second bigint, only_first bigint, only_second bigint")
    return report.withColumn("identical", (F.col("only_first") == 0) & (F.col("only_second") == 0))
