"""Physical plans: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

import marquee.jobs as jobs
from marquee.plans import contacts, reports
from marquee.plans.run import MigrationRun

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["golden_contacts", "link_contacts_to_sales", "build_campaigns",
                                  "build_opportunities", "late_sales_lines", "buyer_history",
                                  "household_rollup", "address_history"])
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(f in text for f in FORBIDDEN), text


def test_golden_contacts_scan_is_pruned(spark, small_dir):
    run = MigrationRun.open(spark, small_dir)
    df = contacts.golden_contacts(run.facts())
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan" in line]
    assert scan and all("notes" not in line for line in scan)


def test_buyer_history_needs_no_window(spark, small_dir):
    run = MigrationRun.open(spark, small_dir)
    text = plan_text(reports.buyer_history(run.facts()))
    assert "Window" not in text


def _exchanges(text: str) -> list[str]:
    return [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" not in line]


def test_golden_contacts_shuffles_twice(spark, small_dir):
    run = MigrationRun.open(spark, small_dir)
    text = plan_text(contacts.golden_contacts(run.facts()))
    assert len(_exchanges(text)) == 2, text


def test_events_reach_lines_by_broadcast(spark, small_dir):
    from marquee.plans import orders

    run = MigrationRun.open(spark, small_dir)
    df = orders.line_links(run.facts(with_class=True), run.contacts_with_ids(), run.event_keys(), run.show_rows())
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text or "email_key" in text


def test_staged_lines_leave_addresses_to_the_contact_table(spark, small_dir):
    links = MigrationRun.open(spark, small_dir).line_links()
    assert not {"address_line_1", "phone"} & set(links.columns) and {"email", "first_name", "last_name"} <= set(links.columns)
