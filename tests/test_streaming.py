"""Streaming jobs against their batch equivalents, over a landing folder built here.

The small ticket table is split into arrival files by line-number range.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators.validate import accepted_rows, validate_sales
from marquee.plans import contacts, loading
from marquee.sources.schemas import RAW_SALES_SCHEMA
from marquee.streaming import contacts as stream_contacts


def _land(sales, landing, parts):
    """Write ``parts`` arrival files, oldest first, in line order."""
    lo, hi = sales.agg(F.min("line_no"), F.max("line_no")).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        out = os.path.join(landing, f"part-{i}")
        sales.filter((F.col("line_no") >= lo + i * width) & (F.col("line_no") < lo + (i + 1) * width)) \
            .select(*RAW_SALES_SCHEMA.fieldNames()).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            path = os.path.join(out, name)
            os.utime(path, (1_000 + i, 1_000 + i))


def _lines(spark, rows):
    """Export lines with the given (line_no, email, first_name, sale_date); other fields are NULL."""
    given = ("line_no", "email", "first_name", "sale_date")
    full = [tuple(dict(zip(given, row)).get(c) for c in RAW_SALES_SCHEMA.fieldNames()) for row in rows]
    return spark.createDataFrame(full, RAW_SALES_SCHEMA)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_merge_stopped_at_any_write_can_be_retried(spark, scratch, monkeypatch, step):
    # Made-up buyers.
    first = _lines(spark, [(1, "ann@example.com", "Ann"), (2, "bob@example.com", "Bob")])
    later = _lines(spark, [(3, "ann@example.com", "Anna"), (4, "ann@example.com", "Anna"), (5, "cy@example.com", "Cy")])
    table = stream_contacts.ContactTable(spark, f"{scratch}/contacts", buckets=4)
    before = sorted(table.merge(first, "first").collect())

    original, calls = getattr(stream_contacts.ContactTable, step), []

    def stop_after_writing_data(self, *args):
        calls.append(args)
        if step == "_write":
            original(self, *args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(stream_contacts.ContactTable, step, stop_after_writing_data)
        with pytest.raises(Stopped):
            table.merge(later, "later")
    assert calls and sorted(table.contacts().collect()) == before

    expected = sorted(contacts.golden_contacts(loading.sales_facts(first.union(later))).collect())
    assert sorted(table.merge(later, "later").collect()) == expected
    assert sorted(table.merge(later, "later").collect()) == expected
    assert {r.email: r.first_name for r in expected} == {
        "ann@example.com": "Anna", "bob@example.com": "Bob", "cy@example.com": "Cy"}


def test_merge_rewrites_only_the_buckets_of_its_emails(spark, scratch):
    table = stream_contacts.ContactTable(spark, f"{scratch}/contacts", buckets=16)
    table.merge(_lines(spark, [(i, f"buyer{i}@example.com", "A") for i in range(60)]), "first")
    table.merge(_lines(spark, [(100, "buyer7@example.com", "B")]), "later")
    assert len(glob.glob(f"{scratch}/contacts/contacts/version=1/bucket=*")) > 8
    assert len(glob.glob(f"{scratch}/contacts/contacts/version=2/bucket=*")) == 1
    assert table.contacts().count() == 60


def test_empty_contact_table(spark, scratch):
    table = stream_contacts.ContactTable(spark, f"{scratch}/contacts")
    assert table.contacts().count() == 0
    assert table.merge(_lines(spark, [(1, None, "Nobody")]), "no emails").count() == 0
