"""Queries without a fixed answer, checked against brute force or their stated error bounds."""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter

import duckdb
import pytest

import marquee.jobs as jobs
from marquee.plans import models
from marquee.plans.run import MigrationRun
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def medium(medium_dir):
    return medium_dir


def _duck(sql):
    return duckdb.sql(sql).fetchall()


def _keyed(data_dir):
    path = os.path.join(data_dir, "ticket_sales.parquet")
    return (f"(SELECT *, nullif(lower(rtrim(email)), '') AS k, lower(rtrim(event_name)) AS en, "
            f"rtrim(date_attending) AS da FROM '{path}')")


def test_distinct_buyers_within_error(spark, medium):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_buyers_by_show(spark, medium).collect()}
    exact = {(r[0], r[1]): r[2] for r in _duck(f"SELECT en, da, count(DISTINCT k) FROM {_keyed(medium)} GROUP BY ALL")}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= max(2, 0.05 * exact[s]) for s in exact)


def test_top_emails_within_error(spark, medium):
    top = {r[0]: r[1] for r in jobs.approx_top_emails(spark, medium).collect()}
    n = _duck(f"SELECT count(*) FROM {_keyed(medium)}")[0][0]
    counts = dict(_duck(f"SELECT k, count(*) FROM {_keyed(medium)} WHERE k IS NOT NULL GROUP BY ALL"))
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert not {k for k, c in counts.items() if c < 0.005 * n} & set(top)
    assert all(abs(top[k] - counts[k]) <= 0.001 * n for k in top)


def test_quantiles_within_rank_error(spark, medium):
    got = {r[0]: r[1:] for r in jobs.approx_amount_quantiles_by_class(spark, medium).collect()}
    run = MigrationRun.open(spark, medium)
    facts = run.facts(with_class=True).filter("amount > 0 AND ticket_class IS NOT NULL")
    values = {}
    for r in facts.select("ticket_class", "amount").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cls, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[cls]):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, (cls, q, v)


def test_sample_sizes_and_repeatability(spark, medium):
    rows = jobs.sample_sales_by_show(spark, medium).collect()
    lines = [r.line_no for r in rows]
    assert len(lines) == len(set(lines))
    show_of = {r[0]: (r[1], r[2]) for r in _duck(f"SELECT line_no, en, da FROM {_keyed(medium)}")}
    sizes, taken = Counter(show_of.values()), Counter(show_of[x] for x in lines)
    for show, n in sizes.items():
        k = taken[show]
        assert k >= 1 and abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = {r.line_no for r in jobs.sample_sales_by_show(spark, medium).collect()}
    assert again == set(lines)


def test_household_components_match_union_find(spark, medium):
    got = {r[0]: (r[1], r[2]) for r in jobs.household_components(spark, medium).collect()}
    rows = _duck(f"""SELECT DISTINCT k, CASE WHEN trim(address_line_1) <> '' AND trim(zip) <> ''
                     THEN lower(rtrim(address_line_1)) || chr(1) || lower(rtrim(zip)) END
                     FROM {_keyed(medium)} WHERE k IS NOT NULL""")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, a in rows:
        parent.setdefault(k, k)
        if a is not None:
            parent.setdefault(("hub", a), ("hub", a))
            ra, rb = find(k), find(("hub", a))
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for k, _ in rows:
        groups.setdefault(find(k), set()).add(k)
    expected = {k: (min(g), len(g)) for g in groups.values() for k in g}
    assert got == expected


def test_label_classifier_quality(spark, medium):
    pred = {r.raw_label: r.predicted_class for r in jobs.ticket_label_classifier(spark, medium).collect()}
    train = models.label_training_set(read_table(spark, medium, "ticket_sales"),
                                      read_table(spark, medium, "label_rules")).collect()
    classified = [r for r in train if r.rule_class]
    right = sum(r.lines for r in classified if pred[r.raw_label] == r.rule_class)
    assert right >= 0.9 * sum(r.lines for r in classified)
    assert set(pred) == {r.raw_label for r in train}


def test_repeat_buyer_auc(spark, medium):
    import datetime as dt

    scores = jobs.repeat_buyer_propensity(spark, medium)
    labels = models.buyer_features(MigrationRun.open(spark, medium).facts(), dt.date(2018, 1, 1))
    rows = scores.join(labels.select("email", "label"), "email").collect()
    assert len(rows) == scores.count()
    pos = [r.score for r in rows if r.label == 1]
    neg = sorted(r.score for r in rows if r.label == 0)
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.6


def test_propensity_scores_staged_features(spark):
    # Made up for the test: every other buyer comes back.
    rows = [(f"b{i}", f"201{y}-05-01", "show", f"5/1/201{y}", i) for i in range(40) for y in ((6, 9) if i % 2 else (6,))]
    facts = spark.createDataFrame(rows, "email_key string, d string, event_key string, date_key string, amount int")
    scores = models.repeat_buyer_propensity(facts.withColumn("attend_date", facts.d.cast("date")))
    assert scores.count() == 40 and any("features" in file for file in scores.inputFiles())
