"""Repairs by resemblance and population overlaps against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import marquee.jobs as jobs
from marquee.operators.resemblance import ANY, edit_distance, resembling
from marquee.plans import overlap, repairs
from marquee.plans.loading import sales_facts
from marquee.sources.tables import read_table
from tests.conftest import data_root


def full_distance(a: str, b: str) -> int:
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y and ANY not in (x, y))))
        above = row
    return above[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_resembling_finds_every_pair(spark, most):
    rnd = random.Random(most)
    word = lambda letters: "".join(rnd.choice(letters) for _ in range(rnd.randrange(9)))
    texts = [word("ab") for _ in range(60)] + [word("abc" + ANY) for _ in range(60)] + ["", None, "long " * 2000 + "a"]
    known = [word("ab") for _ in range(60)] + [word("abc" + ANY) for _ in range(60)] + ["", None, "long " * 2000 + "bb"]
    side = lambda values: spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "day int, name string")
    got = [tuple(r) for r in resembling(side(texts), side(known), "name", most, ["day"]).collect()]
    expected = {
        (i % 2, a, b, full_distance(a, b))
        for i, a in enumerate(texts) for j, b in enumerate(known)
        if i % 2 == j % 2 and a is not None and b is not None and max(len(a), len(b)) < 20 and full_distance(a, b) <= most
    }
    short = [r for r in got if len(r[1]) < 20]
    assert len(short) == len(set(short)) and set(short) == expected
    assert edit_distance("long " * 2000 + "a", "long " * 2000 + "bb", most) == (2 if most >= 2 else None)


def parsed(text: str | None) -> dt.date | None:
    for pattern, order in ((r"(\d{1,2})/(\d{1,2})/(\d{4})", (2, 0, 1)), (r"(\d{4})-(\d\d)-(\d\d)", (0, 1, 2))):
        if found := re.fullmatch(pattern, text or ""):
            try:
                return dt.date(*[int(found.groups()[i]) for i in order])
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shows_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    titles = defaultdict(lambda: defaultdict(list))
    for e in jobs.rekey_events(spark, data_dir).collect():
        if e.event_name and parsed(e.date_attending):
            titles[parsed(e.date_attending)][e.event_name].append(e.event_id)
    expected = Counter()
    for show in read_table(spark, data_dir, "show_list").collect():
        title = re.sub(r"^[0-9]{4} ", "", (show.parent_name or "").rstrip(" ").lower())
        date = parsed((show.show_date or "").rstrip(" "))
        near = {t: full_distance(title, t) for t in titles.get(date, {})} if title.strip(" ") else {}
        best = [t for t, d in near.items() if d == min(near.values()) and d <= 2]
        status = {0: "unmatched", 1: "repaired"}.get(len(best), "ambiguous")
        ids = tuple(sorted(titles[date][best[0]])) if len(best) == 1 else None
        expected[(show.id, show.parent_name, show.show_date, show.child_name, status, best[0] if ids else None, ids)] += 1
    got = jobs.repair_ambiguous_shows(spark, data_dir).collect()
    assert Counter((*r[:6], tuple(r[6]) if r[6] else None) for r in got) == expected


def test_equally_close_titles_stay_ambiguous(spark):
    events = [(1, "hamlet", "1/2/2020", 7), (2, "hamlet", "2020-01-02", 8), (3, "othello", "1/2/2020", 7), (4, "cat", "1/3/2020", 1), (5, "car", "1/3/2020", 1)]
    shows = [(1, "2020 Hamelt ", "1/2/2020 ", "a"), (2, "cab", "1/3/2020", "b"), (3, "cat", "1/3/2020", "c"), (4, "Macbeth", "1/2/2020", "d"), (5, None, None, None)]
    found = repairs.repair_ambiguous_shows(
        spark.createDataFrame(shows, "id bigint, parent_name string, show_date string, child_name string"),
        spark.createDataFrame(events, "event_id bigint, event_name string, date_attending string, legacy_event_id bigint"),
    )
    assert {r.old_id: (r.status, r.title, r.event_ids) for r in found.collect()} == {
        1: ("repaired", "hamlet", [1, 2]), 2: ("ambiguous", None, None), 3: ("repaired", "cat", [4]),
        4: ("unmatched", None, None), 5: ("unmatched", None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labels_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    sales, rules = read_table(spark, data_dir, "ticket_sales"), read_table(spark, data_dir, "label_rules")
    # Misspelt and mis-decoded labels made up for the test.
    made_up = ["Genral Entry", "Standard EntrÃ©", "standard entri  ", "Standard Entry Ã¯Â¿Â½ Crew Member", "é", "", "  ", "Partner Discount 5"]
    base = sales.limit(len(made_up)).withColumn("ticket_type", F.element_at(F.array(*map(F.lit, made_up)), (F.col("line_no") % len(made_up) + 1).cast("int")))
    sales = sales.unionByName(base)
    key = lambda s: s.rstrip(" ").lower()
    seen = lambda s: re.sub(r"[^\x00-\x7F]+", ANY, s.rstrip(" ")).lower()
    final = sorted((r for r in rules.collect() if r["pass"] == 2), key=lambda r: r.rule_id)
    known = {}
    for r in final:
        if r.match_kind == "exact" and r.pattern.strip(" "):
            known.setdefault(key(r.pattern), r.pattern)
    prefixes = [r.pattern.lower() for r in final if r.match_kind == "prefix"]
    expected = set()
    for label, n in Counter(r.ticket_type for r in sales.select("ticket_type").collect()).items():
        if label is None or not label.strip(" ") or key(label) in known or any(label.lower().startswith(p) for p in prefixes):
            continue
        near = {k: full_distance(seen(label), seen(p)) for k, p in known.items()}
        least = min(near.values())
        best = [k for k, d in near.items() if d == least]
        expected.add((label, known[best[0]] if least <= 2 and len(best) == 1 else None, least if least <= 2 else None, n))
    got = [tuple(r) for r in repairs.repair_unseen_labels(sales, rules).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_overlaps_stay_within_their_error(spark, small_dir):
    facts = sales_facts(read_table(spark, small_dir, "ticket_sales"), None)
    buyers = defaultdict(set)
    for r in facts.select("email_key", "event_key", "attend_date").filter("event_key <> ''").dropna().collect():
        buyers[str(r.attend_date.year)].add(r.email_key)
        buyers[f"{r.event_key} {r.attend_date}"].add(r.email_key)
    # Two large populations made up for the test, which summaries can't hold whole.
    large = spark.range(150_000).select(
        F.concat(F.col("id"), F.lit("@example.org")).alias("email_key"), F.lit("large").alias("event_key"),
        F.when(F.col("id") % 3 > 0, F.lit("1990-01-01")).otherwise(F.lit("1991-01-01")).cast("date").alias("attend_date"),
    )
    both = large.union(large.filter("attend_date = '1990-01-01' and hash(email_key) % 2 = 0").withColumn("attend_date", F.lit("1991-01-01").cast("date")))
    for r in both.collect():
        buyers[str(r.attend_date.year)].add(r.email_key)
        buyers[f"large {r.attend_date}"].add(r.email_key)
    summaries = overlap.summarise_buyers(facts.select("email_key", "event_key", "attend_date").union(both))
    pairs = overlap.population_overlap(summaries).collect()
    names = sorted(buyers, key=str.encode)
    assert len(pairs) == len({(r.population_a, r.population_b) for r in pairs}) == len(names) * (len(names) - 1) // 2
    for r in pairs:
        a, b = buyers[r.population_a], buyers[r.population_b]
        allowed = max(2, 0.05 * len(a | b))
        assert r.population_a.encode() < r.population_b.encode()
        assert abs(r.shared_estimate - len(a & b)) <= allowed and abs(r.either_estimate - len(a | b)) <= allowed
