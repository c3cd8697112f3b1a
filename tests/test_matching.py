"""Contacts under another email are found again."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import marquee.jobs as jobs
from marquee.plans.matching import FIELDS, learn_weights, match_contacts, neighbours
from marquee.sources.tables import read_table


def test_contacts_with_changed_emails_find_their_buyers(spark, medium_dir):
    buyers = jobs.golden_contacts(spark, medium_dir)
    crm, details = (read_table(spark, medium_dir, name) for name in ("crm_contacts", "crm_contact_details"))
    # Made up for the test: every seventh contact gets an email that no buyer has.
    moved = F.pmod(F.xxhash64("contact_id"), F.lit(7)) == 0
    changed = crm.withColumn("email", F.when(moved, F.concat("contact_id", F.lit("@new.test"))).otherwise(F.col("email")))
    was = {row.contact_id: (row.email or "").rstrip().lower() for row in crm.filter(moved).collect()}
    known = {row.email for row in buyers.select("email").collect()}
    rows = match_contacts(buyers, changed, details).collect()
    assert len({(row.contact_id, row.buyer_email) for row in rows}) == len(rows)
    best = {row.contact_id: row for row in rows if row.rank == 1}
    planted = [i for i, email in was.items() if email in known and "boxoffice" not in email]
    found = [i for i in planted if i in best and best[i].buyer_email == was[i]]
    assert len(found) > 0.9 * len(planted)
    right = [row.score for row in rows if was.get(row.contact_id) == row.buyer_email]
    wrong = [row.score for row in rows if row.contact_id in was and was[row.contact_id] != row.buyer_email]
    assert np.median(right) > 0.9 and np.quantile(wrong, 0.95) < 0.5


def test_candidates_are_bounded_for_a_common_name(spark):
    people = "key string, first string, last string, street string, phone string, mailbox string"
    contacts = spark.createDataFrame([(f"c{i}", "ann", "lee", None, None, None) for i in range(50)], people)
    buyers = spark.createDataFrame([(f"b{i}", "ann", "lee", None, None, None) for i in range(500)], people)
    pairs = Counter(row.contact for row in neighbours(contacts, buyers, reach=4).collect())
    assert max(pairs.values()) <= 8


def test_learned_weights_follow_planted_shares():
    rng, size = np.random.default_rng(1), len(FIELDS)
    match = rng.random(20_000) < 0.1
    agree = np.where(match[:, None], rng.random((20_000, size)) < 0.9, rng.random((20_000, size)) < 0.1)
    candidates = Counter(tuple(int(2 * x) for x in row) for row in agree)
    is_match, is_other, share = learn_weights(candidates, Counter())
    assert abs(share - 0.1) < 0.02
    assert np.allclose(is_match[:, 2], 0.9, atol=0.05) and np.allclose(is_other[:, 2], 0.1, atol=0.02)
    assert learn_weights(Counter(), Counter())[2] > 0


def test_scores_come_from_staged_pairs(spark):
    # Made up for the test: one person under two emails.
    buyers = spark.createDataFrame(
        [("ann@old.test", "Ann", "Lee", "1 Elm St", "215 555 0100")],
        "email string, first_name string, last_name string, address_line_1 string, phone string")
    crm = spark.createDataFrame(
        [("c1", "ann@new.test", "Ann", "Lee")], "contact_id string, email string, first_name string, last_name string")
    details = spark.createDataFrame([("c1", "1 Elm St", "215 555 0100")], "contact_id string, mailing_street string, phone string")
    found = match_contacts(buyers, crm, details)
    assert [(r.contact_id, r.buyer_email) for r in found.collect()] == [("c1", "ann@old.test")]
    assert any("candidates" in file for file in found.inputFiles())
