"""Finding CRM contacts among ticket buyers who use another email.

Candidates come from a sorted neighbourhood: contacts and buyers are sorted
together by name, by phone and by street, and each contact is compared with
the buyers next to it, so their number is fixed whatever the size of a name or
household.  Every pair is reduced to a pattern of how well its fields agree.

How much each agreement speaks for one person is learned by
expectation-maximisation over the counts of the patterns.  Contacts whose email
is a buyer's are pairs known to be right; they anchor what agreement looks like.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import identity_key, match_key
from marquee.operators.numbering import number_by_ranges
from marquee.plans.contacts import UNUSABLE_NAMES
from marquee.sources.staging import new_work_dir, stage_table

FIELDS = ["first", "last", "street", "phone", "mailbox"]
#: Levels of agreement; a field missing on either side says nothing.
DIFFERS, SIMILAR, EQUAL = 0, 1, 2
NEIGHBOURS = 8
ROUNDS = 60


def _person(df: DataFrame, key: str, names: tuple[str, str], street: str, phone: str) -> DataFrame:
    """The comparable fields of contacts or buyers; blank text and placeholders are NULL."""
    def usable(c: Column) -> Column:
        return F.when(~F.trim(c).isin(*UNUSABLE_NAMES), F.trim(c))

    mailbox = F.regexp_replace(F.substring_index("email", "@", 1), "[^a-z]", "")
    digits = F.regexp_replace(F.coalesce(F.col(phone), F.lit("")), "[^0-9]", "")
    return df.select(
        F.col(key).alias("key"),
        usable(match_key(names[0])).alias("first"),
        usable(match_key(names[1])).alias("last"),
        F.when(F.trim(street) != "", F.lower(F.trim(street))).alias("street"),
        F.when(F.length(digits) >= 7, digits).alias("phone"),
        F.when(F.length(mailbox) >= 3, mailbox).alias("mailbox"),
    )


def contact_records(crm_contacts: DataFrame, crm_details: DataFrame) -> DataFrame:
    """CRM contacts with an email, as comparable records keyed by contact ID, and their ``email``."""
    known = crm_contacts.withColumn("email", identity_key("email")).filter("email is not null")
    known = known.join(crm_details.dropDuplicates(["contact_id"]), "contact_id", "left")
    records = _person(known, "contact_id", ("first_name", "last_name"), "mailing_street", "phone")
    return records.join(known.select(F.col("contact_id").alias("key"), "email"), "key")


def buyer_records(buyers: DataFrame) -> DataFrame:
    """Golden contacts as comparable records, keyed by email."""
    return _person(buyers, "email", ("first_name", "last_name"), "address_line_1", "phone")


def neighbours(contacts: DataFrame, buyers: DataFrame, reach: int = NEIGHBOURS) -> DataFrame:
    """Pairs (``contact``, ``buyer``) of keys that are close in one of three orders."""
    orders = {
        "name": F.concat_ws(" ", "last", "first"),
        "phone": F.col("phone"),
        "street": F.concat_ws(" ", "street", "first"),
    }
    present = {"name": F.col("last"), "phone": F.col("phone"), "street": F.col("street")}

    def placed(df: DataFrame, side: int) -> DataFrame:
        ways = [F.struct(F.lit(way).alias("way"), F.when(present[way].isNotNull(), by).alias("by")) for way, by in orders.items()]
        ways = df.select("key", F.explode(F.array(*ways)).alias("_way"))
        return ways.select("key", "_way.*", F.lit(side).alias("side")).filter("by is not null")

    both = placed(contacts, 0).unionByName(placed(buyers, 1))
    sorted_ = number_by_ranges(both, [F.col("way"), F.col("by"), F.col("side"), F.col("key")], "place")
    near = F.explode(F.array(*[F.lit(d) for d in range(-reach, reach + 1) if d]))
    asked = sorted_.filter("side = 0").select(F.col("key").alias("contact"), "way", near.alias("_d"), "place")
    asked = asked.select("contact", "way", (F.col("place") + F.col("_d")).alias("place"))
    found = sorted_.filter("side = 1").select(F.col("key").alias("buyer"), "way", "place")
    return asked.join(found, ["way", "place"]).select("contact", "buyer").distinct()


def agreement(pairs: DataFrame, contacts: DataFrame, buyers: DataFrame) -> DataFrame:
    """The pairs with each field's level of agreement, NULL if a side lacks it."""
    left = contacts.select(F.col("key").alias("contact"), *[F.col(c).alias(f"_a_{c}") for c in FIELDS])
    right = buyers.select(F.col("key").alias("buyer"), *[F.col(c).alias(f"_b_{c}") for c in FIELDS])

    def level(c: str) -> Column:
        a, b = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        close = F.levenshtein(a, b, 1) >= 0
        if c in ("first", "last"):
            shorter = F.least(F.length(a), F.length(b))
            close = close | ((shorter >= 3) & (F.left(a, shorter) == F.left(b, shorter)))
        return F.when(a.isNull() | b.isNull(), None).when(a == b, EQUAL).when(close, SIMILAR).otherwise(DIFFERS)

    joined = pairs.join(left, "contact").join(right, "buyer")
    return joined.select("contact", "buyer", *[level(c).cast("int").alias(c) for c in FIELDS])


def learn_weights(candidates: Counter, known: Counter) -> tuple[np.ndarray, np.ndarray, float]:
    """Shares of each level among matches and among others by field, and the share of matches.

    Both counters hold numbers of pairs by pattern.  ``known`` pairs are matches;
    their mailboxes agree by construction and aren't learned from.
    """
    patterns = sorted({*candidates, *known}, key=repr)
    n = np.array([candidates[p] for p in patterns], float)
    sure = np.array([known[p] for p in patterns], float)
    levels = np.array([[-1 if x is None else x for x in p] for p in patterns]).reshape(-1, len(FIELDS))
    at = np.stack([levels == level for level in (DIFFERS, SIMILAR, EQUAL)], axis=2).astype(float)
    is_match = np.tile([0.05, 0.1, 0.85], (len(FIELDS), 1))
    is_other = np.tile([0.85, 0.1, 0.05], (len(FIELDS), 1))
    share = 0.05
    for _ in range(ROUNDS):
        odds = np.log(share / (1 - share)) + (at * np.log(is_match / is_other)).sum((1, 2))
        match = 0.5 * (1 + np.tanh(odds / 2))
        trusted = np.tile((n * match + sure)[:, None], len(FIELDS))
        trusted[:, FIELDS.index("mailbox")] = n * match
        # One imagined pair a level keeps every share above zero.
        is_match = np.einsum("pf,pfl->fl", trusted, at) + 1
        is_other = np.einsum("p,pfl->fl", n * (1 - match), at) + 1
        is_match /= is_match.sum(1, keepdims=True)
        is_other /= is_other.sum(1, keepdims=True)
        share = float(np.clip((n * match).sum() / max(n.sum(), 1), 1e-4, 0.5))
    return is_match, is_other, share


def match_contacts(buyers: DataFrame, crm_contacts: DataFrame, crm_details: DataFrame) -> DataFrame:
    """Score pairs of CRM contacts that bought nothing under their email, and buyers they may be.

    ``buyers`` are golden contacts.  Returns ``contact_id``, ``contact_email``,
    ``buyer_email``, ``score`` (the probability that both are one person) and
    ``rank`` (from 1 per contact, best first).
    """
    work_dir = new_work_dir(buyers.sparkSession, "matching")
    everyone = stage_table(contact_records(crm_contacts, crm_details), f"{work_dir}/contacts")
    records = buyer_records(buyers)
    bought = buyers.select("email")
    alone = everyone.join(bought, "email", "left_anti")
    # Learning and scoring both read the compared pairs.
    candidates = stage_table(agreement(neighbours(alone, records), alone, records), f"{work_dir}/candidates")
    known = everyone.join(bought, "email").select(F.col("key").alias("contact"), F.col("email").alias("buyer"))

    def patterns(pairs: DataFrame) -> Counter:
        # At most four values a field: about a thousand rows, however many pairs there are.
        return Counter({tuple(row)[:-1]: row.n for row in pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()})

    is_match, is_other, share = learn_weights(patterns(candidates), patterns(agreement(known, everyone, records)))
    odds = F.lit(float(np.log(share / (1 - share))))
    for field, weights in zip(FIELDS, np.log(is_match / is_other)):
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col(field) + 1)
        odds = odds + F.coalesce(weight, F.lit(0.0))
    scored = candidates.select("contact", "buyer", (1 / (1 + F.exp(-odds))).alias("score"))
    best = Window.partitionBy("contact").orderBy(F.desc("score"), "buyer")
    return scored.join(alone.select(F.col("key").alias("contact"), "email"), "contact").select(
        F.col("contact").alias("contact_id"),
        F.col("email").alias("contact_email"),
        F.col("buyer").alias("buyer_email"),
        "score",
        F.row_number().over(best).alias("rank"),
    )
