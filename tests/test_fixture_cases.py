"""Hand-written cases for the operators, with expected values worked out by hand.

All names, emails and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.merge import insert_missing, update_from, update_from_guarded
from marquee.operators.numbering import number_by_buckets, number_by_ranges
from marquee.operators.recode import recode_cascade
from marquee.operators.validate import rejected_rows, validate_sales
from marquee.plans import campaigns, contacts, loading, orders
from marquee.plans.contacts import usable_name
from marquee.sources.schemas import SALES_TEXT_COLUMNS

SALES_COLS = ["line_no", *SALES_TEXT_COLUMNS]


def sales_rows(spark, rows):
    """Build raw export lines from dicts; unspecified fields are NULL."""
    data = [tuple([r.get("line_no")] + [r.get(c) for c in SALES_TEXT_COLUMNS]) for r in rows]
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in SALES_TEXT_COLUMNS)
    return spark.createDataFrame(data, schema)


def golden(spark, rows):
    return {r.email: r for r in contacts.golden_contacts(loading.sales_facts(sales_rows(spark, rows))).collect()}


def test_commonest_name_wins(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "first_name": "Bo", "last_name": "Ray"},
        {"line_no": 2, "email": "a@example.org", "first_name": "Al", "last_name": "Fox"},
        {"line_no": 3, "email": "a@example.org", "first_name": "Al", "last_name": "Fox"},
    ]
    c = golden(spark, rows)["a@example.org"]
    assert (c.first_name, c.last_name) == ("Al", "Fox")


def test_name_tie_goes_to_lowest_line(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "first_name": "Bo", "last_name": "Ray"},
        {"line_no": 2, "email": "a@example.org", "first_name": "Al", "last_name": "Fox"},
    ]
    assert golden(spark, rows)["a@example.org"].first_name == "Bo"


def test_name_is_chosen_as_a_pair(spark):
    names = [("Al", "Fox"), ("Al", "Ray"), ("Al", "Poe"), ("Bo", "Lee"), ("Bo", "Lee")]
    rows = [{"line_no": i + 1, "email": "a@example.org", "first_name": f, "last_name": la}
            for i, (f, la) in enumerate(names)]
    c = golden(spark, rows)["a@example.org"]
    assert (c.first_name, c.last_name) == ("Bo", "Lee")


def test_email_key_ignores_case_and_trailing_spaces(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "first_name": "Al"},
        {"line_no": 2, "email": "A@EXAMPLE.ORG ", "first_name": "Al"},
        {"line_no": 3, "email": "", "first_name": "Al"},
        {"line_no": 4, "email": None, "first_name": "Al"},
    ]
    assert list(golden(spark, rows)) == ["a@example.org"]


def test_latest_address_by_parsed_date(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "date_attending": "9/30/2016", "address_line_1": "1 Oak St"},
        {"line_no": 2, "email": "a@example.org", "date_attending": "10/1/2016", "address_line_1": "2 Elm St"},
        {"line_no": 3, "email": "a@example.org", "date_attending": "11/1/2016", "address_line_1": " "},
    ]
    assert golden(spark, rows)["a@example.org"].address_line_1 == "2 Elm St"


def test_blank_address_on_the_latest_date_does_not_win(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "date_attending": "10/1/2016", "address_line_1": ""},
        {"line_no": 2, "email": "a@example.org", "date_attending": "10/1/2016", "address_line_1": "2 Elm St"},
    ]
    facts = loading.sales_facts(sales_rows(spark, rows))
    assert golden(spark, rows)["a@example.org"].address_line_1 == "2 Elm St"
    assert contacts.rows_at_latest_address_date(facts).count() == 2


def test_address_fields_come_together(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "date_attending": "1/1/2015", "address_line_1": "1 Oak St",
         "zip": "02134"},
        {"line_no": 2, "email": "a@example.org", "date_attending": "1/1/2016", "address_line_1": "2 Elm St"},
    ]
    c = golden(spark, rows)["a@example.org"]
    assert (c.address_line_1, c.zip) == ("2 Elm St", None)


def test_undated_lines_rank_below_dated(spark):
    rows = [
        {"line_no": 1, "email": "a@example.org", "date_attending": "TBD", "phone": "555-0001"},
        {"line_no": 2, "email": "a@example.org", "date_attending": "2014-03-02", "phone": "555-0002"},
    ]
    assert golden(spark, rows)["a@example.org"].phone == "555-0002"


RULES = [
    (1, 1, "exact", "Standard ?? Duo", "Standard - Duo"),
    (2, 2, "exact", "Standard - Duo", "General"),
    (3, 2, "exact", "Standard", "General"),
    (4, 2, "exact", " ", "General"),
    (5, 2, "exact", "Press Pass", "Complimentary"),
    (6, 2, "prefix", "Promo", "Discounted"),
]


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, "rule_id bigint, pass int, match_kind string, pattern string, new_label string")


@pytest.mark.parametrize("recode", [recode_cascade])
def test_two_pass_cascade(spark, rules, recode):
    labels = ["Standard ?? Duo", "Promo 3", " ", "", "Mystery", None, "STANDARD ", "promo"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, t string")
    got = [r.t for r in recode(df, "t", rules, (1, 2)).orderBy("i").collect()]
    assert got == ["General", "Discounted", "General", "General", "Mystery", None, "General", "Discounted"]


def test_flat_mapping_would_differ(spark, rules):
    df = spark.createDataFrame([("Standard ?? Duo",)], "t string")
    assert recode_cascade(df, "t", rules, (2,)).first().t == "Standard ?? Duo"
    assert recode_cascade(df, "t", rules, (1, 2)).first().t == "General"


def test_update_matched_null_overwrites(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    source = spark.createDataFrame([(1, None)], "k int, v string")
    got = sorted(update_from(target, source, {"k": "k"}, {"v": "v"}).collect())
    assert [tuple(r) for r in got] == [(1, None), (2, "y")]


def test_update_conflicting_duplicates(spark):
    target = spark.createDataFrame([(1, "x")], "k int, v string")
    source = spark.createDataFrame([(1, "p"), (1, "q")], "k int, v string")
    with pytest.raises(Exception):
        update_from(target, source, {"k": "k"}, {"v": "v"}).collect()
    ordered = update_from(target, source, {"k": "k"}, {"v": "v"}, order=[F.col("v")])
    assert ordered.first().v == "p"


def test_guarded_update_judges_columns_independently(spark):
    target = spark.createDataFrame([("a", "Al", "Fox")], "e string, f string, l string")
    source = spark.createDataFrame([("a", "Unknown", "Ray")], "e string, f string, l string")
    got = update_from_guarded(target, source, {"e": "e"}, {"f": "f", "l": "l"}, usable_name).first()
    assert (got.f, got.l) == ("Al", "Ray")


def test_insert_missing_appends_only_new_keys(spark):
    target = spark.createDataFrame([("a", "1")], "e string, v string")
    source = spark.createDataFrame([("a", "2"), ("b", "3")], "e string, v string")
    assert sorted(tuple(r) for r in insert_missing(target, source, "e").collect()) == [("a", "1"), ("b", "3")]


def test_extra_list_new_email_twice(spark):
    contacts_df = spark.createDataFrame([], ", ".join(f"{c} string" for c in
                                                      ["email", "first_name", "last_name", "address_line_1",
                                                       "address_line_2", "city", "state", "zip", "phone"]))
    extra = spark.createDataFrame([("n@example.org", "Nia", "Poe"), ("N@example.org ", "Nia", "Poe")],
                                  "email string, first_name string, last_name string")
    merged = contacts.merge_extra_contacts(
        contacts_df, contacts.dedupe_extra_contacts(contacts.fill_placeholder_names(extra))).collect()
    assert len(merged) == 1 and merged[0].address_line_1 is None


def test_event_keys_in_date_order(spark):
    rows = [
        {"line_no": 1, "event_name": "B", "date_attending": "10/1/2016", "event_id": "7"},
        {"line_no": 2, "event_name": "A", "date_attending": "9/30/2016", "event_id": "7"},
        {"line_no": 3, "event_name": "A", "date_attending": "9/30/2016", "event_id": "7"},
        {"line_no": 4, "event_name": None, "date_attending": "11/1/2016", "event_id": "7"},
    ]
    facts = loading.sales_facts(sales_rows(spark, rows))
    events = campaigns.rekey_events(facts)
    stamped = campaigns.stamp_sales(facts, events, spark.createDataFrame(
        [], "event_id bigint, child_campaign_id string"))
    assert [r.event_id for r in stamped.orderBy("line_no").collect()] == [2, 1, 1, 3]


def test_show_repair_statuses(spark):
    events = spark.createDataFrame(
        [(1, "a", "1/1/2016", None), (2, "b", "1/2/2016", None), (3, "c", "1/2/2016", None)],
        "event_id bigint, event_name string, date_attending string, legacy_event_id bigint")
    shows = spark.createDataFrame(
        [(9, "P", "1/1/2016", "C1"), (9, "P", "1/2/2016", "C2"), (9, "P", "1/3/2016", "C3")],
        "id bigint, parent_name string, show_date string, child_name string")
    got = [(r.event_id, r.status) for r in campaigns.repair_show_ids(shows, events).orderBy("show_date").collect()]
    assert got == [(1, "repaired"), (None, "ambiguous"), (None, "unmatched")]


def _order_lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_no bigint, contact_id string, account_id string, campaign_id string, "
              "legacy_order_id bigint, date string, amount decimal(12,2), ticket_class string")


def test_opportunity_amount_representative_or_sum(spark):
    from decimal import Decimal

    from marquee.config import MigrationConfig

    lines = _order_lines(spark, [(1, "C1", "A1", "P1", 11, "1/1/2016", Decimal("10.00"), "General"),
                                 (2, "C1", "A1", "P1", 11, "1/1/2016", Decimal("15.00"), "General")])
    assert orders.build_opportunities(lines).first().amount == Decimal("10.00")
    assert orders.build_opportunities(lines, MigrationConfig(amount="sum")).first().amount == Decimal("25.00")


def test_order_zero_does_not_merge_buyers(spark):
    lines = _order_lines(spark, [(1, "C1", "A1", "P1", 0, "1/1/2016", None, None),
                                 (2, "C1", "A1", "P1", 0, "1/1/2016", None, None),
                                 (3, "C2", "A2", "P1", 0, "1/1/2016", None, None)])
    assert orders.build_opportunities(lines).count() == 2


def test_each_ticket_links_to_its_own_order(spark):
    lines = _order_lines(spark, [(1, "C1", "A1", "P1", 11, "1/1/2016", None, None),
                                 (2, "C1", "A1", "P1", 12, "1/1/2016", None, None)])
    opps = orders.build_opportunities(lines)
    returned = opps.select(F.concat(F.lit("OP"), F.col("order_id").cast("string")).alias("opportunity_id"),
                           "order_id")
    linked = orders.link_lines_to_opportunities(lines, orders.attach_opportunity_ids(opps, returned))
    got = {r.line_no: r.opportunity_id for r in linked.collect()}
    assert len(set(got.values())) == 2 and None not in got.values()


def test_account_remap_applies_to_both_sides(spark):
    lines = _order_lines(spark, [(1, "C1", "A1", "P1", 11, "1/1/2016", None, None)])
    opps = orders.build_opportunities(lines)
    returned = opps.select(F.lit("OP1").alias("opportunity_id"), "order_id")
    linked = orders.attach_opportunity_ids(opps, returned, {"A1": "A2"})
    line_links = orders.link_lines_to_opportunities(lines, linked, {"A1": "A2"})
    assert linked.first().account_id == "A2" and line_links.first().account_id == "A2"
    assert line_links.first().opportunity_id == "OP1"


def test_reconcile_counts_both_sides(spark):
    from marquee.operators.quality import reconcile_counts

    expected = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    loaded = spark.createDataFrame([("a",), ("c",)], "k string")
    got = {r.k: r.difference for r in reconcile_counts(expected, loaded, "k").collect()}
    assert got == {"a": -1, "b": -1, "c": 1}


def test_validation_reasons(spark):
    rows = [
        {"line_no": 1, "event_id": "x"},
        {"line_no": 2, "zip": "02134-0001"},
        {"line_no": 3, "event_id": ""},
        {"line_no": 4, "amt_paid": "n/a", "fees2": "1234567"},
        {"line_no": 5, "order_id": " 12 ", "amt_paid": "-3.5"},
    ]
    bad = {r.line_no: r.reasons for r in rejected_rows(validate_sales(sales_rows(spark, rows))).collect()}
    assert bad == {1: ["event_id"], 2: ["width:zip"], 4: ["amt_paid", "width:fees2"]}


def test_numbering_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 101, ) for i in range(101)], "v bigint")
    for numbered in (number_by_buckets(df, "v", "n", rows_per_bucket=10),
                     number_by_ranges(df, [F.col("v")], "n", partitions=4)):
        got = sorted((r.v, r.n) for r in numbered.collect())
        assert [n for _, n in got] == list(range(1, 102))


def test_dates(spark):
    from marquee.functions.text import attendance_date, sale_time

    df = spark.createDataFrame([("9/30/2016", "1/2/2017 9:05"), ("2016-10-01", "13/2/2017 9:05"),
                                ("TBD", None), ("2/30/2016", "1/2/2017 24:00")], "d string, s string")
    got = df.select(attendance_date("d").alias("d"), sale_time("s").alias("s")).collect()
    assert [r.d for r in got] == [dt.date(2016, 9, 30), dt.date(2016, 10, 1), None, None]
    assert got[0].s == dt.datetime(2017, 1, 2, 9, 5) and got[1].s is None and got[3].s is None


def test_runs_equal_a_window_per_key(spark):
    from pyspark.sql import Window

    from marquee.operators.sequences import number_runs

    rows = [(f"k{i % 3}" if i % 2 else "busy", i, None if i % 7 == 0 else f"v{i // 5 % 2}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, n bigint, v string")
    w = Window.partitionBy("k").orderBy("n")
    starts = (F.row_number().over(w) == 1) | ~F.lag("v").over(w).eqNullSafe(F.col("v"))
    expected = df.withColumn("_s", starts.cast("int")).select("k", "n", "v", F.sum("_s").over(w).alias("run"))
    got = number_runs(df, "k", ["n"], F.col("v")).select("k", "n", "v", "run")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_update_on_composite_key_rewrites_a_key_column(spark):
    # Event triples re-keyed in place: the assigned column is part of the key.
    target = spark.createDataFrame([("A", "9/30/2016", 7), ("B", "10/1/2016", 7), ("C", "1/1/2017", 9)],
                                   "name string, d string, event_id bigint")
    keys = spark.createDataFrame([("A", "9/30/2016", 7, 1), ("B", "10/1/2016", 7, 2)],
                                 "event_name string, date_attending string, legacy_event_id bigint, new_id bigint")
    got = update_from(target, keys, {"name": "event_name", "d": "date_attending", "event_id": "legacy_event_id"},
                      {"event_id": "new_id"})
    assert sorted(tuple(r) for r in got.collect()) == [("A", "9/30/2016", 1), ("B", "10/1/2016", 2),
                                                       ("C", "1/1/2017", 9)]


def test_campaign_date_missing_in_one_of_two_show_rows_fails(spark):
    campaigns_table = spark.createDataFrame(
        [("c1", "p1", "2018 Neon 1", "2018-01-01", "2018-02-01")], "campaign_id string, parent_id string, name string, start_date string, end_date string"
    )
    shows = spark.createDataFrame([("2018 Neon 1", "1/5/2018"), ("2018 neon 1 ", None)], "child_name string, show_date string")
    from marquee.plans.campaigns import fix_campaign_dates

    with pytest.raises(Exception, match="show dates disagree"):
        fix_campaign_dates(campaigns_table, shows).collect()


def test_unknown_match_kind_fails_and_empty_prefix_matches_all(spark):
    labels = spark.createDataFrame([("Duo",), ("",)], "label string")
    rules = lambda kind: spark.createDataFrame([(1, 1, kind, "", "Any")], "rule_id int, pass int, match_kind string, pattern string, new_label string")
    assert {r.label for r in recode_cascade(labels, "label", rules("prefix"), (1,)).collect()} == {"Any"}
    with pytest.raises(ValueError, match="unknown match_kind"):
        recode_cascade(labels, "label", rules("suffix"), (1,))


def test_runs_go_on_across_buckets(spark):
    from marquee.operators.sequences import number_runs

    rows = [("a", i, "x" if i < 25 else f"y{i // 10}") for i in range(60)] + [("b", i, "y5") for i in range(5)]
    got = number_runs(spark.createDataFrame(rows, "k string, n bigint, v string"), "k", ["n"], F.col("v"), rows_per_bucket=7)
    runs = {(r.k, r.n): r.run for r in got.collect()}
    assert runs == {(k, i): 1 if k == "b" or i < 25 else i // 10 for k, i, _ in rows}
