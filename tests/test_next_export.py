"""Lasting order numbers over several exports, and what single lines don't say."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from marquee.operators.sequences import carry_forward
from marquee.plans.loading import sales_facts
from marquee.plans.next_export import OrderBook, migrate_export
from marquee.plans.purchases import address_at_sale
from marquee.sources.schemas import RAW_SALES_SCHEMA
from marquee.sources.tables import MigrationInputs, read_table


def book_of(spark, path, sales, rules, cuts):
    book = OrderBook(spark, path)
    for number, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 1 << 60])):
        lines = sales.filter((F.col("line_no") > low) & (F.col("line_no") <= high))
        book.load(sales_facts(lines, rules), f"export {number}")
    return book


def test_order_numbers_do_not_depend_on_how_lines_were_exported(spark, small_dir, scratch):
    sales, rules = read_table(spark, small_dir, "ticket_sales"), read_table(spark, small_dir, "label_rules")
    low, high = sales.agg(F.min("line_no"), F.max("line_no")).first()
    third = (high - low) // 3
    at_once = book_of(spark, f"{scratch}/one", sales, rules, [])
    apart = book_of(spark, f"{scratch}/three", sales, rules, [low + third, low + 2 * third])
    assert sorted(map(repr, at_once.orders().collect())) == sorted(map(repr, apart.orders().collect()))
    numbers = sorted(row.order_no for row in apart.orders().collect())
    assert numbers == list(range(1, len(numbers) + 1))
    # Orders keep their numbers when more exports arrive.
    before = {row.order_no: row.first.line_no for row in apart.orders(until=1).collect()}
    after = {row.order_no: row.first.line_no for row in apart.orders().collect()}
    assert before == {number: after[number] for number in before}


def test_changes_are_read_from_their_own_export_alone(spark, small_dir, scratch):
    sales, rules = read_table(spark, small_dir, "ticket_sales"), read_table(spark, small_dir, "label_rules")
    low, high = sales.agg(F.min("line_no"), F.max("line_no")).first()
    book = book_of(spark, scratch, sales, rules, [(low + high) // 2])
    changes = book.changes(2)
    assert all("/orders/version=2/" in file for file in changes.inputFiles())
    totals = {row.order_no: row.tickets for row in book.orders().collect()}
    changed = changes.collect()
    assert {row.action for row in changed} == {"create", "update"}
    assert all(row.tickets == totals[row.order_no] for row in changed)


def test_loading_an_export_again_changes_nothing(spark, small_dir, scratch):
    inputs = MigrationInputs.from_parquet(spark, small_dir)
    first = migrate_export(inputs, inputs.ticket_sales, "a", scratch)
    orders = OrderBook(spark, f"{scratch}/orders")
    known = sorted(map(repr, orders.orders().collect()))
    again = migrate_export(inputs, inputs.ticket_sales, "a", scratch)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    # The same lines under another name bring no order and no ticket either.
    assert migrate_export(inputs, inputs.ticket_sales, "b", scratch).isEmpty()
    assert sorted(map(repr, orders.orders().collect())) == known
    tickets = spark.read.option("header", True).csv(f"{scratch}/exports/1/tickets_csv")
    assert tickets.count() == inputs.ticket_sales.drop("line_no").distinct().count()
    uploaded = spark.read.option("header", True).csv(f"{scratch}/exports/1/orders_csv")
    assert uploaded.count() == len(known)


def test_a_load_stopped_before_its_commit_can_be_repeated(spark, small_dir, scratch):
    facts = sales_facts(read_table(spark, small_dir, "ticket_sales"), read_table(spark, small_dir, "label_rules"))
    book = OrderBook(spark, scratch)
    book.load(facts.filter("line_no % 2 = 0"), "even")
    known = sorted(map(repr, book.orders().collect()))
    os.makedirs(f"{scratch}/lines/version=2")  # made up: what a stopped load leaves behind
    facts.limit(3).write.parquet(f"{scratch}/orders/version=2")
    assert sorted(map(repr, book.orders().collect())) == known
    assert book.load(facts.filter("line_no % 2 = 1"), "odd") == 2
    whole = OrderBook(spark, f"{scratch}/whole")
    whole.load(facts, "all")
    assert book.orders().count() == whole.orders().count()


def test_carried_values_match_a_plain_scan(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice("aaaab"), i, rnd.choice([None, None, i])) for i in rnd.sample(range(1000), 400)]
    table = spark.createDataFrame(rows, "k string, t int, v int")
    expected, last = set(), {}
    for k, t, v in sorted(rows, key=lambda row: row[:2]):
        last[k] = v if v is not None else last.get(k)
        expected.add((k, t, last[k]))
    assert {(row.k, row.t, row.found) for row in carry_forward(table, "k", "t", F.col("v"), "found").collect()} == expected


def test_address_of_a_buyer_with_a_third_of_all_lines(spark):
    # Made-up sales: one buyer moves every hundred minutes, others never give an address.
    names = [field.name for field in RAW_SALES_SCHEMA]
    rows = []
    for i in range(900):
        row = dict.fromkeys(names)
        row["line_no"], row["email"] = i, "hot@example.com" if i % 3 == 0 else f"b{i % 50}@example.com"
        row["sale_date"] = f"1/{1 + i // 60 % 28}/2020 {i // 60 % 24}:{i % 60:02d}"
        row["address_line_1"] = f"{i} Road" if i % 99 == 0 else " "
        rows.append(tuple(row[name] for name in names))
    sales = sales_facts(spark.createDataFrame(rows, RAW_SALES_SCHEMA))
    got = {row.line_no: row.address_line_1 for row in address_at_sale(sales).collect()}
    assert len(got) == 900
    for i in range(900):
        assert got[i] == (f"{i - i % 99} Road" if i % 3 == 0 else None)
