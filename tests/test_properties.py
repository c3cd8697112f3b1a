"""Property tests: laws that hold for any input, checked on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.merge import update_from
from marquee.operators.numbering import number_by_buckets, number_by_ranges
from marquee.operators.recode import recode_cascade
from marquee.plans import contacts, loading

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

labels = st.sampled_from(["Standard", "STANDARD ", "Promo 1", " ", "", None, "Odd", "Standard ?? Duo"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_numbers_are_dense_and_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").withColumn("u", F.monotonically_increasing_id())
    frozen = df.repartition(parts)
    order = [F.col("a"), F.col("b"), F.col("u")]
    one = number_by_ranges(frozen, order, "n", partitions=parts)
    two = number_by_ranges(frozen.coalesce(1), order, "n", partitions=1)
    a = {(r.a, r.b, r.u): r.n for r in one.collect()}
    b = {(r.a, r.b, r.u): r.n for r in two.collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(rows) + 1))


@SETTINGS
@given(st.sets(st.integers(0, 10_000), min_size=1, max_size=60), st.integers(1, 30))
def test_bucket_numbering_is_rank(spark, values, per_bucket):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.n for r in number_by_buckets(df, "v", "n", rows_per_bucket=per_bucket).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


@SETTINGS
@given(st.lists(labels, min_size=1, max_size=30))
def test_second_pass_is_idempotent(spark, values):
    rules = spark.createDataFrame(
        [(1, 1, "exact", "Standard ?? Duo", "Standard"), (2, 2, "exact", "Standard", "General"),
         (3, 2, "exact", " ", "General"), (4, 2, "prefix", "Promo", "Discounted")],
        "rule_id bigint, pass int, match_kind string, pattern string, new_label string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    once = recode_cascade(df, "t", rules, (1, 2))
    twice = recode_cascade(once, "t", rules, (2,))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(values)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), max_size=20),
       st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.text(max_size=3)), max_size=8))
def test_update_keeps_row_count(spark, target_rows, source):
    target = spark.createDataFrame(target_rows, "k int, v string")
    src = spark.createDataFrame(list(source.items()), "k int, v string")
    out = update_from(target, src, {"k": "k"}, {"v": "v"})
    assert out.count() == len(target_rows)


emails = st.sampled_from(["a@example.org", "A@example.org ", "b@example.org", "", None])
names = st.sampled_from(["Al", "al ", "Bo", None, "Unknown", "Anonymous"])


@SETTINGS
@given(st.lists(st.tuples(emails, names, names), max_size=15))
def test_extra_merge_is_idempotent(spark, extra_rows):
    # Emails and names are made up for the test.
    golden = spark.createDataFrame(
        [("a@example.org", "Al", "Fox", "1 Oak St", None, None, None, None, None)],
        "email string, first_name string, last_name string, address_line_1 string, address_line_2 string, "
        "city string, state string, zip string, phone string")
    extra = spark.createDataFrame(extra_rows, "email string, first_name string, last_name string")
    cleaned = contacts.dedupe_extra_contacts(contacts.fill_placeholder_names(extra))
    once = contacts.merge_extra_contacts(golden, cleaned)
    twice = contacts.merge_extra_contacts(once, cleaned)
    assert sorted(once.collect()) == sorted(twice.collect())


@SETTINGS
@given(st.lists(st.tuples(emails, names, st.sampled_from(["1/2/2016", "2016-01-03", "TBD", None]),
                          st.sampled_from(["1 Oak St", " ", None])), min_size=1, max_size=25),
       st.integers(0, 25))
def test_contact_state_merges_like_a_full_recomputation(spark, rows, cut):
    data = [(i + 1, e, f, d, a) for i, (e, f, d, a) in enumerate(rows)]
    sales = spark.createDataFrame(
        data, "line_no bigint, email string, first_name string, date_attending string, address_line_1 string"
    ).select("*", *[F.lit(None).cast("string").alias(c)
                   for c in ["last_name", "address_line_2", "city", "state", "zip", "phone",
                             "event_id", "order_id", "amt_paid", "event_name"]])
    facts = loading.sales_facts(sales)
    whole = contacts.golden_contacts(facts)
    left = contacts.contact_state(facts.filter(F.col("line_no") <= cut))
    right = contacts.contact_state(facts.filter(F.col("line_no") > cut))
    merged = contacts.contacts_from_state(contacts.merge_contact_state(left, right))
    assert sorted(whole.collect()) == sorted(merged.collect())


def test_numbering_stages_compact_files(spark):
    rows = spark.range(1000).select((F.lit(999) - F.col("id")).alias("v"))
    numbered = number_by_ranges(rows, [F.col("v")], "n", partitions=4)
    assert numbered.inputFiles() and all(file.endswith(".parquet") for file in numbered.inputFiles())
    assert numbered.filter("n <> v + 1").isEmpty()
