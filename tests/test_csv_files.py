"""CSV exchange files keep every value through a write and a read."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.sources.csv_files import csv_export, csv_export_header, csv_load, csv_load_headerless

SCHEMA = StructType([StructField(c, StringType(), True) for c in ("a", "b", "zip")])

# Made-up values exercising the dialect: separators, quotes, padding, line breaks, empties and NULLs.
ROWS = [
    ("x,y", 'say "hi"', "02134"),
    ("  padded  ", "", None),
    (None, " ", "Ünïcode"),
    ("back\\slash", "semi;colon", "00000"),
    ("two\nlines", "carriage\rreturn", "both\r\n"),
    ("\\N", "\\\\N", "\\"),
    ("\r", "\n", "\r\n"),
]


def test_round_trip_keeps_everything(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    df = spark.createDataFrame(ROWS, SCHEMA)
    csv_export(df, path, header=False)
    back = csv_load_headerless(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_header_labels_and_positions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    df = spark.createDataFrame(ROWS, SCHEMA)
    csv_export_header(df, path, ["zip", "a"], ["Postal Code", "First"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    first_lines = {open(os.path.join(path, f), encoding="utf-8").readline().strip() for f in files}
    assert first_lines <= {'"Postal Code","First"', ""}
    back = csv_load(spark, path, StructType([SCHEMA["zip"], SCHEMA["a"]]), header=True)
    assert sorted(back.collect(), key=repr) == sorted(df.select("zip", "a").collect(), key=repr)


@pytest.mark.parametrize("quote", ['"', ""])
def test_crlf_and_lf_files_read_alike(spark, quote):
    schema = StructType([*SCHEMA.fields[:2], StructField("number", LongType())])
    folder, q = tempfile.mkdtemp(prefix="csv-"), quote
    for name, end in (("crlf file.csv", "\r\n"), ("lf.csv", "\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(f'{q}a{q},{q}b{q},{q}number{q}{end}{q}1{q},{q}two{q},3{end}"x\r\ny","a ""b""\n",{end}{q}4{q},\\N,5')
    expected = [("1", "two", 3), ("4", None, 5), ("x\r\ny", 'a "b"\n', None)]
    for name in ("", "crlf file.csv", "lf.csv"):
        rows = [tuple(row) for row in csv_load(spark, os.path.join(folder, name), schema, header=True).collect()]
        assert sorted(rows) == sorted(expected * (1 if name else 2))
    text_last = StructType([schema.fields[2], schema.fields[0]])
    with open(os.path.join(folder, "last.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(f"7,{q}end{q}\r\n8,{q}{q}\r\n")
    rows = csv_load_headerless(spark, os.path.join(folder, "last.txt"), text_last).collect()
    assert rows[0].a == "end" and rows[1].a in ("", None) and [row.number for row in rows] == [7, 8]


def test_migration_from_csv_inputs_matches_parquet(spark, small_dir):
    from marquee.plans.run import MigrationRun
    from marquee.sources.tables import INPUT_TABLES, MigrationInputs, read_table

    folder = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in INPUT_TABLES:
        csv_export(read_table(spark, small_dir, name), os.path.join(folder, f"{name}.csv"),
                   header=name != "extra_contacts")
    from_csv = MigrationRun(spark, MigrationInputs.from_csv(spark, folder))
    from_parquet = MigrationRun.open(spark, small_dir)
    assert sorted(from_csv.contacts_with_ids().collect()) == sorted(from_parquet.contacts_with_ids().collect())
    assert from_csv.rejects().count() == from_parquet.rejects().count()


def test_whole_migration_from_handed_over_files(spark, small_dir):
    import marquee.jobs as jobs
    from marquee.plans.handover import MIGRATE_FROM_FILES_SQL
    from marquee.sources.tables import INPUT_TABLES, read_table
    from tests.oracle import assert_same_rows

    folder = tempfile.mkdtemp(prefix="handed-over-")
    for name in (*INPUT_TABLES, "crm_opportunities", "hand_patches"):
        csv_export(read_table(spark, small_dir, name), os.path.join(folder, f"{name}.csv"),
                   header=name != "extra_contacts")
    assert_same_rows(jobs.migrate_from_files(spark, folder), MIGRATE_FROM_FILES_SQL, small_dir)


def test_last_hand_patch_wins_and_unknown_keys_change_nothing(spark):
    from marquee.plans.handover import patch_records

    # Made-up contacts and corrections.
    people = spark.createDataFrame([("ann@example.com", "An", "Lee"), ("bob@example.com", "Bob", None)],
                                   "email string, first_name string, last_name string")
    patches = spark.createDataFrame([
        (1, "contact", "ANN@example.com ", "first_name", "Anne"),
        (2, "contact", "ann@example.com", "first_name", "Ann"),
        (3, "contact", "nobody@example.com", "last_name", "Gone"),
        (4, "campaign", "bob@example.com", "last_name", "Wrong"),
    ], "patch_id bigint, record_type string, record_key string, field string, new_value string")
    patched = patch_records(people, patches, "contact", "email", ["first_name", "last_name"])
    assert sorted(tuple(r) for r in patched.collect()) == [
        ("ann@example.com", "Ann", "Lee"), ("bob@example.com", "Bob", None)]


def test_compressed_files_read_alike(spark, scratch):
    rows = [("a\nb", None), ("", "\\N"), (" c ", '"')]
    df = spark.createDataFrame(rows, "x string, y string")
    csv_export(df, f"{scratch}/t.csv", header=True, compression="gzip")
    back = csv_load(spark, f"{scratch}/t.csv", df.schema)
    assert all(file.endswith(".gz") for file in back.inputFiles())
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
