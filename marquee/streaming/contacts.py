"""Keeping the golden contact table current from arriving or incremental lines.

The table is split into buckets by email.  Each bucket holds the contacts and
the state they follow from, ``plans.contacts.contact_state``: line counts per
(email, name pair), the pair's first spelling, and the best address and phone.
States merge associatively, so a batch is folded in without rereading history,
and the contacts equal a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.contacts import contact_state, contacts_from_state, line_states, merge_contact_state
from marquee.plans.loading import sales_facts
from marquee.sources.schemas import RAW_SALES_SCHEMA
from marquee.streaming.common import read_batches, run_to_completion, sales_stream

MANIFEST_SCHEMA = "version bigint, bucket int, written bigint, batch string"


class ContactTable:
    """A contact table on plain files, merged with named batches of export lines.

    A merge rewrites only the buckets of the emails in its batch, under a new
    version, and then writes the manifest: one small file that names each
    bucket's newest version and every batch merged so far.  The manifest is the
    only commit.  A merge stopped before it leaves the table as it was, and a
    batch that the manifest names is never merged again, so any merge can be
    retried.  One writer at a time is assumed.  Choose ``buckets`` by the size
    that the table will reach: a merge rewrites whole buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self._no_state = contact_state(sales_facts(spark.createDataFrame([], RAW_SALES_SCHEMA)))

    def _manifest(self) -> tuple[int, dict[int, int], list[str]]:
        """The newest version, the version that wrote each bucket, and the merged batches."""
        stored = read_batches(self.spark, f"{self.path}/manifest")
        if stored is None:
            return 0, {}, []
        newest = stored.agg(F.max("version")).first()[0]
        rows = stored.filter(F.col("version") == newest).collect()
        return (newest, {r.bucket: r.written for r in rows if r.bucket is not None},
                [r.batch for r in rows if r.batch is not None])

    def _read(self, name: str, written: dict[int, int], empty: DataFrame) -> DataFrame:
        if not written:
            return empty
        paths = [f"{self.path}/{name}/version={v}/bucket={b}" for b, v in sorted(written.items())]
        return self.spark.read.schema(empty.schema).parquet(*paths)

    def _bucket(self, email: str) -> Column:
        return F.pmod(F.xxhash64(email), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, name: str, version: int, email: str) -> None:
        # Rows were just grouped; moving them once more by bucket would only make for fewer files.
        bucketed = df.withColumn("bucket", self._bucket(email))
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{name}/version={version}")

    def merge(self, lines: DataFrame, batch: str) -> DataFrame:
        """Upsert a named batch of raw export lines by email; returns the contact table."""
        newest, written, merged = self._manifest()
        if batch in merged:
            return self.contacts()
        version = newest + 1
        arrived = line_states(sales_facts(lines))
        touched = {r.bucket: version for r in arrived.select(self._bucket("email_key").alias("bucket")).distinct().collect()}
        if touched:
            before = self._read("state", {b: v for b, v in written.items() if b in touched}, self._no_state)
            self._write(merge_contact_state(before, arrived), "state", version, "email_key")
            self._write(contacts_from_state(self._read("state", touched, self._no_state)), "contacts", version, "email")
        self._commit(version, {**written, **touched}, [*merged, batch])
        return self.contacts()

    def _commit(self, version: int, written: dict[int, int], merged: list[str]) -> None:
        """Publish a version in a single file, so that readers see all of it or nothing."""
        rows = [(version, b, v, None) for b, v in written.items()] + [(version, None, None, m) for m in merged]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def contacts(self) -> DataFrame:
        """The contact table as of the last committed merge."""
        return self._read("contacts", self._manifest()[1], contacts_from_state(self._no_state))


def contact_upsert_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, buckets: int = 16
) -> None:
    """Merge each arriving batch into the contact table at ``table_path``.

    A batch replayed after a stop carries the same number and is merged once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ContactTable(batch.sparkSession, table_path, buckets).merge(batch, f"stream-{batch_id}")

    run_to_completion(sales_stream(spark, landing), handle, checkpoint)
