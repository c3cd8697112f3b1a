"""Continuous ingestion of the export: validation with a quarantine, and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.quality import row_fingerprint
from marquee.operators.validate import REASONS, accepted_rows, validate_sales
from marquee.sources.schemas import SALES_TEXT_COLUMNS
from marquee.streaming.common import read_batches, run_to_completion, sales_stream, write_batch


def load_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> None:
    """Validate each arriving batch; stage accepted and rejected lines in one write.

    Lines land in ``{out_dir}/lines/batch_id=n/status=accepted|rejected``:
    accepted lines are the staged table, rejected lines (raw text and
    reasons) are the quarantine.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = validate_sales(batch).withColumn(
            "status", F.when(F.size(REASONS) == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
        )
        write_batch(judged, f"{out_dir}/lines", batch_id, ["status"])

    run_to_completion(sales_stream(spark, landing), handle, checkpoint, name=None)


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged table: every accepted line, typed."""
    lines = read_batches(spark, f"{out_dir}/lines")
    return accepted_rows(lines.filter(F.col("status") == "accepted").drop("batch_id"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with their reasons."""
    lines = read_batches(spark, f"{out_dir}/lines")
    return lines.filter(F.col("status") == "rejected").select("line_no", REASONS)


def dedupe_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> None:
    """Keep, per group of equal lines, the smallest line number seen so far.

    A streaming aggregation keyed by the line fingerprint holds one minimum
    per group in Spark's state store; each batch writes only the groups whose
    first line is new (update mode), so the work per batch follows the batch,
    not the history.  The earliest line of a group wins even when copies
    arrive in the same batch.
    """
    firsts = (
        sales_stream(spark, landing)
        .withColumn("_key", row_fingerprint(SALES_TEXT_COLUMNS))
        .groupBy("_key")
        .agg(F.min("line_no").alias("line_no"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/first_lines", batch_id)

    run_to_completion(firsts, handle, checkpoint, output_mode="update")


def read_first_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """One line number per group of equal lines: the smallest that arrived."""
    passed = read_batches(spark, f"{out_dir}/first_lines")
    return passed.groupBy("_key").agg(F.min("line_no").alias("line_no")).select("line_no")
