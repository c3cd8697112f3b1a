"""Staging tables between stages and cutting lineage in a shared folder.

Stages write their results as Parquet under a work folder and read them back,
which both cuts the lineage (a lost executor recomputes from the staged files,
not from the raw export) and lets a stopped migration resume.  The default
work folder lives under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for this purpose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without ``spark.checkpoint.dir`` is a configuration error,
    because executor-local folders do not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique work folder for one run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Reading with the written schema lets a table without rows come back empty.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_staged(spark: SparkSession, path: str) -> DataFrame | None:
    """The staged table at ``path`` if its write committed, else None.

    A Parquet write creates ``_SUCCESS`` only when the job commits, so a
    folder left by a stopped write is never mistaken for a finished stage.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def commit_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Stage ``df`` under ``path``; a resumed run reuses it once the write has committed."""
    return stage_table(df, path, partition_by)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row with ``fingerprint``, which changes with the files behind a table.

    Files are told apart by path, size and time of change, so no column is
    read.  A table that isn't read from files is fingerprinted by its rows.
    """
    file = [f"_metadata.{field}" for field in ("file_path", "file_size", "file_modification_time")]
    try:
        marks = df.select(F.xxhash64(*file).alias("mark")).distinct()
    except AnalysisException:
        marks = df.select(F.xxhash64(*df.columns).alias("mark"))
    total = F.sum(F.col("mark").cast("decimal(20,0)"))
    return marks.agg(F.concat_ws(":", F.count(F.lit(1)), total).alias("fingerprint"))
