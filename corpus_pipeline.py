"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the input tables.  All but
the last return documents with their columns unchanged; null and empty texts,
repeated rows, further columns and empty tables are all right.  ``run`` applies them
one after another and writes what each returns, so that a lost executor costs
no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_quality import keep_good, learn_quality
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.outliers import judge_documents
from marquee.llm.packing import pack_documents
from marquee.sources.staging import new_work_dir, stage_table
from marquee.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, learned from the labelled ones, scores below 0.5."""
    return keep_good(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def _with_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, staged with a key of their own for each row, and the key's name.

    Decisions are applied by it, so rows without an id and rows that repeat one
    are judged like all others.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stage_table(docs.withColumn(key, F.monotonically_increasing_id()), f"{new_work_dir(spark, 'corpus')}/keyed"), key


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a limit or are outliers in their language and source."""
    keyed, key = _with_keys(spark, docs)
    rejected = judge_documents(keyed, id_col=key).filter(~F.col("kept")).select(key)
    return keyed.join(rejected, key, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of exact and near copies."""
    keyed, key = _with_keys(spark, docs)
    copies = near_duplicate_groups(keyed, id_col=key).filter(F.col(key) != F.col("group_id")).select(key)
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of the sources wants it."""
    keyed, key = _with_keys(spark, docs)
    # Drawn by what a row holds and not by its key, so that a rerun takes the same documents.
    drawn = keyed.withColumn(f"{key}draw", F.xxhash64("doc_id", "text"))
    copies = mix_sources(drawn, id_col=key, draw_by=f"{key}draw").filter("copies > 0")
    copies = copies.select(key, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return keyed.join(copies.select(key), key).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage_table(stage(spark, docs, sf_dir), f"{work_dir}/stage-{number}")
    return docs
