"""Corpus jobs over a folder of Parquet tables, one function per query.

Each takes the session and the folder that holds ``documents``, ``pages``,
``embeddings`` and ``labels``, and applies an operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.alignment import align_vocabularies
from marquee.llm.divergence import source_divergence
from marquee.llm.knn import top_neighbours
from marquee.llm.line_quality import learn_quality, score_quality
from marquee.llm.main_text import extract_main_text
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.notices import license_labels
from marquee.llm.outliers import judge_documents
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import personal_data_digest
from marquee.llm.token_counts import count_tokens
from marquee.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and the group of exact and near copies that it belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the vocabulary ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, and whether it passes the limits and is no outlier in its language and source."""
    return judge_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return license_labels(read_table(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and each source's most typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies in ``$TOKENIZER_DIR`` cover each document."""
    return align_vocabularies(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data_digest(read_table(spark, data_dir, "documents"))
