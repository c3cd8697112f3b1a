"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_each_stage_passes_documents_on(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        sizes.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[3] > 0
    assert docs.count() == corpus_pipeline.run(spark, small_dir).count()


ODD = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, id int, copies int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: rows that repeat an id and text, rows without an id, null and empty texts, clashing columns."""
    rnd = random.Random(4)
    text = lambda: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(3, 8))) for _ in range(60)) + "."
    same, lonely = text(), text()
    rows = [(7, same)] * 5 + [(None, lonely)] * 3 + [(None, text()), (8, None), (9, ""), (None, None)]
    rows += [(100 + i, text()) for i in range(60)]
    return spark.createDataFrame([(i, t, "en", None if i == 9 else "s", None, "x", 1, 2) for i, t in rows], ODD)


@pytest.mark.parametrize("number", range(5))
def test_stages_on_odd_tables(spark, small_dir, odd_docs, number):
    stage = corpus_pipeline.STAGES[number][1]
    result = stage(spark, odd_docs, small_dir)
    assert stage(spark, odd_docs.limit(0), small_dir).isEmpty()
    if number < 4:
        assert result.schema == odd_docs.schema
        result = [row.text for row in result.collect()]
    if number == 1:  # texts of fewer than ten words break a limit, with or without an id
        assert None not in result and "" not in result and len(result) == 69
    if number == 2:  # one of each group of copies; documents without words aren't copies of each other
        texts = [text for text in result if text]
        assert len(texts) == len(set(texts)) == 63
    if number == 3:
        assert {row.text for row in odd_docs.filter("doc_id is null and text is not null").collect()} & set(result)
    if number == 4:
        assert result.groupBy("doc_id").count().filter("doc_id is null").first()["count"] == 5
