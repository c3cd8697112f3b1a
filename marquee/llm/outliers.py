"""Quality rules for documents: fixed limits and robust multivariate outliers.

Every text is reduced to a few counts.  Documents that break a fixed limit
fail at once.  The counts of the others become a vector of transformed
statistics, and each language and source gets a robust centre and covariance
by the minimum covariance determinant: starting from medians and quartile
ranges, concentration steps take the mean and covariance of the three quarters
of the documents that are closest so far, until they settle.  Documents at a
large Mahalanobis distance from their own group's centre are rejected.

Centres and covariances are sums that Spark combines inside each task, so a
source with a large share of all documents moves one small row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.textblocks import LEAD, SHINGLE_WORDS, SPACE, blocks, mix, running
from marquee.sources.staging import new_work_dir, stage_table

#: Least words of a document, and the largest percentage of words in repeated five-word windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Share of a group that the robust estimates rest on, and the number of concentration steps.
CORE_SHARE, STEPS = 0.75, 4
#: Divides the covariance of the closest three quarters to match that of a normal distribution (5 dimensions).
CORE_SPREAD = 0.604
#: Squared distance beyond which a document is rejected.  Outside the 99.99% quantile of a
#: normal distribution (25.7), as statistics of real texts have heavier tails.
MOST_DISTANCE = 45.0
#: The statistics, and the deviation that each may have in any group, so that a group whose
#: documents nearly agree in one of them doesn't reject the first that differs a little.
#: Each is small enough for its statistic alone to pass the limit: where other documents repeat
#: nothing, 37% of repeated lines or 17% of repeated words do.
STATISTICS = {"length": 0.5, "word_length": 0.06, "symbols": 0.04, "repeated_lines": 0.09, "repeated_words": 0.06}
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether an equal one exists in its group, and whether an earlier one does."""
    _, first, inverse, counts = np.unique(
        values ^ mix(groups.astype(np.uint64), 5), return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, first[inverse] != np.arange(len(values))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in blocks(batch.column(batch.num_columns - 1)):
            per_row = lambda flags: np.diff(running(flags)[block.bounds])
            words = block.word_counts
            starts, ends = block.lines
            has_word = running(~SPACE[block.data])
            worded = has_word[ends] > has_word[starts]
            starts, ends = starts[worded], ends[worded]
            _, again = _repeats(block.rows_of(starts), block.hashes(starts, ends))
            dup_lines = np.bincount(block.rows_of(starts)[again], minlength=block.rows)
            first, hashes = block.windows()
            twice, _ = _repeats(block.word_rows[first], hashes)
            covered = np.zeros(len(block.word_rows) + SHINGLE_WORDS + 1, np.int64)
            np.add.at(covered, first[twice], 1)
            np.add.at(covered, first[twice] + SHINGLE_WORDS, -1)
            covered = np.cumsum(covered)[: len(block.word_rows)] > 0
            repeated = np.bincount(block.word_rows[covered], minlength=block.rows)
            counts = [
                words,
                per_row(LEAD[block.data] & ~SPACE[block.data]),
                per_row(_SYMBOL[block.data]),
                dup_lines,
                repeated,
                np.diff(np.searchsorted(starts, block.bounds)),
            ]
            given = [c.slice(start, block.rows) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                given + [pa.array(c.astype(np.int64)) for c in counts],
                ["id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"],
            )


def measure(docs: DataFrame, id_col: str, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """Counts of words, characters, symbols and repetitions of every whole text, and ``base_failed``."""
    chosen = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("string").alias("text"),
    )
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"
    measured = chosen.mapInArrow(
        _measure, f"id {chosen.schema['id'].dataType.simpleString()}, lang string, source string, {counts}"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def _statistics() -> list[Column]:
    """The transformed statistics: logarithms of sizes and square roots of shares, which spread evenly."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``stats`` from ``centre`` under ``inverse``."""
    apart = [F.col("stats")[i] - F.col("centre")[i] for i in range(size)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _inverses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance of each group from its sums."""
    floor = np.array(list(STATISTICS.values())) ** 2
    size = len(floor)
    for batch in batches:
        n = np.maximum(np.asarray(batch.column("n"), dtype=float), 1)
        sums = np.array(batch.column("sums").to_pylist(), dtype=float).reshape(-1, size)
        products = np.array(batch.column("products").to_pylist(), dtype=float).reshape(-1, size, size)
        centre = sums / n[:, None]
        spread = (products / n[:, None, None] - centre[:, :, None] * centre[:, None, :]) / CORE_SPREAD
        inverse = np.linalg.inv(spread + np.diag(floor)).reshape(-1, size * size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("source"), pa.array(list(centre)), pa.array(list(inverse))],
            ["lang", "source", "centre", "inverse"],
        )


def _with(measured: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each document's group (a small staged table); null languages and sources are groups too."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = measured["lang"].eqNullSafe(groups["_lang"]) & measured["source"].eqNullSafe(groups["_source"])
    return measured.join(groups, same).drop("_lang", "_source")


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Apply the fixed limits and the outlier rule to every whole text.

    Returns the id column, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``distance`` (the squared robust distance).  A null text has
    no words and so fails.  Null languages and sources form groups of their own.
    """
    work_dir = new_work_dir(docs.sparkSession, "outliers")
    size = len(STATISTICS)
    measured = measure(docs, id_col, lang_col, source_col, text_col)
    measured = stage_table(measured.withColumn("stats", F.array(*_statistics())), f"{work_dir}/measured")
    usable = measured.filter("not base_failed").select("lang", "source", "stats")

    quartiles = [F.percentile_approx(F.col("stats")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000) for i in range(size)]
    start = usable.groupBy("lang", "source").agg(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)])
    spreads = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(least)) for i, least in enumerate(STATISTICS.values())]
    groups = start.select(
        "lang",
        "source",
        F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
        F.array(*[1 / (spreads[i] * spreads[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("inverse"),
    )
    groups = stage_table(groups, f"{work_dir}/start")
    for step in range(STEPS):
        near = _with(usable, groups).withColumn("distance", _distance(size))
        limits = near.groupBy("lang", "source").agg(F.percentile_approx("distance", F.lit(CORE_SHARE), 1000).alias("limit"))
        limits = stage_table(limits, f"{work_dir}/limits-{step}")
        core = _with(near, limits).filter("distance <= limit")
        at = lambda i: F.col("stats")[i]
        sums = core.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(at(i)).alias(f"s{i}") for i in range(size)],
            *[F.sum(at(i) * at(j)).alias(f"p{i}{j}") for i in range(size) for j in range(i, size)],
        )
        sums = sums.select(
            "lang",
            "source",
            "n",
            F.array(*[f"s{i}" for i in range(size)]).alias("sums"),
            F.array(*[f"p{min(i, j)}{max(i, j)}" for i in range(size) for j in range(size)]).alias("products"),
        )
        groups = stage_table(
            sums.mapInArrow(_inverses, "lang string, source string, centre array<double>, inverse array<double>"),
            f"{work_dir}/groups-{step}",
        )
    renamed = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = measured["lang"].eqNullSafe(renamed["_lang"]) & measured["source"].eqNullSafe(renamed["_source"])
    judged = measured.join(renamed, same, "left").withColumn("distance", _distance(size))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return judged.withColumn("kept", kept).select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance",
    )
