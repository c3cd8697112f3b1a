"""How far the sources of each language differ in the terms that they use.

Arrow's compute functions count terms inside the tasks: texts are lower-cased,
split at everything that isn't a letter, encoded as a dictionary and counted by
hash grouping, so that only partial counts are shuffled.  The merged counts are
dealt into shards by term.  A shard holds all sources of its terms as columns,
adds up its part of every divergence, and keeps its own most typical terms.

Shares of terms are integers (billionths, with some counts added to every
term), so results don't depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.textblocks import text_slices
from marquee.sources.staging import new_work_dir, stage_table

#: What separates terms: all of ASCII but its letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
ADDED = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
#: Partial counts that a task keeps before it hands them on.
MOST_KEPT = 500_000
SHARD_ROWS, LEAST_SHARDS = 50_000, 64
#: Shares that a shard compares at once.
TOGETHER = 1 << 20

_COUNTS = pa.schema([("group", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _merged(parts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(parts).group_by(["group", "term"], use_threads=False)
    return grouped.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(_COUNTS.names)


def count_block(groups: pa.Array, texts: pa.Array) -> pa.Table:
    """Occurrences and documents of each term by group; a null term stands for each group's presence."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.large_string())), pattern=GAPS)
    terms = pc.list_flatten(pieces).dictionary_encode()
    places = pa.table({"doc": pc.list_parent_indices(pieces), "term": terms.indices})
    by_doc = places.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    codes = groups.dictionary_encode()
    by_doc = by_doc.append_column("group", codes.indices.take(by_doc["doc"].combine_chunks()))
    counts = by_doc.group_by(["group", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
    named = pa.table(
        [
            codes.dictionary.take(counts["group"].combine_chunks()),
            terms.dictionary.take(counts["term"].combine_chunks()).cast(pa.string()),
            counts["count_all_sum"].cast(pa.int64()),
            counts["count_all_count"].cast(pa.int64()),
        ],
        schema=_COUNTS,
    )
    none = pa.nulls(len(codes.dictionary), pa.string())
    zeros = pa.array(np.zeros(len(none), np.int64))
    return pa.concat_tables(
        [named.filter(pc.not_equal(named["term"], "")), pa.table([codes.dictionary, none, zeros, zeros], schema=_COUNTS)]
    )


def count_terms(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Partial counts of terms by language and source: ``lang``, ``source``, ``term``, ``n``, ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for groups, texts in text_slices(batch, 1 << 21):
                parts.append(count_block(groups, texts))
                if len(parts) >= 8:
                    parts = [_merged(parts)]
                    if parts[0].num_rows > MOST_KEPT:
                        yield from parts.pop().to_batches()
        if parts:
            yield from _merged(parts).to_batches()

    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    # Language and source travel as one key; the length of the first tells them apart again.
    lang = filled(lang_col)
    key = F.concat_ws(":", F.length(lang).cast("string"), F.concat(lang, filled(source_col)))
    counts = docs.select(key.alias("group"), filled(text_col).alias("text")).mapInArrow(
        count, "group string, term string, n bigint, docs bigint"
    )
    size, names = F.substring_index("group", ":", 1), F.expr("substring(group, locate(':', group) + 1)")
    counts = counts.select(size.cast("int").alias("size"), names.alias("names"), "term", "n", "docs")
    return counts.select(
        F.expr("left(names, size)").alias("lang"), F.expr("substring(names, size + 1)").alias("source"), "term", "n", "docs"
    )


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)`` for counts up to the totals, exact for totals below 9e15."""
    whole, left = np.divmod(counts, totals)
    for _ in range(3):  # long division, three digits at a time
        digits, left = np.divmod(left * 1000, totals)
        whole = whole * 1000 + digits
    return 1 + whole


_PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def compare_shard(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard's part of the divergence of every two sources, and each source's most typical terms in it."""
    groups = groups.sort_by("source")
    sources, size = groups["source"].combine_chunks(), groups.num_rows
    terms = counts["term"].combine_chunks().dictionary_encode()
    # Terms numbered in the order of their UTF-8 bytes, which breaks ties.
    order = pc.sort_indices(terms.dictionary).to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    column = number[terms.indices.to_numpy()]
    row = pc.index_in(counts["source"].combine_chunks(), sources).to_numpy()
    n = counts["n"].to_numpy()
    kept = groups["n_kept"].to_numpy()[0]
    totals = (groups["n_source"].to_numpy() + ADDED * kept)[:, None]
    total = groups["n_lang"].to_numpy()[:1] + ADDED * kept
    apart = np.zeros((size, size), np.int64)
    typical: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    by_column = np.argsort(column, kind="stable")
    row, column, n = row[by_column], column[by_column], n[by_column]
    width = max(1, TOGETHER // size)
    for first in range(0, len(order), width):
        a, b = np.searchsorted(column, [first, first + width])
        table = np.zeros((size, min(width, len(order) - first)), np.int64)
        table[row[a:b], column[a:b] - first] = n[a:b]
        shares, overall = share(table + ADDED, totals), share(table.sum(0) + ADDED, total)
        for i in range(size):
            apart[i] += np.abs(shares - shares[i]).sum(1)
        i, t = np.nonzero((table > 0) & (shares > overall))
        typical.append((i, t + first, shares[i, t] - overall[t]))
    parts = []
    if size > 1 and (len(order) or key[1].as_py() == 0):
        i, j = np.nonzero(~np.eye(size, dtype=bool))
        parts.append((i, "pair", sources.take(pa.array(j)), apart[i, j]))
    if typical:
        i, t, value = map(np.concatenate, zip(*typical))
        best = np.lexsort((t, -value, i))
        i, t, value = i[best], t[best], value[best]
        top = np.arange(len(i)) - np.searchsorted(i, i) < TOP_TERMS
        parts.append((i[top], "term", terms.dictionary.take(pa.array(order[t[top]])), value[top]))
    tables = [
        pa.table([pa.repeat(key[0].as_py(), len(i)), sources.take(pa.array(i)), pa.repeat(part, len(i)), items, pa.array(value)], schema=_PARTS)
        for i, part, items, value in parts
    ]
    return pa.concat_tables(tables) if tables else _PARTS.empty_table()


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the sources of each language by their use of terms.

    A term is a run of letters or characters beyond ASCII, A to Z lower-cased.
    Each language keeps the terms of at least ``LEAST_DOCUMENTS`` documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has every other source of the language and the sum of the
    differences of all shares; part ``term`` the source's ``TOP_TERMS`` terms
    that are most above their share in the language.  Null texts, languages and
    sources count as empty, sources without terms take part, and an empty
    table gives no rows.  Other columns don't matter.
    """
    work_dir = new_work_dir(docs.sparkSession, "divergence")
    counts = count_terms(docs, text_col, lang_col, source_col)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stage_table(counts, f"{work_dir}/counts")
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = counts.filter("term is not null").withColumn("in_lang", in_lang).filter(F.col("in_lang") >= LEAST_DOCUMENTS)
    kept = stage_table(kept.select("lang", "source", "term", "n"), f"{work_dir}/kept")
    shards = max(LEAST_SHARDS, kept.count() // SHARD_ROWS)

    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = langs.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.count(F.lit(1)).alias("n_kept"))
    groups = counts.filter("term is null").select("lang", "source")
    groups = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n_source")), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["n_source", "n_lang", "n_kept"])
    groups = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
    parts = dealt.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard")).applyInArrow(
        compare_shard, "lang string, source string, part string, item string, value bigint"
    )
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = found.withColumn("rank", F.row_number().over(best))
    return found.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
