"""Near-duplicate groups of documents by weighted MinHash over five-word shingles.

Each text is a multiset of shingles.  Its signature follows BagMinHash: every
shingle owns Poisson processes over a hierarchy of discretised weight
intervals, (0, 1], (1, 2], (2, 4], (4, 8] and so on, and a point of a process
counts for a text if it lies below the shingle's count there.  Each signature
place keeps the earliest point dealt to it, so two texts agree in a place with
a probability equal to the weighted Jaccard similarity of their multisets.
Points are generated in order of time and only up to the moment at which all
places are filled.

Places are grouped into bands.  Texts that share a band form a bucket, and
each bucket compares its members with its shortest text, by the exact overlap
of the multisets.  If some are still apart after that, all meet two more centres.
That joins most copies at a few comparisons for each member, and texts with the
same multiset are one member from the start.

Members of buckets that still hold several groups are then matched exactly.
Shingles get one order for all texts, rare ones first.  Two texts of the wanted
similarity must share a shingle among the first fifth (and one more) of each,
so only texts of different groups that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textblocks import Block, blocks, mix, running
from marquee.operators.graph import connected_components
from marquee.sources.staging import new_work_dir, stage_table

SIMILARITY = 0.8
#: 28 bands of 5 places: two texts of similarity 0.8 share no band with a probability of 0.00002.
BANDS, BAND_PLACES = 28, 5
#: Counters that estimate how common a shingle is; those that share one count as equally common.
COUNTERS = 1 << 18


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _earliest(places: np.ndarray, width: int, rows, shingles, counts, horizon) -> None:
    """Enter into ``places`` the points of all processes up to each row's time ``horizon``."""
    low, span, level = 0, 1, 0
    while len(rows):
        seeds, at, top, until = mix(shingles, 100 + level), rows, counts, horizon[rows]
        time, drawn, batch = np.zeros(len(rows)), 0, 1
        while len(at):
            index = np.arange(drawn, drawn + batch, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
            points = mix(seeds[:, None] + index)
            times = time[:, None] + np.cumsum(-np.log(_uniform(points)), axis=1) / span
            counted = times <= until[:, None]
            if low:  # where in the interval the point lies, as a whole weight
                counted &= low + np.ceil(_uniform(mix(points, 7)) * span) <= top[:, None]
            who, which = np.nonzero(counted)
            if len(who):
                place = (mix(points[who, which], 8) % np.uint64(width)).astype(np.int64)
                np.minimum.at(places, at[who] * width + place, times[who, which])
            live = times[:, -1] <= until
            seeds, at, top, until, time = seeds[live], at[live], top[live], until[live], times[live, -1]
            drawn += batch
            batch = int(np.clip(32768 // max(len(at), 1), 1, 256))
        low, span, level = low + span, max(1, low + span), level + 1
        more = counts > low
        rows, shingles, counts = rows[more], shingles[more], counts[more]


def signatures(rows: np.ndarray, shingles: np.ndarray, texts: int, width: int) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``width`` times per text; infinite where a text has no shingle."""
    _, first, counts = np.unique(shingles ^ mix(rows.astype(np.uint64), 3), return_index=True, return_counts=True)
    rows, shingles = rows[first], shingles[first]
    weight = np.bincount(rows, counts, texts)
    places = np.full(texts * width, np.inf)
    with np.errstate(divide="ignore"):
        horizon = width * (np.log(width) + 3) / weight
    while len(rows):
        _earliest(places, width, rows, shingles, counts, horizon)
        open_rows = np.isinf(places.reshape(texts, width)).any(axis=1)
        again = open_rows[rows]
        rows, shingles, counts = rows[again], shingles[again], counts[again]
        horizon = horizon * 4
    return places.reshape(texts, width)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit key of its multiset of shingles, its size and its bands."""
    for batch in batches:
        for start, block in blocks(batch.column(1)):
            rows, shingles = block.shingles()
            at = np.searchsorted(rows, np.arange(block.rows + 1))
            keys = []
            for seed in (11, 12):
                total = running(mix(shingles, seed), np.uint64)
                keys.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
            places = signatures(rows, shingles, block.rows, BANDS * BAND_PLACES).view(np.uint64)
            bands = np.zeros((block.rows, BANDS), np.uint64)
            for k in range(BAND_PLACES):
                bands = mix(bands + places.reshape(block.rows, BANDS, BAND_PLACES)[:, :, k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            filled = at[1:] > at[:-1]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(block.rows + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, block.rows), *map(pa.array, keys), pa.array(np.diff(at)), lists],
                ["id", "key_1", "key_2", "size", "bands"],
            ).filter(pa.array(filled))


def _multisets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, key (of row and shingle) and count of every distinct shingle, and each row's total count."""
    rows, keys, counts, totals = [], [], [], []
    for start, block in blocks(column):
        row, shingle = block.shingles()
        row = row + start
        key, first, count = np.unique(shingle ^ mix(row.astype(np.uint64), 3), return_index=True, return_counts=True)
        rows.append(row[first]), keys.append(key), counts.append(count)
        totals.append(np.bincount(row - start, minlength=block.rows))
    return tuple(np.concatenate(x) for x in (rows, keys, counts, totals))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose multisets of shingles have the wanted similarity."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, left, left_counts, left_total = _multisets(batch.column(2))
        _, right, right_counts, right_total = _multisets(batch.column(3))
        _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        shared = np.bincount(rows[i], np.minimum(left_counts[i], right_counts[j]), batch.num_rows)
        alike = shared >= SIMILARITY * (left_total + right_total - shared)
        yield batch.select([0, 1]).filter(pa.array(alike))


def _numbered(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle, where a shingle's repeats within a text differ by their number."""
    rows, shingles = block.shingles()
    keys = shingles ^ mix(rows.astype(np.uint64), 3)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    number = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return rows[order], mix(mix(shingles[order], 21) + number.astype(np.uint64), 22)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, block in blocks(batch.column(0)):
            np.add.at(counts, (_numbered(block)[1] % np.uint64(COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _matches(texts: DataFrame, work_dir: str) -> DataFrame:
    """Pairs of texts (``id``, ``group``, ``text``) of different groups that may have the wanted similarity.

    Every pair that has it is among them.
    """
    counted = texts.select("text").mapInArrow(_count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[np.asarray(counted.column("counter"))] = np.asarray(counted.column("n"))
    common = texts.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column(2)):
                rows, shingles = _numbered(block)
                order = np.lexsort((shingles, common.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)], rows))
                rows, shingles = rows[order], shingles[order]
                sizes = np.bincount(rows, minlength=block.rows)
                place = np.arange(len(rows)) - running(sizes)[rows]
                first = place <= (1 - SIMILARITY) * sizes[rows] + 1e-6
                rows = rows[first]
                yield pa.RecordBatch.from_arrays(
                    [c.slice(start, block.rows).take(pa.array(rows)) for c in batch.columns[:2]]
                    + [pa.array(sizes[rows]), pa.array(place[first]), pa.array(shingles[first].view(np.int64))],
                    ["id", "group", "size", "place", "shingle"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    rare = texts.select("id", "group", "text").mapInArrow(
        rarest, f"id {id_type}, group {id_type}, size bigint, place bigint, shingle bigint"
    )
    rare = stage_table(rare, f"{work_dir}/rare")
    # Members of a shingle's largest group meet only those of its other groups.
    held = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups"), F.max_by("group", "n").alias("largest"))
    held = stage_table(held.filter("groups > 1").select("shingle", "largest"), f"{work_dir}/held")
    rare = stage_table(rare.join(held, "shingle"), f"{work_dir}/apart")
    others = rare.filter("group <> largest").drop("largest").withColumnsRenamed({c: f"_{c}" for c in rare.columns if c != "shingle"})
    # No more than what follows the first shared shingle can be shared.
    most = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    enough = most * (1 + SIMILARITY) + 1e-6 >= SIMILARITY * (F.col("size") + F.col("_size"))
    pairs = others.join(rare, "shingle").filter("group <> _group and (group = largest or id < _id)").filter(enough)
    return pairs.select(F.col("id").alias("centre"), F.col("_id").alias("member")).distinct()


def _centre_pairs(live: DataFrame, members: DataFrame, turn: int, work_dir: str) -> DataFrame:
    """Each bucket's centres with those members of other groups that have a fitting size."""
    # Texts that share a passage are most like the shortest of them, so that is the first centre.
    # Copies with different edits are most like their original, which shares most bands with others.
    ranks = [F.col("size")]
    if turn:
        met = members.groupBy("id").agg(F.sum("n").alias("met"))
        live = live.join(met, "id")
        ranks = [-F.col("met"), F.xxhash64("id")]
    drawn = [F.min(F.struct(rank.alias("rank"), "id", "size", "group")) for rank in ranks]
    centres = (
        live.groupBy("band")
        .agg(F.array(*drawn).alias("centres"), F.min("group").alias("_a"), F.max("group").alias("_b"))
        .filter("_a <> _b")
        .select("band", F.explode(F.array_distinct("centres")).alias("centre"))
    )
    centres = stage_table(centres, f"{work_dir}/centres-{turn}")
    return (
        live.join(centres, "band")
        .filter("group <> centre.group")
        .filter(F.least("size", "centre.size") >= SIMILARITY * F.greatest("size", "centre.size"))
        .select(F.col("centre.id").alias("centre"), F.col("id").alias("member"))
        .distinct()
    )


def _unsettled_pairs(live: DataFrame, candidates: DataFrame, work_dir: str) -> DataFrame:
    """Possible pairs among the members of all buckets that hold several groups."""
    mixed = live.groupBy("band").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).filter("_a <> _b")
    mixed = stage_table(mixed.select("band"), f"{work_dir}/mixed")
    unsettled = stage_table(live.join(mixed, "band").select("id", "group").distinct(), f"{work_dir}/unsettled")
    texts = stage_table(candidates.join(unsettled.hint("merge"), "id"), f"{work_dir}/unsettled-texts")
    return stage_table(_matches(texts, work_dir), f"{work_dir}/pairs")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are exact or near copies, directly or through others.

    Returns one row per id: the id column and ``group_id``, the smallest id of
    its group.  Two texts are near copies if their multisets of five-word
    shingles have a Jaccard similarity of 0.8 or more; words are separated by
    white space and compared as written, and a text of fewer words is one
    shingle.  Texts that are null, empty or without a word form no groups and
    are their own.  Rows that share an id count as one document; rows with a
    null id are left out.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna(subset=["id"])
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = stage_table(
        texts.mapInArrow(_scan, f"id {id_type}, key_1 bigint, key_2 bigint, size bigint, bands array<bigint>"), f"{work_dir}/scanned"
    )
    # Aggregates are staged before they are joined back, so that both sides of the join are
    # scans and adaptive execution can split a key that holds many rows.
    exact = stage_table(
        scanned.groupBy("key_1", "key_2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
        f"{work_dir}/copies",
    )
    members = scanned.join(exact, ["key_1", "key_2"], "left")
    copies = members.filter("n > 1").groupBy("id").agg(F.min("first").alias("first"))
    members = members.filter("n is null or id = first").select("id", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("_a"), F.max("id").alias("_b"))
    shared = stage_table(shared.filter("_a <> _b").select("band", "n"), f"{work_dir}/shared")
    members = stage_table(members.join(shared, "band").distinct(), f"{work_dir}/members")
    # The candidates grow with the corpus, so they are matched by a shuffle at any size.
    candidates = texts.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    candidates = stage_table(candidates, f"{work_dir}/texts")

    named = lambda name: candidates.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))
    groups = None
    for turn in range(3):
        live = members.withColumn("group", F.col("id"))
        if groups is not None:
            live = members.join(groups, members["id"] == groups["node"], "left").withColumn(
                "group", F.coalesce("component", "id")
            )
        if turn == 2:
            pairs = _unsettled_pairs(live, candidates, work_dir)
        else:
            pairs = _centre_pairs(live, members, turn, work_dir)
        found = (
            pairs.join(named("member"), "member")
            .join(named("centre"), "centre")
            .select("centre", "member", "centre_text", "member_text")
            .mapInArrow(_similar, f"node {id_type}, near {id_type}")
        )
        found = stage_table(found, f"{work_dir}/links-{turn}")
        if not found.isEmpty():
            links = found if groups is None else groups.select("node", F.col("component").alias("near")).union(found)
            groups = stage_table(connected_components(links), f"{work_dir}/groups-{turn}")
    result = texts.select("id").distinct().join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))
    if groups is not None:
        result = result.join(groups, result["first"] == groups["node"], "left").withColumn(
            "first", F.coalesce("component", "first")
        )
    return result.select(F.col("id").alias(id_col), F.col("first").alias("group_id"))
