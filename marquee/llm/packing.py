"""Packing documents into as few training sequences as possible.

Documents are tokenized once; those longer than a sequence are cut, so that
only their first piece may be shorter.  How many pieces have which length is a
table of at most as many rows as a sequence has tokens, whatever the size of
the corpus, and the packing is planned on it alone.

The plan starts with the dominance criterion of Martello and Toth: a set of
pieces that fills a sequence at least as well as any other set that holds the
longest piece is fixed for good, for as many sequences as there are such
pieces.  What remains is packed best-fit, longest first.  The plan lists runs
of sequences with the same lengths, and each piece finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.byte_bpe import loaded
from marquee.sources.staging import new_work_dir, stage_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces that a worker returns together.
TOGETHER = 4096


def cut_documents(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, most: int) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``most`` tokens.

    Besides what is returned of every piece, ``task`` and ``place`` number the
    pieces of each length within the task that made them.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = loaded(spec.value)
        task, places = TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in batches:
            found: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                ids = encoding.ids(text.as_py() or "").astype("<u4").tobytes() + last
                length = len(ids) // 4
                start, end = 0, (length - 1) % most + 1
                for piece in range(-(-length // most)):
                    size = end - start
                    found.append((row, piece, start, size, zlib.crc32(ids[4 * start : 4 * end]), task, places[size]))
                    places[size] += 1
                    start, end = end, end + most
                if found and (len(found) >= TOGETHER or row + 1 == batch.num_rows):
                    rows, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows))] + [pa.array(x, kind) for x, kind in zip(rest, kinds)],
                        ["id", "piece", "start", "length", "ids_crc32", "task", "place"],
                    )
                    found = []

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint"
    return chosen.mapInArrow(cut, f"id {chosen.schema['id'].dataType.simpleString()}, {columns}")


@dataclass
class Plan:
    """Runs of sequences that hold the same lengths."""

    most: int
    sequences: int = 0
    used: dict[int, int] = field(default_factory=dict)
    #: Length, number of its first piece, pieces a sequence, offset, first sequence.
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def add(self, lengths: tuple[tuple[int, int], ...], times: int) -> None:
        """``times`` sequences that each hold the given (length, pieces)."""
        offset = 0
        for length, pieces in lengths:
            first = self.used.get(length, 0)
            self.slots.append((length, first, pieces, offset, self.sequences))
            self.used[length] = first + pieces * times
            offset += length * pieces
        self.sequences += times


def _dominating_partner(left: np.ndarray, length: int, most: int) -> int:
    """The piece that fills up a sequence with the longest one at least as well as any other set.

    0 if nothing fits beside it, -1 if no single piece is proven to dominate:
    unless it fills the sequence, no pair may be longer, and no three may fit.
    """
    room = most - length
    present = np.flatnonzero(left[: room + 1])
    if not len(present):
        return 0
    best = int(present[-1])
    if best == room:
        return best
    smallest = np.repeat(present[:3], np.minimum(left[present[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= room:
        return -1
    largest = np.zeros(room + 1, np.int64)  # the longest piece of at most so many tokens
    largest[present] = present
    largest = np.maximum.accumulate(largest)
    partner = largest[room - present]
    pairs = np.where(partner > 0, present + partner, 0)
    return best if pairs.max() <= best else -1


def plan_packing(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> Plan:
    """Pack ``counts[length]`` pieces of each length into as few sequences of ``most`` tokens as it can."""
    left, plan = np.zeros(most + 1, np.int64), Plan(most)
    for length, count in counts.items():
        left[length] = count
    rest: list[tuple[int, int]] = []
    for length in range(most, 0, -1):
        while count := int(left[length]):
            partner = _dominating_partner(left, length, most)
            if partner < 0 or partner == length and count < 2:
                rest.append((length, count))
                left[length] = 0
            elif partner == 0:
                plan.add(((length, 1),), count)
                left[length] = 0
            elif partner == length:
                plan.add(((length, 2),), count // 2)
                left[length] = count % 2
            else:
                times = min(count, int(left[partner]))
                plan.add(((length, 1), (partner, 1)), times)
                left[[length, partner]] -= times
    # Best fit: sequences begun so far, by the room that they have left.
    begun: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}
    for length, count in rest:
        while count:
            room = min((r for r in begun if r >= length), default=0)
            if not room:
                held = most // length
                if count >= held:
                    begun.setdefault(most - held * length, []).append((((length, held),), count // held))
                if count % held:
                    begun.setdefault(most - count % held * length, []).append((((length, count % held),), 1))
                break
            held_lengths, times = begun[room].pop()
            fit = min(room // length, count)
            filled = min(times, count // fit)
            if times > filled:
                begun[room].append((held_lengths, times - filled))
            if not begun[room]:
                del begun[room]
            begun.setdefault(room - fit * length, []).append((held_lengths + ((length, fit),), filled))
            count -= fit * filled
    for runs in begun.values():
        for lengths, times in runs:
            plan.add(lengths, times)
    return plan


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Place every document in a sequence of at most ``sequence_tokens`` tokens.

    A document is its text's ids and a closing 0; a null text counts as empty.
    Returns one row per piece: the id column, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` (checksum of its
    ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place there).  Sequences have no gaps.  Rows that repeat an
    id are packed each.  ``tokenizer_path`` names a byte-level BPE file,
    by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    work_dir = new_work_dir(docs.sparkSession, "packing")
    pieces = stage_table(cut_documents(docs, tokenizer_path, id_col, text_col, sequence_tokens), f"{work_dir}/pieces")
    by_task = stage_table(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), f"{work_dir}/by-task")
    # One row per length: at most as many as a sequence has tokens.
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan_packing(counts, sequence_tokens).slots), np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    before = stage_table(before, f"{work_dir}/before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, held, offsets, sequences = slots.T
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("number"))
            # Both numbers as one, so that one search finds the last slot that begins at or before a piece.
            slot = np.searchsorted(lengths * (1 << 48) + firsts, length * (1 << 48) + number, "right") - 1
            within = number - firsts[slot]
            sequence = sequences[slot] + within // held[slot]
            offset = offsets[slot] + within % held[slot] * length
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    numbered = pieces.join(before, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number")
    )
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    placed = numbered.mapInArrow(place, f"id {pieces.schema['id'].dataType.simpleString()}, {columns}")
    return placed.withColumnRenamed("id", id_col)
