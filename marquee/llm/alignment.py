"""Which tokens of two vocabularies cover the same text.

Both tokenizations of a text are laid over its bytes.  Where tokens of both
end together, the text is cut into groups: the ends of one are looked up in a
dictionary from end to place of the other, and the sorted common ends slice both
lists of ids.  Within each
group, tokens that share bytes are linked.

How often the corpus links two ids shows which translation of a token is usual.
Texts are handled in blocks.  A block reports each of its links once, with a
count, and gets back that link's count in the corpus; so what is shuffled grows
with the vocabularies' pairs in a block and not with the tokens of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import byte_bpe
from marquee.llm.textblocks import text_slices
from marquee.sources.staging import new_work_dir, stage_table

SPACE = "▁"
BLOCK_TEXT = 1 << 23
#: Words that a worker keeps; they are forgotten together when there are more.
MOST_KEPT = 400_000
_WORDS = re.compile(" +[^ ]*")


class Alignment(NamedTuple):
    """Ids of both tokenizations, the groups' ends in each, and the linked ids."""

    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray
    links: np.ndarray  # two rows: ids of the first and of the second vocabulary


class WordPieces(dict):
    """Ids by word, a word being a text's characters from one run of spaces to the next, without the first space.

    No piece holds a space after another character, so words are encoded alike
    wherever they stand, and common ones only once.
    """

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.pieces = pieces
        self.apart = not any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in range(pieces.get_piece_size()))

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= MOST_KEPT:
            self.clear()
        # Tuples of numbers, unlike lists, cost the garbage collector nothing.
        self[word] = ids = tuple(self.pieces.encode(word)) if word else (self.pieces.piece_to_id(SPACE),)
        return ids

    def ids(self, text: str) -> list[int]:
        if not self.apart:
            return self.pieces.encode(text)
        words = [word[1:] for word in _WORDS.findall(" " + text)] if "  " in text or text[0] == " " else text.split(" ")
        return list(chain.from_iterable(map(self.__getitem__, words)))


class Aligner:
    """A byte-level BPE vocabulary beside one of word pieces, which puts a space before each text."""

    def __init__(self, spec: str, model: bytes):
        self.bytes_first = byte_bpe.loaded(spec)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = WordPieces(self.pieces)
        self.first_tokens = [self.bytes_first.tokens.get(i, b"") for i in range(max(self.bytes_first.tokens) + 1)]
        size = self.pieces.get_piece_size()
        self.second_tokens = [self._piece_bytes(i) for i in range(size)]
        self.first_sizes = np.array(list(map(len, self.first_tokens)))
        self.second_sizes = np.array(list(map(len, self.second_tokens)))
        # Ids as text with what follows them: the next id, or the end of their side of a group.
        number = lambda n, mark: [f"{i}{mark}" for i in range(n)]
        self.written = np.array(
            [*number(len(self.first_sizes), ","), *number(len(self.first_sizes), "|"), *number(size, ","), *number(size, ";")], object
        )

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace(SPACE, " ").encode()

    def align(self, text: str) -> Alignment | None:
        """Align a text, or None if it is empty or either tokenization loses some of it."""
        if not text:
            return None
        spaced = " " + text
        first = self.bytes_first.ids(spaced, special=False).astype(np.int64)
        second = self.words.ids(text)
        whole = spaced.encode()
        if b"".join(map(self.second_tokens.__getitem__, second)) != whole:
            return None
        second = np.array(second, np.int64)
        ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        if ends[0][-1] != len(whole):  # byte-level tokens are the text's own bytes, unless the vocabulary lacks some
            return None
        place = dict(zip(ends[0].tolist(), range(1, len(first) + 1)))
        # Ends of the second list are looked up in order, so the common ones are sorted.
        first_cuts = np.fromiter(map(place.get, ends[1].tolist(), repeat(0)), np.int64, len(second))
        common = first_cuts > 0
        # Between two neighbouring ends of either kind lie bytes of one token of each: a link.
        stretches = np.sort(np.concatenate(ends), kind="stable")  # two sorted runs, which are merged
        stretches = stretches[np.append(stretches[1:] != stretches[:-1], True)]
        links = np.stack([first[np.searchsorted(ends[0], stretches)], second[np.searchsorted(ends[1], stretches)]])
        return Alignment(first, second, first_cuts[common], np.flatnonzero(common) + 1, links)

    def write_groups(self, found: Alignment) -> str:
        """The groups as text: ids of both sides joined by commas, sides by ``|``, groups by ``;``."""
        size = len(self.first_sizes)
        first, second = found.first.copy(), found.second + 2 * size
        first[found.first_ends - 1] += size
        second[found.second_ends - 1] += len(self.second_tokens)
        group = [np.searchsorted(ends, np.arange(len(ids)), "right") for ends, ids in ((found.first_ends, first), (found.second_ends, second))]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        return "".join(self.written[np.concatenate([first, second])[order]].tolist())[:-1]


@lru_cache(2)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def _ranges(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _align_blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: what is known of each text, its links, and the block's distinct links."""
    task, number = TaskContext.get().partitionId(), 0

    def block(ids: list[pa.Array], rows: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal number
        codes = pa.array(np.concatenate(links)).dictionary_encode()
        pairs, at = codes.dictionary.to_numpy(), codes.indices.to_numpy()
        times = np.bincount(at, minlength=len(pairs))
        # The commonest link comes first, so that most places are small numbers.
        by_times = np.argsort(-times, kind="stable")
        place = np.empty(len(pairs), np.int64)
        place[by_times] = np.arange(len(pairs))
        width = max(1, len(pairs))
        used, uses = np.unique(_ranges(np.array(list(map(len, links)))) * width + place[at], return_counts=True)
        texts = pa.table(
            {"id": pa.chunked_array(ids, id_type).combine_chunks()}
            | {name: pa.array(column) for name, column in zip(_TEXT_COLUMNS, zip(*rows))}
            | {"n_distinct": pa.array(np.bincount(used // width, minlength=len(rows)))}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, texts.schema) as writer:
            writer.write_table(texts)
        number += 1
        row = {
            "block": (task << 32) + number,
            "texts": sink.getvalue().to_pybytes(),
            "places": pa.compress((used % width).astype("<i4").tobytes(), "zstd", asbytes=True),
            "uses": pa.compress(uses.astype("<i4").tobytes(), "zstd", asbytes=True),
            "pairs": pairs[by_times],
            "times": times[by_times],
        }
        return pa.RecordBatch.from_pylist([row], _BLOCK)

    ids, rows, links, held = [], [], [], 0
    for batch in batches:
        for some, texts in text_slices(batch, 1 << 20):
            ids.append(some)
            for text in texts.to_pylist():
                found = aligner.align(text or "")
                if found is None:
                    rows.append((0, 0, 0, 0, ""))
                    links.append(np.zeros(0, np.int64))
                    continue
                digest = hashlib.sha256(aligner.write_groups(found).encode()).hexdigest()
                n_links = found.links.shape[1]
                rows.append((len(found.first), len(found.second), len(found.first_ends), n_links, digest))
                links.append((found.links[0] << 32) + found.links[1])
                held += len(text)
            if held >= BLOCK_TEXT:
                yield block(ids, rows, links)
                ids, rows, links, held = [], [], [], 0
    if rows:
        yield block(ids, rows, links)


_TEXT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_BLOCK = pa.schema(
    [
        ("block", pa.int64()), ("texts", pa.binary()), ("places", pa.binary()), ("uses", pa.binary()),
        ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ]
)


def _add_counts(blocks: pa.Table, corpus: pa.Table) -> pa.Table:
    """The texts of one block, with what the corpus says of their links."""
    totals, best = np.zeros(corpus.num_rows, np.int64), np.zeros(corpus.num_rows, np.int64)
    place = corpus["place"].to_numpy()
    totals[place], best[place] = corpus["total"].to_numpy(), corpus["is_best"].to_numpy()
    (row,) = blocks.select(["texts", "places", "uses"]).to_pylist()
    texts = pa.ipc.open_stream(row["texts"]).read_all()
    n_distinct = texts["n_distinct"].to_numpy()
    size = 4 * int(n_distinct.sum())
    places, uses = (np.frombuffer(pa.decompress(row[name], size, "zstd"), "<i4") for name in ("places", "uses"))
    text = _ranges(n_distinct)
    for name, values in (("n_best", best), ("count_sum", totals)):
        sums = np.zeros(len(texts), np.int64)
        np.add.at(sums, text, uses * values[places])
        texts = texts.append_column(name, pa.array(sums))
    return texts.select(["id", *_TEXT_COLUMNS[:-1], "n_best", "count_sum", "groups_sha256"])


def align_vocabularies(
    docs: DataFrame,
    bpe_path: str | None = None,
    pieces_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two vocabularies in every whole text.

    Returns one row per document: the id column, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links that are their second id's
    commonest in the corpus), ``count_sum`` (the links' counts in the corpus)
    and ``groups_sha256``.  Texts that are null, empty, or changed by either
    tokenization have no tokens: zeros and an empty checksum.  Rows that repeat
    an id are aligned each; an empty table gives no rows.

    The paths name a byte-level BPE file and a sentencepiece model that the
    driver can read, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(bpe_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        files = spark.sparkContext.broadcast((spec, file.read()))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or _aligner(*files.value)
            yield from _align_blocks(chain([batch], batches), aligner, batch.schema.field(0).type)

    columns = "block bigint, texts binary, places binary, uses binary, pairs array<bigint>, times array<bigint>"
    work_dir = new_work_dir(spark, "alignment")
    blocks = stage_table(chosen.mapInArrow(align, columns), f"{work_dir}/blocks")

    links = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link"))
    links = links.select(F.col("block").alias("of"), "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = links.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    totals = totals.select("pair", "total", (F.col("total") == most).cast("bigint").alias("is_best"))
    counted = links.join(totals, "pair").select("of", "place", "total", "is_best")
    id_type = chosen.schema["id"].dataType.simpleString()
    found = blocks.select("block", "texts", "places", "uses").groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(
        _add_counts,
        f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
    )
    return found.withColumnRenamed("id", id_col)

