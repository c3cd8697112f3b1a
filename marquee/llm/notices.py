"""License notices in texts: exact phrases, and short notices with a few typing errors.

Texts are compared as lower-case words.  Phrases are found by the hashes of
their consecutive words.  A notice may be misspelled by a bounded number of
edits: it is split into one more seed than that, so that any occurrence holds
a seed unchanged.  One Aho-Corasick pass finds the seeds, and bounded-error
matching of the ``regex`` library confirms each place and reports its span.
Edits may touch only words that don't tell licenses apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textblocks import Block, blocks

#: Phrases whose words must stand exactly and consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices that may hold up to ``MOST_EDITS`` edits, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the gnu general public license version": "gpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
}
MOST_EDITS = 3
#: Words of notices that a few edits turn into those of other licenses, so they must stand exactly.
EXACT = frozenset("apache mit gnu cc by nc 2 0".split())

_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

SPANS = "array<struct<label:string,first_word:int,last_word:int,edits:int,closeness:double>>"


class LowerBlock(Block):
    """Lower-case letters A to Z; words are runs of letters, digits and all characters beyond ASCII."""

    in_word = _WORD

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        super().__init__(_LOWER[data], bounds)


@cache
def _phrase_hashes() -> dict[str, np.ndarray]:
    found = {}
    for phrase in PHRASES:
        ((_, block),) = blocks(pa.array([phrase]), LowerBlock)
        found[phrase] = block.word_hashes
    return found


@cache
def _seeds() -> ahocorasick.Automaton:
    """Each notice in ``MOST_EDITS + 1`` pieces, with the notice and the piece's place in it."""
    places: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        cuts = np.linspace(0, len(notice), MOST_EDITS + 2).astype(int)
        for a, b in zip(cuts[:-1], cuts[1:]):
            places.setdefault(notice[a:b], []).append((notice, int(a)))
    automaton = ahocorasick.Automaton()
    for seed, where in places.items():
        automaton.add_word(seed, (len(seed), where))
    automaton.make_automaton()
    return automaton


@cache
def _pattern(notice: str) -> regex.Pattern:
    """The notice with edits allowed in its runs of common words only."""
    runs = [(exact, " ".join(words)) for exact, words in groupby(notice.split(), EXACT.__contains__)]
    parts = []
    for i, (exact, run) in enumerate(runs):
        if exact:
            parts.append(rf"\b{regex.escape(run)}\b")
        else:  # the spaces around a run belong to it
            run = " " * (i > 0) + run + " " * (i + 1 < len(runs))
            parts.append(f"(?:{regex.escape(run)}){{e<={MOST_EDITS}}}")
    return regex.compile(rf"\b{''.join(parts)}\b", regex.BESTMATCH)


@lru_cache(50_000)
def _verify(notice: str, around: str) -> tuple[int, int, int] | None:
    """Start, end and edits of the best occurrence of ``notice`` in a short stretch of text."""
    match = _pattern(notice).search(around)
    if not match or sum(match.fuzzy_counts) > MOST_EDITS:
        return None
    return match.start(), match.end(), sum(match.fuzzy_counts)


def _notices(block: LowerBlock) -> dict[int, list[dict]]:
    """By text, the notices that stand in it with few edits, as spans of its words."""
    starts, ends = block.words
    if not len(starts):
        return {}
    # The words joined by single spaces, one text a line.  One character a byte, so that places agree.
    keep = block.in_word[block.data]
    keep[ends[ends < len(keep)]] = True
    joined = np.where(block.in_word[block.data], block.data, 0x20).astype(np.uint8)
    joined[ends[:-1][np.diff(block.word_rows) > 0]] = 0x0A
    glued = np.flatnonzero((starts[1:] == ends[:-1]))  # texts that meet without a gap
    text = joined[keep]
    at = np.concatenate([[0], np.cumsum(keep)])[starts]
    if len(glued):
        text = np.insert(text, at[glued + 1], 0x0A)
        at = at + np.searchsorted(glued + 1, np.arange(len(at)), "right")
    text = text.tobytes().decode("latin-1")
    found: dict[int, dict[tuple[str, int], dict]] = {}
    for end, (length, where) in _seeds().iter(text):
        for notice, offset in where:
            begin = end + 1 - length - offset
            low = max(text.rfind("\n", 0, end) + 1, begin - 2 * MOST_EDITS, 0)
            high = text.find("\n", end)
            high = min(high if high >= 0 else len(text), begin + len(notice) + 2 * MOST_EDITS)
            if match := _verify(notice, text[low:high]):
                first = int(np.searchsorted(at, low + match[0], "right")) - 1
                last = int(np.searchsorted(at, low + match[1] - 1, "right")) - 1
                row = int(block.word_rows[first])
                begins = int(np.searchsorted(block.word_rows, row))
                span = {
                    "label": NOTICES[notice],
                    "first_word": first - begins,
                    "last_word": last - begins,
                    "edits": match[2],
                    "closeness": 1 - match[2] / len(notice),
                }
                found.setdefault(row, {})[notice, first] = span
    return {row: list(spans.values()) for row, spans in found.items()}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in blocks(batch.column(1), LowerBlock):
            places = [[] for _ in range(block.rows)]
            words, rows = block.word_hashes, block.word_rows
            for phrase, wanted in _phrase_hashes().items():
                n = len(wanted)
                hit = np.flatnonzero(words[: max(0, len(words) - n + 1)] == wanted[0])
                for k in range(1, n):
                    hit = hit[words[hit + k] == wanted[k]]
                hit = hit[rows[hit] == rows[hit + n - 1]] if len(hit) else hit
                for place in hit.tolist():
                    row = int(rows[place])
                    first = place - int(np.searchsorted(rows, row))
                    places[row].append({"label": PHRASES[phrase], "first_word": first, "last_word": first + n - 1})
            fuzzy = _notices(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, block.rows),
                    pa.array(block.word_counts.astype(np.int64)),
                    pa.array(places, pa.list_(_PLACE)),
                    pa.array([fuzzy.get(row, []) for row in range(block.rows)], pa.list_(_SPAN)),
                ],
                ["id", "n_words", "phrases", "notices"],
            )


_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())])
_SPAN = pa.struct([*_PLACE, ("edits", pa.int32()), ("closeness", pa.float64())])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns one row per document: the id column, ``n_words``, ``phrases``
    (exact places) and ``notices`` (places with up to three edits), each with
    a label and its first and last word, counted from 0.  Null and empty texts
    have no words and no places.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    places = "array<struct<label:string,first_word:int,last_word:int>>"
    id_type = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(_scan, f"id {id_type}, n_words bigint, phrases {places}, notices {SPANS}")
    return found.withColumnRenamed("id", id_col)


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license labels.

    ``n_base`` counts the exact phrases, ``first_word`` and ``last_word`` are
    their smallest and largest start (null without any), ``base_labels`` their
    labels, ``labels`` those of the notices too, and ``score`` how surely the
    document has a license: 1 for an exact phrase, else the closeness of the
    best notice, else 0.
    """
    found = find_notices(docs, id_col, text_col)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        id_col,
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").cast("bigint").alias("first_word"),
        F.array_max("phrases.first_word").cast("bigint").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.closeness"), F.lit(0.0))).alias("score"),
    )
