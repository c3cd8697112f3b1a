"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's own features and those of its
neighbours speak for either, and lines next to each other tend to agree.  The
forward-backward algorithm gives each line's probability of being good, and a
document's score is their mean, weighted by the lines' lengths.

The model is learned from labelled documents, whose label all of their lines
take.  It is small (a few dozen numbers) and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.textblocks import LEAD, SPACE, Block, blocks, running
from marquee.sources.staging import new_work_dir, stage_table

#: Labelled documents that the model is learned from, at most, and lines that they have together.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200_000
STEPS, RATE, DECAY = 250, 0.1, 2e-5

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = _UPPER.copy()
_LETTER[0x61:0x7B] = _LETTER[0xC3:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>{}[]\\\\^~_=+@")] = True
_SHOUT = np.zeros(256, bool)
_SHOUT[list(b"!?")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:")] = True
OWN_FEATURES = 10
FEATURES = 3 * OWN_FEATURES + 3


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, length and features of every line with a word, neighbours' features included."""
    starts, ends = block.lines
    in_word = running(~SPACE[block.data])
    worded = in_word[ends] > in_word[starts]
    starts, ends = starts[worded], ends[worded]
    rows = block.rows_of(starts)
    count = lambda flags: (lambda sums: sums[ends] - sums[starts])(running(flags)).astype(float)
    chars = count(LEAD[block.data])
    first = np.searchsorted(block.words[0], starts)
    last = np.searchsorted(block.words[0], ends)
    words = np.maximum(last - first, 1)
    same = np.zeros(len(block.word_hashes), bool)
    same[1:] = block.word_hashes[1:] == block.word_hashes[:-1]
    repeats = running(same)
    capital = _UPPER[block.data]
    capital[1:] |= (block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80) & (block.data[1:] < 0x9F)
    letters = np.maximum(count(_LETTER[block.data]), 1)
    own = np.stack(
        [
            np.log1p(chars) / 5,
            count(capital) / letters,
            np.minimum(count(_SYMBOL[block.data]) / words, 3),
            np.minimum(count(_SHOUT[block.data]) / words, 3),
            count(_DIGIT[block.data]) / chars,
            np.minimum(count(_STOP[block.data]) / words, 2),
            (repeats[last] - repeats[np.minimum(first + 1, last)]) / words,
            np.minimum(chars / words / 10, 3),
            np.log1p(words) / 5,
            words < 4,
        ],
        axis=1,
    ).astype(np.float32)
    features = np.zeros((len(rows), FEATURES), np.float32)
    features[:, :OWN_FEATURES] = own
    features[:, -1] = 1
    follows = np.zeros(len(rows), bool)
    follows[1:] = rows[1:] == rows[:-1]
    after = np.flatnonzero(follows)
    features[after, OWN_FEATURES : 2 * OWN_FEATURES] = own[after - 1]
    features[after - 1, 2 * OWN_FEATURES : 3 * OWN_FEATURES] = own[after]
    features[:, -3] = ~follows
    features[:, -2] = 1
    features[after - 1, -2] = 0
    return rows, chars, features


def marginals(evidence: np.ndarray, sizes: np.ndarray, bond: float) -> tuple[np.ndarray, float]:
    """Probability that each line is good, and the expected number of agreeing neighbours.

    ``evidence`` holds each line's log odds, chains of ``sizes`` lines one after
    another; ``bond`` is what two neighbours gain by agreeing.
    """
    order = np.argsort(-sizes, kind="stable")
    begins = running(sizes)[:-1][order]
    sizes = sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), "left")  # chains with more than t lines
    # Messages are log odds too: what a neighbour's odds m say across a bond.
    across = lambda m: np.logaddexp(m + bond, 0) - np.logaddexp(m, bond)
    ahead, behind = np.zeros(len(evidence)), np.zeros(len(evidence))
    for t in range(1, longest):
        at = begins[: live[t]] + t
        ahead[at] = across(ahead[at - 1] + evidence[at - 1])
    for t in range(longest - 1, 0, -1):
        at = begins[: live[t]] + t
        behind[at - 1] = across(behind[at] + evidence[at])
    good = 0.5 * (1 + np.tanh((evidence + ahead + behind) / 2))
    inner = np.ones(len(evidence), bool)
    inner[begins[sizes > 0]] = False
    at = np.flatnonzero(inner)
    left, right = ahead[at - 1] + evidence[at - 1], behind[at] + evidence[at]
    agree = np.logaddexp(left + right, 0) + bond
    return good, float((0.5 * (1 + np.tanh((agree - np.logaddexp(left, right)) / 2))).sum())


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, and what neighbours gain by agreeing."""

    weights: np.ndarray
    bond: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text from 0 to 1; 0 for a text without words."""
        rows, chars, evidence = [], [], []
        for start, block in blocks(texts):
            row, length, features = line_features(block)
            rows.append(row + start), chars.append(length), evidence.append(features @ self.weights)
        if not rows:
            return np.zeros(0)
        rows, chars, evidence = (np.concatenate(x) for x in (rows, chars, evidence))
        good, _ = marginals(evidence.astype(float), np.bincount(rows, minlength=len(texts)), self.bond)
        total = np.bincount(rows, chars, len(texts))
        return np.bincount(rows, chars * good, len(texts)) / np.maximum(total, 1)


def fit(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> LineModel:
    """Learn from chains of lines by ascending the likelihood (Adam steps); no chains give an undecided model."""
    weights, moment, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    if not len(features):
        return LineModel(weights[:-1], 0.0)
    truth = np.repeat(labels, sizes)
    agreeing = int(np.maximum(sizes - 1, 0).sum())
    # Both labels weigh alike however rare one is, so that 0.5 is the fair place to divide them.
    share = np.clip(truth.mean(), 0.01, 0.99)
    worth = np.where(truth > 0, 0.5 / share, 0.5 / (1 - share))
    for step in range(1, STEPS + 1):
        good, agree = marginals(features @ weights[:-1], sizes, weights[-1])
        slope = np.append(features.T @ (worth * (truth - good)), agreeing - agree) / len(truth) - DECAY * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights[:-1], float(weights[-1]))


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> LineModel:
    """Learn line quality from whole labelled documents that aren't held out.

    They are a sample in the order of a hash of the id: at most
    ``TRAINING_DOCUMENTS``, of which those take part whose lines still fit into
    ``TRAINING_LINES``.  No text is cut.  Without such documents, the model
    scores every text with words 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("label").isin(0, 1) & ~held_out(F.col("id"))).dropDuplicates(["id"])
    known = known.withColumn("place", F.xxhash64("id")).orderBy("place", "id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(known), "id").select("place", "label", "text")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column(2)):
                rows, _, features = line_features(block)
                parts = np.split(features, np.searchsorted(rows, np.arange(1, block.rows)))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i).slice(start, block.rows) for i in (0, 1)],
                        pa.array(list(map(len, parts)), pa.int64()),
                        pa.array([part.tobytes() for part in parts], pa.binary()),
                    ],
                    ["place", "label", "n", "lines"],
                )

    chains = chosen.mapInArrow(lines, "place bigint, label int, n bigint, lines binary")
    chains = stage_table(chains, f"{new_work_dir(docs.sparkSession, 'line-quality')}/chains")
    left, fitting = TRAINING_LINES, set()
    for row in sorted(chains.groupBy("place").agg(F.sum("n").alias("n")).collect()):
        if row.n <= left:
            left -= row.n
            fitting.add((row.place,))
    fitting = docs.sparkSession.createDataFrame(sorted(fitting), "place bigint")
    rows = chains.join(F.broadcast(fitting), "place").select("label", "lines").collect()
    rows.sort(key=lambda row: (row.label, bytes(row.lines)))  # the same sums whatever the order of the tasks
    chains = [np.frombuffer(row.lines, np.float32).reshape(-1, FEATURES) for row in rows]
    sizes = np.array([len(chain) for chain in chains], dtype=np.int64)
    features = np.concatenate(chains) if chains else np.zeros((0, FEATURES), np.float32)
    return fit(features.astype(float), sizes, np.array([row.label for row in rows], dtype=float))


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    Null texts and texts without a word have a score of 0.  Texts of any length
    count whole, rows that repeat an id are scored each, and an empty table gives
    no rows.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = chosen.mapInArrow(scored, f"id {chosen.schema['id'].dataType.simpleString()}, score double")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The documents with a score of 0.5 or more, with all their columns."""
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place).cast(pa.string())) >= 0.5))

    return docs.mapInArrow(kept, docs.schema)
