"""Numbers of tokens under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text so that its pieces' scores have the largest
sum.  An Aho-Corasick automaton lists every vocabulary piece that ends at each
character, and dynamic programming carries only the best score and its number
of pieces.  Pieces compete as in the tokenizers themselves: at equal scores
the earlier start wins, and a character that no piece covers costs ten more
than the worst piece and counts as its UTF-8 bytes.

No piece holds a space after another character, so each word with the spaces
before it is counted by itself, and counts of words seen before are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Counts kept by a worker; they are forgotten together when there are more.
MOST_KEPT = 400_000


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece vocabulary, without its control and byte pieces."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size()) if not special(i)]


class PieceCounter(dict):
    """Numbers of pieces by word (with the spaces before it, but for the last one)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        crossing = [piece for piece, _ in pieces if SPACE in piece.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces that reach over several words can't be counted by word: {crossing[:3]}")
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_KEPT:
            self.clear()
        self[word] = count = self.best(SPACE + word.replace(" ", SPACE))
        return count

    def best(self, text: str) -> int:
        """Number of pieces in the best cut of ``text``."""
        size, floor = len(text), float("-inf")
        scores, counts = [0.0] + [floor] * size, [0] * (size + 1)
        done = 0  # characters that have a best cut

        def settle(end: int, single: bool) -> None:
            if not single:
                score = scores[end - 1] + self.unknown
                if score > scores[end]:
                    scores[end], counts[end] = score, counts[end - 1] + len(text[end - 1].encode())

        single = False
        for last, (length, score) in self.automaton.iter(text):  # longest first, so the earliest start
            end = last + 1
            if end != done:
                if done:
                    settle(done, single)
                for between in range(done + 1, end):
                    settle(between, False)
                done, single = end, False
            single = single or length == 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
        if done:
            settle(done, single)
        for between in range(done + 1, size + 1):
            settle(between, False)
        return counts[size]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if "  " in text or text[0] == " ":
            words = [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


_COUNTERS: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text: the id column and ``n_tokens``.

    ``model_path`` names a sentencepiece vocabulary that the driver can read;
    its pieces (under a megabyte) are sent to the executors.  A null or empty
    text has no tokens.  Spaces are kept and one is put before the text.
    """
    with open(model_path, "rb") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(file.read()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(pieces.value))
        counter = _COUNTERS.get(key) or _COUNTERS.setdefault(key, PieceCounter(pieces.value))
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = chosen.mapInArrow(counted, f"id {chosen.schema['id'].dataType.simpleString()}, n_tokens bigint")
    return found.withColumnRenamed("id", id_col)
