"""Words, lines and shingles of many texts at once, on Arrow's own buffers.

A string column of an Arrow batch is cut into blocks of about 128 KB, and
each block is treated as one array of UTF-8 bytes.  Word and line boundaries
are found with table lookups, and spans are hashed through running sums of
byte codes times powers of an odd number, so no Python object is made for
any word.  A text is never split over two blocks, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
SHINGLE_WORDS = 5

#: White space that separates words: the space and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes that begin a code point.
LEAD = np.ones(256, bool)
LEAD[0x80:0xC0] = False

_ODD = 0x9E3779B97F4A7C15
_BASE = np.uint64(_ODD)
_BASE_INVERSE = np.uint64(pow(_ODD, -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Running sums with a leading zero: ``out[j] - out[i]`` sums ``values[i:j]``."""
    out = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=out[1:])
    return out


class Block:
    """The bytes of a run of texts; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    #: Bytes that belong to words.
    in_word = ~SPACE

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.rows = data, bounds, len(bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of ``inside`` bytes, none crossing two texts."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        firsts = self.bounds[:-1][self.bounds[:-1] < n]
        opens[firsts] = inside[firsts]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        lasts = firsts[firsts > 0] - 1
        closes[lasts] = inside[lasts]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def rows_of(self, starts: np.ndarray) -> np.ndarray:
        """The text that holds each of the (ascending) positions."""
        return np.repeat(np.arange(self.rows), np.diff(np.searchsorted(starts, self.bounds)))

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _powers(len(self.data))
        return running(_CODES[self.data] * up, np.uint64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, wherever it stands."""
        _, down = _powers(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(self.in_word[self.data])

    @cached_property
    def word_rows(self) -> np.ndarray:
        return self.rows_of(self.words[0])

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.words[0], self.bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Non-empty lines, split at line feeds."""
        return self.spans(self.data != 0x0A)

    def windows(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every window of ``size`` words within one text."""
        words, rows = self.word_hashes, self.word_rows
        if len(words) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        n = len(words) - size + 1
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _BASE + words[k : k + n]
        first = np.flatnonzero(rows[:n] == rows[size - 1 :])
        return first, mix(total[first])

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every shingle; a text of fewer words is one shingle of all of them."""
        first, hashes = self.windows(size)
        rows = self.word_rows[first]
        short = np.flatnonzero((self.word_counts > 0) & (self.word_counts < size))
        if not len(short):
            return rows, hashes
        begins = running(self.word_counts)[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = k < self.word_counts[short]
            word = self.word_hashes[np.minimum(begins + k, len(self.word_hashes) - 1)]
            whole = np.where(more, whole * _BASE + word, whole)
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, mix(whole, 1)])
        order = np.argsort(rows, kind="stable")
        return rows[order], hashes[order]


def blocks(
    column: pa.Array | pa.ChunkedArray, kind: type[Block] = Block, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, Block]]:
    """Cut a string column into blocks, each with the index of its first text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, kind(everything[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def text_slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Cut a batch of an id and a text column into runs of rows with about ``size`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row)
        row = end
