"""Texts that differ by a few typed characters, found without comparing all pairs.

If a text of length L is cut into one part more than there may be edits, at
least one part stands unchanged in every text within that distance, at most as
many places away as there are edits.  So known texts are indexed by their parts
and other texts look their own substrings up: the keys of a text grow with the
number of edits and not with its length.

Either side may hold ``ANY`` characters, which equal every other character (as
for text that was damaged by a wrong encoding).  Parts of such texts can't be
looked up, so they meet all texts of a fitting length instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A character that equals every other one.
ANY = "\ufffd"


def edit_distance(a: str, b: str, most: int) -> int | None:
    """Fewest single-character insertions, deletions and replacements between two texts, None if over ``most``."""
    if abs(len(a) - len(b)) > most:
        return None
    far = most + 1
    above = {j: j for j in range(min(len(b), most) + 1)}  # only cells near the diagonal can be small enough
    for i, x in enumerate(a, 1):
        row: dict[int, int] = {}
        for j in range(max(0, i - most), min(len(b), i + most) + 1):
            if j == 0:
                row[j] = i
                continue
            same = x == b[j - 1] or ANY in (x, b[j - 1])
            row[j] = min(above.get(j, far) + 1, row.get(j - 1, far) + 1, above.get(j - 1, far) + (not same))
        if min(row.values()) > most:
            return None
        above = row
    return above[len(b)] if above[len(b)] <= most else None


def _part(length: str, i: str, parts: int) -> str:
    """SQL for where part ``i`` of a text of ``length`` starts, from 0."""
    return f"cast(({i} * {length}) div {parts} as int)"


def _keys(text: str, parts: int, known: bool) -> Column:
    """Index keys of a text: (length of the known text, part, the part's characters)."""
    size, numbers = f"length({text})", f"sequence(0, {parts - 1})"
    lengths = f"sequence(greatest({size} - {parts - 1}, 0), {size} + {parts - 1})"
    damaged = f"contains({text}, '{ANY}')"
    key = lambda length, part, chars: f"struct({length} as length, {part} as part, {chars} as chars)"
    width = lambda length: f"{_part(length, '(i + 1)', parts)} - {_part(length, 'i', parts)}"
    if known:
        own = f"transform({numbers}, i -> {key(size, 'i', f'substring({text}, {_part(size, 'i', parts)} + 1, {width(size)})')})"
        # Part -1 is for damaged texts that look up this one, part -2 for all that look up a damaged one.
        return F.expr(f"concat({own}, array({key(size, '-1', repr(''))}), if({damaged}, array({key(size, '-2', repr(''))}), array()))")
    start = _part("l", "i", parts)
    moved = f"filter(sequence({1 - parts}, {parts - 1}), s -> {start} + s >= 0)"
    found = f"transform({moved}, s -> {key('l', 'i', f'substring({text}, {start} + s + 1, {width('l')})')})"
    parts_found = f"flatten(flatten(transform({lengths}, l -> transform({numbers}, i -> {found}))))"
    by_length = lambda part: f"transform({lengths}, l -> {key('l', part, repr(''))})"
    return F.expr(f"array_distinct(concat(if({damaged}, {by_length('-1')}, {parts_found}), {by_length('-2')}))")


def resembling(texts: DataFrame, known: DataFrame, text: str, most: int = 2, within: Sequence[str] = ()) -> DataFrame:
    """Pairs of a text and a known text with at most ``most`` edits between them.

    Both tables hold the column ``text`` and the columns ``within``, which must
    be equal in a pair.  Returns one row per pair of different values: the
    ``within`` columns, ``text``, ``known`` and ``distance``.  Null texts have
    no pairs.
    """
    keys = [*within, "_key"]
    left = texts.select(*within, text).distinct().withColumn("_key", F.explode(_keys(text, most + 1, known=False)))
    right = known.select(*within, F.col(text).alias("known")).distinct()
    right = right.withColumn("_key", F.explode(_keys("known", most + 1, known=True)))
    pairs = left.join(right, keys).select(*within, text, "known").distinct()

    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(x, y, most) for x, y in zip(a, b)], dtype="Int32")

    return pairs.withColumn("distance", distance(text, "known")).filter("distance is not null")


def closest(pairs: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per text, the smallest distance, how many known texts have it (``n``) and ``values`` of the first of them."""
    tied = pairs.groupBy(*by, "distance").agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct(*values), "known").alias("_of"))
    best = tied.groupBy(*by).agg(F.min_by(F.struct("distance", "n", "_of"), "distance").alias("_best"))
    return best.select(*by, "_best.distance", "_best.n", *[F.col(f"_best._of.{v}").alias(v) for v in values])
