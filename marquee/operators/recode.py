"""Rule-based recoding of labels in ordered passes.

A rule table has ``rule_id``, ``pass``, ``match_kind`` ('exact' or 'prefix'),
``pattern`` and ``new_label``.  Within a pass an exact rule matches a value
equal to its pattern ignoring case and trailing spaces (so ' ' equals ''), a
prefix rule matches a value that starts with its pattern ignoring case, and a
matched value becomes the rule's label.  Unmatched values and NULL stay.  Each
pass sees the previous pass's output, so repaired labels are classified too.

Rule tables are configuration, written by hand.  They are compiled into one map
lookup plus a short CASE chain per pass: a narrow projection with no shuffle
and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import match_key


def _inline_pass(value: Column, rows: list) -> Column:
    """Recode ``value`` with collected rules of one pass: lowest matching rule_id wins."""
    exact: dict[str, tuple[int, str]] = {}
    prefix: list[tuple[int, str, str]] = []
    for r in sorted(rows, key=lambda r: r["rule_id"]):
        if r["match_kind"] == "exact":
            exact.setdefault(r["pattern"].rstrip(" ").lower(), (r["rule_id"], r["new_label"]))
        elif r["match_kind"] == "prefix":
            prefix.append((r["rule_id"], r["pattern"].lower(), r["new_label"]))
        else:
            raise ValueError(f"unknown match_kind {r['match_kind']!r} in rule {r['rule_id']}")
    hits = []
    if exact:
        table = F.create_map(
            *[x for k, (rid, lbl) in exact.items()
              for x in (F.lit(k), F.struct(F.lit(rid).alias("r"), F.lit(lbl).alias("l")))]
        )
        hits.append(F.try_element_at(table, match_key(value)))
    if prefix:
        lowered = F.lower(value)
        chain = None
        for rid, pat, lbl in prefix:
            hit = F.struct(F.lit(rid).alias("r"), F.lit(lbl).alias("l"))
            cond = F.startswith(lowered, F.lit(pat))
            chain = F.when(cond, hit) if chain is None else chain.when(cond, hit)
        hits.append(chain)
    if not hits:
        return value
    best = hits[0] if len(hits) == 1 else F.least(*hits)
    return F.coalesce(best.getField("l"), value)


def recode_cascade(
    df: DataFrame, column: str, rules: DataFrame, passes: Sequence[int] = (1, 2)
) -> DataFrame:
    """Recode ``column`` through the given passes in order, each seeing the previous output."""
    rows = rules.select(
        "rule_id", "pass", F.lower(F.col("match_kind")).alias("match_kind"), "pattern", "new_label"
    ).collect()
    value = F.col(column)
    for p in passes:
        value = _inline_pass(value, [r for r in rows if r["pass"] == p])
    return df.withColumn(column, value)


def classes_of(rules: DataFrame, final_pass: int = 2) -> DataFrame:
    """The admission classes: distinct labels of the final pass's rules."""
    return rules.filter(F.col("pass") == final_pass).select(F.col("new_label").alias("class")).distinct()
