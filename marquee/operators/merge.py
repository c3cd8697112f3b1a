"""Updates and upserts through joins, as pure DataFrame functions.

An update never changes the target's row count: the source is first reduced
to one row per key, then left-joined with a match flag.  A matched NULL does
overwrite (``coalesce`` would silently keep the old value).  Several source
rows for one key are reduced by a given order; without an order, keys whose
duplicates disagree fail the job through ``raise_error`` rather than picking
one at random.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "_matched"


def one_per_key(
    source: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """Reduce ``source`` to one row per key: first by ``order``, or fail on conflicting rows."""
    if order is not None:
        packed = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *values))
        return source.groupBy(*keys).agg(packed.alias("_v")).select(
            *keys, *[F.col(f"_v.{v}").alias(v) for v in values]
        )
    grouped = source.groupBy(*keys).agg(
        F.min(F.struct(*values)).alias("_lo"), F.max(F.struct(*values)).alias("_hi")
    )
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.lit("conflicting source rows for one key; pass an order")),
    ).otherwise(F.col("_lo"))
    return grouped.select(*keys, checked.alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values]
    )


def _join_source(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, str],
    values: Sequence[str],
    order: Sequence[Column] | None,
) -> DataFrame:
    src_keys = list(on.values())
    reduced = one_per_key(source, src_keys, values, order)
    renamed = reduced.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(src_keys)],
        *[F.col(v).alias(f"_v_{v}") for v in values],
        F.lit(True).alias(_MATCH),
    )
    cond = None
    for i, t in enumerate(on):
        eq = F.col(t) == F.col(f"_k_{i}")
        cond = eq if cond is None else cond & eq
    return target.join(renamed, cond, "left")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, str],
    assign: Mapping[str, str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Overwrite ``target[t] = source[s]`` for each ``assign`` pair ``t: s`` on matching rows.

    ``on`` maps target key columns to source key columns (names may differ,
    and an assigned column may itself be a key: matching uses the old value).
    Unmatched target rows keep their values; a matched NULL overwrites.
    """
    values = list(dict.fromkeys(assign.values()))
    joined = _join_source(target, source, on, values, order)
    matched = F.col(_MATCH).isNotNull()
    return joined.select(*[
        F.when(matched, F.col(f"_v_{assign[c]}")).otherwise(F.col(c)).alias(c) if c in assign else F.col(c)
        for c in target.columns
    ])


def update_from_guarded(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, str],
    assign: Mapping[str, str],
    usable: Callable[[Column], Column],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Like ``update_from``, but a column is overwritten only where ``usable(new value)`` holds.

    Each assigned column is judged on its own, so a usable first name can
    replace the old one while an unusable last name leaves the old one.
    """
    values = list(dict.fromkeys(assign.values()))
    joined = _join_source(target, source, on, values, order)
    matched = F.col(_MATCH).isNotNull()

    def pick(c: str) -> Column:
        new = F.col(f"_v_{assign[c]}")
        return F.when(matched & F.coalesce(usable(new), F.lit(False)), new).otherwise(F.col(c)).alias(c)

    return joined.select(*[pick(c) if c in assign else F.col(c) for c in target.columns])


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append source rows whose key the target lacks; missing columns become NULL."""
    new = source.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    assign: Mapping[str, str],
    usable: Callable[[Column], Column],
) -> DataFrame:
    """Guarded update of matching rows, then insertion of new keys (source one row per key)."""
    updated = update_from_guarded(target, source, {key: key}, assign, usable)
    return insert_missing(updated, source, key)


def attach_external_ids(
    df: DataFrame, crosswalk: DataFrame, on: Mapping[str, str], id_cols: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Copy externally assigned IDs onto ``df`` by key; unmatched rows get NULL IDs."""
    base = df.select("*", *[F.lit(None).cast("string").alias(c) for c in id_cols if c not in df.columns])
    return update_from(base, crosswalk, on, {c: c for c in id_cols}, order)
