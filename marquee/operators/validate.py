"""Type and width validation of raw text, with a quarantine of rejected rows.

A row is judged once: each typed field is parsed, each text field is checked
against its declared width, and every failure adds a reason.  Rows are never
truncated or dropped silently; callers split accepted and rejected rows by
whether the reasons list is empty.  All of it is one narrow projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import amount, legacy_id, unreadable
from marquee.sources.schemas import (
    DECLARED_WIDTHS,
    DEFAULT_WIDTH,
    SALES_TEXT_COLUMNS,
    TYPED_COLUMNS,
)

REASONS = "reasons"
VALUE_SUFFIX = "__value"

# Parser for each typed column of the ticket export.
SALES_PARSERS: dict[str, Callable[[Column], Column]] = {
    "event_id": legacy_id,
    "order_id": legacy_id,
    "amt_paid": amount,
}


def enforce_schema(
    df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    widths: Mapping[str, int],
) -> DataFrame:
    """Add ``{col}__value`` for each parsed column and a sorted ``reasons`` array.

    Reasons are the column name for an unreadable typed value and
    ``width:{col}`` for text longer than its width in characters.  NULL
    always passes, and text is never trimmed or changed.
    """
    failed = {c: unreadable(F.col(c), p(F.col(c))) for c, p in parsers.items()}
    failed |= {f"width:{c}": F.char_length(F.col(c)) > F.lit(n) for c, n in widths.items()}
    reasons = F.array().cast("array<string>")
    if failed:
        # Hardly any row fails, so reasons are gathered only for those that do.
        found = F.array_sort(F.array_compact(F.array(*[F.when(fails, F.lit(reason)) for reason, fails in failed.items()])))
        reasons = F.when(reduce(or_, failed.values()), found).otherwise(reasons)
    values = {f"{c}{VALUE_SUFFIX}": p(F.col(c)) for c, p in parsers.items()}
    return df.withColumns(values).withColumn(REASONS, reasons)


def sales_widths(columns: Sequence[str] = SALES_TEXT_COLUMNS) -> dict[str, int]:
    """Declared width of every untyped text column of the export."""
    return {c: DECLARED_WIDTHS.get(c, DEFAULT_WIDTH) for c in columns if c not in TYPED_COLUMNS}


def validate_sales(raw: DataFrame) -> DataFrame:
    """Judge every export line: raw text, parsed values and reasons."""
    return enforce_schema(raw, SALES_PARSERS, sales_widths())


def accepted_rows(validated: DataFrame, parsers: Mapping[str, object] = SALES_PARSERS) -> DataFrame:
    """Rows without reasons, with each typed column replaced by its parsed value."""
    ok = validated.filter(F.size(REASONS) == 0)
    cols = [
        F.col(f"{c}{VALUE_SUFFIX}").alias(c) if c in parsers else F.col(c)
        for c in validated.columns
        if not c.endswith(VALUE_SUFFIX) and c not in (REASONS, "status")
    ]
    return ok.select(cols)


def rejected_rows(validated: DataFrame, key: str = "line_no", keep_text: bool = False) -> DataFrame:
    """Rows with at least one reason: the key and reasons, optionally with the raw text."""
    bad = validated.filter(F.size(REASONS) > 0)
    if keep_text:
        return bad.drop(*[c for c in validated.columns if c.endswith(VALUE_SUFFIX) or c == "status"])
    return bad.select(key, REASONS)
