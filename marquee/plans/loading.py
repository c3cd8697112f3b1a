"""Stage 1: load the ticket export, number its lines and recode ticket types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    amount,
    attendance_date,
    identity_key,
    legacy_id,
    match_key,
)
from marquee.operators.numbering import number_by_buckets
from marquee.operators.recode import classes_of, recode_cascade
from marquee.operators.validate import (
    REASONS,
    accepted_rows,
    rejected_rows,
    sales_widths,
    validate_sales,
)
from marquee.sources.schemas import SALES_TEXT_COLUMNS

__all__ = [
    "accepted_rows",
    "classify_labels",
    "line_fingerprint",
    "clean_sales",
    "number_lines",
    "rejected_rows",
    "repair_labels",
    "sales_facts",
    "ticket_type_counts",
    "unmapped_ticket_types",
    "validate_sales",
    "with_status",
    "without_repeats",
    "REASONS",
]


def with_status(validated: DataFrame) -> DataFrame:
    """Tag judged lines 'accepted' or 'rejected', the partition the stage is written by."""
    return validated.withColumn(
        "status", F.when(F.size(REASONS) == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def number_lines(sales: DataFrame) -> DataFrame:
    """``pkey`` = rank of ``line_no``, 1..N without gaps, repeated lines numbered apart."""
    return number_by_buckets(sales.select("line_no"), "line_no", "pkey")


def clean_sales(loaded: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed lines with ``ticket_type`` repaired (pass 1) and then classified (pass 2)."""
    return recode_cascade(loaded, "ticket_type", rules, passes=(1, 2))


def _label_lines(sales: DataFrame) -> DataFrame:
    # One row per distinct raw label: the recoding then runs on this small table.
    return sales.groupBy(F.col("ticket_type").alias("raw_label")).agg(F.count(F.lit(1)).alias("lines"))


def repair_labels(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct raw label with its pass-1 result and line count."""
    labels = _label_lines(sales).withColumn("repaired_label", F.col("raw_label"))
    return recode_cascade(labels, "repaired_label", rules, passes=(1,)).select(
        "raw_label", "repaired_label", "lines"
    )


def classify_labels(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct raw label with its final label after both passes, and line count."""
    labels = _label_lines(sales).withColumn("final_label", F.col("raw_label"))
    return recode_cascade(labels, "final_label", rules, passes=(1, 2)).select(
        "raw_label", "final_label", "lines"
    )


def ticket_type_counts(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Lines per recoded ticket type, largest first, then type ascending with NULL first."""
    return (
        classify_labels(sales, rules)
        .groupBy(F.col("final_label").alias("ticket_type"))
        .agg(F.sum("lines").cast("bigint").alias("tickets"))
        .orderBy(F.desc("tickets"), F.asc_nulls_first("ticket_type"))
    )


def unmapped_ticket_types(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Recoded labels that are not NULL and not an admission class, with line counts."""
    classes = classes_of(rules)
    return (
        classify_labels(sales, rules)
        .filter(F.col("final_label").isNotNull())
        .groupBy(F.col("final_label").alias("ticket_type"))
        .agg(F.sum("lines").cast("bigint").alias("lines"))
        .join(classes, F.col("ticket_type") == F.col("class"), "left_anti")
    )


def sales_facts(sales: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Every export line with the typed helpers later stages compare and sum on.

    Adds ``email_key``, ``attend_date``, ``legacy_event_id``,
    ``legacy_order_id``, ``amount``, ``event_key`` and ``date_key`` (the show),
    and ``ticket_class`` when rules are given.  All are narrow projections.
    """
    out = sales.withColumns({
        "email_key": identity_key("email"),
        "attend_date": attendance_date("date_attending"),
        "legacy_event_id": legacy_id("event_id"),
        "legacy_order_id": legacy_id("order_id"),
        "amount": amount("amt_paid"),
        "event_key": match_key("event_name"),
        "date_key": F.rtrim(F.col("date_attending")),
    })
    if rules is not None:
        out = recode_cascade(out.withColumn("ticket_class", F.col("ticket_type")),
                             "ticket_class", rules, passes=(1, 2))
    return out


def line_fingerprint() -> Column:
    """A 128-bit checksum of an export line's text in all columns but ``line_no``; NULL and '' differ."""
    marked = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in SALES_TEXT_COLUMNS]
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def without_repeats(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``line_no``, ``fingerprint`` and ``columns`` of the first of all lines that repeat each other."""
    first = F.min(F.struct("line_no", *columns)).alias("_first")
    return lines.groupBy(line_fingerprint().alias("fingerprint")).agg(first).select("fingerprint", "_first.*")


# Oracle SQL (DuckDB dialect) over the input tables registered as views.
_DUCK_KEYS = """
    nullif(lower(rtrim(email)), '') AS email_key,
    CASE WHEN regexp_full_match(date_attending, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(date_attending, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(date_attending, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(date_attending AS DATE) END AS attend_date,
    CASE WHEN regexp_full_match(trim(event_id), '[+-]?[0-9]+') THEN try_cast(trim(event_id) AS BIGINT) END
        AS legacy_event_id,
    CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN try_cast(trim(order_id) AS BIGINT) END
        AS legacy_order_id,
    CASE WHEN regexp_full_match(trim(amt_paid), '-?[0-9]{1,10}(\\.[0-9]{1,2})?')
         THEN try_cast(trim(amt_paid) AS DECIMAL(12,2)) END AS amount,
    lower(rtrim(event_name)) AS event_key,
    rtrim(date_attending) AS date_key
"""

SALES_KEYS_SQL = f"SELECT *, {_DUCK_KEYS} FROM ticket_sales"

DUCK_SALE_TIME = """CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
     THEN try_strptime(sale_date, '%m/%d/%Y %H:%M') END"""

FIRST_LINES_SQL = f"""
SELECT *, {DUCK_SALE_TIME} AS sale_time FROM ({SALES_KEYS_SQL})
QUALIFY row_number() OVER (PARTITION BY {", ".join(SALES_TEXT_COLUMNS)} ORDER BY line_no) = 1
"""

_DUCK_RECODE_PASS = """
    (SELECT r.new_label FROM label_rules r
      WHERE r.pass = {p} AND (
            (lower(r.match_kind) = 'exact' AND lower(rtrim(r.pattern)) = lower(rtrim({v})))
         OR (lower(r.match_kind) = 'prefix' AND starts_with(lower({v}), lower(r.pattern))))
      ORDER BY r.rule_id LIMIT 1)
"""


def duck_recode(value: str, passes=(1, 2)) -> str:
    """DuckDB expression recoding ``value`` through the rule passes in order."""
    expr = value
    for p in passes:
        expr = f"coalesce({_DUCK_RECODE_PASS.format(p=p, v=expr)}, {expr})"
    return expr


NUMBER_SALES_LINES_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) AS pkey FROM ticket_sales"

_VALID_TEXT = """
    list_sort(list_filter([
      CASE WHEN event_id IS NOT NULL AND trim(event_id) <> '' AND NOT coalesce(
           regexp_full_match(trim(event_id), '[+-]?[0-9]+') AND try_cast(trim(event_id) AS BIGINT) IS NOT NULL, false)
           THEN 'event_id' END,
      CASE WHEN order_id IS NOT NULL AND trim(order_id) <> '' AND NOT coalesce(
           regexp_full_match(trim(order_id), '[+-]?[0-9]+') AND try_cast(trim(order_id) AS BIGINT) IS NOT NULL, false)
           THEN 'order_id' END,
      CASE WHEN amt_paid IS NOT NULL AND trim(amt_paid) <> '' AND NOT
           regexp_full_match(trim(amt_paid), '-?[0-9]{1,10}(\\.[0-9]{1,2})?') THEN 'amt_paid' END,
      {widths}
    ], lambda x: x IS NOT NULL))
"""


def _duck_width_checks() -> str:
    return ",\n      ".join(
        f"CASE WHEN length({c}) > {n} THEN 'width:{c}' END" for c, n in sales_widths().items()
    )


def _reasons_sql() -> str:
    return _VALID_TEXT.replace("{widths}", _duck_width_checks())


SALES_REJECTS_SQL = f"""
SELECT line_no, reasons FROM (SELECT line_no, {_reasons_sql()} AS reasons FROM ticket_sales)
WHERE len(reasons) > 0
"""


def _typed_select() -> str:
    cols = []
    for c in SALES_TEXT_COLUMNS:
        if c in ("event_id", "order_id"):
            cols.append(f"try_cast(nullif(trim({c}), '') AS BIGINT) AS {c}")
        elif c == "amt_paid":
            cols.append("try_cast(nullif(trim(amt_paid), '') AS DECIMAL(12,2)) AS amt_paid")
        else:
            cols.append(c)
    return ", ".join(["line_no"] + cols)


LOAD_TICKET_SALES_SQL = f"""
SELECT {_typed_select()} FROM ticket_sales WHERE len({_reasons_sql()}) = 0
"""


def _clean_select() -> str:
    return _typed_select().replace("ticket_type", f"{duck_recode('ticket_type')} AS ticket_type", 1)


CLEAN_TICKET_SALES_SQL = f"""
SELECT {_clean_select()} FROM ticket_sales WHERE len({_reasons_sql()}) = 0
"""

REPAIR_TICKET_LABELS_SQL = f"""
SELECT raw_label, {duck_recode('raw_label', (1,))} AS repaired_label, lines
FROM (SELECT ticket_type AS raw_label, count(*) AS lines FROM ticket_sales GROUP BY ALL)
"""

CLASSIFY_TICKET_LABELS_SQL = f"""
SELECT raw_label, {duck_recode('raw_label')} AS final_label, lines
FROM (SELECT ticket_type AS raw_label, count(*) AS lines FROM ticket_sales GROUP BY ALL)
"""

TICKET_TYPE_COUNTS_SQL = f"""
SELECT final_label AS ticket_type, sum(lines)::BIGINT AS tickets
FROM ({CLASSIFY_TICKET_LABELS_SQL}) GROUP BY ALL
ORDER BY tickets DESC, ticket_type ASC NULLS FIRST
"""

UNMAPPED_TICKET_TYPES_SQL = f"""
SELECT final_label AS ticket_type, sum(lines)::BIGINT AS lines
FROM ({CLASSIFY_TICKET_LABELS_SQL})
WHERE final_label IS NOT NULL
  AND final_label NOT IN (SELECT new_label FROM label_rules WHERE pass = 2)
GROUP BY ALL
"""

CSV_ROUND_TRIP_SALES_SQL = "SELECT * FROM ticket_sales"
