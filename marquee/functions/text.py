"""Comparison keys and parsers for the raw text of the ticket export.

The export is all text.  Emails, names and labels are compared ignoring case
and trailing spaces; dates, IDs and amounts are parsed only where a stage
needs a typed value.  Every parser returns NULL for text it cannot read, so
the expressions are safe under ANSI mode and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text accepted as a 64-bit integer after trimming: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Text accepted as DECIMAL(12,2) after trimming: optional '-', up to 10
# integer digits, up to 2 decimals.
AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"
# Attendance dates: M/D/YYYY or YYYY-MM-DD.
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Sale times: M/D/YYYY H:MM on a 24-hour clock.
SALE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnOrName) -> Column:
    """Comparison form of a label or name: trailing spaces removed, lower case.

    NULL stays NULL, so grouping on it keeps NULL as its own group.
    """
    return F.lower(F.rtrim(_col(c)))


def identity_key(c: ColumnOrName) -> Column:
    """Identity key of an email: like ``match_key`` but '' becomes NULL (no key)."""
    k = match_key(c)
    return F.when(k != F.lit(""), k)


def show_key(event_name: ColumnOrName, date_attending: ColumnOrName) -> tuple[Column, Column]:
    """The two parts of a show: lower-cased event name and date text, both right-trimmed."""
    return match_key(event_name), F.rtrim(_col(date_attending))


def is_present(c: ColumnOrName) -> Column:
    """True when a value is neither NULL nor only spaces."""
    v = _col(c)
    return v.isNotNull() & (F.trim(v) != F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when a value is NULL or only spaces."""
    return ~is_present(c)


def _us_date(v: Column) -> tuple[Column, Column, Column]:
    """Year, month and day as text of a value that starts with ``M/D/YYYY``, found without further pattern matches."""
    day = F.substring_index(F.substring_index(v, "/", 2), "/", -1)
    return F.substring(F.substring_index(v, "/", -1), 1, 4), F.substring_index(v, "/", 1), day


def _time_of_day(v: Column) -> tuple[Column, Column]:
    """Hour and minute as text of a value that reads ``M/D/YYYY H:MM``."""
    hour = F.substring_index(F.substring_index(v, ":", 1), " ", -1)
    return hour, F.substring(F.substring_index(v, ":", -1), 1, 2)


def attendance_date(c: ColumnOrName) -> Column:
    """Parse ``M/D/YYYY`` or ``YYYY-MM-DD`` to a DATE; other text gives NULL."""
    v = _col(c)
    return (
        F.when(v.rlike(US_DATE_PATTERN), F.concat_ws("-", *_us_date(v)).try_cast("date"))
        .when(v.rlike(ISO_DATE_PATTERN), v.try_cast("date"))
    )


def sale_time(c: ColumnOrName) -> Column:
    """Parse ``M/D/YYYY H:MM`` (24-hour, no zone) to TIMESTAMP_NTZ; else NULL."""
    v = _col(c)
    text = F.concat(F.concat_ws("-", *_us_date(v)), F.lit(" "), F.concat_ws(":", *_time_of_day(v)), F.lit(":00"))
    return F.when(v.rlike(SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def legacy_id(c: ColumnOrName) -> Column:
    """Trimmed text read as a base-10 signed 64-bit integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def amount(c: ColumnOrName) -> Column:
    """Trimmed text read as DECIMAL(12,2) (optional '-', <=10 digits, <=2 decimals), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("decimal(12,2)"))


def unreadable(raw: ColumnOrName, parsed: Column) -> Column:
    """True when raw text is present after trimming but ``parsed`` could not read it."""
    r = _col(raw)
    return r.isNotNull() & (F.trim(r) != F.lit("")) & parsed.isNull()


def sale_instant(c: ColumnOrName) -> Column:
    """The sale time's wall clock as a UTC TIMESTAMP, for event-time windows and watermarks."""
    v = _col(c)
    parts = [part.cast("int") for part in (*_us_date(v), *_time_of_day(v))]
    return F.when(v.rlike(SALE_TIME_PATTERN), F.try_make_timestamp(*parts, F.lit(0), F.lit("UTC")))


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
