"""Personal data in texts: spans proposed by patterns, confirmed by checksums, weighed by context.

Patterns propose e-mail and IP addresses, card and phone numbers, bank account
and social security numbers, and credentials.  Checksums (Luhn for cards,
mod-97 for bank accounts) and value ranges drop chance matches.  Each span has
a score that words nearby raise or lower; kinds that are easily mistaken are
reported only if their score is high enough.

All scans take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.textblocks import text_slices

#: Kinds in the order in which they are reported; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
BASE_KINDS = KINDS[:4]
#: Scores before and after words nearby are looked at.
SCORES = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.9, "ssn": 0.3, "secret": 0.8}
FOR_CONTEXT, AGAINST_CONTEXT, LEAST_SCORE = 0.3, -0.3, 0.5
CONTEXT_CHARS = 60
#: Words that speak for a kind when they stand near a span, in the corpus languages.
SPEAKS_FOR = {
    "email": {"email", "mail", "e-mail", "contact", "correo", "courriel", "kontakt"},
    "ip": {"ip", "address", "host", "server", "login", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "payment", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"},
    "iban": {"iban", "account", "bank", "cuenta", "compte", "konto"},
    "ssn": {"ssn", "social", "security"},
    "secret": {"key", "token", "password", "secret"},
}
#: Words that speak against it: numbers of other kinds stand beside them.
SPEAKS_AGAINST = {
    "ip": {"version", "release", "section", "chapter"},
    "card": {"isbn", "order", "tracking", "serial"},
    "phone": {"isbn", "order", "serial"},
    "ssn": {"isbn", "order", "part", "serial"},
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is taken whole, so a long one is read once and not from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|password=[^\s,;]{8,64})(?![A-Za-z0-9])")
_WORDS = re.compile(r"[^\W\d_](?:[\w-]*[^\W_])?")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and how surely they are personal data."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield match.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                yield match.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for match in _IBAN.finditer(text):
        found = match[0]
        while len(found) >= 15:  # words in capitals may follow the number
            if mod_97(found.replace(" ", "")):
                yield match.start(), match.start() + len(found)
                break
            found = found.rpartition(" ")[0]


_FINDERS = {
    "email": _emails,
    "ip": _ips,
    "card": _cards,
    "phone": _phones,
    "iban": _ibans,
    "ssn": lambda text: (match.span() for match in _SSN.finditer(text)),
    "secret": lambda text: (match.span() for match in _SECRET.finditer(text)),
}


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = {word.lower() for word in _WORDS.findall(near)}
    score = SCORES[kind]
    if words & SPEAKS_FOR[kind]:
        score += FOR_CONTEXT
    if words & SPEAKS_AGAINST.get(kind, set()):
        score += AGAINST_CONTEXT
    return min(1.0, max(0.0, round(score, 2)))


def personal_spans(text: str) -> list[Span]:
    """All spans of a text, by kind and start."""
    spans = [Span(kind, a, b, _score(text, kind, a, b)) for kind in KINDS for a, b in _FINDERS[kind](text)]
    return [span for span in spans if span.kind in BASE_KINDS or span.score >= LEAST_SCORE]


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: the id column and ``spans``.

    Spans (kind, start, end, score) count characters and are sorted by kind, in
    the order of ``KINDS``, then start.  Null and empty texts have none.  Rows
    that repeat an id are searched each; other columns don't matter.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_slices(batch):
                found = [[span._asdict() for span in personal_spans(text or "")] for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, _SPANS)], ["id", "spans"])

    kinds = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    found = chosen.mapInArrow(search, f"id {chosen.schema['id'].dataType.simpleString()}, spans {kinds}")
    return found.withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the personal data in their texts replaced by its kind; null texts stay null."""
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else masked(text, personal_spans(text)) for text in batch.column(place).to_pylist()]
            columns = batch.columns
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def personal_data_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans of each base kind counted, their checksum, and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas; ``base_sha256``
    covers those of ``BASE_KINDS``, also if there are none.
    """

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind))

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [number(kind).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    found = find_personal_data(docs, id_col, text_col)
    return found.select(id_col, *counts, F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"))
