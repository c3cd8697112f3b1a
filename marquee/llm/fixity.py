"""Fixity of web archives: Merkle trees over WARC files, compared between replicas.

Every record is hashed.  Ordered ranges of a file's records make the leaves of
a tree, ranges of leaves the nodes above, up to the file's root.  Ranges begin
at records whose ID has a hash with enough trailing zeros, so a record that
grew, shrank or is lost changes its own range and none after it.  Replicas that
agree in a root hold the same records there.  Where roots differ, only the
children of differing nodes are compared, down to the damaged records, which
are matched by their IDs.

Compressed files are read member by member, so damage in one costs no other.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.staging import new_work_dir, stage_table

#: Ranges of about 16 records, of 256 and of 4,096; the root holds the whole file.
RANGE_BITS = (4, 8, 12)
#: Text in a compressed member.  Below 16 MB, its last byte (of its length) is zero.
MEMBER_BYTES = 8 << 20
RECORD_END = b"\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08"
_HEADERS = {
    "length": re.compile(rb"\r\ncontent-length:\s*(\d+)", re.I),
    "uri": re.compile(rb"\r\nwarc-target-uri:\s*([^\r\n]*)", re.I),
    "id": re.compile(rb"\r\nwarc-record-id:\s*([^\r\n]*)", re.I),
}


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write pages as WARC files, a file per partition and each record compressed by itself.

    A null page has an empty record.
    """
    body = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    lines = [
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit(""))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for head, text in zip(batch.column(0), batch.column(1)):
                record = b"".join([head.as_py().encode(), RECORD_END, text.as_py().encode(), RECORD_END])
                members = (record[i : i + MEMBER_BYTES] for i in range(0, len(record), MEMBER_BYTES))
                packed = b"".join(gzip.compress(member, 1, mtime=0) for member in members)
                yield pa.RecordBatch.from_arrays([pa.array([packed[:-1]], pa.binary())], ["packed"])

    records = pages.select(F.concat_ws("\r\n", *lines).alias("head"), body.alias("body")).mapInArrow(compressed, "packed binary")
    # Text files end each value with a separator: here the zero byte that ends every member.
    records.select(F.col("packed").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _beginning(content: bytes, start: int) -> bytes:
    """What can be read of a damaged member's headers, in small steps up to the damage."""
    reader, text, rest = zlib.decompressobj(31), b"", content[start : start + 65536]
    try:
        while len(text) < 8192 and rest:
            text += reader.decompress(rest, 64)
            rest = reader.unconsumed_tail
    except zlib.error:
        pass
    return text


def _runs(content: bytes) -> Iterator[tuple[int, bytes, bool]]:
    """Offset in the file, text and soundness of stretches of a file, compressed or plain."""
    if not content.startswith(_MEMBER):
        yield 0, content, True
        return
    start, whole, whole_start = 0, [], 0
    while start < len(content):
        reader, parts, at = zlib.decompressobj(31), [], start
        try:
            while at < len(content) and not reader.eof:
                parts.append(reader.decompress(content[at : at + 65536]))
                at += 65536
            sound, end = reader.eof, min(at, len(content)) - len(reader.unused_data)
        except zlib.error:
            sound = False
        if sound:
            whole += parts
        else:
            following = content.find(_MEMBER, start + 1)
            end = following if following >= 0 else len(content)
            if whole:
                yield whole_start, b"".join(whole), True
            yield start, b"".join(parts) or _beginning(content, start), False
            whole, whole_start = [], end
        start = end
    if whole:
        yield whole_start, b"".join(whole), True


def _records(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of each record; bytes that are no record make one up to the next."""
    start = 0
    while start < len(text):
        head = text.find(RECORD_END, start)
        length = _HEADERS["length"].search(text, start, head) if head >= 0 and text.startswith(b"WARC/", start) else None
        end = head + 8 + int(length[1]) if length else -1
        if not length or text[end - 4 : end] != RECORD_END:
            following = text.find(RECORD_END + b"WARC/", start)
            end = following + 4 if following >= 0 else len(text)
        yield start, end
        start = end


def read_records(content: bytes) -> Iterator[dict]:
    """Every record of a file with its place, ID, address, digest and the ranges that hold it."""
    seen: Counter = Counter()
    ranges, number = [0] * len(RANGE_BITS), 0
    for offset, text, sound in _runs(content):
        # Of a damaged member only its first record's headers are looked at.
        for start, end in _records(text) if sound else [(0, len(text))]:
            head = text.find(RECORD_END, start)
            found = {name: pattern.search(text, start, head if head >= 0 else end) for name, pattern in _HEADERS.items()}
            record_id, uri = (found[name][1].decode("utf-8", "replace") if found[name] else "" for name in ("id", "uri"))
            mark = zlib.crc32(record_id.encode())
            for level, bits in enumerate(RANGE_BITS):
                if record_id and mark % (1 << bits) == 0:
                    ranges[level] = mark + 1
            seen[record_id] += 1
            yield {
                "number": number, "offset": offset, "start": start, "length": end - start, "record_id": record_id,
                "copy": seen[record_id], "uri": uri, "sound": sound, "digest": hashlib.sha256(text[start:end]).hexdigest(),
                **{f"range_{level}": value for level, value in enumerate(ranges)},
            }
            number += 1


_RECORD = pa.schema(
    [("file", pa.string()), ("number", pa.int64()), ("offset", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
     ("record_id", pa.string()), ("copy", pa.int64()), ("uri", pa.string()), ("sound", pa.bool_()), ("digest", pa.string()),
     *[(f"range_{level}", pa.int64()) for level in range(len(RANGE_BITS))]]
)
_RECORD_SQL = (
    "file string, number bigint, offset bigint, start bigint, length bigint, record_id string, copy bigint, uri string, "
    "sound boolean, digest string, " + ", ".join(f"range_{level} bigint" for level in range(len(RANGE_BITS)))
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Place, ID, address and SHA-256 digest of every record of the files under ``path``, whatever their names.

    A file is read whole by one task, so writers keep files to a size that an
    executor can hold.  ``offset`` is the byte of the file from which a stretch
    is readable, ``start`` the record's place in the stretch's uncompressed
    text.  Damaged stretches are records that aren't ``sound``.  Replicas' files
    are matched by name; of names that Spark gives, only the number counts.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                records = [{"file": name.as_py(), **record} for record in read_records(content.as_py())]
                yield pa.RecordBatch.from_pylist(records, _RECORD)

    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"^(part-\d+)-.*$", "$1")
    files = spark.read.format("binaryFile").load(path)
    return files.select(name.alias("file"), "content").mapInArrow(parsed, _RECORD_SQL)


def _trees(records: DataFrame, work_dir: str) -> list[DataFrame]:
    """The nodes of each level from the leaves to the files' roots, each with its digest."""
    keys = [f"range_{level}" for level in reversed(range(len(RANGE_BITS)))]
    nodes, levels = records.select("file", *keys, F.col("number").alias("first"), "digest"), []
    while True:
        in_order = F.array_sort(F.collect_list(F.struct("first", "digest")))
        # Places within the file aren't hashed, so ranges behind a lost record stay equal.
        digest = F.sha2(F.array_join(F.transform(in_order, lambda x: x["digest"]), ""), 256)
        nodes = nodes.groupBy("file", *keys).agg(F.min("first").alias("first"), digest.alias("digest"))
        nodes = stage_table(nodes, f"{work_dir}/level-{len(levels)}")
        levels.append(nodes)
        if not keys:
            return levels
        keys = keys[:-1]


def audit_replicas(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two replicas of an archive, as ``read_archive`` returns them, differ.

    Returns ``file``, ``record_id``, ``uri``, ``offset``, ``start`` and ``length``
    of each damaged record and its ``status``: ``changed``, ``missing`` (from the
    replica), ``unexpected`` (only there) or ``unreadable``.  Equal replicas, also
    without any record, give no rows.
    """
    work_dir = new_work_dir(kept.sparkSession, "fixity")
    sides = [stage_table(side, f"{work_dir}/records-{i}") for i, side in enumerate((kept, replica))]
    trees = [_trees(side, f"{work_dir}/tree-{i}") for i, side in enumerate(sides)]
    differing, keys = None, ["file"]
    for depth in reversed(range(len(RANGE_BITS) + 1)):
        left, right = (tree[depth].select(*keys, F.col("digest").alias(f"digest_{i}")) for i, tree in enumerate(trees))
        if differing is not None:
            left, right = (side.join(differing, keys[:-1], "left_semi") for side in (left, right))
        both = left.join(right, keys, "full").filter("not digest_0 <=> digest_1")
        differing = stage_table(both.select(keys), f"{work_dir}/differing-{depth}")
        keys = [*keys, f"range_{depth - 1}"]
    left, right = (side.join(differing, keys[:-1], "left_semi") for side in sides)
    same = ["file", "record_id", "copy"]
    columns = ["uri", "offset", "start", "length"]
    right = right.select(*same, *[F.col(c).alias(f"_{c}") for c in (*columns, "digest", "sound")])
    both = left.join(right, same, "full").filter("not (digest <=> _digest and sound and _sound)")
    statuses = [
        (F.col("_digest").isNull(), "missing"),
        (~F.col("_sound"), "unreadable"),
        (F.col("digest").isNull(), "unexpected"),
    ]
    status = reduce(lambda found, case: found.when(*case), statuses[1:], F.when(*statuses[0])).otherwise("changed")
    return both.select("file", "record_id", *[F.coalesce(c, f"_{c}").alias(c) for c in columns], status.alias("status"))
