"""CSV exchange with the CRM in the project's dialect.

Files are comma-separated with text in double quotes and quotes doubled.
NULL is written as the token ``\\N`` so that NULL, '' and spaces survive a
round trip; text that reads ``\\N`` itself gets one more backslash in the file.
Leading and trailing spaces are never trimmed, and quoted text may hold line
breaks.  Readers bind fields by position to an explicit schema and never infer
one.  Exports are folders of part files of bounded size, written in parallel:
a file whose text may hold line breaks is read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = "\\N"
ROWS_PER_FILE = 500_000

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _escape_token(df: DataFrame) -> DataFrame:
    """Add a backslash to text made of backslashes and a final N, so none reads as NULL."""
    def escaped(c: str) -> Column:
        text = F.col(f"`{c}`")
        return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)

    return df.withColumns({c: escaped(c) for c in _text_columns(df)})


def _unescape_token(df: DataFrame) -> DataFrame:
    def plain(c: str) -> Column:
        text = F.col(f"`{c}`")
        return F.when(text.rlike(r"^\\{2,}N$"), F.expr(f"substring(`{c}`, 2)")).otherwise(text)

    return df.withColumns({c: plain(c) for c in _text_columns(df)})


def csv_load(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV bound by position to ``schema``; the header line, if any, is skipped.

    Quoted line breaks are part of the text.  Spark then reads each file in one
    task, so a large table should come as a folder of part files; for a single
    large file known to have no line breaks in its text, ``multiline=False``
    lets Spark split it.
    """
    reader = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if not multiline:
        return _unescape_token(reader.csv(path))
    # Named, not detected by Spark: its detection would turn carriage returns in text into line feeds.
    ends = _line_ends(spark, path)
    parts = [reader.option("lineSep", end).csv(files if len(ends) > 1 else path) for end, files in ends.items()]
    return _unescape_token(reduce(DataFrame.unionByName, parts))


def _line_ends(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files by their line end, as the first line of each shows; one small read a file."""
    lines = spark.read.option("lineSep", "\n")
    ends: dict[str, list[str]] = {}
    for file in map(unquote, lines.text(path).inputFiles()):
        first = lines.text(file).first()
        ends.setdefault("\r\n" if first and first.value.endswith("\r") else "\n", []).append(file)
    return ends or {"\n": []}


def csv_load_headerless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file whose first line is data."""
    return csv_load(spark, path, schema, header=False)


def csv_export(
    df: DataFrame,
    path: str,
    header: bool = False,
    single_file: bool = False,
    line_sep: str = "\n",
    compression: str = "none",
) -> None:
    """Write ``df`` as CSV: text quoted, quotes doubled, NULL as ``\\N``, spaces kept.

    Files may be compressed (``gzip``); ``csv_load`` reads them alike.
    """
    text = _escape_token(df)
    out = text.coalesce(1) if single_file else text
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("header", header)
        .option("quoteAll", True)
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .option("lineSep", line_sep)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_export_header(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    labels: Sequence[str],
    single_file: bool = False,
) -> None:
    """Write chosen columns, in order, under header labels that may differ from the names."""
    if len(columns) != len(labels):
        raise ValueError("columns and labels must have the same length")
    csv_export(
        df.select([F.col(c).alias(lbl) for c, lbl in zip(columns, labels)]),
        path,
        header=True,
        single_file=single_file,
    )
