"""Parse landed CSV files into bronze rows, binding columns by header name.

Input is a DataFrame with one row per landed file: its path, its whole text and
its ingest time. That is the shape of Spark's ``binaryFile`` source (batch or
streaming) and of any table of landed file bodies, so the same code serves
both.

Rules, per file:
* a leading byte-order mark is dropped; lines end at LF or CRLF; empty lines
  are skipped;
* the first line is the header; header names bind case-insensitively and are
  output lower-cased; columns a file lacks are NULL;
* fields follow CSV quoting with '"' (doubled inside quotes); an empty field is
  NULL; values stay verbatim (no trimming);
* a line whose field count differs from the header's keeps its leading fields
  and carries the raw line in ``_rescued_data``.

Each data line is parsed by Spark's own CSV parser (``from_csv``) with the
schema of its file's header, inside one projection. Only the distinct header
lines of the input reach the driver, never data lines: a landing batch holds a
handful of header variants however many files it has.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUED = "_rescued_data"
_BOM = "\ufeff"  # byte-order mark
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


class HeaderError(ValueError):
    """A header that cannot be bound: duplicate, empty or reserved names."""


def header_names(header_line: str, reserved: Iterable[str] = ()) -> list[str]:
    """Lower-cased column names of one CSV header line (BOM already removed)."""
    if header_line == "":
        return []
    names = [n.lower() for n in next(csv.reader([header_line], quotechar='"', doublequote=True))]
    reserved = {r.lower() for r in reserved}
    seen: set[str] = set()
    for n in names:
        if n == "" or n in reserved or n in seen:
            raise HeaderError(f"cannot bind header {header_line!r}: bad or repeated name {n!r}")
        seen.add(n)
    return names


def split_lines(files: DataFrame, path: Column, text: Column, ingest_time: Column) -> DataFrame:
    """One row per data line: source_file, last_updated, header, line."""
    body = F.regexp_replace(text, "^" + _BOM, "")
    per_file = files.select(
        path.alias("source_file"),
        ingest_time.alias("last_updated"),
        F.split(body, "\r?\n").alias("__lines"),
    )
    per_file = per_file.select(
        "source_file",
        "last_updated",
        F.element_at("__lines", 1).alias("header"),
        F.slice("__lines", 2, 2147483647).alias("__data"),
    )
    lines = per_file.select("source_file", "last_updated", "header", F.explode("__data").alias("line"))
    return lines.where(F.length("line") > 0)


def header_line(text: Column) -> Column:
    """The first line of a file's text, without byte-order mark or line end."""
    header = F.substring_index(F.regexp_replace(text, "^" + _BOM, ""), "\n", 1)
    return F.regexp_replace(header, "\r$", "").alias("header")


def distinct_headers(files: DataFrame, text: Column) -> list[str]:
    """The distinct header lines among the files (small: header variants)."""
    return [r[0] for r in files.select(header_line(text)).distinct().collect()]


def _bind(line: Column, names: Sequence[str], columns: Sequence[str]) -> Column:
    """Parse ``line`` once with a header's schema and re-order its fields to ``columns``."""
    schema = ", ".join(f"`c{i}` string" for i in range(len(names))) + ", `_corrupt` string"
    parsed = F.from_csv(line, schema, _CSV_OPTIONS)
    position = {n: i for i, n in enumerate(names)}

    def ordered(fields: Column) -> Column:
        found = [(fields.getField(f"c{position[c]}") if c in position else F.lit(None).cast("string")).alias(c)
                 for c in columns]
        return F.struct(*found, fields.getField("_corrupt").alias(RESCUED))

    # Taken field by field, the line would be parsed again for each of them.
    return F.transform(F.array(parsed), ordered)[0]


def parse_lines(lines: DataFrame, headers: dict[str, list[str]], columns: Sequence[str]) -> DataFrame:
    """Bind each line to ``columns`` by its file's header names.

    ``headers`` maps every header line present in ``lines`` to its names.
    Output: ``columns``, last_updated, source_file, _rescued_data.
    """
    empty = F.struct(*[F.lit(None).cast("string").alias(c) for c in columns], F.lit(None).cast("string").alias(RESCUED))
    bound = None
    for header, names in headers.items():
        if not names:
            continue
        branch = _bind(F.col("line"), names, columns)
        bound = F.when(F.col("header") == F.lit(header), branch) if bound is None else bound.when(
            F.col("header") == F.lit(header), branch
        )
    bound = empty if bound is None else bound.otherwise(empty)
    out = lines.select(bound.alias("__r"), "last_updated", "source_file")
    return out.select(*[F.col(f"__r.{c}").alias(c) for c in columns], "last_updated", "source_file",
                      F.col(f"__r.{RESCUED}").alias(RESCUED))


def widen(columns: Sequence[str], headers: dict[str, list[str]]) -> list[str]:
    """``columns`` plus names not yet known, appended in sorted order so the
    widened schema does not depend on file listing order."""
    seen = {n for names in headers.values() for n in names}
    return list(columns) + sorted(seen - set(columns))


def read_landed(
    files: DataFrame,
    path: Column,
    text: Column,
    ingest_time: Column,
    columns: Sequence[str],
    reserved: Iterable[str] = ("last_updated", "source_file", RESCUED),
) -> tuple[DataFrame, list[str]]:
    """Bronze rows of a set of landed files, and the widened column list.

    Headers are collected in a first pass over ``files``; persist ``files``
    beforehand when its bodies should be read from storage only once.
    """
    files = files.select(path.alias("__path"), text.alias("__text"), ingest_time.alias("__time"))
    reserved = list(reserved)
    headers = {h: header_names(h, reserved) for h in distinct_headers(files, F.col("__text"))}
    wide = widen(columns, headers)
    lines = split_lines(files, F.col("__path"), F.col("__text"), F.col("__time"))
    return parse_lines(lines, headers, wide), wide


# Characters a URI path may hold unencoded (RFC 3986 sub-delimiters and a few
# others); ``url_encode`` escapes them, so they are restored after encoding.
_URI_PATH_KEEP = {
    "%2F": "/", "%3A": ":", "%40": "@", "%21": "!", "%24": "$", "%26": "&", "%27": "'",
    "%28": "(", "%29": ")", "%2A": "*", "%2C": ",", "%3B": ";", "%3D": "=", "%7E": "~",
}


def file_uri(path: Column) -> Column:
    """Percent-encoded URI of a file path as listed by Spark (spaces and
    non-ASCII letters escaped), the form lineage columns record."""
    encoded = F.regexp_replace(F.url_encode(path), r"\+", "%20")
    encoded = F.regexp_replace(encoded, "%2B", "+")
    for code, char in _URI_PATH_KEEP.items():
        encoded = F.regexp_replace(encoded, code, char)
    return encoded
