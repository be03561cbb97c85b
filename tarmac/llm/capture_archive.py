"""Web archives (WARC) and their capture index.

Pages are written as one WARC record each; a payload seen before becomes a
revisit that refers to the first page with it. Reading an archive gives a run of
captures sorted by URL key and time. A loser tree merges the runs of all archives
into one globally ordered index.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RUN = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
       "url_key string, captured string, archive string, offset long, place int")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # base 32 as conv() writes it
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # base 32 of RFC 4648
    quads = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), digits, letters)


def write_archives(pages: DataFrame, folder: str, *, crawled: str, least_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a WARC record per row of ``pages`` into new files in ``folder``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the smallest
    id is stored as a response and the others revisit it. A null page has an empty
    payload, a null URL is left out, and a null id neither refers nor is referred to.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html"))
    prints = stored(rows.where((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()).select(
        "id", F.sha2(F.col("html").cast("binary"), 256).alias("print")), "payload-prints")
    first = stored(prints.groupBy("print").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").drop("last"), "repeated-payloads")
    revisits = stored(prints.join(first, "print").where("id > first").select("id", "first").distinct(), "revisits")

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(BREAK))

    again = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), field("Content-Type", "text/html; charset=utf-8"),
                    field("Content-Length", F.col("bytes").cast("string")), F.lit(BREAK))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("id"))), field("WARC-Date", crawled),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        F.when(again, F.concat(field("WARC-Refers-To", urn(F.col("first"))), field("WARC-Profile", PROFILE))).otherwise(""),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit(BREAK), block)
    # The text sink puts the two line breaks that end a record after each row.
    rows.join(revisits, "id", "left").select(record.alias("value")).write.option("lineSep", BREAK * 2).option(
        "maxRecordsPerFile", 5000).text(folder)


def url_key(url: str) -> str:
    """Host parts in reverse order, then path and query: pages of a site sort together."""
    parts = urlsplit(url)
    host = (parts.netloc.rpartition("@")[2]).lower().removeprefix("www.")
    name, _, port = host.partition(":")
    key = ",".join(reversed(name.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return key + (f"?{parts.query}" if parts.query else "")


def _page(urn: bytes | None) -> int | None:
    number = (urn or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(number) if number else None


def _records(archive: str, data: bytes) -> Iterator[dict]:
    """Every record of an archive; a payload that does not match its digest is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:])
        start, size = end + 4, int(head[b"Content-Length"])
        http = data.index(b"\r\n\r\n", start)
        kind, digest = head[b"WARC-Type"].decode(), head[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
        length = int(dict(x.split(b": ", 1) for x in data[start:http].split(b"\r\n")[1:])[b"Content-Length"])
        if kind == "response":
            payload = data[http + 4:start + size]
            if len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload at byte {at} of {archive}")
        yield {"page_id": _page(head[b"WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
               "record_type": kind, "refers_to": _page(head.get(b"WARC-Refers-To")),
               "url_key": url_key(head[b"WARC-Target-URI"].decode()) if b"WARC-Target-URI" in head else "",
               "captured": head[b"WARC-Date"].decode(), "archive": archive, "offset": at}
        at = start + size + 4


def order_key(row: dict) -> tuple:
    return row["url_key"], row["captured"], row["page_id"] if row["page_id"] is not None else -1


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of each archive as a sorted run; ``place`` is the position in the run."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RUN))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(_records(path.as_py(), content.as_py()), key=order_key)
                yield pa.RecordBatch.from_pylist([r | {"place": i} for i, r in enumerate(run)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(read, RUN)


class LoserTree:
    """Merge sorted runs: inner nodes keep the loser of each match, the winner moves on."""

    def __init__(self, runs: list[list]):
        self.runs, self.at = runs, [0] * len(runs)
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        winners = [*[-1] * self.size, *range(self.size)]
        self.losers = [-1] * self.size
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.before(a, b) else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def head(self, run: int):
        return self.runs[run][self.at[run]] if run < len(self.runs) and self.at[run] < len(self.runs[run]) else None

    def before(self, a: int, b: int) -> bool:
        x, y = self.head(a), self.head(b)
        return x is not None and (y is None or (x, a) <= (y, b))

    def __iter__(self):
        while (head := self.head(self.winner)) is not None:
            yield head
            run = self.winner
            self.at[run] += 1
            node = (run + self.size) // 2
            while node:
                if self.before(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def merge_runs(runs: DataFrame) -> DataFrame:
    """One index over all runs, ordered by URL key, time and page across its partitions.

    Each task takes a range of keys from every run. Ranges cover the page number too,
    so a URL captured very often is spread over several of them.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        rows = pa.Table.from_batches(got).combine_chunks()
        keys = list(zip(rows["url_key"].to_pylist(), rows["captured"].to_pylist(),
                        rows["page_id"].fill_null(-1).to_pylist(), range(len(rows))))
        archives = rows["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(archives, prepend=-1)).tolist()
        merged = LoserTree([keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])])
        yield from rows.take(pa.array([k[3] for k in merged])).drop_columns(["place"]).to_batches(10_000)

    ranged = runs.repartitionByRange("url_key", "captured", F.coalesce("page_id", F.lit(-1)))
    return ranged.sortWithinPartitions("archive", "place").mapInArrow(merge, RUN.removesuffix(", place int"))


def capture_index(pages: DataFrame, folder: str, *, crawled: str, **options) -> DataFrame:
    """Archive ``pages`` under ``folder``, read the archives back and merge their captures.

    An empty table gives an empty index.
    """
    write_archives(pages, folder, crawled=crawled, **options)
    return merge_runs(stored(capture_runs(pages.sparkSession, folder), "capture-runs"))
