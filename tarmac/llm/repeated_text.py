"""Removal of passages that repeat anywhere in a corpus, by suffix arrays.

A suffix array of a whole corpus fits no machine, so suffixes are first dealt out by
content: a window of ``length`` bytes goes where the smallest hash of its 16-byte
pieces sends it, and equal windows always meet. Neighbouring windows with the same
smallest piece form a zone and travel as one snippet. Zones with equal text are settled
by their hashes; for the others a task sorts the suffixes of a group of snippets and
takes the longest previous factor of each from the smaller positions next to it in
suffix order: one as long as a window marks a later copy.

A piece of common boilerplate can gather more different snippets than a task should sort.
Such zones are halved by how far their windows reach to the left of the piece, and dealt
out anew by the longer text that the windows of a half have in common, until every group is
small. Equal windows always fall into the same half, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, map_rows, stored

PIECE = 16
RANGES = "array<struct<a:int,b:int>>"
FOUND = f"key long, content long, later {RANGES}, every {RANGES}"


def _u64(data: bytes, count: int, order: str) -> np.ndarray:
    """The 8 bytes at each of the first ``count`` positions as a number."""
    return np.ndarray(count, dtype=f"{order}u8", buffer=data, strides=(1,)).astype(np.uint64)


def piece_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every 16-byte piece of ``data``."""
    count = len(data) - PIECE + 1
    hashes = _u64(data, count, "<") * np.uint64(0x9E3779B185EBCA87)
    hashes ^= hashes >> np.uint64(31)
    hashes += _u64(data[8:], count, "<")
    hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _digest(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(data, seed) - (1 << 63)


def zones(text: bytes, length: int, step: int = 1 << 21) -> Iterator[tuple[int, int, int, int]]:
    """``start, stop, key, content`` of every zone; its windows start at ``start <= s < stop``."""
    for begin in range(0, len(text) - length + 1, step):
        data = text[begin:begin + step + length - 1]
        hashes = piece_hashes(data)
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        width, size = length - PIECE + 1, 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if width > size:
            least = np.minimum(least[:size - width], least[width - size:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(at)]
        keys = hashes.view(np.int64)[at[edges[:-1]]].tolist()
        for a, b, key in zip(edges, edges[1:], keys):
            yield begin + a, begin + b, key, _digest(data[a:b - 1 + length])


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted ``keys``, where the run of equal keys around each one begins."""
    new = np.diff(keys, prepend=keys[:1]) != 0
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_ranks(data: bytes, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes (8 or more), by prefix doubling.

    A rank is the number of smaller suffixes. Suffixes that no other one equals so far
    have their final rank, and only the rest are sorted again.
    """
    keys, known = _u64(data + bytes(8), len(data), ">"), 8
    rank, tied = np.zeros(len(data), dtype=np.int64), np.arange(len(data))
    while True:
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        starts, old = _group_starts(keys), rank[tied]
        rank[tied] = old + starts - _group_starts(old)
        edges = np.append(np.diff(starts) != 0, True)  # the last of each run
        tied = tied[~edges | (starts != np.arange(len(starts)))]
        if known >= depth or not len(tied):
            return rank
        step = min(known, depth - known)
        after = np.where(tied + step < len(rank), rank[np.minimum(tied + step, len(rank) - 1)] + 1, 0)
        keys, known = rank[tied] * (len(rank) + 1) + after, known + step


def previous_factors(ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``starts`` have an earlier match of full depth, and which have any.

    ``starts`` ascend. In suffix order, suffixes alike to full depth stand together by
    position, so the previous smaller position is the one before, and the next smaller
    one is never as long a match.
    """
    order = np.argsort(ranks[starts], kind="stable")
    alike = np.diff(ranks[starts][order]) == 0
    later, every = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    later[order[1:][alike]] = True
    every[order[1:][alike]] = every[order[:-1][alike]] = True
    return later, every


def _ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return [{"a": a, "b": b} for a, b in zip(edges[::2], edges[1::2])]


def _match(length: int, most: int = 1 << 17):
    """Compare the snippets of whole groups, about ``most`` bytes at a time, which fit a processor's cache."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(s) for _, _, s in rows])
        begins, windows = np.cumsum(sizes) - sizes, sizes - length + 1
        starts = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, windows)])
        later, every = previous_factors(suffix_ranks(b"".join(s for _, _, s in rows), length), starts)
        cuts = np.cumsum(windows)[:-1]
        return pa.RecordBatch.from_pylist(
            [{"key": k, "content": c, "later": _ranges(a), "every": _ranges(b)}
             for (k, c, _), a, b in zip(rows, np.split(later, cuts), np.split(every, cuts))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "snippet"))):
                if size >= most and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield solve(rows)

    return run


def _repeated(found: DataFrame, purpose: str) -> DataFrame:
    """Zones whose key occurs again; ``mixed`` tells whether the texts of the key differ."""
    keys = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                           F.max("content").alias("high")).where("n > 1").select(
        "key", (F.col("low") != F.col("high")).alias("mixed")), f"{purpose}-keys")
    return stored(found.join(keys, "key"), purpose)


def _crowds(found: DataFrame, crowd: int) -> DataFrame:
    """Keys with more than ``crowd`` different texts."""
    kinds = found.where("mixed").select("key", "content").distinct().groupBy("key").count()
    return stored(kinds.where(F.col("count") > crowd).select("key"), "crowded-keys")


def _with_snippets(rows: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Zones with the bytes that their windows cover."""
    wanted = found.groupBy("id").agg(F.collect_list(F.struct("key", "content", "start", "stop")).alias("zones"))
    zone = F.col("z")
    return rows.join(wanted, "id").select("id", F.col("text").cast("binary").alias("text"), F.explode("zones").alias("z")).select(
        "id", "z.*", F.substring("text", zone["start"] + 1, zone["stop"] - zone["start"] + length - 1).alias("snippet"))


def halves(start: int, stop: int, at: int, left: int, right: int, snippet: bytes, length: int) -> list[dict]:
    """Split a zone whose windows all hold the piece at ``at``, ``left`` bytes before and ``right`` after it.

    Windows that reach at least half of the open bytes further to the left form one
    part; the others reach further to the right. The key of a part is the text that its
    windows are now known to share.
    """
    reach = left + (length - PIECE - left - right + 1) // 2
    edge = at - reach + 1
    parts = []
    for a, b, l, r in ((start, min(stop, edge), reach, right), (max(start, edge), stop, left, length - PIECE - reach + 1)):
        if a < b:
            text = snippet[a - start:b - 1 + length - start]
            parts.append({"start": a, "stop": b, "at": at, "left": l, "right": r, "snippet": text, "content": _digest(text),
                          "key": _digest(snippet[at - l - start:at + PIECE + r - start], l)})
    return parts


def _thin_out(rows: DataFrame, found: DataFrame, length: int, crowd: int) -> DataFrame:
    """``found`` with crowded zones halved until no key has more than ``crowd`` different texts."""
    columns = ["id", "start", "stop", "key", "content", "mixed"]
    part = "start int, stop int, at int, left int, right int, snippet binary, content long, key long"

    def locate(batch: pa.RecordBatch) -> dict:
        kept = {c: batch.column(c) for c in ("id", "start", "stop", "snippet")}
        first = [int(np.argmax(piece_hashes(s).view(np.int64) == k))
                 for s, k in zip(batch.column("snippet").to_pylist(), batch.column("key").to_pylist())]
        return {**kept, "at": [s + f for s, f in zip(batch.column("start").to_pylist(), first)],
                "left": [0] * len(first), "right": [0] * len(first)}

    def halve(batch: pa.RecordBatch) -> dict:
        zone = (batch.column(c).to_pylist() for c in ("start", "stop", "at", "left", "right", "snippet"))
        return {"id": batch.column("id"), "parts": [halves(*z, length) for z in zip(*zone)]}

    crowds = _crowds(found, crowd)
    if crowds.isEmpty():
        return found
    thin = found.join(crowds, "key", "left_anti").select(columns)
    dense = map_rows(_with_snippets(rows, found.join(crowds, "key"), length), locate,
                     "id long, start int, stop int, snippet binary, at int, left int, right int")
    while not crowds.isEmpty():
        parts = stored(map_rows(dense, halve, f"id long, parts array<struct<{part}>>").select(
            "id", F.inline("parts")), "halved-zones")
        parts = _repeated(parts, "repeated-halves")
        crowds = _crowds(parts, crowd)
        thin = thin.unionByName(parts.join(crowds, "key", "left_anti").select(columns))
        dense = parts.join(crowds, "key")
    return thin


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 400,
                   keep_first: bool = True, crowd: int = 1000) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start more than once in the corpus.

    Returns ``id, spans`` for documents with such ranges. With ``keep_first`` the copy
    with the smallest id and position is left out. Strings never cross documents; null
    and shorter texts have none; rows without an id are not compared. A task sorts at most
    ``crowd`` different snippets that share a piece; larger groups are split first.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def cut(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "zones": [
            [dict(zip(("start", "stop", "key", "content"), z)) for z in zones(t or b"", length)]
            for t in bytes_column(batch, "text")]}

    every = stored(map_rows(rows, cut, "id long, zones array<struct<start:int,stop:int,key:long,content:long>>").select(
        "id", F.inline("zones")), "zones")
    repeats = _thin_out(rows, _repeated(every, "repeated-zones"), length, crowd)

    contents = stored(repeats.groupBy("key", "content", "mixed").agg(
        F.min(F.struct("id", "start", "stop")).alias("first"), F.count(F.lit(1)).alias("n")), "zone-contents")
    mixed = contents.where("mixed").select("key", "content", "first.*")
    found = _with_snippets(rows, mixed, length).repartition("key").sortWithinPartitions("key", "id", "start").select(
        "key", "content", "snippet").mapInArrow(_match(length), FOUND)
    known = stored(contents.join(found, ["key", "content"], "left").where("n > 1 or size(every) > 0").drop("mixed"), "matches")

    whole = F.array(F.struct(F.lit(0).alias("a"), (F.col("stop") - F.col("start")).alias("b")))
    is_first = F.struct("id", "start", "stop") == F.col("first")
    ranges = F.when(is_first, F.coalesce("later", F.array().cast(RANGES))).otherwise(whole) if keep_first else (
        F.when(F.col("n") > 1, whole).otherwise(F.col("every")))
    marks = repeats.join(known, ["key", "content"]).select("id", "start", F.inline(ranges))
    span = F.struct((F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + length - 1).alias("stop"))
    return marks.groupBy("id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every document without its repeated byte ranges: ``id, n_bytes, removed, kept``.

    ``removed`` lists the maximal ranges taken out, ``kept`` holds the remaining bytes
    joined together. A null text counts as empty. An empty table gives an empty result.
    """
    spans = stored(repeated_spans(docs, id_col, text_col, **options), "repeated-spans")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batch: pa.RecordBatch) -> dict:
        removed, kept = [], []
        for text, spans in zip(bytes_column(batch, "text"), batch.column("spans").to_pylist()):
            runs: list[dict] = []
            for s in spans or ():
                if runs and s["start"] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], s["stop"])
                else:
                    runs.append(s)
            edges = [0, *(x for r in runs for x in (r["start"], r["stop"])), len(text)]
            removed.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return {"id": batch.column("id"), "n_bytes": [len(t) for t in bytes_column(batch, "text")],
                "removed": removed, "kept": kept}

    return map_rows(rows.join(spans, "id", "left"), cut,
                    "id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
