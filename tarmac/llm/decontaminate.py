"""Benchmark decontamination by exact n-gram windows.

Test items become windows of consecutive words. The windows travel to every task
in parts of bounded size; each part scans whole documents, and hashed hits are
verified word by word.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import WORD_BYTES, bytes_column, map_rows, words_of

SPANS = "array<struct<start:int,stop:int>>"
MIX = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # masks for 0 to 8 bytes
LONG_WORD = 32  # bytes; longer words are rare and hashed one by one


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop; ``data`` has blanks for all other bytes."""
    blank = np.frombuffer(b" " + data + b" ", dtype=np.uint8) == 0x20
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    pieces = np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    hashes, left, words = np.zeros(len(starts), dtype=np.uint64), stops - starts, np.arange(len(starts))
    for done in range(0, LONG_WORD, 8):
        piece = pieces[starts[words] + done] & FIRST_BYTES[np.minimum(left, 8)]
        mixed = (hashes[words] ^ piece) * MIX + np.uint64(1)
        hashes[words] = mixed ^ (mixed >> np.uint64(29))
        words, left = words[left > 8], left[left > 8] - 8
    for i in words.tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:stops[i]])
    return hashes * MIX


class Windows:
    """A hash set of item windows.

    ``owners`` tells the items of each window by its words. ``hashes`` holds the sorted
    window hashes per number of words, ``marks`` their first bits, which most document
    windows fail to match.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.owners: dict[bytes, set[str]] = {}
        kinds: dict[int, set[bytes]] = {}
        for item, text in items:
            words = words_of(text)
            length = min(size, len(words))
            for i in range(len(words) - length + 1) if length else ():
                window = b" ".join(words[i:i + length])
                self.owners.setdefault(window, set()).add(item)
                kinds.setdefault(length, set()).add(window)
        self.hashes, self.marks = {}, {}
        for length, windows in kinds.items():
            data = b" ".join(windows)
            every = dict(self.rolled(word_hashes(data, *word_edges(data)), {length}))[length]
            self.hashes[length] = np.unique(every[::length])
            bits = 4 + len(windows).bit_length()
            self.marks[length] = np.zeros(1 << bits, dtype=bool)
            self.marks[length][self.hashes[length] >> np.uint64(64 - bits)] = True

    @staticmethod
    def rolled(words: np.ndarray, lengths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The hashes of all windows of each of ``lengths`` words."""
        out = words
        for n in range(1, min(max(lengths, default=0), len(words)) + 1):
            if n > 1:
                out = out[:-1] * MIX + words[n - 1:]
            if n in lengths:
                yield n, out

    def find(self, texts: list[bytes | None]) -> tuple[list[np.ndarray], list[set[str]]]:
        """Which words of each text lie in an item's window, and the items found."""
        data = b" ".join(t or b"" for t in texts).translate(WORD_BYTES)
        sizes = np.array([len(t or b"") + 1 for t in texts])
        starts, stops = word_edges(data)
        firsts = np.searchsorted(starts, np.cumsum(sizes) - sizes)
        ends = np.append(firsts[1:], len(starts))
        hit, items = np.zeros(len(starts), dtype=bool), [set() for _ in texts]
        for length, hashes in self.rolled(word_hashes(data, starts, stops), self.hashes.keys()):
            marks, known = self.marks[length], self.hashes[length]
            at = np.flatnonzero(marks[hashes >> np.uint64(65 - len(marks).bit_length())])
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            owner = np.searchsorted(firsts, at, side="right") - 1
            inside = at + length <= ends[owner]  # windows do not cross texts
            for i, text in zip(at[inside].tolist(), owner[inside].tolist()):
                if owners := self.owners.get(b" ".join(data[starts[i]:stops[i + length - 1]].split())):
                    hit[i:i + length] = True
                    items[text] |= owners
        return np.split(hit, firsts[1:]), items


def _scanned(windows: Windows, texts: list[bytes | None], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, set[str]]]:
    """``Windows.find`` for each text, about ``most`` bytes at a time."""
    upto = np.cumsum([len(t or b"") for t in texts]) // most
    edges = [*np.flatnonzero(np.diff(upto, prepend=-1)).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        yield from zip(*windows.find(texts[a:b]))


def _parts(items: DataFrame, most_bytes: int) -> list[list[tuple[str, bytes]]]:
    """The items in parts of about ``most_bytes``, so that each is safe to send to every task."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // most_bytes)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return [[(r.item, r.text.encode()) for r in items.where(part == i).toLocalIterator()] for i in range(n)]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               *, window: int = 10, most_bytes: int = 16_000_000) -> DataFrame:
    """Where windows of test items occur in documents.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one. Returns one row per input row: ``id, text, n_words, spans`` (word ranges
    inside found windows, merged, from 0) and ``items`` (sorted ids as text).

    Null and empty texts have no words. Items without an id or words are never
    found; items repeating an id count once. An empty side gives no hits.
    """
    known = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    kind = out.schema["id"].dataType.simpleString()
    for part in _parts(known, most_bytes) or [[]]:
        windows = Windows(part, window)  # travels with the task code

        def scan(batch: pa.RecordBatch, windows=windows) -> dict:
            n_words, spans, found = [], [], []
            scanned = _scanned(windows, bytes_column(batch, "text"))
            for (hit, items), old, seen in zip(scanned, batch.column("spans").to_pylist(), batch.column("items").to_pylist()):
                for s in old:
                    hit[s["start"]:s["stop"]] = True
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
                n_words.append(len(hit))
                spans.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])])
                found.append(sorted(items.union(seen)))
            return {"id": batch.column("id"), "text": batch.column("text"), "n_words": n_words,
                    "spans": spans, "items": found}

        out = map_rows(out, scan, f"id {kind}, text string, n_words long, spans {SPANS}, items array<string>")
    return out


def cut_spans(found: DataFrame) -> DataFrame:
    """``id, text`` without the words that lie in found windows; other bytes stay as they are."""

    def cut(text: bytes | None, spans: list[dict]) -> str | None:
        if not spans:
            return None if text is None else text.decode()
        blank = np.frombuffer(text.translate(WORD_BYTES), dtype=np.uint8) == 0x20
        edges = np.flatnonzero(np.diff(~blank, prepend=False, append=False))
        keep = np.ones(len(text), dtype=bool)
        for s in spans:
            keep[edges[2 * s["start"]]:edges[2 * s["stop"] - 1]] = False
        return np.frombuffer(text, dtype=np.uint8)[keep].tobytes().decode()

    kind = found.schema["id"].dataType.simpleString()
    return map_rows(found, lambda b: {"id": b.column("id"), "text": [
        cut(t, s) for t, s in zip(bytes_column(b, "text"), b.column("spans").to_pylist())]}, f"id {kind}, text string")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents in which any window of a test item occurs."""
    found = find_items(docs, items, id_col, text_col, **options).where(F.size("items") > 0)
    return docs.join(found.select(F.col("id").alias(id_col)), id_col, "left_anti")
