"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in few bits must agree, up to a bit or so, in one of their
halves. Every fingerprint is therefore filed under each of its halves and under the
small Hamming ball around them; fingerprints that meet under a key are compared in
full. A key's members are linked by a spanning forest, never by all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, map_rows, stored
from tarmac.llm.components import components

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    line, hash64 = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle - 1:]) if len(words) > shingle else [(0, ends[-1])]
    hashes = np.array([hash64(line[a:b - 1], HASH_SEED) for a, b in spans], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, print``: the 64-bit fingerprint of every whole text."""
    return map_rows(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
        lambda batch: {"id": batch.column("id"),
                       "print": [fingerprint(t, shingle) for t in bytes_column(batch, "text")]},
        "id long, print long")


def _ball(width: int, radius: int) -> list[int]:
    """All masks of up to ``radius`` bits in a word of ``width`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _filed(prints: DataFrame, parts: list[tuple[int, int]], radius: int, prefix: list[str]) -> DataFrame:
    """File fingerprints under each part (lowest bit, width) and the ball around it.

    Of two different part values only the one that is smaller reaches for the
    other, which halves the ball and still lets every close pair meet.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(low).alias("low"), F.lit((1 << width) - 1).alias("all"),
                               F.lit(m).cast("long").alias("mask"))
                      for i, (low, width) in enumerate(parts) for m in _ball(width, radius)])
    own = F.expr("shiftrightunsigned(print, m.low)").bitwiseAND(F.col("m.all"))
    key = own.bitwiseXOR(F.col("m.mask"))
    return prints.withColumn("m", F.explode(masks)).where(key >= own).select(
        *prefix, F.col("m.part").alias("part"), key.alias("key"), "id", "print")


def _spanning_links(max_bits: int):
    """Link the members of each key that differ in at most ``max_bits`` bits."""

    def bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b).view(np.uint64))

    def forest(ids: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = np.arange(len(ids))
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                near = bits(prints[left], prints[at]) <= max_bits
                if near.any():
                    found, left = left[near], left[~near]
                    yield np.full(len(found), ids[at]), ids[found]
                    queue.extend(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches):
            rows = rest if batch is None else np.stack([batch.column(c).to_numpy() for c in ("bucket", "id", "print")])
            if rows is None:
                return
            if batch is not None and rest is not None:
                rows = np.concatenate([rest, rows], axis=1)
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1))
            if batch is not None:  # the last key may go on in the next batch
                rest, rows, starts = rows[:, starts[-1]:], rows[:, :starts[-1]], starts[:-1]
            sizes = np.diff(starts, append=rows.shape[1])
            pairs = starts[sizes == 2]
            close = pairs[bits(rows[2][pairs], rows[2][pairs + 1]) <= max_bits]
            out = [(rows[1][close], rows[1][close + 1])]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                out.extend(forest(rows[1][s:s + n], rows[2][s:s + n]))
            a, b = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _links(filed: DataFrame, max_bits: int, *key: str) -> DataFrame:
    keyed = filed.select(F.xxhash64(*key).alias("bucket"), "id", F.col("print"))
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _spanning_links(max_bits), "a long, b long")


def close_prints(prints: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints up to ``max_bits`` bits apart.

    Members of a key with more than ``crowd`` fingerprints are filed again under
    both quarters of the other half, which bounds what can meet in one place.
    """
    halves = [(0, 32), (32, 32)]
    filed = _filed(prints, halves, max_bits // 2, [])
    crowded = stored(filed.groupBy("part", "key").count().where(F.col("count") > crowd).drop("count"), "crowded")
    if crowded.isEmpty():
        return _links(filed, max_bits, "part", "key")
    links = _links(filed.join(crowded, ["part", "key"], "left_anti"), max_bits, "part", "key")
    again = filed.join(crowded, ["part", "key"]).select(F.col("part").alias("half"), F.col("key").alias("outer"), "id", "print")
    for half, (low, _) in enumerate(reversed(halves)):
        quarters = _filed(again.where(F.col("half") == half), [(low, 16), (low + 16, 16)], max_bits // 2, ["half", "outer"])
        links = links.unionByName(_links(quarters, max_bits, "half", "outer", "part", "key"))
    return links


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                *, shingle: int = 3, max_bits: int = 3, crowd: int = 20_000) -> DataFrame:
    """The near-duplicate group of every document: ``id, print, component``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the smallest id reachable over links. A text without
    words (or null) has fingerprint 0 and is linked like any other. Rows with a
    null id get a null component; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "prints")
    distinct = stored(rows.where("id is not null").groupBy("print").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct-prints")
    groups = components(close_prints(distinct.select("id", "print"), max_bits, crowd))
    # Only prints that stand for several documents need a look-up.
    several = distinct.join(groups, distinct["id"] == groups["node"], "left").where("n > 1 or node is not null").select(
        "print", F.coalesce("component", "id").alias("component"))
    several = stored(several, "print-groups")
    return rows.join(several, "print", "left").select(
        "id", "print", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def print_text(column: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    copies = near_groups(docs, id_col, text_col, **options).where("id != component").select(F.col("id").alias(id_col))
    return docs.join(copies, id_col, "left_anti")
