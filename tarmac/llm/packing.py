"""Packing documents into training sequences of a fixed length.

Texts become token ids, and only documents longer than a sequence are cut. Each task
then packs the pieces dealt to it online: a piece goes to the open sequence that it
fills best, and of a fixed number of open sequences the fullest closes first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tarmac.llm.common import bytes_column, map_rows


LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class _WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, worked out when first asked for."""

    MOST = 1_000_000  # words remembered at a time

    def __init__(self, tokenizer):
        self.encode, self.model = tokenizer.encode, tokenizer.model
        # What the model sees of each letter.
        self.letters = {ord(c): "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(c))) for c in map(chr, range(256)) if LATIN.match(c)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        text = word.decode()
        if len(text) > 1 and text[-1] in ".,;:!?" and text[:-1].isalpha():
            # Letters and the mark after them are separate tokens, so most words are worked out once.
            found = self[word[:-1].lower()] + self[word[-1:]]
        elif LATIN.fullmatch(text):  # plain words go straight to the model, which is three times as fast
            ids = [t.id for t in self.model.tokenize(text.translate(self.letters))]
            found = np.array(ids, "<u4").tobytes()
        else:
            found = np.array(self.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 *, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every whole text, cut only where it exceeds ``capacity``.

    ``tokenizer`` is a file of the ``tokenizers`` library whose model lower-cases texts,
    drops white space and splits words where letters end, so that words can be encoded
    one by one. ``end_id``
    ends each document. Returns ``id, piece, start, length, ids``: pieces of a document
    are numbered from 0, ``start`` counts the ids before it, and ``ids`` holds them as
    little-endian 32-bit numbers. A null text is an empty one, which still has its end.
    """
    # Workers keep a broadcast value from task to task, and with it the words they know.
    shared = docs.sparkSession.sparkContext.broadcast({"file": Path(tokenizer).read_text(encoding="utf-8")})
    end = np.array([end_id], "<u4").tobytes()

    def rows(batch: pa.RecordBatch) -> dict:
        state = shared.value
        if "words" not in state:
            from tokenizers import Tokenizer
            state["words"] = _WordIds(Tokenizer.from_str(state["file"]))
        find = state["words"].__getitem__
        out = defaultdict(list)
        for key, text in zip(batch.column("id").to_pylist(), bytes_column(batch, "text")):
            ids = b"".join(map(find, (text or b"").split())) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                for name, value in zip(("id", "piece", "start", "length", "ids"),
                                       (key, piece, at // 4, len(part) // 4, part)):
                    out[name].append(value)
        return out

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(texts, rows, "id long, piece int, start long, length long, ids binary")


# Pieces placed in order of size; a few times the number of open sequences.
TOGETHER = 4096


class OpenSequences:
    """A bounded number of sequences that still take pieces, found by their free space.

    Bit ``f`` of ``spaces`` is set while some open sequence has ``f`` places free.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.spaces, self.by_space = 0, defaultdict(list)
        self.n_open = self.n_made = 0

    def _take(self, space: int) -> int:
        at = self.by_space[space]
        if len(at) == 1:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return at.pop()

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where a piece goes."""
        if length > self.capacity:
            raise ValueError(f"a piece of {length} exceeds the capacity of {self.capacity}")
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.n_made
            self.n_made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, *, capacity: int, most_open: int = 1024) -> DataFrame:
    """``pieces`` with the sequence each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` needs a column ``length``; others are carried along, and columns named
    like the two new ones are replaced. Pieces in one sequence leave no gaps. They are
    dealt to tasks by hash and taken in its order, so a repeated task packs them alike. Of
    every few thousand that arrive together, the largest are placed first, since small
    ones then fill what is left.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences = TaskContext.get().partitionId(), OpenSequences(capacity, most_open)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            places = np.empty((2, len(lengths)), np.int64)
            for start in range(0, len(lengths), TOGETHER):
                for i in start + np.argsort(-lengths[start:start + TOGETHER], kind="stable"):
                    places[:, i] = sequences.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((task << 40) + places[0]), pa.array(places[1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64(*pieces.columns)
    return pieces.repartition(order).sortWithinPartitions(order, *pieces.columns).mapInArrow(run, schema)
