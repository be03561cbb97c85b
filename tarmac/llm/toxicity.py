"""Toxicity from the nearest labelled examples.

Documents are compared with labelled examples by the cosine of their TF-IDF
vectors over every word of the examples. Document frequencies come from the whole
corpus; words that are more frequent in one class weigh more. A block-max inverted
index finds the exact nearest examples; their distance-weighted votes, calibrated
on the examples themselves, are the score, and the neighbours are its evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, fit_logistic, labelled_sample, logistic, map_rows, words_of

BLOCK = 64  # examples
LONG_LIST = 20  # terms in more than one of so many examples have long lists
TEXTS_AT_ONCE = 100
MARGIN = 1e-5  # above the rounding error of rough scores


def class_weights(toxic: np.ndarray, total: np.ndarray, n_toxic: float, n_clean: float, prior: float = 5.0) -> np.ndarray:
    """How much each term tells the classes apart; never zero, so that every term counts.

    ``toxic`` of the ``total`` examples with a term are toxic. ``prior`` examples
    that follow the overall share keep rare terms from weighing much by chance.
    """
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    in_toxic = (toxic + prior * share) / (n_toxic + prior)
    in_clean = (total - toxic + prior * (1 - share)) / (n_clean + prior)
    return 0.1 + np.log(in_toxic / in_clean) ** 2


class Lists:
    """Rows of numbered entries with a value each, stored end to end."""

    def __init__(self, rows: np.ndarray, entries: np.ndarray, values: np.ndarray, n_rows: int):
        order = np.lexsort((entries, rows))
        self.entries, self.values = entries[order].astype(np.int32), values[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))])

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` stand, and which of ``rows`` each belongs to."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return np.arange(len(owner)) + (self.starts[rows] - np.cumsum(sizes) + sizes)[owner], owner

    def add_up(self, rows: np.ndarray, factors: np.ndarray, size: int) -> np.ndarray:
        """Sum of the values times their row's factor, per entry."""
        at, owner = self.of(rows)
        return np.bincount(self.entries[at], weights=self.values[at] * factors[owner], minlength=size)


class Neighbours:
    """Exact cosine search over labelled examples.

    ``vocabulary`` and ``weights`` describe the terms. Entry i of ``owners, terms,
    counts`` says how often a term occurs in an example; ``shares`` are the
    examples' weights in the calibration.
    """

    def __init__(self, vocabulary: list[bytes], weights: np.ndarray, ids: list, labels: np.ndarray, shares: np.ndarray,
                 owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int = 15):
        self.number = {t: i for i, t in enumerate(vocabulary)}
        self.weights, self.k, self.size = weights, k, len(ids)
        values = (1 + np.log(counts)) * weights[terms]
        values = values / np.sqrt(np.bincount(owners, weights=values**2, minlength=self.size))[owners]

        # Examples with the same strongest term stand together, which keeps the blocks' bounds tight.
        strongest = np.full(self.size, len(vocabulary))
        by_value = np.argsort(values, kind="stable")
        strongest[owners[by_value]] = terms[by_value]
        order = np.argsort(strongest, kind="stable")
        place = np.argsort(order)[owners]
        self.ids, self.labels = [ids[i] for i in order], labels[order]
        self.examples = Lists(place, terms, values, self.size)
        self.postings = Lists(terms, place, values, len(vocabulary))

        # Long lists are kept as a table beside the highest value of each block.
        self.n_blocks = -(-self.size // BLOCK)
        frequent = np.flatnonzero(np.diff(self.postings.starts) * LONG_LIST > self.size)
        self.place = np.full(len(vocabulary), -1)
        self.place[frequent] = np.arange(len(frequent))
        self.common = np.zeros((len(frequent), self.n_blocks * BLOCK), dtype=np.float32)
        at, owner = self.postings.of(frequent)
        self.common[owner, self.postings.entries[at]] = self.postings.values[at]
        self.most = self.common.reshape(len(frequent), self.n_blocks, BLOCK).max(axis=2, initial=0)
        self.query = np.zeros(len(vocabulary))  # the text being compared; all zero in between

        # Examples without any term say how likely such documents are toxic.
        shares, bare = shares[order], strongest[order] == len(vocabulary)
        self.bare = float(np.average(self.labels[bare], weights=shares[bare])) if bare.any() else 0.0
        self.curve = np.array([0.0, 1.0])
        rows = np.flatnonzero(~bare)
        if len(set(self.labels[rows])) == 2:
            votes = [self.vote(near) for part in np.split(rows, range(TEXTS_AT_ONCE, len(rows), TEXTS_AT_ONCE))
                     for near in self.nearest([self.example(i) for i in part], skip=part.tolist())]
            self.curve = fit_logistic(np.array(votes)[:, None], self.labels[rows], shares[rows])
        elif len(rows):
            self.curve = np.array([6.0 * (2 * self.labels[rows][0] - 1), 0.0])

    def example(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.examples.starts[i], self.examples.starts[i + 1])
        return self.examples.entries[part], self.examples.values[part]

    def vector(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's known terms and their normalised weights."""
        found = np.fromiter(map(self.number.get, words_of(text), repeat(-1)), dtype=int)
        terms, counts = np.unique(found[found >= 0], return_counts=True)
        values = (1 + np.log(counts)) * self.weights[terms]
        return terms, values / np.sqrt(values @ values) if len(terms) else values

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], skip: list[int] | None = None) -> list[list[tuple[float, int]]]:
        """For each vector the ``k`` most similar examples that share a term, as (cosine, position).

        Terms with short lists are added up over all examples. What terms with long
        lists can add is bounded per block of examples, and a block is compared only
        with vectors for which it may hold one of the ``k`` best.
        """
        scores = np.zeros((len(vectors), self.n_blocks * BLOCK), dtype=np.float32)
        common = np.zeros((len(vectors), len(self.common)), dtype=np.float32)
        for row, (terms, values) in enumerate(vectors):
            place = self.place[terms]
            scores[row, :self.size] = self.postings.add_up(terms[place < 0], values[place < 0], self.size)
            common[row, place[place >= 0]] = values[place >= 0]
        if skip:
            scores[np.arange(len(skip)), skip] = -9
        least = self.kth_best(scores)
        bounds = scores.reshape(len(vectors), self.n_blocks, BLOCK).max(axis=2) + common @ self.most
        for block in range(self.n_blocks):
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            rows = np.flatnonzero(bounds[:, block] >= least - MARGIN)
            scores[rows, part] += common[rows] @ self.common[:, part]
        return list(map(self.best, vectors, scores, self.kth_best(scores)))

    def kth_best(self, scores: np.ndarray) -> np.ndarray:
        return np.partition(scores, -self.k, axis=1)[:, -self.k] if self.size > self.k else np.zeros(len(scores))

    def best(self, vector: tuple[np.ndarray, np.ndarray], scores: np.ndarray, least: float) -> list[tuple[float, int]]:
        """The ``k`` best of those whose rough score comes near ``least``, by their cosine in full precision."""
        near = np.flatnonzero((scores > 0) & (scores >= least - MARGIN))
        at, owner = self.examples.of(near)
        self.query[vector[0]] = vector[1]
        exact = np.bincount(owner, weights=self.query[self.examples.entries[at]] * self.examples.values[at], minlength=len(near))
        self.query[vector[0]] = 0
        exact = exact.round(9)
        return [(float(exact[i]), int(near[i])) for i in np.lexsort((near, -exact))[:self.k]]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic among neighbours, the closer the heavier."""
        if not near:
            return 0.0
        heavy = 1 / (1.05 - np.array([s for s, _ in near]))
        return float((heavy * self.labels[[i for _, i in near]]).sum() / heavy.sum())

    def score(self, texts: list[bytes | None]) -> Iterator[tuple[float, list]]:
        """Score and ids of the nearest examples, for each text."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            for near in self.nearest([self.vector(t) for t in texts[first:first + TEXTS_AT_ONCE]]):
                score = logistic(self.curve[0] + self.curve[1] * self.vote(near)) if near else self.bare
                yield float(score), [self.ids[i] for _, i in near]


def document_frequencies(docs: DataFrame, vocabulary: list[bytes], text_col: str = "text") -> tuple[int, np.ndarray]:
    """Number of all documents, and of those that hold each term."""
    number = {t: i for i, t in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(number) + 1, dtype=np.int64)  # the last one counts documents
        for batch in batches:
            for text in bytes_column(batch, text_col):
                found[[number[w] for w in set(words_of(text)) if w in number]] += 1
            found[-1] += batch.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    totals = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(number) + 1)
    out[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return int(out[-1]), out[:-1]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
          *, most: int = 2500) -> Neighbours:
    """Index at most ``most`` labelled examples per class by all their words.

    Only the examples' word counts reach the driver. Without labelled examples
    every document scores 0.
    """
    sample = labelled_sample(docs, labels, id_col, label_col, most).repartition(32, "id")

    def counts(batch: pa.RecordBatch) -> dict:
        found = [sorted(Counter(words_of(t)).items()) for t in bytes_column(batch, "text")]
        return {"id": batch.column("id"), "label": batch.column("label"), "weight": batch.column("weight"),
                "words": [[w for w, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]}

    kind = sample.schema["id"].dataType.simpleString()
    rows = map_rows(sample, counts, f"id {kind}, label int, weight double, words array<string>, counts array<int>")
    got = rows.orderBy("id", "label", "words").toArrow().combine_chunks()
    words = pc.list_flatten(got["words"]).combine_chunks().dictionary_encode()
    owners = pc.list_parent_indices(got["words"]).to_numpy()
    terms, vocabulary = words.indices.to_numpy(), [w.encode() for w in words.dictionary.to_pylist()]

    label = got["label"].to_numpy().astype(float)
    n_docs, found = document_frequencies(docs, vocabulary)
    telling = class_weights(np.bincount(terms, weights=label[owners], minlength=len(vocabulary)),
                            np.bincount(terms, minlength=len(vocabulary)), label.sum(), len(label) - label.sum())
    return Neighbours(vocabulary, np.log((n_docs + 1) / found) * telling, got["id"].to_pylist(), label,
                      got["weight"].to_numpy(), owners, terms, pc.list_flatten(got["counts"]).to_numpy())


def score_toxicity(docs: DataFrame, index: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, evidence`` for every whole text.

    ``evidence`` lists the ids of the nearest examples, closest first. Texts that
    share no term with any example (also null and empty ones) get the share of
    toxic documents among such examples.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        scores, evidence = zip(*index.score(bytes_column(batch, "text")))
        return {"id": batch.column("id"), "score": scores, "evidence": evidence}

    return map_rows(rows, run, f"id {kind}, score double, evidence array<{kind}>")
