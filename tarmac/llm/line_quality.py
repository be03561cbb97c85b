"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own and its neighbours' features and the state of
the line before decide which. The forward-backward marginals, weighted by line
length, give the share of good text, which a logistic curve turns into the
probability that a document is labelled good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, fit_logistic, labelled_sample, logistic, map_rows

UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
SYMBOLS = b"!#$%&*+/<=>@[]^_`{|}~\\"
FEATURES = 7


def line_features(line: bytes) -> tuple[float, ...]:
    words, size = line.split(), len(line) or 1
    count = len(words) or 1
    return (
        np.log(count),
        len(set(words)) / count,
        np.log(len(set(words)) or 1) / np.log(count + 1),
        (size - len(line.translate(None, UPPER))) / size,
        (size - len(line.translate(None, SYMBOLS))) / size,
        (size - len(line.translate(None, DIGITS))) / size,
        count / size,
    )


def lines_of(text: bytes | None) -> list[bytes]:
    return [line for line in (text or b"").split(b"\n") if line.strip()]


def document_lines(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of the lines before and after, and line lengths."""
    lines = lines_of(text)
    own = np.array([line_features(x) for x in lines], dtype=np.float32).reshape(-1, FEATURES)
    edge = np.zeros((min(1, len(lines)), FEATURES), dtype=np.float32)
    return (np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]),
            np.array([len(x) for x in lines], dtype=np.float64))


def marginals(score: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``score`` is the log odds of good for each line, ``sizes`` the lines per
    document, ``moves`` the 2x2 transition scores. Returns the probability of
    good per line and the expected number of each transition.
    """
    own = np.column_stack([logistic(-score), logistic(score)])
    starts = (np.cumsum(sizes) - sizes)[order := np.argsort(-sizes, kind="stable")]
    sizes = sizes[order]
    move, ahead, back = np.exp(moves), np.empty_like(own), np.ones_like(own)
    live = [starts[:np.searchsorted(-sizes, -t)] + t for t in range(sizes[0] if len(sizes) else 0)]
    for t, at in enumerate(live):
        a = own[at] * (ahead[at - 1] @ move) if t else own[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for at in reversed(live[1:]):
        b = (own[at] * back[at]) @ move.T
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    node = ahead * back
    inner = np.concatenate(live[1:]) if len(live) > 1 else np.empty(0, dtype=int)
    pair = ahead[inner - 1][:, :, None] * move * (own[inner] * back[inner])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return node[:, 1] / node.sum(axis=1), pair.sum(axis=0)


@dataclass
class LineModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray
    prior: float

    def good_shares(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Length-weighted share of good text per document with lines."""
        good, _ = marginals(self.line_scores(features), sizes, self.moves)
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of a good document; the overall share of good ones where a text has no line."""
        out = np.full(len(texts), self.prior)
        parts = [(i, *document_lines(t)) for i, t in enumerate(texts)]
        parts = [p for p in parts if len(p[2])]
        if parts:
            at, features, lengths = zip(*parts)
            share = self.good_shares(np.vstack(features), np.concatenate(lengths), np.array([len(x) for x in lengths]))
            out[list(at)] = logistic(self.curve[0] + self.curve[1] * share)
        return out


def fit_lines(features: list[np.ndarray], lengths: list[np.ndarray], good: np.ndarray, weight: np.ndarray,
              *, rounds: int = 4, steps: int = 120) -> LineModel:
    """Train from document labels alone.

    All lines of good documents are good. Lines of bad documents start as bad;
    after each round those that the model finds good become good, except the
    worst line of each document.
    """
    prior = float((weight * good).sum() / weight.sum()) if len(good) else 0.5
    used = [i for i, x in enumerate(lengths) if len(x)]
    width = 3 * FEATURES
    model = LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), np.zeros(2), prior)
    model.curve[0] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    if not used or len(set(good[used])) < 2:
        return model
    x, sizes = np.vstack([features[i] for i in used]), np.array([len(lengths[i]) for i in used])
    label, starts = good[used], np.cumsum(sizes) - sizes
    state, owner = np.repeat(label, sizes).astype(int), np.repeat(np.arange(len(sizes)), sizes)
    inner = np.setdiff1d(np.arange(len(x)), starts)
    model.mean, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([np.ones(len(x)), (x - model.mean) / model.scale])
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (state[inner - 1], state[inner]), 1)
        first, second = np.zeros(width + 5), np.zeros(width + 5)
        for step in range(1, steps + 1):  # Adam on the exact gradient
            p, expected = marginals(z @ model.weights, sizes, model.moves)
            slope = np.concatenate([z.T @ (state - p), (seen - expected).ravel()]) / len(x)
            slope -= 1e-4 * np.concatenate([model.weights, model.moves.ravel()])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            change = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            model.weights += change[:-4]
            model.moves += change[-4:].reshape(2, 2)
        p, _ = marginals(z @ model.weights, sizes, model.moves)
        worst = p <= np.minimum.reduceat(p, starts)[owner]
        state = np.where(label[owner] == 1, 1, (p > 0.5) & ~worst).astype(int)
    shares = model.good_shares(x, np.concatenate([lengths[i] for i in used]), sizes)
    model.curve = fit_logistic(shares[:, None], label, weight[used])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
          *, most: int = 3000) -> LineModel:
    """Fit on at most ``most`` labelled documents per class; only line features reach the driver."""
    sample = labelled_sample(docs, labels, id_col, label_col, most)

    def rows(batch: pa.RecordBatch) -> dict:
        found = [document_lines(t) for t in bytes_column(batch, "text")]
        return {"features": [f.ravel() for f, _ in found], "lengths": [n for _, n in found],
                "label": batch.column("label"), "weight": batch.column("weight")}

    got = map_rows(sample, rows, "features array<float>, lengths array<double>, label int, weight double").toPandas()
    return fit_lines([np.asarray(f).reshape(-1, 3 * FEATURES) for f in got["features"]],
                     [np.asarray(n) for n in got["lengths"]], got["label"].to_numpy(), got["weight"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` (0 to 1) for every whole text; null and blank texts get the overall share of good ones."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, lambda b: {"id": b.column("id"), "score": model.score(bytes_column(b, "text"))},
                    f"id {kind}, score double")


def drop_low_quality(docs: DataFrame, model: LineModel, threshold: float = 0.3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` without those scored below ``threshold``."""
    low = score_quality(docs, model, id_col, text_col).where(F.col("score") < threshold)
    return docs.join(low.select(F.col("id").alias(id_col)), id_col, "left_anti")


