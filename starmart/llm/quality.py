"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from measurements of itself and of the lines
next to it, and neighbouring lines influence each other's label. A document's
quality is the share of its text, by length, that is likely good. The model is
fitted on a bounded sample of labelled documents, whose lines take their
document's label; scoring covers every line of every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import word_hashes

#: Labelled documents per class that the model is fitted on.
SAMPLE_PER_CLASS = 2000
STEPS = 150
_KINDS = np.full(256, 4, dtype=np.uint8)  # other signs
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[list(range(97, 123)) + list(range(128, 256))] = 1
_KINDS[65:91], _KINDS[48:58] = 2, 3
_KINDS[[33, 34, 39, 44, 46, 58, 59, 63]] = 5  # punctuation of prose


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measurements per line, each line's length, and where each text's lines begin.

    Every text has at least one line; lines are numbered through all texts.
    """
    lines = [(t or "").split("\n") for t in texts]
    start = np.cumsum([0] + [len(x) for x in lines])
    flat = [line for own in lines for line in own]
    raw = [line.encode("utf-8", "surrogatepass") + b"\n" for line in flat]
    size = np.array([len(r) for r in raw])
    at = np.cumsum(size) - size
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    kind = _KINDS[data]
    shares = [np.add.reduceat(kind == k, at, dtype=np.int64) / size for k in range(1, 6)]
    doubled = np.append(False, (data[1:] == data[:-1]) & (kind[1:] >= 4))
    words, word_start = word_hashes(flat)
    count = np.diff(word_start)
    owner = np.repeat(np.arange(len(flat)), count)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    per_word = np.maximum(count, 1)
    repeats = np.bincount(owner, again, len(flat)) / per_word
    whole = np.bincount(owner, (words >> np.uint64(11)).astype(float), len(flat))
    text = np.repeat(np.arange(len(lines)), np.diff(start))
    order = np.lexsort((np.arange(len(flat)), whole, text))
    same = np.zeros(len(flat))
    same[order[1:]] = ((whole[order[1:]] == whole[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                       & (count[order[1:]] > 0))
    measures = np.column_stack([
        *shares, np.minimum(20 * shares[3], 1), np.minimum(2 * shares[1], 1), np.add.reduceat(doubled, at, dtype=np.int64) / size, repeats, same,
        np.log1p(size) / 8, np.minimum(size / per_word, 40) / 40, count == 0])
    return measures, size, start


def with_neighbours(measures: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each line's measurements, those of the lines before and after it, and a constant."""
    before, after = np.roll(measures, 1, axis=0), np.roll(measures, -1, axis=0)
    before[start[:-1]] = measures[start[:-1]]
    after[start[1:] - 1] = measures[start[1:] - 1]
    return np.column_stack([measures, before, after, np.ones(len(measures))])


def marginals(good: np.ndarray, change: np.ndarray, start: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each transition.

    ``good`` is the log-odds of a line on its own, ``change`` the 2 x 2 log-weights
    of label pairs, ``start`` where each document's lines begin. Documents advance
    together, longest first, so each step covers all that still have lines.
    """
    length = np.diff(start)
    order = np.argsort(-length, kind="stable")
    first, length = start[:-1][order], length[order]
    own = np.column_stack([1 / (1 + np.exp(np.clip(good, -30, 30))),
                           1 / (1 + np.exp(-np.clip(good, -30, 30)))])
    weight = np.exp(change - change.max())
    forward, backward = own.copy(), np.ones_like(own)
    longest = int(length[0]) if len(length) else 0
    running = np.searchsorted(-length, -np.arange(longest), "left")  # documents with more lines
    for step in range(1, longest):
        at = first[:running[step]] + step
        value = forward[at - 1] @ weight * own[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for step in range(longest - 1, 0, -1):
        at = first[:running[step]] + step
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * weight * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = ahead @ weight.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of line features and of label pairs, or a constant score where nothing was learnt."""

    weights: np.ndarray
    change: np.ndarray
    prior: float | None = None

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(texts), self.prior)
        measures, size, start = line_features(texts)
        likely, _ = marginals(with_neighbours(measures, start) @ self.weights, self.change, start)
        return np.add.reduceat(likely * size, start[:-1]) / np.add.reduceat(size, start[:-1])


def fit(texts: list[str | None], labels: list[int]) -> LineModel:
    """Maximise the likelihood of the documents' line labels by gradient steps."""
    labels = np.asarray(labels, dtype=float)
    if not len(labels) or labels.min() == labels.max():
        prior = float(labels[0]) if len(labels) else 0.5
        return LineModel(np.zeros(0), np.zeros((2, 2)), prior)
    parts = [line_features(texts[at:at + 250]) for at in range(0, len(texts), 250)]
    features = np.concatenate([with_neighbours(measures, start) for measures, _, start in parts])
    count = np.concatenate([np.diff(start) for _, _, start in parts])
    start = np.concatenate([[0], np.cumsum(count)])
    truth = np.repeat(labels, count)
    moves = np.diag([((count - 1) * (1 - labels)).sum(), ((count - 1) * labels).sum()])
    weights, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    flat = lambda a, b: np.concatenate([a, b.ravel()])
    mean, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, STEPS + 1):
        likely, pairs = marginals(features @ weights, change, start)
        slope = flat(features.T @ (truth - likely), moves - pairs) / len(truth)
        slope -= 1e-4 * flat(weights, change)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return LineModel(weights, change)


def train(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality",
          sample_per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """Fit on up to ``sample_per_class`` labelled documents of each class, chosen by a hash.

    ``usable`` says which rows of ``labels`` may be learnt from. Labels other than
    0 and 1 are left out; with one class or none the model gives that class or 0.5.
    """
    known = labels.where(usable).select(F.col(id_col).alias("doc_id"),
                                        F.col(label_col).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample_per_class) for label in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .orderBy("doc_id").select("text", "label").collect())
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(model: LineModel) -> Callable[[Column], Column]:
    """A column function: the score from 0 (bad) to 1 (good) of a whole text.

    NULL and empty texts count as one empty line.
    """
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(at, 1000).to_pylist())
                 for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score
