"""Toxicity of whole texts from averaged subword embeddings and a linear softmax.

Every run of three to six bytes of a text in lower case has an embedding, found by a hash. A
window's embeddings are averaged, and a softmax over a linear map of the average says how toxic
it is; embeddings and map are trained together. A misspelt word shares most of its runs with the
right one, so words never seen in training still count. A few words make a long text toxic, so a
text is as toxic as its worst window, in training as well as in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import ASCII_LOWER, slices, text_bytes

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DEPTH = 4
WINDOW = 24  # bytes


@dataclass
class Model:
    value: np.ndarray  # by bucket, what its embedding adds to the log-odds
    scale: float
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        buckets, windows, first = subwords(texts)
        worst = np.maximum.reduceat(_window_means(self.value, buckets, windows), first) if len(texts) else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * worst + self.bias, -30, 30)))


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the runs at each byte, the first byte of each window, and the first window of each text.

    Every text is followed by spaces, so that no run reaches into the next text.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    room = sizes + SIZES[-1]
    begin = np.cumsum(room) - room
    flat = np.full(room.sum() + SIZES[-1], 32, dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(begin - offsets[:-1], sizes)] = ASCII_LOWER[data]
    length = len(flat) - SIZES[-1]
    h, buckets = np.zeros(length, np.uint32), np.empty((len(SIZES), length), np.uint32)
    for j in range(SIZES[-1]):
        h = (h + flat[j : j + length] + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if j + 1 in SIZES:
            buckets[SIZES.index(j + 1)] = h >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = -(-room // WINDOW)
    first = np.cumsum(counts) - counts
    windows = (np.arange(counts.sum()) - np.repeat(first, counts)) * WINDOW + np.repeat(begin, counts)
    return buckets, windows, first


def _window_means(value: np.ndarray, buckets: np.ndarray, windows: np.ndarray) -> np.ndarray:
    at_byte = value[buckets[0]]
    for row in buckets[1:]:
        at_byte += value[row]
    return np.add.reduceat(at_byte, windows) / np.float32(WINDOW * len(SIZES)) if len(windows) else np.zeros(0)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 24, batch: int = 32, rate: float = 0.05, gain: float = 20.0, early: int = 16, seed: int = 5, weights: np.ndarray | None = None) -> Model:
    """Fit embeddings and map by Adagrad; a fifth of the texts is set aside to fit scale and bias.

    ``weights`` says how many texts each one stands for when scale and bias are fitted.
    """
    random = np.random.default_rng(seed)
    buckets, windows, first = subwords(texts)
    ends, last = np.append(windows[1:], buckets.shape[1]), np.append(first[1:], len(windows))
    embedding = random.normal(0, 0.05, (BUCKETS, DEPTH)).astype(np.float32)
    out, seen, seen_out = np.ones(DEPTH, np.float32), np.full(BUCKETS, 1e-6, np.float32), 1e-6
    kept = random.random(len(labels)) < 0.2
    learn, bias = np.flatnonzero(~kept), 0.0
    for epoch in range(epochs):
        means = _window_means(embedding @ out, buckets, windows)
        # at first any window may stand for its text, later only the worst one
        worst = [first[t] + int(means[first[t] : last[t]].argmax()) if epoch >= early else int(random.integers(first[t], last[t])) for t in range(len(labels))]
        order = random.permutation(learn)
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            parts = [buckets[:, windows[worst[t]] : ends[worst[t]]].ravel() for t in rows]
            lengths = np.array([len(p) for p in parts])
            ids = np.concatenate(parts)
            average = np.add.reduceat(embedding[ids], np.cumsum(lengths) - lengths) / (WINDOW * len(SIZES))
            error = 1 / (1 + np.exp(-np.clip(gain * (average @ out) + bias, -30, 30))) - labels[rows]
            slope = np.repeat(error, lengths).astype(np.float32)
            by_bucket = np.bincount(ids, slope, BUCKETS).astype(np.float32)
            hit = np.flatnonzero(by_bucket)
            seen[hit] += by_bucket[hit] ** 2
            embedding[hit] -= rate * (by_bucket[hit] / np.sqrt(seen[hit]))[:, None] * out
            step = error @ average * gain
            seen_out += float(step @ step)
            out = out - np.float32(0.05) * (step / np.sqrt(seen_out)).astype(np.float32)
            bias -= 0.05 * float(error.mean())
    value = embedding @ out
    worst = np.maximum.reduceat(_window_means(value, buckets, windows), first)
    chosen = kept if 0 < labels[kept].sum() < kept.sum() else np.ones(len(labels), bool)
    weights = np.ones(len(labels)) if weights is None else weights
    return Model(value, *_calibrate(worst[chosen], labels[chosen], weights[chosen]))


def _calibrate(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Scale and bias of a logistic curve over one value, by Newton's method with a little damping."""
    weights = weights / weights.mean()
    middle, spread = x.mean(), x.std() + 1e-9
    columns, w = np.stack([(x - middle) / spread, np.ones_like(x)], axis=1).astype(float), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(columns @ w, -30, 30)))
        curve = columns.T @ (columns * (weights * p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        w -= np.linalg.solve(curve, columns.T @ (weights * (p - y)) + 0.05 * w * [1, 0])
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def learn_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", most_per_label: int = 1500, most_chars: int = 20_000) -> Model | None:
    """Train on up to ``most_per_label`` texts of each label, chosen by a hash of the id.

    ``labels`` has ids with a label of 0 or 1, and ``docs`` the texts. Of a longer text, ``most_chars``
    characters from a place drawn by a hash serve for training, which bounds what reaches the
    driver. Each text counts for its label's share of all labels, so that scores do not depend on
    the bounds. None unless both labels occur.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    order, chosen = F.xxhash64("id"), []
    for label, count in counts.items():
        # the threshold passes about twice as many as wanted, so that hardly any are sorted
        few = known.where((F.col("label") == label) & (F.pmod(order, F.lit(count)) < 2 * most_per_label))
        chosen += few.orderBy(order, "id").limit(most_per_label).collect()
    sample = docs.sparkSession.createDataFrame(chosen, known.schema)
    place = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - most_chars, F.lit(1))).cast("int") + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = sorted(texts.select("label", order.alias("order"), F.coalesce(F.substring("text", place, F.lit(most_chars)), F.lit("")).alias("text")).collect())
    labels_of = np.array([row.label for row in rows], dtype=float)
    if not 0 < labels_of.sum() < len(rows):
        return None
    weights = np.where(labels_of == 1, counts[1] / labels_of.sum(), counts[0] / (len(rows) - labels_of.sum()))
    return train(pa.array([row.text for row in rows]), labels_of, weights=weights)


def score_toxicity(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The documents with ``score`` from 0 to 1; null counts as empty, and without a model every score is 0.

    A column of that name is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.scores(part) for _, part in slices(texts, 500_000)]]), pa.float64())

    return docs.withColumn("score", score(F.col(text_col)))
