"""Language identification by a convolutional network over bytes.

Every byte has an embedding; filters of several widths slide over a window of fixed length, the
greatest response of each filter is kept, and a softmax over these gives the language. A text is
cut into windows that cover all of it, and its language is that of their mean.

A filter's response is a sum over the bytes under it, so after training the responses of all
byte pairs are tabled: scoring a position is then a few lookups, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import cut, join_counted
from contrail.llm.words import ASCII_LOWER, slices, text_bytes

LENGTH = 256  # bytes of a window
WIDTHS = (2, 4)  # of the filters; even, as they are tabled by pairs
FILTERS, DEPTH = 16, 8


@dataclass
class Network:
    languages: list[str]
    tables: list[list[np.ndarray]]  # for each width, the responses by pair of bytes at each second place
    out: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax per window; ``windows`` has one row of ``LENGTH`` bytes each."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for width, tables in zip(WIDTHS, self.tables, strict=True):
            places = LENGTH - width + 1
            response = tables[0][pairs[:, :places]]
            for k, table in enumerate(tables[1:], 1):
                response += table[pairs[:, 2 * k : 2 * k + places]]
            pooled.append(response.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts and the first window of each; a short last window ends in zeros."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // LENGTH), 1)
    first = np.cumsum(counts) - counts
    flat = np.zeros(counts.sum() * LENGTH, dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(first * LENGTH - offsets[:-1], sizes)] = ASCII_LOWER[data]
    return flat.reshape(-1, LENGTH), first


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit embeddings, filters and softmax together by Adam on labelled windows."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (256, DEPTH)), *[random.normal(0, 0.3, (w * DEPTH, FILTERS)) for w in WIDTHS]]
    weights += [random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            grads = _gradients(weights, windows[rows], labels[rows])
            step += 1
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    embedding, filters, (out, bias) = weights[0], weights[1:-2], weights[-2:]
    tables = []
    for width, f in zip(WIDTHS, filters, strict=True):
        by_place = f.reshape(width, DEPTH, FILTERS)
        one = [(embedding @ by_place[j]).astype(np.float32) for j in range(width)]
        tables.append([(one[j][:, None] + one[j + 1][None]).reshape(65536, FILTERS) for j in range(0, width, 2)])
    return Network(languages, tables, out.astype(np.float32), bias.astype(np.float32))


def _gradients(weights: list[np.ndarray], windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    embedding, filters, out, bias = weights[0], weights[1:-2], weights[-2], weights[-1]
    rows = np.arange(len(windows))
    embedded, under, pooled = embedding[windows], [], []
    for width, f in zip(WIDTHS, filters, strict=True):
        places = LENGTH - width + 1
        seen = np.concatenate([embedded[:, j : j + places] for j in range(width)], axis=2)
        response = seen @ f
        best = response.argmax(axis=1)
        under.append((seen, best))
        pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
    hidden = np.concatenate(pooled, axis=1)
    error = softmax(np.maximum(hidden, 0) @ out + bias)
    error[rows, labels] -= 1
    error /= len(rows)
    back = (error @ out.T) * (hidden > 0)
    grads = [np.zeros_like(embedding)]
    for i, (width, f) in enumerate(zip(WIDTHS, filters, strict=True)):
        seen, best = under[i]
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        at_best = seen[rows[:, None], best]  # rows, filters, bytes under the filter
        grads.append(np.einsum("nf,nfk->kf", own, at_best))
        to_bytes = np.einsum("nf,kf->nfk", own, f).reshape(len(rows), FILTERS, width, DEPTH)
        for j in range(width):
            np.add.at(grads[0], windows[rows[:, None], best + j], to_bytes[:, :, j])
    return [*grads, np.maximum(hidden, 0).T @ error, error.sum(axis=0)]


def learn_languages(docs: DataFrame, text_col: str, lang_col: str, id_col: str, most_per_language: int = 800) -> Network | None:
    """Train on one window of about ``most_per_language`` texts of each language, chosen by a hash of the id.

    None if no row has both a text and a language.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text"))
    counts = cut(known.groupBy("lang").agg(F.count("*").alias("n")))
    place = F.pmod(F.xxhash64("order"), F.greatest(F.length("text") - LENGTH, F.lit(1))).cast("int") + 1
    window = F.substring("text", place, F.lit(LENGTH)).alias("window")
    # a threshold for each language passes about as many as wanted, whatever share of the rows it has
    chosen = join_counted(known, counts, "lang").where(F.pmod("order", F.col("n")) < most_per_language)
    rows = sorted(chosen.select("lang", "order", window).collect())
    if not rows:
        return None
    languages = sorted({row.lang for row in rows})
    windows, first = cut_windows(pa.array([row.window for row in rows]))
    return train_network(windows[first], np.array([languages.index(row.lang) for row in rows]), languages)


def has_letter(text_col: str) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; ``und`` and 0 where a text is null or has no letter.

    Without a network, that is without anything to learn from, every text is ``und``. Columns of
    these two names are replaced.
    """
    undecided = docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    if network is None:
        return undecided

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(network.languages)))]
        for _, part in slices(texts, 400_000):
            windows, first = cut_windows(part)
            counts = np.diff(np.append(first, len(windows)))
            sums = [network.probabilities(windows[i : i + 1000]) for i in range(0, len(windows), 1000)]
            found.append(np.add.reduceat(np.concatenate(sums), first) / counts[:, None])
        means = np.concatenate(found)
        best = pa.array([network.languages[i] for i in means.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays([best, pa.array(means.max(axis=1).clip(0, 1).astype(float))], ["lang_pred", "score"])

    readable, guess = has_letter(text_col), predict(F.col(text_col))
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")])
    judged = docs.select(kept.alias("doc"), F.when(readable, guess).alias("guess"))
    return judged.select("doc.*", F.coalesce("guess.lang_pred", F.lit("und")).alias("lang_pred"), F.coalesce("guess.score", F.lit(0.0)).alias("score"))
