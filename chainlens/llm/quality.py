"""Quality classifier: random-indexing word vectors, pooled per document, into a small network.

Random indexing gives each kind of word a fixed random index vector. A word's own vector adds the
index vectors of the words that stood next to it in the training texts. Kinds of words are their
first and last three bytes, so unseen words have vectors too. A document is the mean over its words;
a network of two layers turns it into a probability, which a temperature calibrates on texts the
network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import fixed_sample

KINDS = 1 << 14


class QualityModel:
    """Word vectors and a two-layer network."""

    def __init__(self, size: int = 64, hidden: int = 32, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        # Index vectors: mostly zero, a few components 1 or -1.
        self.index = random.choice([-1, 0, 1], (2 * KINDS, size), p=[0.1, 0.8, 0.1]
                                   ).astype(np.float32)
        self.vectors = self.index
        self.mean, self.spread = np.zeros(size + 2), np.ones(size + 2)
        self.layers = [random.normal(0, size ** -0.5, (size + 3, hidden)),
                       np.zeros((hidden + 1, 1))]
        self.temperature = 1.0
        self.random = random

    def learn_vectors(self, texts: list[bytes]) -> None:
        """Add to each kind's index vector the mean direction of its neighbours."""
        around = np.zeros_like(self.index)
        for text in texts:
            first, last = word_kinds(text)
            if len(first) > 1:
                words = self.index[first] + self.index[last]
                for kinds in (first, last):
                    np.add.at(around, kinds[1:], words[:-1])
                    np.add.at(around, kinds[:-1], words[1:])
        length = np.linalg.norm(around, axis=1, keepdims=True)
        own = np.linalg.norm(self.index, axis=1, keepdims=True)
        self.vectors = self.index + 0.5 * around * own / np.maximum(length, 1e-9)

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean word vector, its length, and the share of words whose vector is that of the word
        before; zero for a text without words. The last two are large where a text repeats itself.
        """
        first, last = word_kinds(text)
        total = np.zeros(self.vectors.shape[1], np.float32)
        for at in range(0, len(first), 8192):
            for kinds in (first, last):
                total += self.vectors[kinds[at:at + 8192]].sum(0)
        total /= max(1, len(first))
        same = (first[1:] == first[:-1]) & (last[1:] == last[:-1])
        return np.r_[total, np.log1p(total @ total), same.sum() / max(1, len(first))]

    def train(self, texts: list[bytes], labels: np.ndarray, epochs: int = 60) -> QualityModel:
        """Fit on four fifths of the texts and set the temperature on the rest."""
        self.learn_vectors(texts)
        x = np.array([self.pooled(t) for t in texts])
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.spread
        order = self.random.permutation(len(x))
        held, fit = np.split(order, [len(x) // 5])
        self._fit(x[fit], labels[fit], epochs)
        if len(held):
            logits, truth = self._logits(x[held]), labels[held]
            scales = np.geomspace(0.25, 8, 41)
            loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
                    for t in scales]
            self.temperature = float(scales[int(np.argmin(loss))])
        return self

    def _fit(self, x: np.ndarray, labels: np.ndarray, epochs: int) -> None:
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.layers]
        step = 0
        for _ in range(epochs):
            order = self.random.permutation(len(x))
            for at in range(0, len(order), 64):
                rows, step = order[at:at + 64], step + 1
                inner = np.c_[x[rows], np.ones(len(rows))]
                hidden = np.tanh(inner @ self.layers[0])
                full = np.c_[hidden, np.ones(len(rows))]
                error = (sigmoid(full @ self.layers[1])[:, 0] - labels[rows])[:, None] / len(rows)
                back = (error @ self.layers[1][:-1].T) * (1 - hidden ** 2)
                for w, m, slope in zip(self.layers, moments, (inner.T @ back, full.T @ error),
                                       strict=True):
                    slope = slope + 1e-3 * w / len(self.layers)
                    m[0] += 0.1 * (slope - m[0])
                    m[1] += 0.001 * (slope ** 2 - m[1])
                    w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (
                        np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(np.c_[x, np.ones(len(x))] @ self.layers[0])
        return (np.c_[hidden, np.ones(len(x))] @ self.layers[1])[:, 0]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality."""
        x = np.array([self.pooled(t) for t in texts]).reshape(len(texts), -1)
        return sigmoid(self._logits((x - self.mean) / self.spread) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def word_kinds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Kind of each word by its first and by its last three bytes, with white space around short
    words. The second kinds follow the first ones in number."""
    raw = np.frombuffer(b"  " + text + b"  ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    wide = raw.astype(np.uint32)

    def kind(at: np.ndarray) -> np.ndarray:
        code = (wide[at] << 16) | (wide[at + 1] << 8) | wide[at + 2]
        return ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)

    return kind(start), kind(end - 3) + KINDS


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 6000,
                        seed: int = 11) -> QualityModel:
    """Train on at most ``sample`` labelled texts, a fixed pseudo-random choice.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). Rows with a null
    id or quality are left out; null texts count as empty. Without labels every text scores 0.5.
    """
    chosen = fixed_sample(labels.where("quality is not null").select("doc_id", "quality"), sample,
                          seed)
    # The sample is bounded, so it can go to every task and no text is shuffled.
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda x: (x.doc_id, x.text))
    model = QualityModel(seed=seed)
    if rows:
        model.train([bytes(x.text) for x in rows], np.array([x.quality for x in rows], float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts: doc_id and score, the probability of good quality.

    ``docs`` has doc_id and text; no other column is read. Every row has a row here; null texts
    are scored as empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict([x.as_py() for x in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             names=["doc_id", "score"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))
