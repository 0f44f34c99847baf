"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length, and every window is scored. Filters of several widths
slide over the bytes of a window; the strongest answer of each filter goes into a softmax over the
languages. The network is trained with numpy on a bounded number of texts of every language.

A filter over a pair of bytes is a table with one entry for each pair, so scoring is table look-ups
and additions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 4, 6)
WINDOW = 256
UNKNOWN = "und"


class ByteNetwork:
    """Byte vectors, filters of several widths, maxima over a window, softmax."""

    def __init__(self, languages: list[str], filters: int = 16, size: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.params = {"bytes": random.normal(0, 0.5, (256, size)).astype(np.float32),
                       "out": np.zeros((len(WIDTHS) * filters + 1, len(languages)), np.float32)}
        for w in WIDTHS:
            self.params[f"filter{w}"] = random.normal(
                0, (w * size) ** -0.5, (w * size, filters)).astype(np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
              rate: float = 0.004, seed: int = 5) -> ByteNetwork:
        """Fit by gradient descent (Adam). ``windows``: rows of WINDOW bytes."""
        random = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                step += 1
                for name, slope in self._slopes(windows[rows], labels[rows]).items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope ** 2 - second)
                    self.params[name] -= (rate * (first / (1 - 0.9 ** step))
                                          / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
        return self

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.params, len(windows)
        vectors = p["bytes"][windows]
        size, kept, pooled = vectors.shape[2], [], []
        for w in WIDTHS:
            steps = np.lib.stride_tricks.sliding_window_view(vectors, w, axis=1)
            steps = steps.transpose(0, 1, 3, 2).reshape(n, -1, w * size)
            answers = steps @ p[f"filter{w}"]
            top = answers.argmax(1)
            kept.append((steps, top))
            pooled.append(np.take_along_axis(answers, top[:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        full = np.c_[hidden, np.ones(n, np.float32)]
        error = softmax(full @ p["out"])
        error[np.arange(n), labels] -= 1
        error /= n
        slopes = {"out": full.T @ error, "bytes": np.zeros_like(p["bytes"])}
        back = (error @ p["out"][:-1].T) * (hidden > 0)
        for i, (w, (steps, top)) in enumerate(zip(WIDTHS, kept, strict=True)):
            filters = p[f"filter{w}"]
            own = back[:, i * filters.shape[1]:(i + 1) * filters.shape[1]]
            seen = np.take_along_axis(steps, top[:, :, None], 1)
            slopes[f"filter{w}"] = np.einsum("nfs,nf->sf", seen, own)
            down = (own[:, :, None] * filters.T).reshape(n, -1, w, size)
            where = windows[np.arange(n)[:, None, None], top[:, :, None] + np.arange(w)]
            np.add.at(slopes["bytes"], where, down)
        return slopes

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, its filters' answers to every pair of bytes at every second place."""
        p, size = self.params, self.params["bytes"].shape[1]
        out = []
        for w in WIDTHS:
            one = [p["bytes"] @ p[f"filter{w}"][i * size:(i + 1) * size] for i in range(w)]
            out.append([(one[i][:, None] + one[i + 1][None]).reshape(65_536, -1)
                        for i in range(0, w, 2)])
        return out

    def predict(self, text: bytes, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Mean probabilities over all windows of the text. Short texts are filled up with
        spaces, and the last window begins early enough to be full."""
        raw = np.frombuffer(text.ljust(WINDOW), np.uint8).astype(np.int32)
        pairs = (raw[:-1] << 8) + raw[1:]
        starts = np.arange(0, len(raw) - WINDOW + 1, WINDOW)
        total = np.zeros(len(self.languages))
        count = len(starts) + (len(raw) % WINDOW > 0)
        for at in range(0, len(starts), 64):
            first, many = starts[at], len(starts[at:at + 64])
            total += self._scores(pairs[first:first + many * WINDOW], many, tables)
        if len(raw) % WINDOW:
            total += self._scores(pairs[-WINDOW + 1:], 1, tables)
        return total / count

    def _scores(self, pairs: np.ndarray, windows: int, tables: list) -> np.ndarray:
        pairs = np.r_[pairs, np.zeros(windows * WINDOW - len(pairs), pairs.dtype)]
        pairs = pairs.reshape(windows, WINDOW)
        pooled = []
        for w, table in zip(WIDTHS, tables, strict=True):
            length = WINDOW - w + 1
            answers = table[0][pairs[:, :length]]
            for i in range(1, len(table)):
                answers += table[i][pairs[:, 2 * i:2 * i + length]]
            pooled.append(answers.max(1))
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        out = self.params["out"]
        return softmax(hidden @ out[:-1] + out[-1]).sum(0)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def sample_by_language(labelled: DataFrame, sample: int, seed: int = 5) -> DataFrame:
    """About ``sample`` texts of every language, or all if it has fewer: lang, place, total,
    windows.

    The choice depends on doc_id, text and seed only. A language with any text has at least one in
    the sample, and ``total`` in the table. ``windows`` are up to eight pieces of WINDOW bytes, spread over the whole text.
    """
    places = 1 << 40
    rows = labelled.where("text is not null and lang is not null").select(
        "lang", F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(places)).alias("place"))
    limits = rows.groupBy("lang").agg(F.count("*").alias("total"), F.greatest(
        F.min("place"), (F.lit(sample) / F.count("*") * places).cast("long")).alias("limit"))
    length = F.octet_length("text")
    last = F.least(F.lit(8), F.greatest(F.lit(1), F.ceil(length / WINDOW))) - 1
    room = F.greatest(F.lit(0), length - WINDOW)
    windows = F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(
        F.col("text"), (F.floor(i * room / F.greatest(F.lit(1), last)) + 1).cast("int"),
        F.lit(WINDOW)))
    # Repeated rows have one place and count once.
    return (rows.join(F.broadcast(limits), "lang").where("place <= limit")
            .select("lang", "place", "total", windows.alias("windows"))
            .groupBy("lang", "place", "total").agg(F.first("windows").alias("windows")))


def train_language_model(labelled: DataFrame, sample: int = 2000, seed: int = 5) -> ByteNetwork:
    """Train on about ``sample`` texts of each language in ``labelled`` (doc_id, text, lang). Rows
    without a text or language are left out. Languages weigh as much as they are common, but each at
    least a tenth of the most common one: texts of rare ones are repeated.
    Without any labelled text the model knows no language.
    """
    texts: dict[str, list[np.ndarray]] = {}
    totals: dict[str, int] = {}
    for row in sorted(sample_by_language(labelled, sample, seed).collect(),
                      key=lambda x: (x.lang, x.place)):
        totals[row.lang] = row.total
        texts.setdefault(row.lang, []).extend(
            np.frombuffer(bytes(x).ljust(WINDOW), np.uint8) for x in row.windows)
    model = ByteNetwork(list(texts))
    if texts:
        random = np.random.default_rng(seed)
        most = min(4 * sample, max(map(len, texts.values())))
        share = np.array(list(totals.values())) / max(totals.values())
        counts = np.ceil(most * np.maximum(0.1, share)).astype(int)
        windows = np.concatenate([np.array(x)[np.resize(random.permutation(len(x)), n)]
                                  for x, n in zip(texts.values(), counts, strict=True)])
        labels = np.repeat(np.arange(len(texts)), counts)
        # Short texts end in spaces; windows cut short at random teach the network to read them.
        cut = random.permutation(len(windows))[:len(windows) // 4]
        short = windows[cut]
        for x, n in zip(short, random.integers(8, WINDOW, len(short)), strict=True):
            x[n:] = 32
        model.train(np.concatenate([windows, short]), np.concatenate([labels, labels[cut]]),
                    epochs=max(2, min(40, 60_000 // len(windows))))
    return model


def language_of(text: Column, model: ByteNetwork) -> Column:
    """The language of whole texts: struct<lang_pred, score>, where score is its probability.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts if the model
    knows no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        tables, found = model.tables(), []
        for x in texts:
            if x is None or not model.languages:
                found.append((UNKNOWN, 0.0))
            else:
                chances = model.predict(x, tables)
                found.append((model.languages[chances.argmax()], min(1.0, chances.max())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(F.when(text.rlike(r"\p{L}"), text.cast("binary")))
