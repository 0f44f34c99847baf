"""Importance resampling and ranked search against plain calculations."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from chainlens.llm import ranked_search, resampling
from chainlens.llm.ranked_search import rank_documents
from chainlens.llm.resampling import resample

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, item_id string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: few words in many of them, most words in a few, and odd ones."""
    rows = [(i, " ".join(f"w{(i * k * k + 3 * k) % (7 + 5 * (k % 9))}" for k in range(5 + i % 60)))
            for i in range(150)]
    return rows + [(150, None), (151, ""), (152, "?!"), (153, "É é W1,w1-W2 日本"), (None, "w1 w2 w3"),
                   (7, rows[7][1]), (7, rows[7][1]), (-5, rows[9][1])]


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    return [(1, "w1 w2, w3 w3 É"), (2, None), (3, "unheard of"), (4, "w0 w5 w6 w6 w6 w11 w40"), (4, "w12"),
            (1, "w1 w2, w3 w3 É"), (None, "w4")]


def ranking(texts: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    docs = [(i, Counter(terms(t))) for i, t in texts if i is not None and terms(t)]
    words, holders = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    asked, out = {}, []
    for item, text in set(items):
        asked.setdefault(item, Counter()).update(terms(text))
    for item, own in asked.items():
        scores = []
        for i, c in docs:
            length = 75 + 25 * c.total() * len(docs) // words
            scores.append((-sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
                * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length)) for t, n in own.items() if c[t]), i))
        best = sorted(x for x in scores if x[0] < 0)[:limit]
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, texts, items, monkeypatch, small):
    if small:  # many blocks and bundles
        monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(ranked_search, "BUNDLE_TERMS", 4)
    docs = spark.createDataFrame([(*x, "a", "b") for x in texts], DOCS).repartition(3)
    asked = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, rank int")
    found = [tuple(r) for r in rank_documents(docs, asked, 6).collect()]
    assert sorted(found, key=str) == sorted(ranking(texts, items, 6), key=str)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1  # the weight of a term that all have is above 0 here


def draw(texts: list[tuple], target: list[str | None], percent: int, least: int) -> list[tuple]:
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(terms(text)))
        return [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]

    corpus, wanted = (Counter(b for t in x for b in buckets(t)) for x in ([t for _, t in texts], target))
    rows = []
    for i, text in texts:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                            / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in own]
        weight, score = (sum(gains) // len(own) if own else 0), None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(terms(text)), len(own), weight, score, None])
    able = sorted((r for r in rows if r[1] >= least and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for k, row in enumerate(able[:len(able) * percent // 100]):
        row[5] = k + 1
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw_equals_sorting_all_scores(spark, texts, percent):
    target = ["w1 w2 w3 É", None, "w1 w2"]
    docs = spark.createDataFrame([(*x, "a", "b") for x in texts], DOCS).repartition(3)
    found = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(draw(texts, target, percent, 20), key=str)


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    """Most rows tie, so exact counts must decide."""
    rows = spark.range(5000).selectExpr("id doc_id", "if(id < 10, 100 - id, 5L) score").repartition(4)
    for size in (1, 10, 11, 2500, 5000):
        kept = rows.where(resampling._reaches_cutoff(rows, size)).orderBy("doc_id").toPandas()["doc_id"]
        assert kept.tolist() == list(range(size))


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), least_words=1, percent=100).first()["rank"] == 1
