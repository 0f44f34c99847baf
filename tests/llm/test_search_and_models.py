"""Top-k search against brute force, models against exact counts and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import top_k as search
from chainlens.llm.elias_fano import Trie, decode, encode
from chainlens.llm.language_id import language_of, train_language_model
from chainlens.llm.language_model import score_texts
from chainlens.llm.quality import score_quality, train_quality_model


@pytest.mark.parametrize("scale", [1.0, 5e6])
def test_top_k_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(search, "CELL", (200, 10))
    rng = np.random.default_rng(6)
    rows = [(i, (rng.integers(-3, 4, 4) * scale).tolist()) for i in range(700)]
    odd = [(1001, None), (1002, [1.0, None]), (1003, [math.nan]), (1004, [math.inf, 1.0]),
           (None, [1.0]), (1005, []), (1010, [scale])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", search.quantised(F.col("embedding")).alias("vector"))
    found = search.top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()
    known = {i: [math.floor(64 * x) for x in v] + [0] * (4 - len(v))
             for i, v in rows + [(1005, []), (1010, [scale])]}
    expected = []
    for q in (i for i in known if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(known[q], v, strict=True)), i)
                      for i, v in known.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert search.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_top_k_with_few_and_repeated_vectors(spark):
    vectors = spark.createDataFrame([(0, [1]), (0, [1]), (3, [2])], "vec_id long, vector array<long>")
    found = search.top_k(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(x) for x in found] == [(0, 1, 3, 2)]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(7)
    for top in (1, 50, 2 ** 47):
        values = np.sort(rng.integers(0, top, 500)).astype(np.uint64)
        assert (decode(*encode(values)) == values).all()
    assert len(decode(*encode(np.empty(0, np.uint64)))) == 0
    keys = np.unique(rng.integers(0, 2 ** 30, 3000).astype(np.uint64))
    known, unknown = keys[::2], keys[1::2]
    trie = Trie(Trie.build(known, np.arange(1, len(known) + 1).astype(np.uint64)))
    assert (trie.find(known) == np.arange(1, len(known) + 1)).all()
    assert not trie.find(unknown).any()


def test_language_model_counts_are_exact(spark):
    rng = random.Random(8)
    learned = [" ".join(rng.choice("the cat sat on a Mat".split()) for _ in range(30))
               for _ in range(20)] + ["a long passage that will come up again word by word"]
    other = ["a long passage that will come up again word by word", "unknown words", "", None]
    rows = [(i, t, True, "x") for i, t in enumerate(learned)]
    rows += [(100 + i, t, None, "x") for i, t in enumerate(other)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, size string")
    found = {r.doc_id: r for r in score_texts(table).collect()}
    counts = Counter(w for t in learned for w in [*t.lower().split(), ""])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                   for w in tokens)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(tokens), total)
        assert found[i].n_known == sum(counts[w] > 0 for w in tokens)
        assert found[i].base_score == pytest.approx(base)
        # One of the mixed models is the base model, so little can be lost.
        assert base - math.log10(4) - 1e-9 <= found[i].score <= 0
    assert found[100].score > found[100].base_score + 5
    nothing = score_texts(table.withColumn("learn", F.lit(False))).collect()
    assert {(r.n_known, r.train_tokens) for r in nothing} == {(0, 0)}
    assert score_texts(table.limit(0)).count() == 0


def test_language_model_uses_two_words_before(spark):
    """Which word follows "b" is open, but the word before it settles that."""
    rows = [(i, f"{x} b {y} " * 20, i < 40) for i in range(42)
            for x, y in [("a", "c") if i % 2 else ("d", "e")]] + [(50, "a b e d b c " * 10, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in score_texts(table).collect()}
    # With one word before, each "b" would cost a factor of two.
    assert found[41] > -20 * math.log10(2)
    assert found[50] < found[41] - 5


# Made-up words in the manner of two languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}


def _text(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(40))


def test_language_of_unseen_texts(spark):
    rng = random.Random(9)
    rows = [(i, _text(lang, rng), lang) for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 150"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None),
                                 (903, "katumi " * 50_000, "aa"), (None, "k", None)], table.schema)
    found = {r.doc_id: r for r in table.where("doc_id >= 150").union(odd).select(
        "doc_id", "lang", language_of(F.col("text"), model).alias("x")).collect()}
    assert all(r.x.lang_pred == r.lang for i, r in found.items() if i and i not in (900, 901, 902))
    assert all(found[i].x.lang_pred == "und" for i in (900, 901, 902))
    assert all(0 <= r.x.score <= 1 for r in found.values())
    unlearned = train_language_model(table.limit(0))
    assert table.select(language_of(F.col("text"), unlearned)["lang_pred"]).distinct().first()[0] == "und"


def test_rare_language_and_shared_openings(spark):
    """One text in 4,000 has a language of its own, and all texts open with the same long notice."""
    rng = random.Random(10)
    notice = "this page is made up for a test " * 80
    rows = [(i, notice + " ".join(_text(lang, rng) for _ in range(20)), lang)
            for i in range(12_003) for lang in ["bb" if i % 4000 == 7 else "aa"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table, sample=100)
    assert model.languages == ["aa", "bb"]
    unseen = spark.createDataFrame([(_text(lang, rng), lang) for lang in ["aa", "bb"] * 20],
                                   "text string, lang string")
    found = unseen.select("lang", language_of(F.col("text"), model)["lang_pred"].alias("x"))
    assert found.where("x <> lang").count() == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(10)
    rows = [(i, _text("aa", rng) if i % 3 else _text("aa", rng).upper().replace(" ", "!! "))
            for i in range(400)]
    odd = [(900, None), (901, ""), (902, "ka " * 100_000), (None, "ka lo")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in
              score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert len(scores) == 404 and all(0 <= x <= 1 for x in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 400))
    untrained = train_quality_model(docs, labels.limit(0))
    assert score_quality(docs, untrained).agg(F.max("score")).first()[0] == 0.5
