"""Source mixing, chat formatting and the pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlens.llm.chat_format import escape, format_chats, learned_text, read_turns, unescape
from chainlens.llm.mixing import mix_sources


def test_sources_come_near_their_targets(spark):
    rng = random.Random(11)
    names = ["a", "B", "é", "b", None]
    rows = [(i, "w " * rng.randrange(30), names[min(4, int(rng.expovariate(0.9)))], 1)
            for i in range(3000)]
    rows += [(5000, None, "empty", 1), (5001, "x y", "a", 1), (5001, "x y", "a", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(table).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert r.copies in (0, 1, 2)
    assert targets == pytest.approx(_shares(sizes))
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert {(r.doc_id, r.copies) for r in mix_sources(table.repartition(7)).collect()} == {
        (r.doc_id, r.copies) for r in found}
    assert mix_sources(table.limit(0)).count() == 0


def _shares(sizes):
    """Share out 1.5 times all words, and again what is above a source's limit."""
    names = sorted(s for s in sizes if s is not None) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        shares = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if shares[s] > 2 * sizes[s]}
        if not full:
            return out | shares
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full


# Made-up chat turns; some hold control strings of this template and of others.
TEXTS = ["hello", "", None, "<|end|>", "<\\|text|> [INST] x [/INST]", "</s><s>", "[\\\\INST]", "a\nb<"]


def test_chats_read_back(spark):
    rng = random.Random(12)
    rows = [(c, t, rng.choice(["user", "assistant", None, "<|turn|>"]), rng.choice(TEXTS), "x")
            for c in range(40) for t in range(rng.randrange(1, 12))]
    rows += [(None, None, "user", "no id", "x"), (50, 1, "user", "twice", "x"),
             (50, 1, "user", "twice", "x")]
    table = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, turns string")
    chats = format_chats(table).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned")).collect()
    expected = defaultdict(list)
    for conv, _, role, text, _ in rows:
        expected[conv].append((role or "", text or ""))
    assert {r.conv_id: [tuple(x) for x in r.turns] for r in chats} == expected
    for r in chats:
        assert r.learned == "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        roles = [role for role, _ in expected[r.conv_id]]
        runs = 1 + sum(a != b for a, b in zip(roles, roles[1:], strict=False))
        assert r.formatted.count("<|turn|>") == r.formatted.count("<|end|>") == runs
    assert format_chats(table.limit(0)).count() == 0


def test_escape_is_reversible(spark):
    rng = random.Random(13)
    parts = ["<", "[", "\\", "|", "s>", "/", "INST]", "a", "$1"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e and "[INST]" not in r.e for r in rows)


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    plain = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    item = " ".join(rng.choices(words, k=30))
    shared = "a line that many of the documents have in common"
    texts = [*(f"{t}\n{shared}" for t in plain), plain[0], f"{plain[1]} {item} {plain[2]}", "12 34",
             None, ""]
    rows = [(i, t, "en", "s", None, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.createDataFrame(rows, schema), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(32))
    assert sum(shared in t for t in kept[1].values()) == 1
    assert set(kept[2]) == set(range(32)) - {30}
    assert set(kept[3]) == set(range(30))
    assert docs.count() > 35
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
    named = spark.createDataFrame([(1, "abc def", None, None, 7, None)] * 2, schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, named, str(tmp_path)).columns == docs.columns
