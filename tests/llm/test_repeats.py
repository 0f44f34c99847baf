"""Line and substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainlens.llm import repeats
from chainlens.llm.line_dedup import dedup_lines
from chainlens.llm.substring_dedup import COVER, PERIOD, dedup_substrings

LONG = "this line is long enough to count as a shared one"


@pytest.mark.parametrize(("by_document", "at_least"), [(True, 3), (False, 2)])
def test_stream_finds_repeats_wherever_tasks_and_batches_end(by_document, at_least):
    rng = random.Random(1)
    for _ in range(400):
        rows = sorted({(rng.randrange(4), -rng.randrange(7), rng.randrange(5))
                       for _ in range(rng.randrange(1, 60))})
        rows = [(key, -doc, 0, pos) for key, doc, pos in rows]
        cuts = sorted(rng.randrange(len(rows) + 1) for _ in range(3))
        if by_document:  # all rows of a key and document go to one task
            cuts = [c for c in cuts if c in (0, len(rows)) or rows[c - 1][:2] != rows[c][:2]]
        decided, opened, counts = [], [], defaultdict(lambda: [0, -1])
        for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            for out in repeats._stream(_batches(rows[a:b], rng), at_least, by_document):
                for r in out.to_pylist():
                    place = (r["doc_id"], r["version"], r["pos"])
                    if r["kind"] == 0:
                        decided.append(place)
                    elif r["kind"] == 1:
                        opened.append((r["key"], place))
                    else:
                        counts[r["key"]][0] += r["members"]
                        counts[r["key"]][1] = max(counts[r["key"]][1], r["doc_id"])
        decided += [place for key, place in opened if counts[key][0] >= at_least
                    and not (by_document and place[0] == counts[key][1])]
        groups = defaultdict(list)
        for key, *place in rows:
            groups[key].append(tuple(place))
        expected = []
        for places in groups.values():
            docs = {x[0] for x in places}
            if by_document and len(docs) >= at_least:
                expected += [x for x in places if x[0] != max(docs)]
            elif not by_document and len(places) >= at_least:
                expected += places
        assert sorted(decided) == sorted(expected)


def _batches(rows, rng):
    while rows:
        size = rng.randrange(1, 6)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[:size], strict=True)],
                                         names=repeats.COLUMNS)
        rows = rows[size:]


def test_shared_lines_stay_in_the_largest_document(documents):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\n{LONG}\nend") for i in range(5)]
    rows += [(9, None), (10, ""), (None, LONG), (11, "é" * 39), (12, "a\n\n")]
    found = {r.row.doc_id: r for r in dedup_lines(documents(rows)).collect()}
    assert len(found) == len(rows)
    for i in range(4):
        assert (found[i].n_lines, found[i].n_dropped) == (4, 2)
        assert found[i].row.text == f"own {i}\nend"
        assert found[i].row.key == "x"
    assert found[4].n_dropped == 0 and found[4].row.text == rows[4][1]
    assert found[None].row.text == LONG
    assert (found[9].n_lines, found[9].row.text) == (1, "")
    assert (found[12].n_lines, found[12].row.text) == (3, "a\n\n")


def test_lines_keep_apart_documents_that_share_an_id(documents):
    rows = [(i, LONG) for i in range(4)] + [(4, LONG), (0, f"{LONG}\nother"), (1, LONG)]
    found = sorted((r.row.doc_id, r.row.text) for r in dedup_lines(documents(rows)).collect())
    assert found == [(0, ""), (0, "other"), (1, ""), (1, ""), (2, ""), (3, ""), (4, LONG)]


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(2)
    passages = [[f"w{rng.randrange(9)}" for _ in range(n)] for n in (34, 35, 36, 80)]
    rows = []
    for i in range(40):
        words = [f"u{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((i, " \n".join(words)))
    rows += [(40, None), (41, ""), (42, " \t "), (43, "same " * 40), (44, rows[3][1])]
    starts = Counter(tuple(w[k:k + 35]) for _, t in rows for w in [(t or "").split()]
                     for k in range(len(w) - 34))
    found = {r.doc_id: r for r in dedup_substrings(documents(rows)).collect()}
    assert sum(r.n_removed for r in found.values()) > 500
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 34):
            if starts[tuple(words[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_empty_tables(documents):
    assert dedup_lines(documents([])).count() == 0
    assert dedup_substrings(documents([])).count() == 0


def test_invalid_utf8_becomes_the_replacement_character(spark):
    """The broken bytes are made up for the test."""
    line = b"\xff" + LONG.encode() + b" \xe2\x82"
    words = b" ".join(b"word%d\xff" % i for i in range(40))
    rows = [(i, b"own %d \xc3\n%s\n%s" % (i, line, words)) for i in range(5)]
    docs = (spark.createDataFrame(rows, "doc_id long, raw binary")
            .select("doc_id", F.col("raw").cast("string").alias("text")))
    found = {r.row.doc_id: r for r in dedup_lines(docs).collect()}
    assert [found[i].n_dropped for i in range(5)] == [2, 2, 2, 2, 0]
    assert found[0].row.text == "own 0 �"
    assert found[4].row.text == rows[4][1].decode(errors="replace")
    left = {r.doc_id: r for r in dedup_substrings(docs).collect()}
    assert left[3].text == "own 3" and left[3].n_removed == left[3].n_words - 2
