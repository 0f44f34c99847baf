"""Language-model scoring with a three-word model that is spread over shards.

Documents are handled in groups of some megabytes. A group sends each n-gram it has to a shard once,
however often it occurs, with its count in the texts to learn from. The shard puts the learned
n-grams of all groups into an Elias-Fano trie: contexts, pointers, successors, and a value for each,
which is a count for single words and a count on a logarithmic scale for pairs and triples. It looks
up there what each group sent, and answers with the values alone. A triple lies in the shard of its
first two words, whose entry points to it.

A word's probability mixes its shares among the successors of the two words before, among those of
the word before, and among all words. How much each counts is left open: a text's probability is the
mean over several weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.elias_fano import SUCCESSOR_BITS, Trie
from chainlens.llm.text import word_hashes

GROUP_BYTES = 6_000_000    # text scored together
SHARD_BYTES = 10_000_000   # text to one shard
WEIGHTS = (0.05, 0.2, 0.5, 1.0)  # of what fewer words before tell
_END = word_hashes([b""], 1)[0]  # no word is empty
_KEY_BITS = 2 * SUCCESSOR_BITS
_KEY = np.uint64((1 << _KEY_BITS) - 1)
_SPREAD = 0x9E3779B97F4B  # odd, so that multiplying by it can be undone
#: The smallest count with each value of one byte: eight steps for a factor of two, later two.
_LEAST = np.r_[0, np.unique(np.ceil(2.0 ** np.r_[0:16:1 / 8, 16:64:1 / 2])), np.inf]


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from some documents and score all: doc_id, n_tokens, n_known, train_tokens,
    base_score, score.

    ``docs`` has doc_id, text and learn, which says whether to learn from the row (null: no); other
    columns are ignored. Tokens are words, with A-Z lower-cased, and one end for each text.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of the words alone,
    with 0.1 added to each count. ``n_known`` counts tokens that occur in the training texts.

    Null texts count as empty: one token, the end. Rows that share a doc_id, or have none, are
    scored one by one. With nothing to learn from, no token is known.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.coalesce("learn", F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, groups = size // SHARD_BYTES + 1, size // GROUP_BYTES + 1
    words = (texts.where("learn").select("text").mapInArrow(_word_counts, "word long, count long")
             .groupBy("word").agg(F.sum("count").alias("count")))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()

    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
                               .cast("int"))
    asked = grouped.groupBy("part").applyInArrow(
        lambda x: _ask(x, shards), "part int, size int, shard int, keys binary, counts binary, "
        "runs binary, longer binary, longer_counts binary")
    answers = asked.groupBy("size", "shard").applyInArrow(
        _answer, "part int, size int, shard int, found binary, longer binary")
    return (grouped.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(_score(shards, total, distinct),
                          "doc_id long, n_tokens long, n_known long, base_score double, "
                          "score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long")
                    .alias("train_tokens"), "base_score", "score"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and count of each token, summed up over some megabytes of text at a time."""
    counts, size = Counter(), 0
    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py()
            counts.update(text.lower().split())
            counts[b""] += 1
            size += len(text)
            if size > GROUP_BYTES:
                yield _counted(counts)
                counts, size = Counter(), 0
    if counts:
        yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(word_hashes(counts, len(counts)).view(np.int64)),
         pa.array(list(counts.values()), pa.int64())], names=["word", "count"])


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and how many each text has."""
    parts = []
    for text in texts:
        words = text.lower().split()
        parts.append(np.append(word_hashes(words, len(words)), _END))
    return np.concatenate(parts), np.array([len(x) for x in parts])


def _keys(tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and key of each token's word and of the pair with the word before. A text follows the
    end of another, so its first word has the end before it."""
    before = np.append(_END, tokens[:-1])
    shift = np.uint64(64 - SUCCESSOR_BITS)
    yield 1, tokens >> np.uint64(64 - _KEY_BITS)
    yield 2, (before >> shift) << np.uint64(SUCCESSOR_BITS) | tokens >> shift


def _distinct(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Distinct keys, spread evenly over their range, the place of each input key among them, and
    the slice of each shard, which is a part of the range."""
    spread, place = np.unique(keys * np.uint64(_SPREAD) & _KEY, return_inverse=True)
    shard = (spread >> np.uint64(_KEY_BITS - 32)) * np.uint64(shards) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    return spread, place, [(int(shard[a]), slice(a, b)) for a, b in
                           zip(starts, np.r_[starts[1:], len(shard)], strict=True)]


def _longer(tokens: np.ndarray, lengths: np.ndarray, place: np.ndarray,
            pairs: int) -> tuple[np.ndarray, ...]:
    """Distinct triples in the order of their first two words, a pair with a place below ``pairs``:
    where each pair's begin, successor, and for all tokens but the first of each text its position
    and the place of its triple."""
    inner = np.ones(len(tokens), bool)
    inner[np.r_[0, np.cumsum(lengths)[:-1]]] = False
    at = np.flatnonzero(inner)
    keys = (place[at - 1].astype(np.uint64) << np.uint64(SUCCESSOR_BITS)
            | tokens[at] >> np.uint64(64 - SUCCESSOR_BITS))
    keys, found = np.unique(keys, return_inverse=True)
    starts = np.searchsorted(keys, np.arange(pairs + 1, dtype=np.uint64) << np.uint64(SUCCESSOR_BITS))
    return starts, keys & np.uint64((1 << SUCCESSOR_BITS) - 1), at, found


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers that are mostly small, compressed byte by byte, behind their length in bytes."""
    raw = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _restored(raw: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    values = np.frombuffer(pa.decompress(raw[8:], size, "zstd", asbytes=True) if size else b"",
                           np.uint8)
    return np.ascontiguousarray(values.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _packed(spread: np.ndarray) -> bytes:
    """Rising keys as their differences, which take about four bytes each."""
    return _squeezed(np.diff(spread, prepend=np.uint64(0)))


def _unpacked(raw: bytes) -> np.ndarray:
    """The keys as they were before they were spread."""
    return np.cumsum(_restored(raw, "<u8")) * np.uint64(pow(_SPREAD, -1, 1 << _KEY_BITS)) & _KEY


def _packed_successors(successors: np.ndarray) -> bytes:
    """Three bytes each."""
    return successors.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _unpacked_successors(raw: bytes) -> np.ndarray:
    parts = np.pad(np.frombuffer(raw, np.uint8).reshape(-1, 3), ((0, 0), (0, 1)))
    return parts.view("<u4")[:, 0].astype(np.uint64)


def _ask(texts: pa.Table, shards: int) -> pa.Table:
    """Each n-gram of a group of texts once, with its count in those to learn from."""
    part, rows = texts["part"][0].as_py(), []
    tokens, lengths = _tokens(texts["text"].to_pylist())
    learned = np.repeat(texts["learn"].to_numpy(), lengths)
    for size, keys in _keys(tokens):
        keys, place, by_shard = _distinct(keys, shards)
        counts = np.bincount(place[learned], minlength=len(keys)).astype("<u4")
        if size == 2:
            starts, successors, at, found = _longer(tokens, lengths, place, len(keys))
            longer = np.bincount(found[learned[at]], minlength=len(successors)).astype("<u4")
        for shard, own in by_shard:
            more = (b"", b"", b"")
            if size == 2:
                bounds = starts[own.start:own.stop + 1]
                inside = slice(bounds[0], bounds[-1])
                more = (_squeezed(np.diff(bounds).astype("<u4")),
                        _packed_successors(successors[inside]), _squeezed(longer[inside]))
            rows.append((part, size, shard, _packed(keys[own]), _squeezed(counts[own]), *more))
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
        *[pa.int32()] * 3, *[pa.binary()] * 5), strict=True)],
        names=["part", "size", "shard", "keys", "counts", "runs", "longer", "longer_counts"])


def _answer(asked: pa.Table) -> pa.Table:
    """Build the trie of one shard and look up the n-grams of every group, in the order asked."""
    column = {x: asked[x].to_pylist() for x in asked.column_names}
    parts = [_unpacked(x) for x in column["keys"]]
    keys, ends = np.concatenate(parts), np.cumsum([len(x) for x in parts])[:-1]
    learned, counts = _summed(keys, column["counts"])
    if column["size"][0] == 1:
        found = Trie(Trie.build(learned, counts)).find(keys).astype("<u8")
        longer = [b""] * len(parts)
    else:
        runs = np.concatenate([_restored(x, "<u4") for x in column["runs"]])
        parts = [_unpacked_successors(x) for x in column["longer"]]
        pair, successors = np.repeat(np.arange(len(keys)), runs), np.concatenate(parts)
        # Where a triple was learned, so were its first two words.
        place = np.searchsorted(learned, keys).astype(np.uint64)
        trie = Trie(Trie.build(learned, _scaled(counts), *_summed(
            place[pair] << np.uint64(SUCCESSOR_BITS) | successors, column["longer_counts"], _scaled)))
        places = trie.places(keys)
        found = trie.value_at(places).astype("u1")
        longer = [_squeezed(x) for x in np.split(
            trie.find_longer(places[pair], successors).astype("u1"),
            np.cumsum([len(x) for x in parts])[:-1])]
    return pa.table({**{x: asked[x] for x in ("part", "size", "shard")},
                     "found": pa.array([_squeezed(x) for x in np.split(found, ends)], pa.binary()),
                     "longer": pa.array(longer, pa.binary())})


def _summed(keys: np.ndarray, counts: list[bytes],
            scale: Callable = lambda x: x) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with a count, and the sums of their counts."""
    counts = np.concatenate([_restored(x, "<u4") for x in counts])
    keys, counts = keys[counts > 0], counts[counts > 0]
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], scale(
        np.add.reduceat(counts, starts, dtype=np.uint64) if len(keys) else counts.astype(np.uint64))


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte, rounded down to the steps of a logarithmic scale."""
    return (np.searchsorted(_LEAST, counts, side="right") - 1).astype(np.uint8)


def _score(shards: int, total: int, distinct: int) -> Callable:
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, lengths = _tokens(texts["text"].to_pylist())
        known = {(x["size"], x["shard"]): (x["found"], x["longer"]) for x in answers.to_pylist()}
        values = []
        for size, keys in _keys(tokens):
            keys, place, by_shard = _distinct(keys, shards)
            own = [known[size, shard] for shard, _ in by_shard]
            values.append(np.concatenate([_restored(x, "<u8" if size == 1 else "u1")
                                          for x, _ in own])[place])
        *_, at, found = _longer(tokens, lengths, place, len(keys))
        triples = np.zeros(len(tokens))
        triples[at] = _LEAST[np.concatenate([_restored(x, "u1") for _, x in own])[found]]
        count, pairs = values[0].astype(float), _LEAST[values[1]]
        # The largest count with the value of the two words before: shares add up to 1 at most.
        context = np.zeros(len(tokens))
        context[at] = np.where(pairs > 0, _LEAST[values[1].astype(int) + 1] - 1, 0)[at - 1]
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        # What stands before a text's first token is an end, as often as there are ends.
        before = np.r_[0.0, count[:-1]]
        before[starts] = count[starts + lengths - 1]
        single = (count + 0.1) / (total + 0.1 * (distinct + 1))
        after = np.minimum(1, pairs / np.maximum(before, 1))
        after_two = np.minimum(1, triples / np.maximum(context, 1))
        trust = context / (context + 1)  # two words seen together once tell little
        scores = []
        for w in WEIGHTS:
            chance, longest = w * single + (1 - w) * after, (1 - w) * trust
            scores.append(np.add.reduceat(
                np.log10((1 - longest) * chance + longest * after_two), starts))
        scores = np.array(scores)
        best = scores.max(0)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(single), starts),
            "score": best + np.log10((10 ** (scores - best)).mean(0))})
    return run
