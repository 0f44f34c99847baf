"""Many tree models grown together: forests, boosted trees and boosted stumps, over several folds.

Every pass over the rows fills histograms of slopes and curvatures, keyed by node, feature and bin,
where the nodes are those of all models at once. The best splits are read off the summed histograms.
Models that differ only in their number of trees, and forests also in their depth, are read from one
run.

Rows lie in blocks, a byte for each feature. A table of up to ``BLOCK_ROWS`` rows (some 25 MB) goes to
every task, and the tasks share the models; a larger one stays where it is, and the sums of its blocks
meet in the driver: a few megabytes at a time.
Both ways run the same code and grow the same trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.feature_table import TARGET
from chainlens.session import checkpoint_root

BINS = 32
BLOCK_ROWS = 250_000
_PIECE = 10_000     # rows of a block of a table that stays where it is
_NODES = 512        # whose histograms are summed at a time
_COMPARED = 32      # nodes whose splits are compared at a time
_KEPT = 2048        # nodes of a level whose histograms are kept for the next one
_MODELS = 240       # grown at a time, fewer on more rows than a piece has
_CHECKPOINT = 50    # changes of the rows' state between two checkpoints


@dataclass(frozen=True)
class TreeModel:
    """Settings of one tree model. ``kind``: 'forest', 'boosted' (logistic loss, Newton steps) or
    'stumps' (AdaBoost)."""

    kind: str = "boosted"
    trees: int = 100
    depth: int = 6
    tried: int | None = None  # features drawn for each split; None: all
    rate: float = 1.0         # of boosting
    l1: float = 0.0           # on leaf values, as l2
    l2: float = 0.0
    min_gain: float = 0.0     # of a split
    sampled: bool = False     # rows with replacement, for each tree
    columns: tuple[int, ...] | None = None  # features it may use; None: all

    def run(self) -> TreeModel:
        """The same for all models that one run serves."""
        return replace(self, trees=0, depth=0 if self.kind == "forest" else self.depth)

    def limits(self, width: int) -> tuple:
        """What a split is chosen by."""
        return (self.kind == "stumps", self.depth, min(self.tried or width, len(self.columns or range(width))),
                1.0 if self.kind == "forest" else self.rate, self.l1, self.l2, self.min_gain)


@dataclass
class Rows:
    """A block of rows with the state of the trees that grow on them. ``weight`` has a column for
    each fold: how often a row counts, 0 for those held out."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    key: np.ndarray
    name: np.ndarray
    margin: np.ndarray | None = None
    node: np.ndarray | None = None
    value: np.ndarray | None = None
    slope: np.ndarray | None = None
    curve: np.ndarray | None = None
    read: dict = field(default_factory=dict)

    def update(self, change: Callable) -> None:
        change(self)

    def total(self, of: Callable) -> np.ndarray:
        return of(self)

    def begin(self, models: list[TreeModel], folds: np.ndarray, trees: np.ndarray) -> None:
        """Roots of one new tree for each model."""
        if self.margin is None:
            self.margin = np.zeros((len(self.label), len(models)))
        kind, label = np.array([m.kind for m in models]), self.label[:, None]
        weight = self.weight[:, folds]
        sampled = np.array([m.sampled for m in models])
        if sampled.any():
            weight = weight * np.where(sampled, _draws(self.key[:, None], trees), 1)
        sign = 2 * label - 1
        chance = 0.5 * (1 + np.tanh(self.margin / 2))
        rare = weight * np.exp(np.clip(-sign * self.margin / 2, -300, 300))
        boosted, stumps = kind == "boosted", kind == "stumps"
        self.slope = np.where(boosted, (chance - label) * weight, -label * np.where(stumps, rare, weight))
        self.curve = np.where(boosted, chance * (1 - chance) * weight, np.where(stumps, rare, weight))
        self.node = np.tile(np.arange(len(models)), (len(label), 1))
        self.value = np.zeros(self.node.shape)

    def residue(self, count: int) -> np.ndarray:
        """Slope, curvature and size of the slopes of each of ``count`` nodes, and how much curvature a row
        has for its slope at least."""
        row, model = np.nonzero((self.node >= 0) & (self.curve > 0))
        node, slope, curve = self.node[row, model], self.slope[row, model], self.curve[row, model]
        size, least = np.abs(slope), np.full(count, np.inf)
        np.minimum.at(least, node, curve / np.maximum(size, 1e-300))
        return np.stack([*(np.bincount(node, x, count) for x in (slope, curve, size)), least])

    def histogram(self, nodes: np.ndarray, drawn: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Slope and curvature of ``nodes`` by bin, of the features ``drawn`` for each, and in all. The bins of
        all features lie in a row, those of each from its place in ``starts``."""
        place = np.full(max(self.node.max(initial=0), nodes[-1]) + 2, -1)  # the last is for rows in no node
        place[nodes] = np.arange(len(nodes))
        row, model = np.nonzero((place[self.node] >= 0) & (self.curve > 0))
        node = place[self.node[row, model]]
        sums = self.slope[row, model], self.curve[row, model]
        out = np.zeros((2, len(nodes), starts[-1] + 1))
        for total, of in zip(out, sums):
            total[:, -1] = np.bincount(node, of, len(nodes))
        for f, (low, high) in enumerate(zip(starts, starts[1:])):
            own = slice(None) if drawn[:, f].all() else np.flatnonzero(drawn[node, f])
            at = node[own] * (high - low) + self.bins[:, f][row[own]]
            for total, of in zip(out, sums):
                total[:, low:high] = np.bincount(at, of[own], len(nodes) * (high - low)).reshape(len(nodes), -1)
        return out

    def advance(self, level: Level) -> None:
        """Send rows on to the children of their nodes."""
        row, model = np.nonzero(self.node >= 0)
        node = self.node[row, model]
        right = (self.bins[row, level.feature[node]] > level.cut[node]).astype(int)
        self.value[row, model] = np.where(level.split[node], level.values[node, right], level.own[node])
        self.node[row, model] = level.child[node, right]

    def boost(self) -> None:
        self.margin = self.margin + self.value


@dataclass
class Level:
    """Splits of all nodes of a level: rows above ``cut`` go right. ``child`` has the places of the left and
    the right one in the next level, -1 for leaves."""

    feature: np.ndarray
    cut: np.ndarray
    split: np.ndarray
    child: np.ndarray
    values: np.ndarray
    own: np.ndarray


class SparkRows:
    """Blocks of rows in many tasks, with the methods of one block."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks, self.before, self.changes = blocks.cache(), None, 0

    def update(self, change: Callable) -> None:
        def changed(rows: Rows) -> Rows:
            change(rows)
            return rows

        self.before = self.before or self.blocks
        self.blocks, self.changes = self.blocks.map(changed), self.changes + 1

    def total(self, of: Callable) -> np.ndarray:
        if self.before is not None:
            self.blocks = self.blocks.cache()
            if self.changes >= _CHECKPOINT:
                self.blocks.checkpoint()
                self.changes = 0
        out = self.blocks.map(of).treeReduce(np.add)
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return out


def grow(rows: Rows | SparkRows, models: list[TreeModel], folds: np.ndarray, trees: np.ndarray,
         starts: np.ndarray, alive: np.ndarray, seed: int = 190,
         after: Callable[[int, bool], None] | None = None) -> list[Level]:
    """One tree for each model, level by level. ``trees``: its number; a dead model gets a leaf of 0.
    ``after`` is called with the depth reached, and whether it is the last."""
    rows.update(lambda r: r.begin(models, folds, trees))
    width = len(starts) - 1
    limits = np.array([m.limits(width) for m in models], float)
    usable = np.array([[m.columns is None or f in m.columns for f in range(width)] for m in models])
    forest = np.array([m.kind == "forest" for m in models])
    # With a penalty on the size of leaf values, rounding can't matter where one histogram is taken from another.
    steady = (limits[:, 2] == width) & (limits[:, 5] > 0)
    owner, path, levels = np.arange(len(models)), _mix(trees.astype(np.uint64) + np.uint64(seed)), []
    above = parent = other = None
    while len(owner):
        count = len(owner)
        feature, cut, split = np.zeros(count, int), np.zeros(count, int), np.zeros(count, bool)
        values, own, pure = np.zeros((count, 2)), np.zeros(count), np.zeros((count, 2), bool)
        heavy = np.zeros((count, 2), bool)
        kept = np.empty((2, count, starts[-1] + 1)) if count <= _KEPT and steady.any() else None

        def compare(nodes: np.ndarray, sums: np.ndarray, drawn: np.ndarray) -> None:
            if kept is not None:
                kept[:, nodes] = sums
            for at in range(0, len(nodes), _COMPARED):
                part = slice(at, at + _COMPARED)
                some = nodes[part]
                (feature[some], cut[some], values[some], own[some], split[some], pure[some],
                 heavy[some]) = _splits(sums[:, part], starts, limits[owner[some]], drawn[part], alive[owner[some]])

        wanted = np.ones(count, bool)
        if isinstance(rows, Rows):
            residue = rows.residue(count)
            wanted = ~_hopeless(*residue, limits[owner]) & alive[owner]
            own = np.where(alive[owner], _value(*residue[:2], limits[owner]), 0.0)
        # The histogram of the heavier child is what that of the lighter one leaves of their parent's.
        rest = np.zeros(count, bool)
        if above is not None and kept is not None:
            rest = wanted & (other >= 0) & steady[owner]
            wanted[other[rest]] = True
        wanted = np.flatnonzero(wanted & ~rest)
        for low in range(0, len(wanted), _NODES):
            nodes = wanted[low:low + _NODES]
            drawn = _drawn(usable[owner[nodes]], limits[owner[nodes], 2], path[nodes])
            compare(nodes, rows.total(lambda r, n=nodes, d=drawn: r.histogram(n, d, starts)), drawn)
        rest = np.flatnonzero(rest)
        for low in range(0, len(rest), _COMPARED):
            nodes = rest[low:low + _COMPARED]
            compare(nodes, above[:, parent[nodes]] - kept[:, other[nodes]], np.ones((len(nodes), width), bool))
        inner = (split & (limits[owner, 1] > len(levels) + 1))[:, None] & ~(pure & forest[owner][:, None])
        child = np.where(inner, np.cumsum(inner).reshape(-1, 2) - 1, -1)
        level = Level(feature, cut, split, child, values, own)
        rows.update(lambda r, x=level: r.advance(x))
        levels.append(level)
        above, parent = kept, np.repeat(np.arange(count), 2).reshape(-1, 2)[inner]
        other = np.where(heavy, child[:, ::-1], -1)[inner]
        path = np.stack([_mix(path), _mix(path + np.uint64(1))], 1)[inner]
        owner = owner[parent]
        if after:
            after(len(levels), not len(owner))
    return levels


def _drawn(usable: np.ndarray, tried: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Features that each node may be split by."""
    drawn = np.where(usable, _mix(path[:, None] + np.arange(usable.shape[1], dtype=np.uint64)) / 2.0 ** 64, 2)
    return usable & (drawn <= np.take_along_axis(np.sort(drawn, 1), tried.astype(int)[:, None] - 1, 1))


def _value(slope: np.ndarray, curve: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Value of a leaf. That of a stump that doesn't split is 0."""
    stumps, _, _, rate, l1, l2, _ = limits.T
    value = -rate * (np.sign(slope) * np.maximum(np.abs(slope) - l1, 0)) / np.maximum(curve + l2, 1e-300)
    return np.where(stumps > 0, 0.0, value)


def _hopeless(slope: np.ndarray, curve: np.ndarray, size: np.ndarray, least: np.ndarray,
              limits: np.ndarray) -> np.ndarray:
    """Nodes that no split can improve. The slopes of both sides come to ``size`` at most, with ``least``
    times as much curvature; a cut gains most if one side had them all."""
    stumps, _, _, _, l1, l2, min_gain = limits.T

    def gain(pull: np.ndarray, bent: np.ndarray) -> np.ndarray:
        return np.maximum(pull - l1, 0) ** 2 / np.maximum(bent + l2, 1e-300)

    most = gain(size, size * np.minimum(least, 1)) - gain(np.abs(slope), curve)
    return (stumps == 0) & ((most / 2 - min_gain < 4e-10) | (curve < 1.9e-9))


def _splits(sums: np.ndarray, starts: np.ndarray, limits: np.ndarray, drawn: np.ndarray,
            alive: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best split of each node: feature, bin, values of both children, own value, whether to split, which
    children have rows of one class only (in forests), and which one is the heavier."""
    stumps, _, _, rate, l1, l2, min_gain = limits.T
    of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))  # feature of each bin
    (whole_slope, whole_curve), sums = sums[:, :, -1:], sums[:, :, :-1]
    upto = np.concatenate([np.zeros((2, len(limits), 1)), sums.cumsum(-1)], 2)
    inner = np.flatnonzero(np.append(of[1:] == of[:-1], False))  # the last bin of a feature is no cut
    if not len(inner):
        inner = np.zeros(1, int)
    slope, curve = upto[:, :, inner + 1] - upto[:, :, starts[of[inner]]]
    rest = whole_curve - curve
    each = (slice(None), None)

    def gain(x: np.ndarray, bent: np.ndarray) -> np.ndarray:
        pull = np.abs(x)
        if l1.any():
            pull -= l1[each]
            np.maximum(pull, 0, out=pull)
        pull *= pull
        pull /= np.maximum(bent + l2[each], 1e-12)
        return pull

    gains = gain(slope, curve)
    gains += gain(whole_slope - slope, rest)
    gains -= gain(whole_slope, whole_curve)
    gains /= 2
    gains -= min_gain[each]
    error = None
    if stumps.any():
        # Weight on the wrong side of a stump: class 1 on the left, class 0 on the right.
        error = (rest + whole_slope - 2 * slope) / np.maximum(whole_curve, 1e-300)
        gains = np.where(stumps[each] > 0, 0.5 - np.minimum(error, 1 - error), gains)
    able = drawn[:, of[inner]] & (curve > 1e-9) & (rest > 1e-9)
    gains = np.where(able, np.round(gains, 9), -np.inf)  # rounded, so that equal splits stay equal
    best = gains.argmax(1)
    feature, cut = of[inner[best]], inner[best] - starts[of[inner[best]]]
    at = np.arange(len(best))
    split = (gains[at, best] > 1e-12) & alive
    slopes = np.stack([slope[at, best], whole_slope[:, 0] - slope[at, best]])
    curves = np.stack([curve[at, best], rest[at, best]])
    values = np.stack([_value(x, bent, limits) for x, bent in zip(slopes, curves)], 1)
    if error is not None:
        wrong = np.clip(error[at, best], 1e-12, 1 - 1e-12)
        vote = rate * np.log((1 - wrong) / wrong)
        values = np.where(stumps[:, None] > 0, np.stack([-vote, vote], 1), values)
    own = np.where(alive, _value(whole_slope[:, 0], whole_curve[:, 0], limits), 0.0)
    right = curves[1] > curves[0]
    return feature, cut, values, own, split, ((slopes == 0) | (slopes == -curves)).T, np.stack([~right, right], 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draws(key: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """How often a sample with replacement has each row."""
    chance = _mix(key + _mix(trees.astype(np.uint64) + np.uint64(1))) / 2.0 ** 64
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(upto, chance).astype(float)


def grow_all(rows: Rows | SparkRows, models: dict[int, TreeModel], folds: Iterable[int], starts: np.ndarray,
             seed: int = 190) -> None:
    """Grow models that one run serves per (run, fold); ``read`` of the rows gets the probability of
    class 1 under each (model, fold)."""
    runs = defaultdict(list)
    for i, model in models.items():
        runs[model.run()].append(i)
    columns = [(replace(run, depth=max(models[i].depth for i in own)), own, fold)
               for run, own in runs.items() for fold in folds]
    most = _MODELS if isinstance(rows, SparkRows) else max(1, _MODELS * _PIECE // max(_PIECE, len(rows.label)))
    forests = [(run, own, fold, tree) for run, own, fold in columns if run.kind == "forest"
               for tree in range(max(models[i].trees for i in own))]
    for at in range(0, len(forests), most):
        part = forests[at:at + most]
        rows.update(lambda r: setattr(r, "margin", None))

        def take(depth: int, last: bool, part=part) -> None:
            wanted = [(c, i, fold, models[i].trees) for c, (_, own, fold, tree) in enumerate(part) for i in own
                      if tree < models[i].trees and (models[i].depth == depth or last and models[i].depth > depth)]
            if wanted:
                rows.update(lambda r: _add(r, wanted))

        grow(rows, [x[0] for x in part], np.array([x[2] for x in part]), np.array([x[3] for x in part]),
             starts, np.ones(len(part), bool), seed, take)
    boosted = [x for x in columns if x[0].kind != "forest"]
    for at in range(0, len(boosted), most):
        part = boosted[at:at + most]
        rows.update(lambda r: setattr(r, "margin", None))
        boost(rows, [x[0] for x in part], np.array([x[2] for x in part]), starts,
              {(i, fold): (c, models[i].trees) for c, (_, own, fold) in enumerate(part) for i in own}, seed)


def _add(rows: Rows, wanted: list[tuple[int, int, int, int]]) -> None:
    for column, model, fold, trees in wanted:
        rows.read[model, fold] = rows.read.get((model, fold), 0) + rows.value[:, column] / trees


def boost(rows: Rows | SparkRows, models: list[TreeModel], folds: np.ndarray, starts: np.ndarray,
          wanted: dict[tuple[int, int], tuple[int, int]], seed: int = 190) -> list[list[Level]]:
    """Add trees to all models in lock step. ``wanted``: column and number of trees to read off."""
    votes, alive, grown = np.zeros(len(models)), np.ones(len(models), bool), []
    stumps = np.array([m.kind == "stumps" for m in models])
    last = np.zeros(len(models), int)
    for column, trees in wanted.values():
        last[column] = max(last[column], trees)
    for tree in range(1, int(last.max(initial=0)) + 1):
        if (alive & (last >= tree)).any():
            levels = grow(rows, models, folds, np.full(len(models), tree), starts, alive & (last >= tree), seed)
            rows.update(lambda r: r.boost())
            grown.append(levels)
            vote = np.abs(levels[0].values[:, 1]) * levels[0].split
            votes += np.where(stumps, vote, 0)
            # A stump that is never wrong, or no better than chance, ends its model.
            rates = np.array([m.rate for m in models])
            alive &= ~stumps | ((vote > 0) & (vote < 27.6 * rates))
        due = {at: column for at, (column, trees) in wanted.items() if trees == tree}
        if due:
            scale = np.where(stumps, 1 / np.maximum(votes, 1e-300), 1.0)
            rows.update(lambda r, due=due, scale=scale: r.read.update(
                {at: 0.5 * (1 + np.tanh(r.margin[:, c] * scale[c] / 2)) for at, c in due.items()}))
    return grown


def binned(table: DataFrame, features: tuple[str, ...]) -> list[np.ndarray]:
    """Cuts of each feature into bins with about as many rows each."""
    cuts = table.approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 0.001)
    return [np.unique(x) for x in cuts]


def _starts(cuts: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *(len(x) + 1 for x in cuts)])


def _blocks(cuts: list[np.ndarray], n_folds: int) -> Callable:
    """Blocks of rows: address, a number for it, label, a weight for each fold, features."""
    def block(part: list[tuple]) -> Rows:
        name, data = np.array([x[0] for x in part], object), np.array([x[1:] for x in part], float)
        return Rows(bins_of(data[:, 2 + n_folds:], cuts), data[:, 1], data[:, 2:2 + n_folds],
                    _mix(data[:, 0].astype(np.uint64)), name)

    size = min(_PIECE, BLOCK_ROWS)

    def run(found: Iterator) -> Iterator[Rows]:
        part = []
        for row in found:
            part.append(tuple(row))
            if len(part) == size:
                yield block(part)
                part = []
        if part:
            yield block(part)
    return run


def _joined(blocks: Iterable[Rows]) -> Rows | None:
    """One block of several."""
    blocks = sorted(blocks, key=lambda r: r.name[0])
    if not blocks:
        return None
    bins = np.concatenate([r.bins.T for r in blocks], 1).T
    return Rows(bins, *(np.concatenate([getattr(r, x) for r in blocks]) for x in ("label", "weight", "key", "name")))


def bins_of(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    found = [np.searchsorted(c, x, side="left").astype(np.uint8) for c, x in zip(cuts, values.T)]
    return np.stack(found).T  # the bins of a feature lie together


def _numbers(table: DataFrame, features: tuple[str, ...], n_folds: int) -> DataFrame:
    return table.select("address", F.xxhash64("address").bitwiseAND((1 << 52) - 1).cast("double"),
                        F.col(TARGET).cast("double"),
                        *(F.col("copies")[k].cast("double") for k in range(n_folds)), *features)


def score_models(table: DataFrame, models: list[TreeModel], features: tuple[str, ...], n_folds: int,
                 seed: int = 190, by_row: bool = False) -> DataFrame:
    """Scores of every model: setting (its place in the list), fold, part ('train' or 'test'),
    s (probability of class 1), pos and neg (rows of each class with it). With ``by_row``, the scores of
    single rows: setting, fold, address, probability.

    ``table`` has address, the target, the features and copies, an array with the weight of the row
    for each fold, 0 where it is held out.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    cuts, data = binned(table, features), _numbers(table, features, n_folds)
    starts = _starts(cuts)
    of, kind = ((_by_row, "setting int, fold int, address string, probability double") if by_row else
                (_counted, "setting int, fold int, part string, s double, pos long, neg long"))
    sc, numbered = spark.sparkContext, dict(enumerate(models))
    blocks = data.rdd.mapPartitions(_blocks(cuts, n_folds))
    if data.count() > BLOCK_ROWS:
        rows = SparkRows(blocks)
        grow_all(rows, numbered, range(n_folds), starts, seed)
        return spark.createDataFrame(rows.blocks.flatMap(of), kind)
    shared = sc.broadcast(_joined(blocks.collect()))
    if shared.value is None:
        return spark.createDataFrame([], kind)
    runs = defaultdict(dict)
    for i, model in numbered.items():
        runs[model.run()][i] = model
    # Runs of one kind stand together, so each task takes some of every kind.
    runs = [(own, fold) for own in runs.values() for fold in range(n_folds)]
    tasks = min(len(runs), 4 * sc.defaultParallelism)

    def run(task: int) -> Iterator[tuple]:
        for fold in range(n_folds):
            own = {i: m for models, k in runs[task::tasks] if k == fold for i, m in models.items()}
            if own:
                rows = replace(shared.value, read={})
                grow_all(rows, own, [fold], starts, seed)
                yield from of(rows)

    return spark.createDataFrame(sc.parallelize(range(tasks), tasks).flatMap(run), kind)


def fit_boosted(table: DataFrame, model: TreeModel, features: tuple[str, ...],
                seed: int = 190) -> tuple[list[np.ndarray], list[list[Level]]]:
    """Cuts and trees of one boosted model over the rows of ``table``, for ``boosted_probability``."""
    checkpoint_root(table.sparkSession)
    table = table.withColumn("copies", F.array(F.lit(1.0)))
    cuts = binned(table, features)
    blocks = _numbers(table, features, 1).rdd.mapPartitions(_blocks(cuts, 1))

    def trees(rows: Rows | SparkRows) -> list[list[Level]]:
        return boost(rows, [model], np.zeros(1, int), _starts(cuts), {(0, 0): (0, model.trees)}, seed)

    if table.count() > BLOCK_ROWS:
        return cuts, trees(SparkRows(blocks))
    whole = blocks.coalesce(1, shuffle=True).mapPartitions(lambda found: [_joined(found)])
    return cuts, next(iter(whole.filter(lambda rows: rows is not None).map(trees).collect()), [])


def boosted_probability(values: np.ndarray, cuts: list[np.ndarray], trees: list[list[Level]]) -> np.ndarray:
    """Probability of class 1 for rows of feature values."""
    count = len(values)
    rows = Rows(bins_of(values, cuts), np.zeros(count), np.zeros((count, 1)), np.zeros(count), np.zeros(count),
                margin=np.zeros((count, 1)))
    for levels in trees:
        rows.node, rows.value = np.zeros((count, 1), int), np.zeros((count, 1))
        for level in levels:
            rows.advance(level)
        rows.boost()
    return 0.5 * (1 + np.tanh(rows.margin[:, 0] / 2))


def _by_row(rows: Rows) -> list[tuple]:
    return [(model, fold, name, s) for (model, fold), score in rows.read.items()
            for name, s in zip(rows.name.tolist(), score.tolist())]


def _counted(rows: Rows) -> list[tuple]:
    """Rows of each class by score."""
    out = []
    for (model, fold), score in rows.read.items():
        for part, own in (("train", rows.weight[:, fold] > 0), ("test", rows.weight[:, fold] == 0)):
            values, place = np.unique(score[own], return_inverse=True)
            pos = np.bincount(place, rows.label[own], len(values))
            for s, a, n in zip(values.tolist(), pos.tolist(), np.bincount(place, minlength=len(values)).tolist()):
                out.append((model, fold, part, float(s), int(a), int(n - a)))
    return out
