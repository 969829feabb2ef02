"""Random forests for judging rows, where the votes are needed and no saved model.

Trees grow level by level. Each task counts its rows by tree, open node, feature value and
class; the counts of one tree meet in one task, which picks its splits. Rows stay where they
are. Of a category's indicators a row only counts towards the one that it has, and only where
the node may split on it, so it takes about three counts a level and tree, however many
features there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.plans.model import LABEL_INDEX, ForestSetting

# Values of a numeric feature are told apart by at most this many ranges.
RANGES = 32
MARKS = 1 << 20
# How often a row is drawn into a tree's training rows, by 16 random bits (Poisson with mean 1).
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)])
DRAWN = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int8)
DRAWN_ONCE = int(np.searchsorted(DRAWN, 1))  # smaller bits leave the row out


@dataclass
class Coding:
    """How rows become small numbers: ranges of numeric columns and codes of category columns.

    ``categories`` gives each index column's number of known values; all share one row of codes."""

    thresholds: dict[str, np.ndarray]
    categories: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return [*self.thresholds, *self.categories]

    @property
    def n_codes(self) -> int:
        return sum(self.categories.values())

    def encode(self, columns) -> np.ndarray:
        """One line for each column, one place for each row. Unknown values get a code that no split uses."""
        lines, first = [], 0
        for (name, cuts), values in zip(self.thresholds.items(), columns):
            lines.append(np.searchsorted(cuts, values.to_numpy(float)))
        for n, values in zip(self.categories.values(), columns[len(self.thresholds):]):
            index = values.to_numpy(float)
            lines.append(np.where(index < n, index + first, self.n_codes))
            first += n
        return np.array(lines, dtype=np.int32)


def fit_coding(rows: DataFrame, numeric, categories: dict[str, int]) -> Coding:
    """Thresholds between all values of columns that have few, and between equally full ranges of others."""
    shares = [i / RANGES for i in range(1, RANGES)]
    found = rows.agg(*[F.approx_count_distinct(c).alias(f"n_{c}") for c in numeric],
                     *[F.percentile_approx(c, shares, 1_000).alias(c) for c in numeric]).first()
    few = [c for c in numeric if found[f"n_{c}"] <= 1.2 * RANGES]
    values = rows.agg(*[F.collect_set(c).alias(c) for c in few]).first() if few else {}
    cuts = {c: np.unique(values[c])[:-1] if c in few and len(values[c]) <= RANGES else np.unique(found[c] or [])
            for c in numeric}
    return Coding(cuts, categories)


@dataclass
class Candidates:
    """What the open nodes of one tree may split on, and where the counts for it stand.

    Each node has its total first, then all nodes' candidates follow: a count for each range of a
    numeric column, one for an indicator."""

    slots: np.ndarray
    n_numeric: int
    start: np.ndarray = field(init=False)
    size: int = field(init=False)

    def __post_init__(self):
        widths = np.where(self.slots < self.n_numeric, RANGES, 1).ravel()
        ends = len(self.slots) + np.cumsum(widths)
        self.start, self.size = (ends - widths).reshape(self.slots.shape), int(ends[-1])


def draw_candidates(seed, n_nodes: int, coding: Coding) -> Candidates:
    """For each node as many different features as the square root of their number, in ascending order."""
    n = len(coding.thresholds) + coding.n_codes
    k, rng = math.ceil(math.sqrt(n)), np.random.default_rng(seed)
    slots = np.full((n_nodes, k), -1)
    for i, last in enumerate(range(n - k, n)):
        pick = rng.integers(0, last + 1, n_nodes)
        slots[:, i] = np.where((slots == pick[:, None]).any(axis=1), last, pick)
    return Candidates(np.sort(slots, axis=1), len(coding.thresholds))


@dataclass
class Forest:
    """Trees in one list of nodes; tree t starts at node t.

    A row goes to the node after ``child`` if its value of ``feature`` is above ``low`` and at most
    ``high``, else to ``child``. Leaves lead to themselves."""

    coding: Coding
    n_trees: int
    votes: np.ndarray
    depth: int = 0

    def __post_init__(self):
        n = len(self.votes)
        self.child, self.feature, self.low = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int32)
        self.high = np.full(n, -1, np.int32)

    def reach(self, values: np.ndarray, rows: np.ndarray, tree: int) -> np.ndarray:
        """The node of ``tree`` in which each of the ``rows`` of coded ``values`` ends."""
        flat, width = values.ravel(), values.shape[1]
        node = np.full(len(rows), tree)
        for _ in range(self.depth):
            value = flat[self.feature[node] * width + rows]
            node = self.child[node] + ((value > self.low[node]) & (value <= self.high[node]))
        return node

    def split(self, nodes: np.ndarray, found: pd.DataFrame) -> np.ndarray:
        """Give ``nodes`` two children each, and return the children's class counts."""
        first = len(self.child) + 2 * np.arange(len(nodes))
        self.child[nodes], self.feature[nodes] = first, found.feature
        self.low[nodes], self.high[nodes] = found.low, found.high
        counts = np.stack([np.stack(found.left), np.stack(found.right)], axis=1).reshape(2 * len(nodes), -1)
        more = Forest(self.coding, 0, counts / counts.sum(axis=1, keepdims=True))
        more.child += len(self.child)
        for name in ("votes", "child", "feature", "low", "high"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(more, name)]))
        self.depth += 1
        return counts

    def probabilities(self) -> Column:
        """Each class's mean share of the training rows in the leaves that a row reaches."""
        def judge(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                values = self.coding.encode(columns)
                rows = np.arange(values.shape[1])
                total = sum(self.votes[self.reach(values, rows, tree)] for tree in range(self.n_trees))
                yield pd.Series(list(total / self.n_trees), dtype=object)

        return F.pandas_udf(judge, "array<double>")(*self.coding.columns)


def _count(values: np.ndarray, forest: Forest, tree: int, place: np.ndarray, options: Candidates, n_classes: int, rng) -> np.ndarray:
    """Counts of the rows in a tree's open nodes, by class, for all that the nodes may split on.

    ``values`` are coded rows with their class in the last line; ``place`` numbers the open nodes."""
    numeric = options.slots < options.n_numeric
    n_numbers, width = numeric.sum(axis=1), forest.coding.n_codes + 1
    # Indicators are looked up by node and code. Most rows have none that counts: the marks tell them quickly.
    keys = (np.arange(len(numeric))[:, None] * width + options.slots - options.n_numeric)[~numeric]
    key_start, marked = options.start[~numeric], np.zeros(MARKS, bool)
    marked[keys & (MARKS - 1)] = True
    bits = np.frombuffer(rng.bytes(2 * values.shape[1]), np.uint16) if rng else np.full(values.shape[1], DRAWN_ONCE, np.uint16)
    rows = np.flatnonzero(bits >= DRAWN_ONCE)
    node = place[forest.reach(values, rows, tree)]
    is_open = node >= 0
    if not is_open.all():
        rows, node = rows[is_open], node[is_open]
    label, drawn = values[-1][rows], DRAWN[bits[rows]]
    at, times = [node * n_classes + label], [drawn]

    def add(slot, which):
        at.append(slot * n_classes + label[which])
        times.append(drawn[which])

    some = np.arange(len(rows))
    for i in range(n_numbers.max()):
        some = some[n_numbers[node[some]] > i]
        where = node[some]
        add(options.start[:, i][where] + values[options.slots[:, i][where], rows[some]], some)
    for line in range(options.n_numeric, len(values) - 1):
        key = node * width + values[line][rows]
        some = np.flatnonzero(marked[key & (MARKS - 1)])
        if len(some):
            found = np.minimum(np.searchsorted(keys, key[some]), len(keys) - 1)
            hit = keys[found] == key[some]
            add(key_start[found[hit]], some[hit])
    return np.bincount(np.concatenate(at), np.concatenate(times), options.size * n_classes)


def _best_splits(counts: np.ndarray, options: Candidates, coding: Coding, least: int) -> pd.DataFrame:
    """The split of each node that lowers Gini impurity most, for nodes that have one."""
    numeric = options.slots < options.n_numeric
    n_nodes, top = len(numeric), np.iinfo(np.int32).max
    node, i = np.nonzero(numeric)
    ranges = counts[options.start[node, i][:, None] + np.arange(RANGES)]
    above = (ranges.sum(axis=1, keepdims=True) - ranges.cumsum(axis=1)).reshape(-1, counts.shape[1])
    cut = np.tile(np.arange(RANGES), len(node))
    numbers = np.repeat(node, RANGES), np.repeat(options.slots[node, i], RANGES), cut, np.full(len(cut), top)
    node, i = np.nonzero(~numeric)
    code = options.slots[node, i] - options.n_numeric
    line = options.n_numeric + np.searchsorted(np.cumsum(list(coding.categories.values())), code, side="right")
    node, feature, low, high = (np.concatenate(both) for both in zip(numbers, (node, line, code - 1, code)))
    right = np.concatenate([above, counts[options.start[~numeric]]])
    left = counts[node] - right
    n_left, n_right = left.sum(axis=1), right.sum(axis=1)
    ok = np.flatnonzero(np.minimum(n_left, n_right) >= max(least, 1))
    node, left, right = node[ok], left[ok], right[ok]
    whole = counts[:n_nodes]
    before = (whole**2).sum(axis=1) / np.maximum(whole.sum(axis=1), 1)
    gain = (left**2).sum(axis=1) / n_left[ok] + (right**2).sum(axis=1) / n_right[ok] - before[node]
    order = np.lexsort((-gain, node))
    best = order[np.unique(node[order], return_index=True)[1]]
    best = best[gain[best] > 1e-9 * before[node[best]]]
    return pd.DataFrame({"node": node[best], "feature": feature[ok][best], "low": low[ok][best], "high": high[ok][best],
                         "left": pd.Series(list(left[best]), dtype=object), "right": pd.Series(list(right[best]), dtype=object)})


def grow_forest(rows: DataFrame, numeric, categories: dict[str, int], n_classes: int, setting: ForestSetting, seed: int = 42) -> Forest:
    """A forest learnt from all ``rows``: ``numeric`` columns, index columns (``categories``, with
    their number of values) and the class in ``label_index``. The same rows in the same partitions
    and order give the same forest."""
    params = setting.mllib_params()
    rows = rows.select(*numeric, *categories, LABEL_INDEX).persist()
    coding = fit_coding(rows, numeric, categories)

    def encode(batches):
        part = TaskContext.get().partitionId()
        for batch in batches:
            if len(batch):
                values = np.vstack([coding.encode([batch[c] for c in coding.columns]), batch[LABEL_INDEX].to_numpy(np.int32)])
                yield pd.DataFrame({"rows": [values.tobytes()], "n": [len(batch)], "part": [part]})

    blocks = rows.mapInPandas(encode, "rows binary, n long, part long").persist()
    n_trees, least = params["numTrees"], params["minInstancesPerNode"]
    classes = np.zeros(n_classes)
    for label, n in rows.groupBy(LABEL_INDEX).count().collect():
        classes[int(label)] = n
    blocks.count()
    rows.unpersist()
    # Where there are fewer partitions than cores, each is read by several tasks that share its trees.
    shares = max(1, rows.sparkSession.sparkContext.defaultParallelism // blocks.rdd.getNumPartitions())
    dealt = reduce(DataFrame.union, [blocks.withColumn("share", F.lit(i)) for i in range(shares)])
    forest = Forest(coding, n_trees, np.tile(classes / classes.sum(), (n_trees, 1)))
    nodes = trees = np.arange(n_trees)
    try:
        while len(nodes) and forest.depth < params["maxDepth"]:
            found = _level(dealt, shares, forest, nodes, trees, n_classes, least, seed, params["bootstrap"])
            if found.empty:
                break
            first = np.searchsorted(trees, found.tree)
            new = len(forest.child)
            counts = forest.split(nodes[first + found.node], found)
            mixed = np.flatnonzero((counts.max(axis=1) < counts.sum(axis=1)) & (counts.sum(axis=1) >= 2 * least))
            nodes, trees = new + mixed, np.repeat(found.tree.to_numpy(), 2)[mixed]
    finally:
        blocks.unpersist()
    return forest


def _level(blocks: DataFrame, shares: int, forest: Forest, nodes: np.ndarray, trees: np.ndarray, n_classes: int, least: int,
           seed: int, bootstrap: bool) -> pd.DataFrame:
    """The best split of each open node (``nodes``, sorted by their tree in ``trees``), numbered within its tree."""
    place = np.full(len(forest.child), -1)
    place[nodes] = np.arange(len(nodes)) - np.searchsorted(trees, trees)
    n_open = dict(zip(*(a.tolist() for a in np.unique(trees, return_counts=True))))
    depth, coding = forest.depth, forest.coding

    def count(batches):
        held = {}
        for batch in batches:
            for data, n, part, share in batch.itertuples(index=False):
                held.setdefault((part, share), []).append(np.frombuffer(data, np.int32).reshape(-1, n))
        for (part, share), found in held.items():
            values = np.concatenate(found, axis=1)
            for tree, n in n_open.items():
                if tree % shares == share:
                    options = draw_candidates([seed, tree, depth], n, coding)
                    rng = np.random.default_rng([seed, tree, part, 1 << 20]) if bootstrap else None
                    counts = _count(values, forest, tree, place, options, n_classes, rng)
                    yield pd.DataFrame({"tree": [tree], "counts": [counts.astype(np.int32).tobytes()]})

    def choose(key, parts):
        tree = int(key[0])
        counts = np.zeros(0)
        for part in parts["counts"]:
            counts = np.frombuffer(part, np.int32) + (counts if len(counts) else 0.0)
        options = draw_candidates([seed, tree, depth], n_open[tree], coding)
        found = _best_splits(counts.reshape(-1, n_classes), options, coding, least)
        found.insert(0, "tree", tree)
        return found

    tasks = min(forest.n_trees, 2 * blocks.sparkSession.sparkContext.defaultParallelism)
    splits = blocks.mapInPandas(count, "tree long, counts binary").repartition(tasks, "tree").groupBy("tree").applyInPandas(
        choose, "tree long, node long, feature long, low long, high long, left array<double>, right array<double>")
    return splits.toPandas().sort_values(["tree", "node"], ignore_index=True)
