"""Boosted trees for binary labels, grown best leaf first from binned features.

Every parameter of a set acts: the number of trees, the learning rate, leaves
and depth per tree, the share of features that a tree may use, and the L1 and L2
penalties, which enter both leaf values and split gains. Rows are not sampled, so
``subsample`` changes nothing.

A tree is grown in rounds. Each round asks the rows for gradient histograms of
all nodes that may still be among the best, so a tree takes about as many rounds
as it has levels, not splits. Rows answer in one of two forms:

- ``TaskRows`` holds up to ``TASK_ROWS`` rows in one task. Many models are then
  fitted side by side, one task each.
- ``SparkRows`` keeps any number of rows in the partitions of an RDD; a Spark job
  adds up their histograms, whose size depends on the parameters alone.

Both give the same trees.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from priorline.model.params import SEED, ParamSet

BINS = 64
MIN_LEAF_ROWS = 20
TASK_ROWS = 500_000
#: Nodes with fewer rows have the histograms of both children summed from their rows.
SUMMED_APART = 1_000
#: Trees between two checkpoints of the rows of a distributed fit.
CHECKPOINT_TREES = 25
#: Trees that a distributed fit lets its rows follow anew in each round before it stores the rows with them.
TREES_AHEAD = 5
LEAST_GAIN = 1e-9
#: Nodes with at least so many rows are summed for two features at a time.
SUMMED_IN_PAIRS = 3_000
#: So many rows, or bytes of one feature, fit a processor's cache with all that is made of them.
CACHED_ROWS = 4_096
CACHED_BYTES = 65_536
#: In large nodes, gradients and hessians count as whole multiples of these, so that their sums and differences are exact.
GRADIENT_STEP, HESSIAN_STEP = 2.0**-36, 2.0**-27
#: Added to each hessian, so that one sum holds hessians and rows. The hessians of a block (each at most 1/4) are less than this together.
ROW = 2.0**12
BLOCK_ROWS = 2**14 - 1
Splits = tuple[Sequence[int], Sequence[int], Sequence[int]]


@dataclass
class Tree:
    """Arrays over the nodes of one tree, root first; leaves have no left child (-1)."""

    feature: np.ndarray
    cut: np.ndarray  # the highest bin that goes left
    left: np.ndarray
    right: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    depth: np.ndarray

    def leaf_of(self, features: np.ndarray, cuts: np.ndarray | None = None) -> np.ndarray:
        """The leaf that each row reaches, by bins or, with ``cuts``, by plain values."""
        cuts = self.cut if cuts is None else cuts
        node, row = np.zeros(len(features), np.int64), np.arange(len(features))
        for _ in range(int(self.depth.max())):
            inner = self.left[node] >= 0
            goes_left = features[row, self.feature[node]] <= cuts[node]
            node = np.where(inner, np.where(goes_left, self.left[node], self.right[node]), node)
        return node


def _leaves(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches, from one array of bins for each feature.

    Every split is tried on all rows: one pass over bytes takes less time than picking rows out.
    """
    kind = np.uint8 if len(tree.left) <= 256 else np.uint16
    node = np.zeros(columns.shape[1], kind)
    for i in np.flatnonzero(tree.left >= 0).tolist():
        here = (node == kind(i)).view(np.uint8)
        right = (columns[tree.feature[i]] > np.uint8(tree.cut[i])).view(np.uint8)
        right &= here
        here = here.astype(kind, copy=False)
        here *= kind(tree.left[i] - i)  # children follow their parent
        node += here
        node += right
    return node


def _shrunk(gradient: np.ndarray, alpha: float) -> np.ndarray:
    return gradient - np.minimum(np.maximum(gradient, -alpha), alpha)


class _Growing:
    """A tree in progress: nodes with their sums and best split, chosen or not."""

    def __init__(self, params: ParamSet, columns: np.ndarray):
        self.params, self.columns = params, columns
        self.left, self.depth, self.parent = [-1], [0], [-1]
        self.gradient, self.hessian, self.rows = [], [], []
        self.gain, self.feature, self.cut, self.sums_left = [], [], [], []
        self.histograms = []

    def at_end(self) -> bool:
        """Whether the newest nodes are as deep as allowed. All nodes of a round are equally deep."""
        return self.depth[-1] >= self.params.max_depth

    def used(self) -> np.ndarray:
        """The features whose histograms the newest nodes need: leaves need their sums only, which any one gives."""
        return self.columns[:1] if self.at_end() else self.columns

    def _with_siblings(self, asked: list[int], found: np.ndarray) -> np.ndarray:
        """Histograms of all new nodes; one that was not asked for is its parent's less its sibling's."""
        first, new = len(self.gain), len(self.left) - len(self.gain)
        if found.shape[1] == new:
            return found
        out = np.empty((3, new, *found.shape[2:]))
        at = np.array(asked) - first
        out[:, at] = found
        missing = np.ones(new, bool)
        missing[at] = False
        for i in np.flatnonzero(missing).tolist():
            # Children come in pairs, so the sibling's place differs in the last bit.
            less = np.subtract(self.histograms[self.parent[first + i]][:, : out.shape[2]], out[:, i ^ 1], out=out[:, i])
            less *= less[2] > 0
        return out

    def leaves(self) -> np.ndarray:
        """Sums of all newest nodes, as histograms of one bin: those of the nodes they came from, parted at the cut."""
        out = np.zeros((3, len(self.left) - len(self.gain), 1, BINS))
        for i in range(0, out.shape[1], 2):
            parent = self.parent[len(self.gain) + i]
            left = np.array(self.sums_left[parent])
            out[:, i, 0, 0] = left
            out[:, i + 1, 0, 0] = np.array([self.gradient[parent], self.hessian[parent], self.rows[parent]]) - left
        return out

    def learn(self, asked: list[int], found: np.ndarray) -> None:
        """Take the sums and best splits of the newest nodes from (3, node, column, bin) histograms."""
        histograms = self._with_siblings(asked, found)
        nodes, width, bins = histograms.shape[1:]
        left = histograms.cumsum(3)
        total = left[:, :, 0, -1]
        g, h, rows = left.reshape(3, nodes, -1)
        if self.at_end():
            gain = np.zeros((nodes, 1))
        else:
            with np.errstate(all="ignore"):
                gain = self._worth(g, h)
                gain += self._worth(total[0, :, None] - g, total[1, :, None] - h)
                gain -= self._worth(total[0], total[1])[:, None]
            # Only cuts that leave enough rows on both sides are rated.
            np.copyto(gain, 0, where=(rows < MIN_LEAF_ROWS) | (rows > total[2, :, None] - MIN_LEAF_ROWS))
        best = gain.argmax(1)
        self.gain += gain[np.arange(nodes), best].tolist()
        self.feature += self.columns[best // bins].tolist()
        self.cut += (best % bins).tolist()
        self.sums_left += left.reshape(3, nodes, -1)[:, np.arange(nodes), best].T.tolist()
        self.histograms += list(histograms.swapaxes(0, 1))
        for to, sums in zip((self.gradient, self.hessian, self.rows), total.tolist()):
            to += sums

    def _worth(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """What leaves with these sums lower the loss by."""
        out = np.abs(gradient)
        out -= self.params.reg_alpha
        np.maximum(out, 0, out=out)
        out *= out
        out /= hessian + (self.params.reg_lambda + 1e-300)
        return out

    def chosen(self) -> list[int]:
        """The nodes to split, best gain first, as far as they are known."""
        out, queue = [], [(-self.gain[0], 0)]
        while queue and len(out) < self.params.num_leaves - 1:
            gain, node = heapq.heappop(queue)
            if -gain < LEAST_GAIN:
                break
            out.append(node)
            child = self.left[node]
            if 0 <= child < len(self.gain):
                heapq.heappush(queue, (-self.gain[child], child))
                heapq.heappush(queue, (-self.gain[child + 1], child + 1))
        return out

    def split(self, nodes: list[int]) -> list[int]:
        """Give the nodes two children each, whose numbers follow one another; return those to ask the rows for.

        Of a large node only the smaller child is asked for. In a small one, two features
        often part the rows alike, and the rounding of a difference would decide between them.
        """
        asked = []
        for node in nodes:
            child = self.left[node] = len(self.left)
            self.left += [-1, -1]
            self.depth += [self.depth[node] + 1] * 2
            self.parent += [node, node]
            small = child + int(2 * self.sums_left[node][2] > self.rows[node])
            asked += [child, child + 1] if self.rows[node] < SUMMED_APART else [small]
        return asked

    def splits(self) -> Splits:
        """First child, feature and cut of every node; a node that is not split has no child (-1)."""
        return self.left, self.feature, self.cut

    def finish(self, chosen: list[int]) -> Tree:
        """The tree of the chosen splits."""
        inner, place, kept = set(chosen), [-1] * len(self.left), []
        for node, parent in enumerate(self.parent):
            if parent < 0 or parent in inner:
                place[node] = len(kept)
                kept.append(node)
        at = np.array(kept)
        is_inner = np.array([node in inner for node in kept])
        left = np.array([place[self.left[node]] if node in inner else -1 for node in kept])
        gradient, hessian = np.array(self.gradient)[at], np.array(self.hessian)[at]
        value = self.params.learning_rate * _shrunk(gradient, self.params.reg_alpha) / (hessian + self.params.reg_lambda + 1e-300)
        return Tree(
            np.array(self.feature)[at], np.array(self.cut)[at], left, np.where(is_inner, left + 1, -1), np.array(self.gain)[at],
            np.where(is_inner, 0, value), np.array(self.rows)[at].astype(np.int64), np.array(self.depth)[at],
        )


def _taken(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return values.take(rows, mode="clip")  # all rows exist; without the check for it, this is twice as fast


def _stepped(values: np.ndarray, step: float) -> np.ndarray:
    """The values rounded to whole multiples of a power of two."""
    large = 1.5 * 2**52 * step  # sums with it have no room for smaller parts
    out = values + large
    out -= large
    return out


def _parted(sums: np.ndarray) -> np.ndarray:
    """Gradients, hessians and rows out of sums that hold all three."""
    out = np.empty((3, *sums.shape))
    out[0] = sums.real
    np.floor(sums.imag / ROW, out=out[2])
    np.subtract(sums.imag, out[2] * ROW, out=out[1])
    return out


class TaskRows:
    """Rows held in one task. Rows outside ``fitted`` follow the trees without forming them."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, log_odds: float | np.ndarray, fitted: np.ndarray | None = None):
        self.columns = np.ascontiguousarray(bins.T)  # one feature after the other
        self.labels = labels
        self.log_odds = np.zeros(len(labels)) + log_odds
        self.fitted = fitted

    @cached_property
    def bins(self) -> np.ndarray:
        """The bins row by row, for an even number of features."""
        out = np.zeros((self.columns.shape[1], len(self.columns) + len(self.columns) % 2), np.uint8)
        out[:, : len(self.columns)] = self.columns.T
        return out

    @cached_property
    def pairs(self) -> np.ndarray:
        """One number for the bins of two features, row by row."""
        out = np.empty((len(self.labels), len(self.columns) + 1 >> 1), np.uint16)
        for start in range(0, len(out), CACHED_ROWS):
            some = slice(start, start + CACHED_ROWS)
            out[some] = self._paired(self.columns[:, some]).T
        return out

    @staticmethod
    def _paired(columns: np.ndarray) -> np.ndarray:
        """One number for the bins of two features each, one pair after the other."""
        out = columns[::2].astype(np.int64)
        out *= BINS
        out[: len(columns) // 2] += columns[1::2]
        return out

    def __getstate__(self) -> dict:
        """The rows alone: what ``start`` sets holds for one tree, and the other forms of the bins take less time to make than to send."""
        return {name: getattr(self, name) for name in ("columns", "labels", "log_odds", "fitted")}

    def start(self) -> None:
        p = np.exp(-self.log_odds)
        p += 1
        np.divide(1, p, out=p)
        # One complex number holds gradient and hessian, so that one pass sums both.
        self.slopes = np.empty(len(p), complex)
        self.slopes.real, self.slopes.imag = self.labels - p, p * (1 - p)
        # In large nodes, it holds a row too.
        self.stepped = np.empty(len(p), complex)
        self.stepped.real = _stepped(self.slopes.real, GRADIENT_STEP)
        self.stepped.imag = _stepped(self.slopes.imag, HESSIAN_STEP) + ROW
        # The rows of each node, in their order.
        self.forming = {0: np.arange(len(self.labels)) if self.fitted is None else np.flatnonzero(self.fitted)}

    def move(self, splits: Splits) -> None:
        """Hand the rows of every split node on to its children."""
        for node, (child, feature, cut) in enumerate(zip(*splits)):
            if child < 0 or node not in self.forming:
                continue
            rows = self.forming.pop(node)
            right = _taken(self.columns[feature], rows) > cut
            self.forming[child], self.forming[child + 1] = rows.compress(~right), rows.compress(right)

    def histograms(self, tree: _Growing, asked: list[int]) -> np.ndarray:
        """Sums of gradients, hessians and rows of each node asked for, column and bin."""
        self.used = tree.used()
        return self.sums(asked, tree.splits())

    def sums(self, asked: list[int], splits: Splits) -> np.ndarray:
        self.move(splits)
        out = np.zeros((3, len(asked), len(self.used), BINS))
        apart, others = [], []
        for i, node in enumerate(asked):
            size = len(self.forming[node])
            if len(self.used) > 1 and size >= SUMMED_IN_PAIRS:
                self._sum_in_pairs(self.forming[node], out[:, i])
            elif size < SUMMED_APART and (node == 0 or (node - 1 ^ 1) + 1 in asked):  # with its sibling
                apart.append(i)
            else:
                others.append(i)
        # Nodes are summed together as long as their rows fit the cache.
        for places, exact in ((apart, False), (others, True)):
            start, size = 0, 0
            for end, i in enumerate(places):
                more = len(self.forming[asked[i]])
                if size and size + more > CACHED_ROWS:
                    self._sum_together(asked, places[start:end], out, exact)
                    start, size = end, 0
                size += more
            if size:
                self._sum_together(asked, places[start:], out, exact)
        return out

    def _sum_together(self, asked: list[int], places: list[int], out: np.ndarray, exact: bool) -> None:
        """Add the sums of several nodes, each at its place."""
        members = [self.forming[asked[i]] for i in places]
        own = np.concatenate(members) if len(members) > 1 else members[0]
        at = np.repeat(np.arange(len(places)) * BINS, [len(rows) for rows in members])
        for start in range(0, len(own), BLOCK_ROWS):
            some = own[start : start + BLOCK_ROWS]
            if len(self.used) == 1:
                columns, cells = [0], _taken(self.columns[self.used[0]], some)[None].astype(np.int64)
            else:
                columns, cells = self.used, self.bins.take(some, 0, mode="clip").T.astype(np.int64, "C")
            if len(places) > 1:
                cells += at[start : start + BLOCK_ROWS]
            slopes = _taken(self.stepped if exact else self.slopes, some)
            sums = np.zeros((len(self.used), len(places) * BINS), complex)
            for to, column in zip(sums, columns):
                np.add.at(to, cells[column], slopes)
            if exact:
                parted = _parted(sums)
            else:
                parted = np.stack([sums.real, sums.imag, [np.bincount(cells[column], None, sums.shape[1]) for column in columns]])
            parted = parted.reshape(3, len(self.used), len(places), BINS)
            for j, i in enumerate(places):
                out[:, i] += parted[:, :, j]

    def _sum_in_pairs(self, rows: np.ndarray, out: np.ndarray) -> None:
        """Add the sums of one node, taken for two features at a time: half the passes over its rows."""
        pairs = np.unique(self.used // 2)
        joint = np.empty((len(self.columns) + 1 >> 1, BINS * BINS), complex)
        shaped = joint.reshape(-1, BINS, BINS)
        for block in range(0, len(rows), BLOCK_ROWS):
            joint[:] = 0
            for start in range(block, min(block + BLOCK_ROWS, len(rows)), CACHED_ROWS):
                some = rows[start : min(start + CACHED_ROWS, block + BLOCK_ROWS)]
                if len(rows) == len(self.labels):  # all, in their order
                    slopes, cells = self.stepped[some[0] : some[-1] + 1], self._paired(self.columns[:, some[0] : some[-1] + 1])
                else:
                    slopes, cells = _taken(self.stepped, some), self.pairs.take(some, 0, mode="clip").T.astype(np.int64, "C")
                for pair in pairs:
                    np.add.at(joint[pair], cells[pair], slopes)
            sums = np.stack([shaped.sum(2), shaped.sum(1)], 1).reshape(-1, BINS)
            out += _parted(sums[self.used])

    def add(self, tree: Tree) -> None:
        """Add each row's leaf value."""
        for start in range(0, len(self.log_odds), CACHED_BYTES):
            some = slice(start, start + CACHED_BYTES)
            self.log_odds[some] += _taken(tree.value, _leaves(tree, self.columns[:, some]).astype(np.int64))

    def follow(self, trees: Sequence[Tree]) -> None:
        """Add the leaf values of finished trees."""
        for tree in trees:
            self.add(tree)


class SparkRows:
    """Any number of rows: an RDD of one ``TaskRows`` for each partition, kept in memory.

    The RDD holds the log-odds after some of the trees; each round lets its rows follow
    the few trees since then. Every ``TREES_AHEAD`` trees a new RDD is made with all of
    them, and every ``CHECKPOINT_TREES`` trees one is checkpointed, so a lost partition
    repeats few trees.
    """

    def __init__(self, rows: RDD):
        self.rows, self.older, self.trees, self.ahead = rows.persist(StorageLevel.MEMORY_AND_DISK), None, 0, ()
        self.rows.checkpoint()

    def start(self) -> None:
        """Nothing is kept between rounds: each finds its rows' nodes anew."""

    def histograms(self, tree: _Growing, asked: list[int]) -> np.ndarray:
        if tree.at_end() and asked != [0]:
            return tree.leaves()  # without a job
        used, splits, ahead = tree.used(), tree.splits(), self.ahead

        def partial_sums(rows: TaskRows) -> np.ndarray:
            rows.follow(ahead)
            rows.start()
            rows.used = used
            return rows.sums(asked, splits)

        sums = self.rows.map(partial_sums)
        # Few partitions are added up in their order, so that a refit gives the same trees.
        found = sums.treeReduce(np.add, depth=1 if self.rows.getNumPartitions() <= 64 else 2)
        if self.older:
            self.older.unpersist()
            self.older = None
        return found

    def add(self, tree: Tree) -> None:
        self.trees, self.ahead = self.trees + 1, (*self.ahead, tree)
        if len(self.ahead) < TREES_AHEAD:
            return
        ahead, self.ahead = self.ahead, ()

        def after(rows: TaskRows) -> TaskRows:
            rows.follow(ahead)
            return rows

        self.older, self.rows = self.rows, self.rows.map(after).persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % CHECKPOINT_TREES == 0:
            self.rows.checkpoint()

    def release(self) -> None:
        for rows in (self.rows, self.older):
            if rows:
                rows.unpersist()


def boost(rows: TaskRows | SparkRows, params: ParamSet, n_features: int, seed: int = SEED) -> list[Tree]:
    """Fit the trees one after another; a tree without any useful split is left out."""
    rng = np.random.default_rng(seed)
    use = min(n_features, math.ceil(n_features * params.colsample_bytree))
    trees = []
    for _ in range(params.n_estimators):
        columns = np.sort(rng.permutation(n_features)[:use])
        rows.start()
        growing, nodes = _Growing(params, columns), [0]
        while nodes:
            growing.learn(nodes, rows.histograms(growing, nodes))
            chosen = growing.chosen()
            nodes = growing.split([node for node in chosen if growing.left[node] < 0])
        if chosen:
            trees.append(growing.finish(chosen))
            rows.add(trees[-1])
        elif use == n_features:  # the next tree would see the same
            break
    return trees


def bin_edges(rows: DataFrame, n_features: int, features: str = "features") -> list[np.ndarray]:
    """For each feature, the values that part its bins; a value equal to an edge lies below it."""
    shares = ", ".join(f"{i / BINS}D" for i in range(1, BINS))
    found = rows.selectExpr(*[f"percentile_approx({features}[{i}], array({shares}), 100000) AS f{i}" for i in range(n_features)]).first()
    return [np.unique(np.array(edges or [], float)) for edges in found]


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, i], "left") for i, e in enumerate(edges)], 1).astype(np.uint8)


def tree_table(trees: list[Tree], edges: list[np.ndarray], names: list[str]) -> pd.DataFrame:
    """One row per node: splits have a feature, threshold, children and gain, leaves a value."""
    parts = []
    for number, t in enumerate(trees, 1):
        inner = t.left >= 0
        parts.append(pd.DataFrame({
            "tree": number, "node": np.arange(len(inner)), "depth": t.depth,
            "feature": [names[f] if i else None for f, i in zip(t.feature, inner)],
            "threshold": [float(edges[f][c]) if i else None for f, c, i in zip(t.feature, t.cut, inner)],
            "left_child": pd.array(np.where(inner, t.left, 0), "Int32"), "right_child": pd.array(np.where(inner, t.right, 0), "Int32"),
            "gain": np.where(inner, t.gain, np.nan), "value": np.where(inner, np.nan, t.value), "rows": t.rows,
        }))
        parts[-1].loc[~inner, ["left_child", "right_child"]] = pd.NA
    return pd.concat(parts) if parts else pd.DataFrame(columns=[c.split()[0] for c in TREE_SCHEMA.split(", ")])


TREE_SCHEMA = (
    "tree int, node int, depth int, feature string, threshold double, left_child int, right_child int, "
    "gain double, value double, rows bigint"
)


def average_precision_of(scores: np.ndarray, labels: np.ndarray) -> float:
    """Step-wise average precision, tied scores as one step; 0 without a positive."""
    order = np.argsort(-scores, kind="stable")
    last = np.r_[np.diff(scores[order]) != 0, True]
    hits = np.cumsum(labels[order])[last]
    return float((np.diff(hits, prepend=0) * hits / (np.flatnonzero(last) + 1)).sum() / max(1, hits[-1])) if len(scores) else 0.0
