"""Bagged regression trees in NumPy, sized for many small per-entity fits.

This is the per-group kernel behind :mod:`panelwright.operators.models`: Spark
groups rows by (entity, fit) and hands each group to these functions through
``applyInArrow``.  A group is one entity's training rows -- bounded by the
number of periods -- so it always fits in one task.

The learner follows Breiman's random forest for regression ("Bagging
Predictors", 1996; "Random Forests", 2001) with these settings:

* each tree is grown on a bootstrap sample of n draws with replacement,
  represented as integer sample weights;
* every feature is considered at every split (no feature subsampling);
* splits minimise the weighted squared error, at midpoints between adjacent
  distinct feature values, and a node is split whenever a split exists and
  its labels are not all equal (unlimited depth, leaves of one row allowed);
* ties between equally good splits go to the feature that comes first in an
  order drawn anew for every node, then to the lowest threshold.  In small
  nodes many features tie, and a fixed order would make all trees alike;
* labels are centred before fitting, so adding a constant to all of them
  shifts the predictions by that constant and changes no split;
* a prediction is the mean of the trees' leaf values.

All trees of a forest, and of several small forests, are grown together, one depth level at a time, with
vectorised running sums, so the Python loop runs once per level rather than
once per node.  Samples are sorted by each feature once; a split keeps their
order, and samples whose node can't be split any more are left behind.  Tree t's bootstrap draw is
row t of one generator seeded with ``seed``; results depend only on the seed,
the rows (sorted by period by the caller) and the settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from panelwright.shipping import ship_by_value

ship_by_value(__name__)


@dataclass
class Forest:
    """Flat node arrays of all trees; node ids are local to each tree.

    ``feature`` is -1 at leaves.  ``gain`` is the weighted squared-error
    decrease of each split (0 at leaves), used for importances.
    """

    tree_offsets: np.ndarray  # start index of each tree's nodes, length T + 1
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.tree_offsets) - 1


class _Kept(dict):
    """Random numbers that many forests share.  They stay behind when this module is sent to a task."""

    def __reduce__(self):
        return _Kept, ()


_kept = _Kept()
#: Most numbers that are kept of one kind; longer draws are made anew.
KEPT_NUMBERS = 1 << 18


def bootstrap_weights(n: int, n_trees: int, seed: int) -> np.ndarray:
    """Integer sample weights (T x n): how often each row is drawn per tree."""
    rng = np.random.default_rng(seed)
    draws = rng.integers(0, n, size=(n_trees, n))
    slots = (np.arange(n_trees)[:, None] * n + draws).ravel()
    return np.bincount(slots, minlength=n_trees * n).reshape(n_trees, n).astype(np.float64)


def _tie_numbers(n_trees: int, seed: int, begin: int, count: int) -> np.ndarray:
    """``count`` of the numbers that order a forest's equally good features, from the ``begin``-th on.

    They are the same for every forest with this seed and size, so the first ones are drawn once.
    """
    if begin + count > KEPT_NUMBERS:
        rng = np.random.default_rng([seed, n_trees])
        rng.bit_generator.advance(begin)
        return rng.random(count)
    if (n_trees, seed) not in _kept:
        _kept.clear()
        _kept[n_trees, seed] = np.random.default_rng([seed, n_trees]).random(KEPT_NUMBERS)
    return _kept[n_trees, seed][begin:begin + count]


def _tol(score: np.ndarray) -> np.ndarray:
    """Relative tolerance under which two split scores count as a tie."""
    return 1e-10 * np.maximum(1.0, np.abs(score))


def _where(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """The masked values, flat and in order.  Looking up their places first is several times faster than ``values[mask]``."""
    return values.ravel().take(np.flatnonzero(mask))


class _Nodes:
    """Statistics of nodes whose drawn samples stand side by side in ``row``."""

    def __init__(self, row: np.ndarray, sizes: np.ndarray, weight: np.ndarray, label: np.ndarray):
        starts = np.cumsum(sizes) - sizes
        w, y = weight[row], label[row]
        self.weight, self.sum = np.add.reduceat(w, starts), np.add.reduceat(w * y, starts)
        self.mean = self.sum / self.weight
        changes = np.concatenate(([0], np.cumsum((y[1:] > y[:-1]) | (y[1:] < y[:-1]))))
        self.open = changes[starts + sizes - 1] > changes[starts]


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 300, seed: int = 42, bootstrap: bool = True) -> Forest:
    """Grow ``n_trees`` regression trees on ``X`` (n x F) and ``y`` (n)."""
    return fit_forests([(X, y)], n_trees, seed, bootstrap)[0]


def fit_forests(data: Sequence[tuple[np.ndarray, np.ndarray]], n_trees: int = 300, seed: int = 42, bootstrap: bool = True) -> list[Forest]:
    """One forest for each ``(X, y)``, the same as :func:`fit_forest` grows.

    Small forests take most of their time per level, not per node, so growing them together is faster.
    """
    data = [(np.asarray(X, dtype=np.float64), np.asarray(y, dtype=np.float64)) for X, y in data]
    if any(y.size == 0 for _, y in data):
        raise ValueError("cannot fit a forest on zero rows")
    n_feat, T = data[0][0].shape[1], n_trees * len(data)
    draws = [bootstrap_weights(y.size, n_trees, seed) if bootstrap else np.ones((n_trees, y.size)) for _, y in data]
    offset = np.repeat([y.mean() for _, y in data], n_trees)

    # A slot is a sample of a tree: tree by tree, and in each tree sample by sample.
    weight = np.concatenate([W.ravel() for W in draws])
    label = np.concatenate([np.tile(y - y.mean(), n_trees) for _, y in data])
    columns = np.concatenate([X.T for X, _ in data], axis=1)
    sample, slots, uneven = [], [], set()
    for X, y in data:
        n, begin = y.size, sum(part.size for part in sample)
        sample.append(np.tile(np.arange(n) + begin // n_trees, n_trees))
        order = np.argsort(X, axis=0, kind="stable").T  # F x n, shared by all trees of the forest
        ranked = np.take_along_axis(X.T, order, axis=1)
        uneven.update(np.flatnonzero(~(ranked[:, 1:] > ranked[:, :-1]).all(axis=1)).tolist())
        drawn = begin + np.arange(n_trees)[None, :, None] * n + order[:, None, :]
        slots.append(_where(drawn, weight.take(drawn) > 0).reshape(n_feat, -1))
    sample = np.concatenate(sample)
    # Features with repeated or missing values, between which no split lies: their values by slot.
    uneven = {f: columns[f].take(sample) for f in sorted(uneven)}

    # The drawn slots of all nodes that may split: per feature in its order, node by node.  Every
    # feature has the same nodes at the same places, and the order holds from level to level.
    slots = np.concatenate(slots, axis=1)
    sizes = np.concatenate([np.count_nonzero(W, axis=1) for W in draws])
    nodes = _Nodes(slots[0], sizes, weight, label)
    place, level_tree, level_value = np.arange(T), np.arange(T), nodes.mean  # place: of the nodes within their level
    slots = slots[:, np.repeat(nodes.open, sizes)]
    centred, side = np.zeros(weight.size), np.zeros(weight.size, np.int8)
    levels, next_id, used = [], T, [0] * len(data)

    while True:
        A = level_tree.size
        feature, left, right = np.full(A, -1), np.full(A, -1), np.full(A, -1)
        threshold, gain = np.zeros(A), np.zeros(A)
        levels.append((level_tree, feature, threshold, left, right, level_value, gain))
        if not slots.size:
            break
        ends = np.searchsorted(level_tree, np.arange(len(data) + 1) * n_trees)  # a level's nodes stand forest by forest
        counts = (np.diff(ends) * n_feat).tolist()
        ties = [_tie_numbers(n_trees, seed, begin, count).reshape(n_feat, -1) for begin, count in zip(used, counts, strict=True)]
        ties = np.concatenate(ties, axis=1)
        used = [begin + count for begin, count in zip(used, counts, strict=True)]
        place, sizes = place[nodes.open], sizes[nodes.open]
        total, mean, base = nodes.weight[nodes.open], nodes.mean[nodes.open], nodes.sum[nodes.open] * nodes.mean[nodes.open]
        E, starts, node = slots.shape[1], np.cumsum(sizes) - sizes, np.repeat(np.arange(sizes.size), sizes)

        # With labels centred per node, a split's gain is sum_left^2 * total / (w_left * w_right), and running sums
        # are back at zero where the next node begins.  The factor total is the same within a node and comes later.
        centred[slots[0]] = weight[slots[0]] * (label[slots[0]] - mean[node])
        score = np.cumsum(centred.take(slots), axis=1)
        w_left = np.cumsum(weight.take(slots), axis=1)
        w_left -= (np.cumsum(total) - total)[node]
        score *= score
        with np.errstate(divide="ignore", invalid="ignore"):
            score /= w_left * (total[node] - w_left)
        score[:, starts + sizes - 1] = -np.inf
        for f, by_slot in uneven.items():
            values = by_slot[slots[f]]
            score[f, :-1][~(values[1:] > values[:-1])] = -np.inf

        # Best feature per node: the first in the node's own order within tolerance of the best score.
        best = np.maximum.reduceat(score.ravel(), (np.arange(n_feat)[:, None] * E + starts).ravel()).reshape(n_feat, -1)
        most = best.max(axis=0)
        splits = np.isfinite(most)
        near = _tol(np.where(splits, most * total + base, 0.0)) / total
        best_f = np.argmin(np.where(best >= most - near, ties.take(place, axis=1), 2.0), axis=0)
        # Best position: the feature's first one within tolerance of its best.
        at = best_f[node] * E + np.arange(E)
        hit = np.flatnonzero((score.ravel()[at] >= (best[best_f, np.arange(sizes.size)] - near)[node]) & splits[node])
        hit_node = node[hit]
        first = hit[np.flatnonzero(np.concatenate(([True], hit_node[1:] != hit_node[:-1])))] if hit.size else hit

        chosen, split_place = best_f[splits], place[splits]
        row = slots.ravel()[at]
        a, b = columns[chosen, sample[row[first]]], columns[chosen, sample[row[first + 1]]]
        with np.errstate(invalid="ignore"):
            mid = (a + b) / 2.0
        feature[split_place] = chosen
        threshold[split_place] = np.where((mid >= b) | ~np.isfinite(mid), a, mid)
        gain[split_place] = (most * total)[splits]
        nth = np.cumsum(feature >= 0)[split_place] - 1
        left[split_place], right[split_place] = next_id + 2 * nth, next_id + 2 * nth + 1

        # The next level: all left children, then all right ones; slots of nodes that can't split stay behind.
        if not first.size:
            break
        side[row] = 0
        n_left = first - starts[splits] + 1
        last = np.zeros(sizes.size, np.int64)
        last[splits] = first
        row, goes_left = row[splits[node]], (np.arange(E) <= last[node])[splits[node]]
        row = np.concatenate((_where(row, goes_left), _where(row, ~goes_left)))
        sizes = np.concatenate((n_left, sizes[splits] - n_left))
        nodes = _Nodes(row, sizes, weight, label)
        place = np.concatenate((2 * nth, 2 * nth + 1))
        side[row] = np.repeat(np.where(nodes.open, np.repeat([1, 2], first.size), 0), sizes)
        sides = side.take(slots)
        slots = np.concatenate([_where(slots, sides == k).reshape(n_feat, -1) for k in (1, 2)], axis=1)
        level_value = np.empty(place.size)
        level_value[place] = nodes.mean
        level_tree = np.repeat(level_tree[feature >= 0], 2)
        next_id += place.size

    return _assemble(n_trees, offset, *(np.concatenate(column) for column in zip(*levels, strict=True)))


def _assemble(n_trees, offset, tree, feature, threshold, left, right, value, gain) -> list[Forest]:
    """Order nodes, given level by level, by tree, make their ids local to it, and part the forests."""
    by_tree = np.argsort(tree, kind="stable")
    offsets = np.r_[0, np.cumsum(np.bincount(tree, minlength=offset.size))]
    local = np.empty(tree.size, dtype=np.int64)
    local[by_tree] = np.arange(tree.size) - offsets[tree[by_tree]]
    left, right = (np.where(child >= 0, local[child], -1) for child in (left, right))
    columns = [column[by_tree] for column in (feature, threshold, left, right, value + offset[tree], gain)]
    found = []
    for first in range(0, offset.size, n_trees):
        own = offsets[first:first + n_trees + 1]
        found.append(Forest(own - own[0], *(column[own[0]:own[-1]] for column in columns)))
    return found


def predict(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean over trees of the leaf value each row reaches."""
    X = np.asarray(X, dtype=np.float64)
    m = X.shape[0]
    if m == 0:
        return np.zeros(0)
    T = forest.n_trees
    base = np.repeat(forest.tree_offsets[:-1][:, None], m, axis=1)
    node = base.copy()  # global node index, T x m
    rows = np.arange(m)[None, :].repeat(T, 0)
    for _ in range(len(forest.feature)):
        f = forest.feature[node]
        internal = f >= 0
        if not internal.any():
            break
        xv = X[rows, np.maximum(f, 0)]
        go_left = xv <= forest.threshold[node]
        child = np.where(go_left, forest.left[node], forest.right[node]) + base
        node = np.where(internal, child, node)
    return forest.value[node].mean(axis=0)


def tree_importances(forest: Forest, n_features: int) -> np.ndarray:
    """Per-tree normalised split gains (T x F); a tree without splits is all zero."""
    T = forest.n_trees
    tree_of = np.repeat(np.arange(T), np.diff(forest.tree_offsets))
    m = forest.feature >= 0
    imp = np.zeros((T, n_features))
    np.add.at(imp, (tree_of[m], forest.feature[m]), forest.gain[m])
    tot = imp.sum(axis=1, keepdims=True)
    return np.divide(imp, tot, out=np.zeros_like(imp), where=tot > 0)


def importances(forest: Forest, n_features: int) -> np.ndarray:
    """Average of per-tree normalised importances, normalised again (all zero if no splits)."""
    avg = tree_importances(forest, n_features).mean(axis=0)
    s = avg.sum()
    return avg / s if s > 0 else avg
