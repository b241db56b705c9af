"""Exact Shapley values of the boosted trees: how much each feature moved one score.

A feature that is not known yet is averaged out: at a split on it both branches
count, each by its share of the fitted rows. A leaf is then worth its value times
one factor for each feature on its path, which is 0 or 1 for a known feature (does
the row stay on the path?) and the product of branch shares for an unknown one.
The average over all orders in which features can become known is the integral,
over t from 0 to 1, of the leaf's worth when each other feature is known with
probability t. That integral is of a polynomial, so a few Gauss points give it
exactly, for all leaves of a tree and a block of rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorline.model.gbt import BoostedTrees
from priorline.model.trees import Tree
from priorline.plans.features import FEATURE_COLUMNS

#: Numbers that the work on one block of rows may hold at a time.
BLOCK_CELLS = 2_000_000


@dataclass(frozen=True)
class LeafPaths:
    """For each leaf of a tree and each feature on its path, the values that stay on it.

    Paths with fewer features are filled up with feature 0, no bounds and share 1,
    which changes no product.
    """

    value: np.ndarray  # leaf
    feature: np.ndarray  # leaf x place, like the rest
    above: np.ndarray  # values must be greater; NaN: no bound
    up_to: np.ndarray  # values must not be greater; NaN: no bound
    share: np.ndarray  # of the fitted rows that unknown values send along the path

    @property
    def average(self) -> float:
        """The tree's value when no feature is known."""
        return float((self.value * self.share.prod(1)).sum())


def leaf_paths(tree: Tree, thresholds: np.ndarray) -> LeafPaths:
    found, waiting = [], [(0, {})]
    while waiting:
        node, path = waiting.pop()
        if tree.left[node] < 0:
            found.append((tree.value[node], path))
            continue
        feature, cut = int(tree.feature[node]), thresholds[node]
        above, up_to, share = path.get(feature, (np.nan, np.nan, 1.0))
        # A later split on the same feature lies inside the bounds of the earlier ones.
        for child, bounds in ((tree.left[node], (above, cut)), (tree.right[node], (cut, up_to))):
            waiting.append((child, path | {feature: (*bounds, share * tree.rows[child] / tree.rows[node])}))
    places = max(1, max(len(path) for _, path in found))
    rows = [[(f, *rest) for f, rest in path.items()] + [(0, np.nan, np.nan, 1.0)] * (places - len(path)) for _, path in found]
    feature, above, up_to, share = np.moveaxis(np.array(rows, float), 2, 0)
    return LeafPaths(np.array([value for value, _ in found], float), feature.astype(np.int64), above, up_to, share)


def _add_contributions(out: np.ndarray, features: np.ndarray, paths: LeafPaths) -> None:
    leaves, places = paths.feature.shape
    # With n points the integral is exact up to degree 2n - 1; the product of the other features has degree places - 1.
    points, weights = np.polynomial.legendre.leggauss((places + 1) // 2)
    points, weights = (points + 1) / 2, weights / 2
    block = max(1, BLOCK_CELLS // (leaves * places * len(points)))
    for start in range(0, len(features), block):
        x = features[start : start + block][:, paths.feature]
        stays = (np.isnan(paths.above) | ~(x <= paths.above)) & (np.isnan(paths.up_to) | (x <= paths.up_to))
        total = np.zeros(x.shape)
        for t, weight in zip(points, weights):
            factor = paths.share * (1 - t) + stays * t
            total += weight * factor.prod(2, keepdims=True) / factor
        total *= (stays - paths.share) * paths.value[:, None]
        for leaf in range(leaves):
            for place in range(places):
                out[start : start + block, paths.feature[leaf, place]] += total[:, leaf, place]


def contributions(paths: Sequence[LeafPaths], features: np.ndarray) -> np.ndarray:
    """What each feature of each row adds to the log-odds that every row starts from."""
    out = np.zeros(features.shape)
    for tree in paths:
        _add_contributions(out, features, tree)
    return out


def explain(model: BoostedTrees, rows: DataFrame, names: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per user and feature with its contribution to the user's log-odds.

    ``base_value`` plus the contributions of a user equals the log-odds of the
    score. ``reason_rank`` starts with the feature that lowers the score most.
    Rows are ranked where they are scored, so nothing is shuffled.
    """
    paths = [leaf_paths(tree, thresholds) for tree, thresholds in model.trees]
    base = model.base + sum(tree.average for tree in paths)
    shared = rows.sparkSession.sparkContext.broadcast(paths)

    @F.pandas_udf("array<double>")
    def added(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype=object)
        return pd.Series(list(contributions(shared.value, np.array(features.tolist(), float))))

    listed = ", ".join(f"'{name}'" for name in names)
    reason = f"struct(c AS contribution, array({listed})[i] AS feature, double(features[i]) AS value)"
    return (
        rows.withColumn("_added", added.asNondeterministic()("features"))
        .selectExpr("user_id", f"posexplode(array_sort(transform(_added, (c, i) -> {reason}))) AS (_place, _reason)")
        .select(
            "user_id", "_reason.feature", "_reason.value", F.lit(base).alias("base_value"), "_reason.contribution",
            F.expr("_place + 1").alias("reason_rank"),
        )
    )
