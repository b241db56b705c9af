"""Score explanations against Shapley values worked out over every order of features."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pytest

from priorline.model import trees
from priorline.model.explain import contributions, explain, leaf_paths
from priorline.model.gbt import BoostedTrees, score
from priorline.model.params import ParamSet
from priorline.plans import modelling
from tests.conftest import data_root

NAMES = ["b", "a", "d", "c", "unused"]


def known_value(tree, thresholds, x, known, node=0):
    """The tree's value when only the ``known`` features of ``x`` are."""
    if tree.left[node] < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        return known_value(tree, thresholds, x, known, left if x[tree.feature[node]] <= thresholds[node] else right)
    parts = [tree.rows[child] * known_value(tree, thresholds, x, known, child) for child in (left, right)]
    return sum(parts) / tree.rows[node]


@pytest.fixture(scope="module")
def fitted():
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(700, 5)), 1)
    x[:, 4] = 0  # one value, so no tree can split on it
    y = (x[:, 0] * x[:, 1] + x[:, 2] > 0.3 * x[:, 3]).astype(int)
    edges = [np.unique(np.quantile(x[:, i], np.arange(1, 64) / 64, method="lower")) for i in range(5)]
    params = ParamSet(n_estimators=6, learning_rate=0.3, num_leaves=12, max_depth=7, subsample=1.0, colsample_bytree=1.0, reg_alpha=0.0, reg_lambda=1.0)
    found = trees.boost(trees.TaskRows(trees.to_bins(x, edges), y, -0.2), params, 5)
    thresholds = [np.array([edges[f][c] if left >= 0 else 0 for f, c, left in zip(t.feature, t.cut, t.left)]) for t in found]
    return BoostedTrees(-0.2, tuple(zip(found, thresholds))), x


def test_contributions_average_over_all_orders(fitted):
    model, x = fitted
    some = np.vstack([x[:12], model.trees[0][1][0] + np.zeros(5)])  # the last row lies on a threshold
    got = contributions([leaf_paths(*t) for t in model.trees], some)
    for row, found in zip(some, got):
        want = np.zeros(5)
        for order in permutations(range(5)):
            known, before = set(), sum(known_value(*t, row, set()) for t in model.trees)
            for feature in order:
                known.add(feature)
                after = sum(known_value(*t, row, known) for t in model.trees)
                want[feature] += (after - before) / factorial(5)
                before = after
        assert found == pytest.approx(want, abs=1e-12)
    assert (got[:, 4] == 0).all()


def test_reasons_add_up_to_the_score_and_start_with_the_worst(spark, fitted):
    model, x = fitted
    rows = spark.createDataFrame([(i, 1, f) for i, f in enumerate(x[:40].tolist())], "user_id long, label int, features array<double>")
    scores = {r["user_id"]: r["score"] for r in score(model, rows).collect()}
    reasons = {}
    for r in explain(model, rows, NAMES).collect():
        reasons.setdefault(r["user_id"], []).append(r)
    assert sorted(reasons) == sorted(scores)
    for user, found in reasons.items():
        found.sort(key=lambda r: r["reason_rank"])
        assert [r["reason_rank"] for r in found] == [1, 2, 3, 4, 5]
        assert [(r["contribution"], r["feature"]) for r in found] == sorted((r["contribution"], r["feature"]) for r in found)
        assert {r["feature"]: r["value"] for r in found} == dict(zip(NAMES, x[user]))
        log_odds = found[0]["base_value"] + sum(r["contribution"] for r in found)
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(scores[user])


def test_a_model_without_trees_gives_every_feature_nothing(spark):
    rows = spark.createDataFrame([(1, 0, [1.0] * 5)], "user_id long, label int, features array<double>")
    found = explain(BoostedTrees(0.5, ()), rows, NAMES).orderBy("reason_rank").collect()
    assert [(r["feature"], r["contribution"], r["base_value"]) for r in found] == [(n, 0.0, 0.5) for n in sorted(NAMES)]


def test_explained_rows_are_spread_over_more_tasks_than_fitted_ones(spark, monkeypatch):
    root = data_root("sf0.001")
    monkeypatch.setattr(modelling, "ROWS_PER_EXPLAINING_PARTITION", 10)
    users = modelling.stratified_split(spark, root).count()
    assert modelling.score_explanations(spark, root).rdd.getNumPartitions() == users // 10 + 1 > 1
