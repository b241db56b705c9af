"""The boosted-tree trainer against sums computed row by row, and each of its parameters."""

from __future__ import annotations

import math
import threading
from dataclasses import replace

import numpy as np
import pytest

from priorline.model import trees
from priorline.model.gbt import fit, score
from priorline.model.params import ParamSet
from priorline.model.search import fold_scores
from priorline.operators.metrics import average_precision
from priorline.session import side_by_side, work_dir

PARAMS = ParamSet(n_estimators=12, learning_rate=0.2, num_leaves=7, max_depth=4, subsample=0.7,
                  colsample_bytree=0.75, reg_alpha=0.3, reg_lambda=1.5)
NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(900, 4)), 2)
    x[:, 3] = rng.integers(0, 3, 900)
    y = (x[:, 0] * x[:, 1] + x[:, 3] + rng.normal(size=900) > 0.8).astype(int)
    return x, y


@pytest.fixture(scope="module")
def frame(spark, rows):
    x, y = rows
    data = [(i, int(label), features) for i, (features, label) in enumerate(zip(x.tolist(), y))]
    return spark.createDataFrame(data, "user_id long, label int, features array<double>").repartition(3, "user_id").cache()


def test_nodes_follow_from_the_rows_that_reach_them(spark, frame, rows):
    x, y = rows
    model, path = fit(spark, frame, PARAMS, features=NAMES, reuse=False)
    nodes = {}
    for r in spark.read.parquet(f"{path}/trees").collect():
        nodes.setdefault(r["tree"], {})[r["node"]] = r
    assert sorted(nodes) == list(range(1, 13))
    log_odds = np.full(len(y), math.log(y.mean() / (1 - y.mean())))

    def sums(at, p):
        g, h = (y[at] - p[at]).sum(), (p[at] * (1 - p[at])).sum()
        s = math.copysign(max(abs(g) - PARAMS.reg_alpha, 0), g)
        return s, s / (h + PARAMS.reg_lambda)

    for number in sorted(nodes):
        tree, p, step = nodes[number], 1 / (1 + np.exp(-log_odds)), np.zeros(len(y))
        waiting = [(0, np.arange(len(y)), 0)]
        leaves, used = 0, set()
        while waiting:
            i, at, depth = waiting.pop()
            node = tree[i]
            assert node["rows"] == len(at) and node["depth"] == depth <= PARAMS.max_depth
            s, v = sums(at, p)
            if node["feature"] is None:
                assert node["value"] == pytest.approx(PARAMS.learning_rate * v)
                step[at] = node["value"]
                leaves += 1
                continue
            used.add(node["feature"])
            left = x[at, NAMES.index(node["feature"])] <= node["threshold"]
            sides = [at[left], at[~left]]
            assert node["gain"] == pytest.approx(sum(a * b for a, b in (sums(side, p) for side in sides)) - s * v) and node["gain"] > 0
            waiting += [(node["left_child"], sides[0], depth + 1), (node["right_child"], sides[1], depth + 1)]
        assert 2 <= leaves <= PARAMS.num_leaves and len(used) <= 3
        log_odds += step
    scores = {r["user_id"]: r["score"] for r in score(model, frame).collect()}
    assert [scores[i] for i in range(len(y))] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_fewer_leaves_keep_the_splits_that_gain_most(rows):
    x, y = rows
    edges = [np.unique(np.quantile(x[:, i], np.arange(1, 64) / 64, method="lower")) for i in range(4)]

    def one_tree(leaves):
        params = replace(PARAMS, n_estimators=1, num_leaves=leaves, colsample_bytree=1.0, max_depth=10)
        return trees.boost(trees.TaskRows(trees.to_bins(x, edges), y, 0.0), params, 4)[0]

    whole = one_tree(80)
    # Walk the whole tree best gain first: a smaller tree must hold exactly the first splits.
    open_nodes, gains = [0], []
    while open_nodes:
        best = max(open_nodes, key=lambda i: whole.gain[i] if whole.left[i] >= 0 else -1)
        if whole.left[best] < 0:
            break
        open_nodes.remove(best)
        open_nodes += [whole.left[best], whole.right[best]]
        gains.append(whole.gain[best])
    for leaves in (2, 5, 9):
        small = one_tree(leaves)
        assert sorted(small.gain[small.left >= 0]) == pytest.approx(sorted(gains[: leaves - 1]))


def test_only_the_smaller_child_of_a_large_node_is_summed(monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(20_000, 4))
    y = (x[:, 0] * x[:, 1] + rng.normal(size=len(x)) > 0).astype(int)
    edges = [np.quantile(x[:, i], np.arange(1, 64) / 64) for i in range(4)]
    summed, sums = [], trees.TaskRows.sums

    def counted(rows, asked, nodes):
        out = sums(rows, asked, nodes)
        summed.append(out[2, :, 0].sum())
        return out

    monkeypatch.setattr(trees.TaskRows, "sums", counted)
    found = []
    for apart in (trees.SUMMED_APART, len(x) + 1):
        monkeypatch.setattr(trees, "SUMMED_APART", apart)
        summed.append(0)
        found.append(trees.boost(trees.TaskRows(trees.to_bins(x, edges), y, 0.0), replace(PARAMS, n_estimators=1), 4)[0])
    second = summed.index(0, 1)
    assert summed[1] == summed[second + 1] == len(x) == summed[second + 2]
    assert summed[2] <= len(x) / 2 and sum(summed[:second]) < 0.7 * sum(summed[second:])
    for name in ("feature", "cut", "left", "rows"):
        assert np.array_equal(getattr(found[0], name), getattr(found[1], name))
    assert found[0].value == pytest.approx(found[1].value)


def test_large_nodes_are_summed_right_and_the_deepest_by_one_feature(monkeypatch):
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, trees.BINS, (40_000, 5)).astype(np.uint8), rng.integers(0, 2, 40_000)
    widths, sums = [], trees.TaskRows.sums

    def checked(rows, asked, splits):
        out = sums(rows, asked, splits)
        widths.append(out.shape[2])
        p = 1 / (1 + np.exp(-rows.log_odds))
        for i, node in enumerate(asked):
            at = rows.forming[node]
            for j, column in enumerate(rows.used):
                for got, weights in zip(out[:, i, j], ((y - p)[at], (p * (1 - p))[at], None)):
                    assert got == pytest.approx(np.bincount(bins[at, column], weights, trees.BINS))
        return out

    monkeypatch.setattr(trees.TaskRows, "sums", checked)
    trees.boost(trees.TaskRows(bins, y, 0.3), replace(PARAMS, n_estimators=2, max_depth=3, colsample_bytree=0.8), 5)
    assert widths == [4, 4, 4, 1] * 2


def test_trees_of_large_nodes_do_not_depend_on_the_order_of_the_rows():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, trees.BINS, (20_000, 5)).astype(np.uint8)
    bins[:, 4] = bins[:, 1]  # parts the rows alike, so only the order of the features may decide
    y = (bins[:, 0] + bins[:, 1] + rng.normal(0, 20, len(bins)) > 63).astype(int)
    found = []
    for order in (np.arange(len(y)), rng.permutation(len(y))):
        found.append(trees.boost(trees.TaskRows(bins[order], y[order], 0.1), replace(PARAMS, max_depth=2), 5))
    for a, b in zip(*found, strict=True):
        for name in ("feature", "cut", "left", "rows", "gain", "value"):
            assert np.array_equal(getattr(a, name), getattr(b, name)), name


def test_rows_of_full_bins_are_counted_right():
    bins, y = np.zeros((70_000, 3), np.uint8), np.arange(70_000) % 2
    bins[:100] = 9
    rows = trees.TaskRows(bins, y, 0.0)  # every hessian is 1/4, the most there is
    for used in (np.arange(3), np.array([2])):
        rows.start()
        rows.used = used
        out = rows.sums([0], ([-1], [0], [0]))
        assert out[:, 0, :, 0].T.tolist() == [[0, 69_900 / 4, 69_900]] * len(used)
        assert out[:, 0, :, 9].T.tolist() == [[0, 25, 100]] * len(used)


def test_the_first_sums_of_a_round_take_all_rows_as_they_lie():
    rng = np.random.default_rng(7)
    bins, y = rng.integers(0, trees.BINS, (40_000, 5)).astype(np.uint8), rng.integers(0, 2, 40_000)
    found = []
    for fitted in (None, np.arange(40_001) < 40_000):  # with a row left out, the others are picked
        more = 0 if fitted is None else 1
        rows = trees.TaskRows(np.pad(bins, ((0, more), (0, 0))), np.pad(y, (0, more)), 0.3, fitted)
        rows.start()
        rows.used = np.array([0, 1, 4])
        found.append(rows.sums([0], ([-1], [0], [0])))
        assert ("pairs" in vars(rows)) == bool(more)
    assert np.array_equal(*found)


def test_rows_reach_the_leaves_of_small_and_large_trees():
    rng = np.random.default_rng(6)
    bins, y = rng.integers(0, trees.BINS, (9_000, 4)).astype(np.uint8), rng.integers(0, 2, 9_000)
    for leaves in (5, 200):
        rows = trees.TaskRows(bins, y, 0.2, fitted=np.arange(9_000) % 9 > 0)
        tree = trees.boost(rows, replace(PARAMS, n_estimators=1, num_leaves=leaves, max_depth=12, reg_alpha=1e-8), 4)[0]
        assert (len(tree.left) > 256) == (leaves == 200)
        assert np.array_equal(rows.log_odds, 0.2 + tree.value[tree.leaf_of(bins)])


def test_fits_start_their_jobs_side_by_side(spark):
    both = threading.Barrier(2, timeout=30)

    def one():
        both.wait()
        return spark.range(3).count()

    assert side_by_side(spark, [one, one]) == [3, 3]


def test_row_blocks_give_the_same_trees_as_one_task(spark, frame):
    few = replace(PARAMS, n_estimators=11)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    tables = []
    for size in (trees.TASK_ROWS, 100):
        _, path = fit(spark, frame, few, features=NAMES, reuse=False, task_rows=size)
        tables.append(spark.read.parquet(f"{path}/trees").orderBy("tree", "node").toPandas())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    one, many = tables
    for column in one.columns:
        if one[column].dtype.kind == "f":
            assert np.allclose(one[column], many[column], equal_nan=True)
        else:
            assert one[column].equals(many[column])


def test_a_distributed_fit_starts_one_job_for_each_level_above_the_leaves(spark, rows):
    x, y = rows
    bins = trees.to_bins(x, [np.unique(np.quantile(x[:, i], np.arange(1, 64) / 64, method="lower")) for i in range(4)])
    few = replace(PARAMS, n_estimators=7, max_depth=3)
    work_dir(spark)
    spark.sparkContext.setJobGroup("distributed fit", "")
    blocks = spark.sparkContext.parallelize([slice(0, 400), slice(400, 900)], 2)
    held = trees.SparkRows(blocks.map(lambda at: trees.TaskRows(bins[at], y[at], 0.2)))
    many = trees.boost(held, few, 4)
    held.release()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("distributed fit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 7 < len(jobs) <= 7 * 3 + 1  # and one to checkpoint the rows
    one = trees.boost(trees.TaskRows(bins, y, 0.2), few, 4)
    assert len(one) == len(many) == 7 and max(tree.depth.max() for tree in many) == 3
    for a, b in zip(one, many):
        assert np.array_equal(a.rows, b.rows) and np.array_equal(a.left, b.left)
        assert a.value == pytest.approx(b.value)


@pytest.mark.parametrize("change", [
    {"n_estimators": 5}, {"learning_rate": 0.05}, {"num_leaves": 3}, {"max_depth": 1}, {"colsample_bytree": 0.25}, {"reg_alpha": 9.0}, {"reg_lambda": 50.0},
])
def test_every_parameter_changes_the_fit(rows, change):
    x, y = rows
    edges = [np.unique(np.quantile(x[:, i], np.arange(1, 64) / 64, method="lower")) for i in range(4)]
    found = []
    for params in (PARAMS, replace(PARAMS, **change)):
        held = trees.TaskRows(trees.to_bins(x, edges), y, 0.0)
        trees.boost(held, params, 4)
        found.append(held.log_odds)
    assert not np.allclose(*found)


def test_folds_scored_in_tasks_agree_with_the_distributed_way(spark, frame):
    folded = frame.selectExpr("*", "int(user_id % 3) AS fold")
    few = [replace(PARAMS, n_estimators=2)]
    one = fold_scores(spark, folded, few, 3, 42).orderBy("fold").collect()
    many = fold_scores(spark, folded, few, 3, 42, task_rows=100).orderBy("fold").collect()
    assert [r["fit_rows"] for r in one] == [r["fit_rows"] for r in many] == [600] * 3
    assert [r["average_precision"] for r in one] == pytest.approx([r["average_precision"] for r in many], abs=0.05)


def test_average_precision_agrees_with_the_table_version(spark):
    rng = np.random.default_rng(1)
    scores, labels = rng.integers(0, 20, 200) / 20, rng.integers(0, 2, 200)
    table = spark.createDataFrame([(i, float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))], "user_id long, score double, label int")
    assert trees.average_precision_of(scores, labels) == pytest.approx(average_precision(table).first()["average_precision"])
    assert trees.average_precision_of(np.ones(3), np.zeros(3)) == 0


def test_one_label_or_no_rows_give_a_constant_score(spark, frame):
    for some in (frame.where("label = 1"), frame.limit(0)):
        model, _ = fit(spark, some, PARAMS, features=NAMES, reuse=False)
        assert score(model, frame).select("score").distinct().count() == 1
