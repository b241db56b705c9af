"""Ranking metrics against brute-force Python on random tables with ties."""

from __future__ import annotations

import math
import random

import pytest

from priorline.operators import metrics


def python_pak(rows, k):
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    m = math.floor(len(rows) * (k / 100))
    return m, (sum(r[1] for r in ordered[:m]) / m if m else None)


def python_ap(rows):
    positives = sum(r[1] for r in rows)
    if not positives:
        return 0.0
    total = 0.0
    for s in sorted({r[2] for r in rows}, reverse=True):
        at = [r for r in rows if r[2] == s]
        upto = [r for r in rows if r[2] >= s]
        total += sum(r[1] for r in at) / positives * (sum(r[1] for r in upto) / len(upto))
    return total


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = []
    for g in range(4):
        n = [0, 1, 37, 260][g]
        for i in range(n):
            rows.append((g * 1000 + i, int(rng.random() < 0.6), rng.choice([0.1, 0.25, 0.5, 0.5, 0.75, 0.9]), g))
    return rows, spark.createDataFrame(rows, "user_id bigint, label int, score double, g int")


def test_grouped_precision_and_average_precision(spark, tables):
    rows, df = tables
    pak = {(r["g"], r["k_percent"]): (r["rows_counted"], r["precision"])
           for r in metrics.precision_at_k(df, group_cols=["g"]).collect()}
    ap = {r["g"]: r for r in metrics.average_precision(df, group_cols=["g"]).collect()}
    for g in {r[3] for r in rows}:
        mine = [r for r in rows if r[3] == g]
        for k in metrics.K_PERCENTS:
            m, p = python_pak(mine, k)
            assert pak[(g, k)][0] == m
            assert (pak[(g, k)][1] is None and p is None) or pak[(g, k)][1] == pytest.approx(p)
        assert ap[g]["average_precision"] == pytest.approx(python_ap(mine))
        assert ap[g]["n_rows"] == len(mine)


def test_binned_and_repartitioned_precision_match(spark, tables):
    rows, df = tables
    exact = {r["k_percent"]: (r["rows_counted"], r["precision"]) for r in metrics.precision_at_k(df).collect()}
    for k in metrics.K_PERCENTS:
        m, p = python_pak(rows, k)
        assert exact[k][0] == m and exact[k][1] == pytest.approx(p)
    binned = {r["k_percent"]: (r["rows_counted"], r["precision"])
              for r in metrics.precision_at_k_by_bins(df.repartition(5)).collect()}
    assert binned.keys() == exact.keys()
    for k in exact:
        assert binned[k][0] == exact[k][0] and binned[k][1] == pytest.approx(exact[k][1])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["k_percent"]: (r["rows_counted"], r["precision"]) for r in metrics.precision_at_k(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == exact


def test_empty_table_gives_seventeen_empty_cutoffs(spark):
    empty = spark.createDataFrame([], "user_id bigint, label int, score double")
    rows = metrics.precision_at_k(empty).collect()
    assert len(rows) == 17 and all(r["rows_counted"] == 0 and r["precision"] is None for r in rows)
    ap = metrics.average_precision(empty).collect()[0]
    assert (ap["n_rows"], ap["n_positive"], ap["average_precision"]) == (0, 0, 0.0)
