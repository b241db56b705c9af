"""Split quotas and fold sizes against integer arithmetic over awkward sizes."""

from __future__ import annotations

import random

import pytest

from priorline.operators.sampling import assign_folds, stratified_split


def expected_quotas(counts):
    n = sum(counts.values())
    t = -(-n // 5)
    base = {c: t * k // n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-(t * counts[c] % n), -counts[c], c))
    return {c: base[c] + (1 if i < left else 0) for i, c in enumerate(order)}


@pytest.mark.parametrize("n,ones", [(1, 1), (2, 1), (5, 0), (7, 3), (14, 7), (15, 9), (16, 4), (99, 61)])
def test_quota_and_fold_sizes(spark, n, ones):
    rng = random.Random(n)
    labels = [1] * ones + [0] * (n - ones)
    rng.shuffle(labels)
    df = spark.createDataFrame([(1000 + i, labels[i]) for i in range(n)], "user_id bigint, label int")
    rows = stratified_split(df).collect()
    counts = {c: labels.count(c) for c in set(labels)}
    got = {c: sum(1 for r in rows if r["label"] == c and r["split"] == "test") for c in counts}
    assert got == expected_quotas(counts)
    train = df.join(spark.createDataFrame([(r["user_id"],) for r in rows if r["split"] == "train"] or [(None,)],
                                          "user_id bigint"), "user_id")
    m = train.count()
    sizes = [0] * 5
    for r in assign_folds(train).collect():
        sizes[r["fold"]] += 1
    assert sizes == [m // 5 + (1 if f < m % 5 else 0) for f in range(5)]
