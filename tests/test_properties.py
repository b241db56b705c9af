"""Properties of the feature table on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from priorline.plans.features import FEATURE_COLUMNS, FeatureBuilder
from priorline.sources.tables import load_inputs
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def small_root():
    return data_root("sf0.001")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_one_row_per_anchor_and_net_is_out_minus_in(spark, small_root):
    fm = FeatureBuilder(load_inputs(spark, small_root)).unfilled()
    assert fm.count() == fm.select("user_id").distinct().count()
    bad = fm.where(
        F.abs(F.col("pre_txn_net_sum") - (F.col("pre_txn_outflow_sum") - F.col("pre_txn_inflow_sum"))) > 1e-6
    ).count()
    assert bad == 0


def test_salted_hot_keys_give_the_same_features(spark, small_root):
    inputs = load_inputs(spark, small_root)
    plain = FeatureBuilder(inputs).filled()
    salted = FeatureBuilder(inputs, max_rows_per_key=3).filled()
    assert_same_rows(salted, _rows(plain.select(*salted.columns)))


def test_events_at_or_after_the_cutoff_change_nothing(spark, small_root):
    inputs = load_inputs(spark, small_root)
    fb = FeatureBuilder(inputs)
    base = fb.filled()
    anchors = fb.anchors.select("user_id", "underwritten_at")

    class Shifted:
        """The same inputs plus copies of every event moved to or past the cutoff."""

        def __init__(self, inner):
            self._inner = inner

        def __getattr__(self, name):
            return getattr(self._inner, name)

        @property
        def applications(self):
            extra = self._inner.applications.join(anchors, "user_id").withColumn("created_at", F.col("underwritten_at"))
            return self._inner.applications.unionByName(extra.drop("underwritten_at"))

        @property
        def balances(self):
            extra = self._inner.balances.join(anchors, "user_id").withColumn(
                "updated_at", F.col("underwritten_at") + F.expr("INTERVAL 1 DAY")
            ).withColumn("current_balance", F.lit(1e9))
            return self._inner.balances.unionByName(extra.drop("underwritten_at"))

        @property
        def transactions(self):
            extra = self._inner.transactions.join(anchors, "user_id").withColumn("date", F.col("underwritten_at"))
            return self._inner.transactions.unionByName(extra.drop("underwritten_at"))

    shifted = FeatureBuilder(Shifted(inputs), anchors=fb.anchors).filled()
    assert_same_rows(shifted, _rows(base.select(*shifted.columns)))


def test_repartitioned_inputs_give_the_same_features(spark, small_root):
    inputs = load_inputs(spark, small_root)
    base = FeatureBuilder(inputs).filled()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = FeatureBuilder(load_inputs(spark, small_root)).filled()
        assert_same_rows(other, _rows(base.select(*other.columns)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_feature_plan_stays_in_the_jvm(spark, small_root):
    import contextlib
    import io

    fm = FeatureBuilder(load_inputs(spark, small_root)).filled()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fm.explain(mode="formatted")
    plan = buf.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "Window"):
        assert node not in plan, node
    assert len(FEATURE_COLUMNS) == 16
