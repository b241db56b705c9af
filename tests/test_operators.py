"""Operator-level cases: metrics on a small scored table, cutoff arithmetic,
money text, snapshot ties, NULL outcomes and missing shards."""

from __future__ import annotations

import math
import warnings
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from priorline.functions.money import clean_money
from priorline.functions.ratios import smoothed_ratio
from priorline.functions.timefn import whole_days
from priorline.operators import metrics
from priorline.operators.ranking import global_rank, rank_within_groups, running_totals
from priorline.operators.topone import last_per_key
from tests.builders import ts, write_tables

SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 1, 0, 1, 0]


@pytest.fixture(scope="module")
def eight(spark):
    rows = [(i + 1, LABELS[i], SCORES[i]) for i in range(8)]
    return spark.createDataFrame(rows, "user_id bigint, label int, score double")


def test_average_precision_is_stepwise(eight):
    row = metrics.average_precision(eight).collect()[0]
    assert (row["n_rows"], row["n_positive"]) == (8, 5)
    assert row["average_precision"] == pytest.approx(0.786190, abs=1e-6)


def test_precision_at_k_orders_ties_by_key(eight):
    got = {r["k_percent"]: (r["rows_counted"], r["precision"]) for r in metrics.precision_at_k(eight).collect()}
    assert got[10] == (0, None)
    assert got[15] == (1, 1.0)
    assert got[25] == (2, 0.5)
    assert got[50] == (4, 0.75)
    assert got[90][0] == 7 and got[90][1] == pytest.approx(5 / 7)


def test_binned_precision_equals_exact(eight, spark):
    exact = {r["k_percent"]: (r["rows_counted"], r["precision"]) for r in metrics.precision_at_k(eight).collect()}
    binned = {r["k_percent"]: (r["rows_counted"], r["precision"]) for r in metrics.precision_at_k_by_bins(eight).collect()}
    assert exact == binned


def test_confusion_and_report(eight):
    scored = eight.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
    c = metrics.confusion_counts(scored).collect()[0]
    assert (c["tp"], c["fp"], c["fn"], c["tn"], c["n"]) == (3, 1, 2, 2, 8)
    report = {r["row_label"]: r for r in metrics.classification_report(scored).collect()}
    assert report["1"]["precision"] == pytest.approx(0.75)
    assert report["1"]["recall"] == pytest.approx(0.6)
    assert report["1"]["f1_score"] == pytest.approx(2 / 3)
    assert report["0"]["f1_score"] == pytest.approx(4 / 7)
    assert report["accuracy"]["f1_score"] == pytest.approx(0.625)
    assert report["accuracy"]["precision"] is None
    assert report["macro avg"]["recall"] == pytest.approx((0.6 + 2 / 3) / 2)
    assert report["weighted avg"]["support"] == 8


def test_cutoff_rows_use_binary_double_arithmetic(spark):
    df = spark.createDataFrame([(i, i % 2, i / 100) for i in range(90)], "user_id bigint, label int, score double")
    got = {r["k_percent"]: r["rows_counted"] for r in metrics.precision_at_k(df).collect()}
    assert got[70] == 62


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("s", F.col("id") % 7).repartition(13)
    ranked = global_rank(df, [F.col("s").desc(), F.col("id").asc()]).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 5001))
    by_rank = {r["rank"]: (r["s"], r["id"]) for r in ranked}
    assert [by_rank[i] for i in range(1, 5001)] == sorted(by_rank.values(), key=lambda t: (-t[0], t[1]))


def test_rank_within_groups_and_running_totals(spark):
    df = spark.createDataFrame([(g, i, 1) for g in ("a", "b") for i in range(10 if g == "a" else 3)],
                               "g string, i int, v int")
    ranked = {(r["g"], r["i"]): (r["rank"], r["group_rows"]) for r in rank_within_groups(df, ["g"], [F.col("i")]).collect()}
    assert ranked[("a", 9)] == (10, 10) and ranked[("b", 0)] == (1, 3)
    totals = {(r["g"], r["i"]): r["v_cum"] for r in running_totals(df, ["g"], [F.col("i").desc()], ["v"]).collect()}
    assert totals[("a", 0)] == 10 and totals[("a", 9)] == 1 and totals[("b", 0)] == 3


def test_money_text(spark):
    cases = {"$1,234.50": Decimal("1234.50"), "-5": Decimal("5.00"), "n/a": None, "1.2.3": None, "": None,
             "  40.50 USD ": Decimal("40.50"), "$50": Decimal("50.00"), "150.00.00": None, None: None,
             "1.234": None, "12345678901234567": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", clean_money("t").alias("v")).collect()}
    assert got == cases


def test_ratio_of_minus_epsilon_is_null(spark):
    df = spark.createDataFrame([(40.0, -1e-6), (40.0, None), (1.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(smoothed_ratio("a", "b")).collect()]
    assert got[0] is None and got[1] is None and got[2] == pytest.approx(1e6)


def test_whole_days_are_elapsed_periods(spark):
    df = spark.createDataFrame([(ts("03-09 23:00"), ts("03-10 01:00")), (ts("03-01"), ts("03-10 12:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, 9]


def test_newest_snapshot_breaks_ties_by_higher_balance(spark):
    df = spark.createDataFrame(
        [(1, ts("03-01"), 5.0, 10.0), (1, ts("03-01"), 1.0, 20.0), (1, ts("02-01"), 9.0, 99.0),
         (2, ts("03-01"), 5.0, None), (2, ts("03-01"), 7.0, 1.0)],
        "user_id bigint, t timestamp_ntz, avail double, cur double",
    )
    got = {r["user_id"]: r for r in last_per_key(df, ["user_id"], ["t", "cur", "avail"]).collect()}
    assert got[1]["cur"] == 20.0
    assert got[2]["cur"] == 1.0


def test_null_outcome_on_an_anchor_fails(spark):
    from priorline.plans.anchors import first_labelled_advance

    root = write_tables(spark, {
        "advances": [(1, 1, ts("03-10"), None, "$1")],
        "advance_labels": [(1, None, ts("04-01"), "manual_review")],
    })
    with pytest.raises(Exception, match="NULL repaid_full_30d"):
        first_labelled_advance(spark, root).collect()


def test_missing_shard_warns_and_no_shard_fails(spark):
    from priorline.sources.shards import MissingShardWarning, read_transaction_shards

    root = write_tables(spark, {"transactions": [(1, 1, ts("03-01"), Decimal("1.00"), None, None, ts("03-01"))]})
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        df = read_transaction_shards(spark, root, ("transactions", "transactions_legacy"))
    assert df.count() == 1
    assert any(issubclass(w.category, MissingShardWarning) for w in caught)
    with pytest.raises(FileNotFoundError):
        read_transaction_shards(spark, root, ("transactions_legacy",))


def test_nan_amount_is_neither_in_nor_out(spark):
    from priorline.functions.money import inflow, nan_to_null, outflow

    df = spark.createDataFrame([(float("nan"),), (-3.0,), (2.0,)], "a double")
    amount = nan_to_null("a").cast("decimal(18,2)")
    got = [(r[0], r[1]) for r in df.select(inflow(amount), outflow(amount)).collect()]
    assert [tuple(float(x) for x in g) for g in got] == [(0.0, 0.0), (3.0, 0.0), (0.0, 2.0)]
    assert not math.isnan(0.0)


def test_hot_keys_are_salted_by_size(spark):
    from priorline.operators.skew import hot_keys, salted_lookup_join

    # one key holds a third of the rows
    events = spark.createDataFrame([(1 if i % 3 == 0 else 100 + i, i) for i in range(3000)], "user_id bigint, v bigint")
    hot = {r["user_id"]: r["_salts"] for r in hot_keys(events, "user_id", max_rows_per_key=300).collect()}
    assert hot == {1: 4}
    lookup = spark.createDataFrame([(1, "a"), (101, "b"), (999_999, "c")], "user_id bigint, tag string")
    joined = salted_lookup_join(events, lookup, "user_id", max_rows_per_key=300)
    assert joined.where("user_id = 1").count() == 1000
    assert joined.where("user_id = 101").count() == 1
    assert set(joined.columns) == {"user_id", "v", "tag"}


def test_money_column_of_doubles_is_read_by_value(spark):
    from priorline.functions.money import clean_money

    got = spark.createDataFrame([(1e7,), (12.5,), (None,)], "amount double").select(clean_money("amount")).collect()
    assert [None if r[0] is None else float(r[0]) for r in got] == [1e7, 12.5, None]


def test_every_hot_key_is_salted(spark):
    from priorline.operators.skew import hot_keys

    events = spark.range(6000).selectExpr("id % 1500 AS user_id")
    assert hot_keys(events, "user_id", max_rows_per_key=3).count() == 1500
