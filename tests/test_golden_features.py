"""A hand-built case covering ties, orphans, NULL keys, cutoff-instant events,
NULL balances and ids, and the ratio smoothing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from priorline.plans import anchors, features
from tests.builders import ts, write_tables

C = "03-10 12:00"


GOLDEN = {
    "advances": [
        (10, 1, ts("01-01 12:00"), None, "$10"),
        (11, 1, ts(C), None, "$11"),
        (12, 1, ts("04-01 12:00"), None, None),
        (21, 2, ts(C), None, "n/a"),
        (22, 2, ts(C), None, ""),
        (31, 3, ts(C), None, "  40.50 USD "),
        (41, None, ts(C), None, "-5"),
        (51, 5, None, None, "150.00.00"),
    ],
    "advance_labels": [
        (11, True, ts("04-10"), "bank_sync"),
        (11, True, ts("04-10"), "bank_sync"),
        (12, False, ts("05-01"), "collections"),
        (21, False, ts("04-10"), "collections"),
        (22, True, ts("04-10"), "manual_review"),
        (31, True, ts("04-10"), "bank_sync"),
        (41, True, ts("04-10"), "bank_sync"),
        (51, True, ts("04-10"), "bank_sync"),
        (99, False, ts("04-10"), "bank_sync"),
    ],
    "applications": [
        (1, 1, ts("03-01 13:00"), "ios"),
        (2, 1, ts("03-09 23:00"), "web"),
        (3, 1, ts(C), "web"),
        (4, 2, ts("03-11"), None),
        (5, 9, ts("03-01"), "android"),
        (6, 1, None, "web"),
    ],
    "balances": [
        (1, ts("03-01"), 80.0, 100.0),
        (1, ts("03-08"), None, 200.0),
        (1, ts(C), 999.0, 999.0),
        (2, ts("03-10 11:00"), 50.0, 0.0),
        (3, ts("03-07 12:00"), 40.0, None),
    ],
    "transactions": [
        (1, 1, ts("02-29"), Decimal("-300.00"), "pay", "income", ts("02-29")),
        (2, 1, ts("03-05"), Decimal("100.00"), "shop", "food", ts("03-05")),
        (None, 1, ts("03-09"), Decimal("50.00"), None, None, ts("03-09")),
        (4, 1, ts("03-11"), Decimal("999.00"), "late", None, ts("03-11")),
        (5, 2, ts("03-10"), None, "", None, ts("03-10")),
        (6, 2, None, Decimal("7.00"), "no date", None, ts("03-10")),
    ],
    "transactions_legacy": [
        (1.0, 1, "2024-02-29", -300.0),
        (7.0, 3, "2024-03-11T00:00:00+02:00", float("nan")),
        (8.0, 3, "   ", 5.0),
    ],
}


@pytest.fixture(scope="module")
def golden_root(spark):
    return write_tables(spark, GOLDEN)


EXPECTED = {
    1: dict(label=1, pre_app_count=2, days_since_first_pre_app=8, days_since_last_pre_app=0,
            last_available_balance=0.0, last_current_balance=200.0, days_since_last_balance=2,
            pre_txn_count=3, pre_txn_net_sum=-450.0, pre_txn_inflow_sum=600.0, pre_txn_outflow_sum=150.0,
            pre_txn_user_history_days=10, pre_txn_days_since_last=1),
    2: dict(label=0, pre_app_count=0, last_available_balance=50.0, last_current_balance=0.0,
            days_since_last_balance=0, pre_txn_count=1, pre_txn_net_sum=0.0, pre_txn_inflow_sum=0.0,
            pre_txn_outflow_sum=0.0, pre_txn_user_history_days=0, pre_txn_days_since_last=0,
            balance_ratio=5e7, pre_txn_avg_txns_per_day=1e6),
    3: dict(label=1, pre_app_count=0, last_available_balance=40.0, last_current_balance=0.0,
            days_since_last_balance=3, pre_txn_count=0, pre_txn_net_sum=0.0, pre_txn_user_history_days=0,
            pre_txn_days_since_last=0, balance_ratio=0.0),
}


def test_anchors_pick_first_labelled_advance_lowest_id_on_ties(spark, golden_root):
    rows = {r["user_id"]: r for r in anchors.first_labelled_advance(spark, golden_root).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["advance_id"] == 11
    assert rows[2]["advance_id"] == 21 and rows[2]["label"] == 0


def test_ties_and_dropped_labels(spark, golden_root):
    ties = anchors.anchor_ties(spark, golden_root).collect()
    assert [(r["user_id"], r["tied_advances"], r["chosen_advance_id"]) for r in ties] == [(2, 2, 21)]
    dropped = {r["advance_id"]: r["reason"] for r in anchors.dropped_label_rows(spark, golden_root).collect()}
    assert dropped == {99: "no_advance", 41: "no_user", 51: "no_cutoff"}


def test_filled_feature_matrix(spark, golden_root):
    rows = {r["user_id"]: r.asDict() for r in features.feature_matrix(spark, golden_root).collect()}
    for user, expected in EXPECTED.items():
        for column, value in expected.items():
            assert rows[user][column] == pytest.approx(value), (user, column)
    # user 1: both shards, legacy copy of id 1 counted again
    assert rows[1]["pre_txn_inflow_ratio_sum"] == pytest.approx(600 / (750 + 1e-6))
    assert rows[1]["pre_txn_avg_txns_per_day"] == pytest.approx(3 / (10 + 1e-6))
    assert rows[1]["pre_txn_avg_net_flow_per_day"] == pytest.approx(-450 / (10 + 1e-6))


def test_unfilled_keeps_missing_history_null(spark, golden_root):
    rows = {r["user_id"]: r for r in features.feature_matrix_unfilled(spark, golden_root).collect()}
    assert rows[2]["pre_app_count"] is None
    assert rows[3]["last_current_balance"] is None
    assert rows[3]["balance_ratio"] is None
    assert rows[1]["last_available_balance"] is None


def test_all_sixteen_columns_with_an_empty_history(spark):
    root = write_tables(spark, {**GOLDEN, "applications": []})
    fm = features.feature_matrix(spark, root)
    assert fm.count() == 3
    assert len(fm.columns) == 20
    assert {r["pre_app_count"] for r in fm.collect()} == {0}
