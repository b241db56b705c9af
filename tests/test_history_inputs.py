"""Histories as other tools write them, one ledger from all shards, and the checks on what feeds the features."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priorline.operators.pointintime import events_with_cutoff
from priorline.plans import audits
from priorline.plans.features import FeatureBuilder
from priorline.sources.tables import load_inputs
from priorline.streaming.ingest import streaming_transaction_ingest
from tests.builders import ts, write_tables


def lending_tables(**changed) -> dict:
    """One borrower who decides on March 10, with one event of each kind before and one at the decision."""
    cut = ts("03-10 12:00")
    return {
        "advances": [(1, 7, cut, cut, "$50")],
        "advance_labels": [(1, True, ts("04-20"), "bank_sync")],
        "applications": [(1, 7, ts("03-01"), "ios"), (2, 7, cut, "ios")],
        "balances": [(7, ts("03-02"), 5.0, 10.0), (7, cut, 1.0, 1.0)],
        "transactions": [
            (1, 7, ts("03-01 12:00"), Decimal("-30.00"), "pay", None, ts("03-02")),
            (2, 7, ts("03-05 12:00"), Decimal("10.00"), "shop", None, ts("03-20")),
            (3, 7, cut, Decimal("99.00"), "late", None, cut),
        ],
        "transactions_legacy": [(4.0, 7, "2024-03-03", 20.0)],
    } | changed


class Unfiltered(FeatureBuilder):
    """Lets events at the cutoff through, as a broken filter would."""

    def _prior(self, events, time_col):
        return events_with_cutoff(events, self.anchors).selectExpr("*", "0L AS days_before")


def test_an_event_at_the_cutoff_that_is_used_fails_the_job(spark):
    root = write_tables(spark, lending_tables())
    assert FeatureBuilder(load_inputs(spark, root)).unfilled().first()["pre_app_count"] == 1
    rows = {r["source"]: tuple(r)[1:] for r in audits.leakage_audit(spark, root).collect()}
    assert rows == {"applications": (2, 1, 1, 0), "balances": (2, 1, 1, 0), "transactions": (4, 3, 1, 0)}
    broken = Unfiltered(load_inputs(spark, root))
    for result in (broken.unfilled(), audits.audit_leakage(broken)):
        with pytest.raises(Exception, match="leakage"):
            result.collect()


def test_live_features_leave_out_what_had_not_arrived(spark):
    root = write_tables(spark, lending_tables())
    rows = {r["feature"]: r for r in audits.training_serving_skew(spark, root).collect()}
    assert len(rows) == 9
    assert tuple(rows["pre_txn_count"])[1:] == (1, 1, 3.0, 2.0, 1.0)
    assert tuple(rows["pre_txn_outflow_sum"])[1:] == (1, 1, 30.0, 20.0, 10.0)
    assert tuple(rows["pre_txn_inflow_sum"])[1:] == (1, 0, 30.0, 30.0, 0.0)
    none = write_tables(spark, lending_tables(advance_labels=[]))
    assert {tuple(r)[1:] for r in audits.training_serving_skew(spark, none).collect()} == {(0, 0, None, None, None)}
