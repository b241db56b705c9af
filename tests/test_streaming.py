"""Streaming jobs end where their batch twins are, whatever the batching, and
resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from priorline.plans import features, scoring
from priorline.streaming import features as streaming
from priorline.streaming.ingest import DistinctRowsSink, quarantined_rows, stored_rows, streaming_transaction_ingest
from priorline.streaming.scores import advance_outcomes, streaming_score_evaluation
from tests.conftest import assert_same_rows, data_root

STATIC = ("advances", "advance_labels")
STREAMED = ("applications", "balances", "transactions", "transactions_legacy", "decision_scores")


def _copy(spark, src_root, dst_root, name, parts=1, order=None, take=None):
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    if order:
        df = df.withColumn("_k", F.xxhash64(*df.columns)).orderBy(order, "_k").drop("_k")
    rows = df.collect()
    chunk = (len(rows) + parts - 1) // parts
    pieces = [rows[i:i + chunk] for i in range(0, len(rows), chunk)] or [[]]
    for piece in pieces[: take if take is not None else len(pieces)]:
        spark.createDataFrame(piece, df.schema).coalesce(1).write.mode("append").parquet(
            os.path.join(dst_root, f"{name}.parquet")
        )
    return pieces


@pytest.fixture(scope="module")
def src():
    return data_root("sf0.001")


def _batch_of(fn, spark, root, cols):
    return [tuple(r) for r in fn(spark, root).select(*cols).collect()]


def test_feature_stream_in_several_batches_matches_batch(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-stream-")
    for name in STATIC:
        _copy(spark, src, root, name)
    for name in ("applications", "balances", "transactions_legacy"):
        _copy(spark, src, root, name, parts=3)
    _copy(spark, src, root, "transactions", parts=4, order="ingested_at")
    got = streaming.streaming_feature_matrix(spark, root, max_files_per_trigger=1)
    want = features.FeatureBuilder(features.load_inputs(spark, root)).filled()
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])


def test_cashflow_stream_resumes_without_double_counting(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-resume-")
    out = tempfile.mkdtemp(prefix="priorline-resume-out-")
    for name in STATIC:
        _copy(spark, src, root, name)
    _copy(spark, src, root, "transactions_legacy")
    pieces = _copy(spark, src, root, "transactions", parts=3, order="ingested_at", take=2)
    first = streaming.streaming_cashflow_features(spark, root, out=out)
    assert first.count() > 0
    # more rows land after the stop; the restarted stream must pick up only those
    spark.createDataFrame(pieces[2], spark.read.parquet(os.path.join(root, "transactions.parquet")).schema) \
        .coalesce(1).write.mode("append").parquet(os.path.join(root, "transactions.parquet"))
    again = streaming.streaming_cashflow_features(spark, root, out=out)
    assert_same_rows(again, _batch_of(features.cashflow_features, spark, root, again.columns))


def test_balance_and_application_streams(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-bal-")
    for name in STATIC:
        _copy(spark, src, root, name)
    _copy(spark, src, root, "balances", parts=3, order="updated_at")
    _copy(spark, src, root, "applications", parts=2)
    bal = streaming.streaming_balance_asof(spark, root, max_files_per_trigger=1)
    assert_same_rows(bal, _batch_of(features.balance_asof, spark, root, bal.columns))
    app = streaming.streaming_application_features(spark, root, max_files_per_trigger=1)
    assert_same_rows(app, _batch_of(features.application_features, spark, root, app.columns))


def test_ingest_keeps_one_copy_and_quarantines(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-ingest-")
    out = tempfile.mkdtemp(prefix="priorline-ingest-out-")
    _copy(spark, src, root, "transactions", parts=3, order="ingested_at")
    clean = streaming_transaction_ingest(spark, root, out=out, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(root, "transactions.parquet"))
    want = raw.where("date IS NOT NULL AND amount IS NOT NULL").distinct()
    assert_same_rows(clean, [tuple(r) for r in want.select(*clean.columns).collect()])
    bad = quarantined_rows(spark, root, out)
    assert bad.count() == raw.where("date IS NULL OR amount IS NULL").distinct().count()


def test_ingest_keeps_late_rows_when_files_land_newest_first(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-ingest-late-")
    out = tempfile.mkdtemp(prefix="priorline-ingest-late-out-")
    raw = spark.read.parquet(os.path.join(src, "transactions.parquet"))
    rows = raw.orderBy(F.desc("ingested_at"), F.xxhash64(*raw.columns)).collect()
    target = os.path.join(root, "transactions.parquet")
    size = len(rows) // 4 + 1
    for lo in range(0, len(rows), size):
        # One run per file, so each file is a batch after a restart; the first rows are delivered every time.
        piece = rows[lo:lo + size] + rows[:20]
        spark.createDataFrame(piece, raw.schema).coalesce(1).write.mode("append").parquet(target)
        clean = streaming_transaction_ingest(spark, root, out=out, max_files_per_trigger=1)
    want = raw.where("date IS NOT NULL AND amount IS NOT NULL").distinct()
    assert_same_rows(clean, [tuple(r) for r in want.select(*clean.columns).collect()])
    assert quarantined_rows(spark, root, out).count() == raw.where("date IS NULL OR amount IS NULL").distinct().count()


def test_score_stream_follows_late_labels(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-scores-")
    _copy(spark, src, root, "advances")
    _copy(spark, src, root, "decision_scores", parts=2)
    _copy(spark, src, root, "advance_labels", parts=3, order="labelled_at")
    got = streaming_score_evaluation(spark, root, max_files_per_trigger=1)
    want = scoring.average_precision_by_model_version(spark, root)
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])


def test_score_stream_resumes_and_moves_users_to_earlier_advances(spark, src, monkeypatch):
    # Sums are stored whole every second batch, so both kinds of folder are read back.
    monkeypatch.setattr("priorline.streaming.scores.WHOLE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="priorline-scores-late-")
    out = tempfile.mkdtemp(prefix="priorline-scores-late-out-")
    _copy(spark, src, root, "advances")
    _copy(spark, src, root, "decision_scores")
    # The newest outcomes come first, so later pieces move users to earlier advances.
    path = os.path.join(root, "advance_labels.parquet")
    labels = spark.read.parquet(os.path.join(src, "advance_labels.parquet"))
    rows = labels.orderBy(F.desc("labelled_at"), "advance_id").collect()
    for i in range(5):
        spark.createDataFrame(rows[i * len(rows) // 5 : (i + 1) * len(rows) // 5], labels.schema).coalesce(1).write.mode("append").parquet(path)
        got = streaming_score_evaluation(spark, root, out=out)
        want = scoring.average_precision_by_model_version(spark, root)
        assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])
    changes = spark.read.parquet(f"{out}/counts").where("n < 0")
    assert changes.count() > 0


def test_score_stream_needs_no_python_for_each_borrower(spark, src):
    plan = advance_outcomes(spark, src)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_ingest_resumes_without_repeating_rows(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-ingest-resume-")
    out = tempfile.mkdtemp(prefix="priorline-ingest-resume-out-")
    pieces = _copy(spark, src, root, "transactions", parts=3, order="ingested_at", take=2)
    first = streaming_transaction_ingest(spark, root, out=out).count()
    assert first > 0
    # the last piece lands after the stop; the restart must add only its new rows
    spark.createDataFrame(pieces[2], spark.read.parquet(os.path.join(root, "transactions.parquet")).schema) \
        .coalesce(1).write.mode("append").parquet(os.path.join(root, "transactions.parquet"))
    clean = streaming_transaction_ingest(spark, root, out=out)
    raw = spark.read.parquet(os.path.join(root, "transactions.parquet"))
    want = raw.where("date IS NOT NULL AND amount IS NOT NULL").distinct()
    assert_same_rows(clean, [tuple(r) for r in want.select(*clean.columns).collect()])


def test_feature_table_equals_the_batch_job_after_every_batch(spark, src, monkeypatch):
    # Every second batch stores the whole table, so reading it back is tested too.
    monkeypatch.setattr("priorline.streaming.io.WHOLE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="priorline-live-")
    out = tempfile.mkdtemp(prefix="priorline-live-out-")
    for name in (*STATIC, "balances", "transactions_legacy"):
        _copy(spark, src, root, name)
    pieces = _copy(spark, src, root, "transactions", parts=5, order="ingested_at", take=1)
    applications = _copy(spark, src, root, "applications", parts=5, take=1)
    query = streaming.start_feature_stream(spark, root, out, processing_time="1 second")
    try:
        for i in range(5):
            if i:
                for name, rows in (("transactions", pieces[i]), ("applications", applications[i])):
                    path = os.path.join(root, f"{name}.parquet")
                    spark.createDataFrame(rows, spark.read.parquet(path).schema).coalesce(1).write.mode("append").parquet(path)
            query.processAllAvailable()
            got = streaming.current_features(spark, out)
            want = features.FeatureBuilder(features.load_inputs(spark, root)).filled()
            assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])
    finally:
        query.stop()
    assert query.lastProgress["batchId"] >= 4


def test_salted_stream_matches_batch(spark, src):
    root = tempfile.mkdtemp(prefix="priorline-salted-")
    for name in STATIC:
        _copy(spark, src, root, name)
    for name in ("applications", "balances", "transactions_legacy"):
        _copy(spark, src, root, name)
    _copy(spark, src, root, "transactions", parts=2, order="ingested_at")
    out = tempfile.mkdtemp(prefix="priorline-salted-out-")
    got = streaming.stream_features(spark, root, ("app", "bal", "txn"), out=out, max_files_per_trigger=1, max_rows_per_key=3)
    assert spark.read.parquet(os.path.join(out, "hot_users")).count() > 0
    want = features.FeatureBuilder(features.load_inputs(spark, root)).filled()
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])


def test_ingest_reads_only_the_arrival_days_of_a_batch(spark, tmp_path, capsys):
    rows = [(i, 1, dt.datetime(2024, 1, day), 1.0, None, None, dt.datetime(2024, 2, day)) for i, day in enumerate((1, 1, 2, 3))]
    schema = "id long, user_id long, date timestamp_ntz, amount double, description string, category string, ingested_at timestamp_ntz"
    feed = spark.createDataFrame(rows, schema)
    sink = DistinctRowsSink(str(tmp_path / "rows"), feed.schema)
    sink(feed.where("id < 3"), 0)
    sink(feed.union(feed), 1)
    assert sorted(r["id"] for r in stored_rows(spark, f"{sink.path}/clean", feed.schema).collect()) == [0, 1, 2, 3]
    earlier = sink.earlier(spark, "clean", 1, [dt.date(2024, 2, 2)])
    assert [r["id"] for r in earlier.collect()] == [2]
    earlier.explain()
    assert "arrival_day" in capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
