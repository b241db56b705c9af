"""Helpers that write small hand-made input tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

SCHEMAS = {
    "advances": "request_id bigint, user_id bigint, underwritten_at timestamp_ntz, disbursed_at timestamp_ntz, amount string",
    "advance_labels": "advance_id bigint, repaid_full_30d boolean, labelled_at timestamp_ntz, label_source string",
    "applications": "application_id bigint, user_id bigint, created_at timestamp_ntz, channel string",
    "balances": "user_id bigint, updated_at timestamp_ntz, available_balance double, current_balance double",
    "transactions": "id bigint, user_id bigint, date timestamp_ntz, amount decimal(18,2), description string, "
    "category string, ingested_at timestamp_ntz",
    "transactions_legacy": "id double, user_id bigint, date string, amount double",
    "decision_scores": "advance_id bigint, scored_at timestamp_ntz, score double, model_version string",
    "saved_params": "param_set_id bigint, saved_at timestamp_ntz, n_estimators int, learning_rate double, "
    "num_leaves int, max_depth int, subsample double, colsample_bytree double, reg_alpha double, reg_lambda double",
}


def ts(text: str | None) -> dt.datetime | None:
    """'03-10 12:00' or '03-10' in 2024, or a full ISO string."""
    if text is None:
        return None
    if len(text) <= 11:
        text = "2024-" + text
    if len(text) == 10:
        text += " 00:00"
    return dt.datetime.fromisoformat(text)


def write_tables(spark, tables: dict, root: str | None = None) -> str:
    """Write ``{name: rows}`` as Parquet tables under a fresh folder."""
    root = root or tempfile.mkdtemp(prefix="priorline-case-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
