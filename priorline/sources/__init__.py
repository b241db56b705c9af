"""Input tables: reading, required-column checks, time coercion, shard union."""

from priorline.sources.shards import read_transaction_shards, normalise_transactions
from priorline.sources.tables import (
    REQUIRED_COLUMNS,
    TRANSACTION_SHARDS,
    LendingInputs,
    coerce_timestamp,
    load_inputs,
    read_table,
    table_path,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "TRANSACTION_SHARDS",
    "LendingInputs",
    "coerce_timestamp",
    "load_inputs",
    "normalise_transactions",
    "read_table",
    "read_transaction_shards",
    "table_path",
]
