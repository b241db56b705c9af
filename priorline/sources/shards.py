"""The transaction shards and their union into one schema."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from priorline.sources.tables import REQUIRED_COLUMNS, check_columns, coerce_timestamp, read_parquet, table_path

# Output layout of the unified transaction table.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


class MissingShardWarning(UserWarning):
    pass


def normalise_transactions(df: DataFrame, name: str = "transactions", time_format: str | None = None) -> DataFrame:
    """One shard in the unified layout.

    ``id`` becomes DOUBLE, ``date`` a TIMESTAMP_NTZ (text is read as ISO-8601
    or by ``time_format``, and unreadable text fails), ``amount`` DECIMAL(18,2) with NaN as NULL and
    floating values rounded to the cent. Columns a shard lacks are NULL.
    """
    check_columns(df, name, REQUIRED_COLUMNS["transactions"])
    df = coerce_timestamp(df, "date", time_format=time_format)
    if "ingested_at" in df.columns:
        df = coerce_timestamp(df, "ingested_at", time_format=time_format)
    cols = []
    for field in TRANSACTION_SCHEMA.fields:
        sql_type = field.dataType.simpleString()
        if field.name == "amount" and isinstance(df.schema["amount"].dataType, (T.DoubleType, T.FloatType)):
            cols.append("CAST(nanvl(CAST(amount AS DOUBLE), CAST(NULL AS DOUBLE)) AS DECIMAL(18,2)) AS amount")
        elif field.name in df.columns:
            cols.append(f"CAST(`{field.name}` AS {sql_type}) AS {field.name}")
        else:
            cols.append(f"CAST(NULL AS {sql_type}) AS {field.name}")
    return df.selectExpr(*cols)


def read_transaction_shards(spark: SparkSession, root: str, shards, time_format: str | None = None) -> DataFrame:
    """Union all existing shards by column name, keeping every row.

    A missing shard gives a warning; no shard at all is an error. Repeated rows
    and rows present in several shards all stay.
    """
    frames = []
    for name in shards:
        path = table_path(root, name)
        try:
            raw = read_parquet(spark, path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                warnings.warn(f"transaction shard {name} not found at {path}; skipped", MissingShardWarning, stacklevel=2)
                continue
            raise
        frames.append(normalise_transactions(raw, name, time_format))
    if not frames:
        raise FileNotFoundError(f"no transaction shard found under {root}: {list(shards)}")
    return reduce(lambda a, b: a.unionByName(b), frames)
