"""Reading the lending tables.

Every table is a Parquet dataset ``<root>/<name>.parquet``. Reads are lazy
scans; selecting only the needed columns lets Catalyst prune the scan, and
filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priorline.functions.money import nan_to_null
from priorline.functions.timefn import iso_timestamp
from priorline.session import join_path

# The columns each job needs from each input table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "advances": ("request_id", "user_id", "underwritten_at", "disbursed_at", "amount"),
    "advance_labels": ("advance_id", "repaid_full_30d"),
    "applications": ("user_id", "created_at"),
    "balances": ("user_id", "updated_at", "available_balance", "current_balance"),
    "transactions": ("id", "user_id", "date", "amount"),
    "transactions_legacy": ("id", "user_id", "date", "amount"),
    "decision_scores": ("advance_id", "score", "model_version"),
    "saved_params": (
        "param_set_id", "saved_at", "n_estimators", "learning_rate", "num_leaves", "max_depth",
        "subsample", "colsample_bytree", "reg_alpha", "reg_lambda",
    ),
}

# The transaction feed arrives as several shards with different layouts.
TRANSACTION_SHARDS: tuple[str, ...] = ("transactions", "transactions_legacy")


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


class MissingColumnsError(ValueError):
    pass


def check_columns(df: DataFrame, name: str, required) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset, also one with times in nanoseconds.

    Spark refuses such times unless they are read as whole numbers, which
    :func:`coerce_timestamp` turns into times.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str, required=None) -> DataFrame:
    """Scan one table and check that its required columns exist."""
    df = read_parquet(spark, table_path(root, name))
    need = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    return check_columns(df, name, need)


def coerce_timestamp(df: DataFrame, column: str, strict: bool = True, time_format: str | None = None) -> DataFrame:
    """Make ``column`` a TIMESTAMP_NTZ whatever it was stored as.

    Dates become midnight; zoned timestamps keep their wall time in the
    session zone; whole numbers are nanoseconds since 1970, cut to the
    microsecond; text is read by ``time_format``, a Spark datetime pattern, or
    else as ISO-8601 (see ``iso_timestamp``), blank text becomes NULL and, when
    ``strict``, unreadable text fails the job.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        return df
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return df.withColumn(column, col.cast("timestamp_ntz"))
    if isinstance(dtype, T.LongType):
        micros = f"(`{column}` - pmod(`{column}`, 1000)) div 1000"
        return df.withColumn(column, F.expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"))
    if isinstance(dtype, T.StringType):
        parsed = F.try_to_timestamp(F.trim(col), F.lit(time_format)).cast("timestamp_ntz") if time_format else iso_timestamp(col)
        if strict:
            blank = col.isNull() | (F.trim(col) == "")
            parsed = F.when(blank, F.lit(None).cast("timestamp_ntz")).when(
                parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"unreadable time text in {column}: "), col)),
            ).otherwise(parsed)
        return df.withColumn(column, parsed.cast("timestamp_ntz"))
    raise TypeError(f"column {column} of type {dtype.simpleString()} is not a time")


def label_as_int(column: str = "repaid_full_30d") -> F.Column:
    """The outcome as 1 (repaid) or 0; a NULL outcome fails the job."""
    return F.expr(
        f"CAST(CASE WHEN `{column}` IS NULL THEN raise_error('NULL {column} on an anchor row') "
        f"WHEN CAST(`{column}` AS BOOLEAN) THEN 1 ELSE 0 END AS INT)"
    )


@dataclass
class LendingInputs:
    """Lazy, normalised views of the input tables under one root folder.

    Each property scans its table once per use; Catalyst prunes the columns a
    job does not read. ``transaction_shards`` names the shards to union;
    ``time_format`` is the pattern of time text that is not ISO-8601.
    """

    spark: SparkSession
    root: str
    transaction_shards: tuple[str, ...] = TRANSACTION_SHARDS
    time_format: str | None = None

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def advances(self) -> DataFrame:
        df = self.raw("advances")
        df = coerce_timestamp(df, "underwritten_at", time_format=self.time_format)
        return coerce_timestamp(df, "disbursed_at", time_format=self.time_format)

    @cached_property
    def advance_labels(self) -> DataFrame:
        return self.raw("advance_labels")

    @cached_property
    def applications(self) -> DataFrame:
        return coerce_timestamp(self.raw("applications"), "created_at", time_format=self.time_format)

    @cached_property
    def balances(self) -> DataFrame:
        df = coerce_timestamp(self.raw("balances"), "updated_at", time_format=self.time_format)
        others = [f"`{c}`" for c in df.columns if c not in ("available_balance", "current_balance")]
        return df.selectExpr(
            *others,
            "nanvl(CAST(available_balance AS DOUBLE), CAST(NULL AS DOUBLE)) AS available_balance",
            "nanvl(CAST(current_balance AS DOUBLE), CAST(NULL AS DOUBLE)) AS current_balance",
        )

    @cached_property
    def transactions(self) -> DataFrame:
        from priorline.sources.shards import read_transaction_shards

        return read_transaction_shards(self.spark, self.root, self.transaction_shards, self.time_format)

    @cached_property
    def current_transactions(self) -> DataFrame:
        """The current feed alone, with the shared normalisation."""
        from priorline.sources.shards import normalise_transactions

        return normalise_transactions(self.raw("transactions"), time_format=self.time_format)

    @cached_property
    def decision_scores(self) -> DataFrame:
        df = self.raw("decision_scores")
        return df.withColumn("score", nan_to_null(F.col("score").cast("double")))

    @cached_property
    def saved_params(self) -> DataFrame:
        return self.raw("saved_params")


def load_inputs(
    spark: SparkSession, root: str, transaction_shards=TRANSACTION_SHARDS, time_format: str | None = None
) -> LendingInputs:
    return LendingInputs(spark, root, tuple(transaction_shards), time_format)
