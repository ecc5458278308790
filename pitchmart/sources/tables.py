"""Reading the source tables and landing batches.

Every source table is the union of its hourly landing batches; ``batch_hour``
names the batch a row landed in.  Readers here only describe scans: filters
and projections applied later reach the Parquet reader as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchmart.functions import format_hour_label, iso_cutoff, utc

SOURCES = ("users", "games", "situations", "sequences")

# Column holding the natural id of each source; accounts are keyed by owner.
ID_COLUMN = {"users": "owner", "games": "id", "situations": "id", "sequences": "id"}

BATCH_COLUMN = "batch_hour"

# Compression of stored tables.  Ids and keys are random hexadecimal digits, which Parquet's
# default leaves at full length.
TABLE_COMPRESSION = "zstd"


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table (all landed rows, every batch)."""
    return spark.read.parquet(source_path(root, name))


def batches_through(df: DataFrame, last_hour: str) -> DataFrame:
    """Rows of the batches landed at or before ``last_hour``."""
    return df.where(F.col(BATCH_COLUMN) <= F.lit(last_hour))


def batches_between(df: DataFrame, after_hour: str | None, last_hour: str) -> DataFrame:
    """Rows of the batches landed after ``after_hour`` up to ``last_hour``."""
    cond = F.col(BATCH_COLUMN) <= F.lit(last_hour)
    if after_hour is not None:
        cond = cond & (F.col(BATCH_COLUMN) > F.lit(after_hour))
    return df.where(cond)


def without_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


def item_schema(df: DataFrame) -> T.StructType:
    """Schema of a landed item: the table schema without the landing column."""
    return T.StructType([f for f in df.schema.fields if f.name != BATCH_COLUMN])


def extract_full(df: DataFrame) -> DataFrame:
    """Every item of a table, as a full extract does."""
    return df


def extract_incremental(
    df: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=1),
    column: str = "updatedAt",
) -> DataFrame:
    """Rows changed since ``as_of - lookback``, by text comparison on ``column``.

    The comparison is by code point on the stored text, inclusive and with no
    upper bound; NULL never passes.  Comparing the bare column with a literal
    lets the Parquet scan push the predicate down.
    """
    return df.where(F.col(column) >= F.lit(iso_cutoff(as_of, lookback)))


def hour_of(as_of: datetime) -> str:
    return format_hour_label(utc(as_of))
