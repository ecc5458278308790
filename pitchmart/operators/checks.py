"""Data-quality checks.  Each returns rows describing violations or counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchmart.functions import ratio
from pitchmart.operators.incremental import repeated_apart


def check_unique(df: DataFrame, column: str, name: str | None = None, stored: bool = False) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row.

    The aggregation combines map-side, so only one row per distinct value
    crosses the shuffle.  ``stored`` says that ``df`` is cheap to read again; then
    values are counted by their hashes first, and only suspects are shuffled whole.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    if stored:
        values = repeated_apart(values, column)[1]
    return (
        values.groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
        .select(
            F.lit(name or column).alias("check_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def check_not_null(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: how many rows hold NULL in ``column`` (zero included)."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("null_rows")).select(
        F.lit(name or column).alias("check_name"), "null_rows"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def check_completeness(events: DataFrame, mart: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """One row comparing mart rows with event rows.

    Passes when ``mart_rows / event_rows >= min_ratio`` or there are no events.
    The mart count enters as a scalar subquery, so the two counts run as
    independent aggregations with no join.
    """
    mart_rows = mart.agg(F.count(F.lit(1))).scalar()
    return (
        events.agg(F.count(F.lit(1)).alias("event_rows"))
        .withColumn("mart_rows", mart_rows)
        .withColumn("ratio", ratio("mart_rows", "event_rows"))
        .withColumn("passed", (F.col("event_rows") == 0) | (F.col("ratio") >= F.lit(min_ratio)))
        .select("event_rows", "mart_rows", "ratio", "passed")
    )


def null_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count and share of each column, from a single pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns
    ]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr("_rows", f"stack({len(columns)}, {stacked}) as (key_name, null_rows)").select(
        "key_name", F.col("null_rows").cast("bigint").alias("null_rows"), ratio("null_rows", "_rows").alias("share")
    )
