"""Row-preserving cleansing operators applied on load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchmart.functions import mask_email_value, timestamp_lit

# Nested app columns that the warehouse never reads; dropped wherever present.
EXCLUDED_COLUMNS = ("firstAttackMember", "secondAttackMember", "detailsForNextBatter", "pitchInfo", "pk")


def drop_excluded(df: DataFrame, cols: tuple[str, ...] = EXCLUDED_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def mask_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Pseudonymise e-mail in place when the column exists (unsalted SHA-256)."""
    if column not in df.columns:
        return df
    return df.withColumn(column, mask_email_value(column))


def align_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Conform ``df`` to ``target``: typed NULLs for missing columns, extras dropped.

    One projection, in the target's column order and types.
    """
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            src = df.schema[f.name].dataType
            cols.append((c if src == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def identified_users(users: DataFrame) -> DataFrame:
    """Accounts with a non-empty e-mail or username (NULL counts as empty)."""
    return users.where((F.coalesce(F.col("email"), F.lit("")) != "") | (F.coalesce(F.col("username"), F.lit("")) != ""))


def with_audit(
    df: DataFrame,
    as_of: datetime,
    actor: str,
    missing_flag: str = "NO",
    updates: bool = True,
) -> DataFrame:
    """Append the audit columns with one fixed time for the whole run."""
    ts = timestamp_lit(as_of)
    cols = {"is_missing": F.lit(missing_flag), "created_at": ts, "created_by": F.lit(actor)}
    if updates:
        cols.update({"updated_at": ts, "updated_by": F.lit(actor)})
    return df.withColumns(cols)


def skip_empty(df: DataFrame) -> bool:
    """True when an extract holds no rows, so its load can be skipped."""
    return df.isEmpty()
