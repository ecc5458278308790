"""Headed UTF-8 CSV files with declared column types (the seed loader)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker for "no value" while reading.  An unquoted empty field reads as NULL
# and a quoted empty field ("") reads as the empty string.
_NO_VALUE = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    # Refuse a file whose header differs from the declared columns.
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": _NO_VALUE,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_seed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Load a headed CSV with a declared schema; any malformed row fails the load."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that :func:`load_seed` reads back unchanged.

    NULL becomes an empty field and '' a quoted empty field; quotes inside a
    field are doubled and fields with separators or line breaks are quoted.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
