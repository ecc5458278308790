"""Tables that a job writes on the way to its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pitchmart.operators.catalog import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later steps then start from the written rows: a lost executor never causes
    the work before this point to run again.
    """
    path = f"{work_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
