"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that every job assumes: UTC wall clock, adaptive execution with
# skew splitting and partition coalescing, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "pitchmart", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`JOB_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
