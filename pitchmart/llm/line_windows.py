"""Removal of passages that repeat across documents, by windows of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

WINDOW_LINES = 3


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Two 64-bit hashes of every ``width`` consecutive lines, with row and first line."""
    lines = docs.select("row_id", F.transform(F.split("text", "\n"), lambda line: F.trim(line)).alias("lines"))
    window = F.col("window")
    return (
        lines.where(F.size("lines") >= width)
        .select(
            "row_id",
            F.posexplode(F.expr(f"transform(sequence(1, size(lines) - {width - 1}), i -> slice(lines, i, {width}))")).alias("at", "window"),
        )
        .where(F.array_join(window, "") != "")
        .select("row_id", "at", F.xxhash64(window).alias("h1"), F.xxhash64(F.lit(7), window).alias("h2"))
    )


def repeated_windows(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """``(row_id, later, first)``: first lines of the windows that occur more than once.

    ``first`` are those of earliest occurrences, by row and line, ``later`` all others.
    """
    windows = _windows(docs, width)
    earliest = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("row_id", "at")).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    is_first = F.struct("row_id", "at") == F.col("earliest")
    return (
        windows.join(earliest, ["h1", "h2"])
        .groupBy("row_id")
        .agg(F.collect_set(F.when(~is_first, F.col("at"))).alias("later"), F.collect_set(F.when(is_first, F.col("at"))).alias("first"))
    )


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without lines that repeat an earlier passage of ``width`` lines or more.

    Lines are compared without blanks at their ends.  Windows overlap, so a
    longer repeated passage is covered by several windows, whose lines are
    merged before they are removed.  The earliest occurrence of each window, by
    ``doc_id`` and line, keeps all its lines, also where a repeated window
    overlaps it, so every passage stays somewhere in full.

    Adds ``removed_lines``, the number of lines removed.  Null and empty texts,
    and texts of fewer than ``width`` lines, stay as they are, and blank windows
    never count as repeated.  Rows that share both ``doc_id`` and text count as
    one and stay alike; other rows of one ``doc_id`` are documents of their own.
    Other columns pass through; one already named ``removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    # All columns travel inside one, so none of their names can clash.
    docs = docs.select(F.struct(*columns).alias("doc"), F.struct("doc_id", F.xxhash64("text")).alias("row_id"), "text")
    lines = lambda starts: F.flatten(F.transform(starts, lambda s: F.sequence(s, s + width - 1)))
    gone = F.array_except(lines("later"), lines("first"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    # Texts are shuffled once, inside their documents.
    joined = docs.drop("text").join(repeated_windows(docs, width), "row_id", "left").withColumn("text", F.col("doc.text"))
    joined = joined.withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
    text = F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in columns], F.size("gone").alias("removed_lines"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already holds."""
    docs = read_source(spark, sf_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "removed_lines", "text")
