"""Preparation of a text corpus for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  Each
result is written as Parquet and read again as the next stage's documents, so a
failed run can start again from the last written stage.  All stages but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.llm import benchmark_search, line_windows, packing, token_groups, toxicity
from pitchmart.llm.storage import stored
from pitchmart.sources import read_source


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with these columns under other names, and how to select its own columns again."""
    aside = {c: f"{c} of the documents" for c in names if c in docs.columns}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the folder's labels finds toxic."""
    model = toxicity.fit(toxicity.for_training(docs, read_source(spark, sf_dir, "labels")))
    docs, own = set_aside(docs, "score")
    return toxicity.score_toxicity(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(own)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that nothing is left of."""
    docs, own = set_aside(docs, "removed_lines")
    cut = line_windows.drop_repeated_lines(docs)
    cut = cut.where("removed_lines = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(own)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of similar ones.

    Rows that share an id stay or go together.
    """
    others = token_groups.similar_documents(docs).where("component_id <> doc_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    leaks = benchmark_search.contained_items(docs, read_source(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("similar documents", one_of_similar),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
