"""Prepare documents for training a language model, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omspark.llm.decontamination import benchmark_matches
from omspark.llm.frames import column, written
from omspark.llm.lines import drop_common_lines
from omspark.llm.packing import pack_sequences
from omspark.llm.quality import quality_scores
from omspark.llm.simhash import simhash_groups


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject.

    A document without ``doc_id`` can't be told from others by its score, and stays.
    """
    scores = quality_scores(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    poor = scores.where("predicted = 0").select(F.col("doc_id").alias("poor")).distinct()
    return docs.join(poor, docs["doc_id"] == poor["poor"], "left_anti")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    kept = drop_common_lines(docs).select(*[column(c) for c in docs.columns])
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Documents are near copies if the fingerprints of their runs of three words
    differ in three bits at most. Those without ``doc_id`` stay.
    """
    groups = simhash_groups(docs)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``; those without ``doc_id`` stay."""
    found = benchmark_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    tainted = found.select(F.col("doc_id").alias("tainted")).distinct()
    return docs.join(tainted, docs["doc_id"] == tainted["tainted"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
