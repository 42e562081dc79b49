"""Corpus jobs: each applies one operator to a folder of tables, as ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``
as ``<table>.parquet``. Each job covers its whole table and returns one row per
row or finding, with digests in place of long texts where those would only be
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omspark.llm.byte_passages import drop_repeated_bytes
from omspark.llm.decontamination import benchmark_matches
from omspark.llm.licences import find_licences
from omspark.llm.lines import drop_common_lines
from omspark.llm.packing import pack_sequences
from omspark.llm.quality import quality_scores
from omspark.llm.resampling import resample
from omspark.llm.secrets import KINDS, find_secrets
from omspark.llm.simhash import simhash_groups
from omspark.llm.substrings import drop_repeated_passages
from omspark.llm.vectors import vector_groups
from omspark.llm.whitening import whiten
from omspark.llm.wordpieces import count_pieces, vocabulary


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents of the fifth whose labels were not used.
    """
    aside = lambda column: F.crc32(F.col(column).cast("string")) % 5 == 0
    labels = _table(spark, source_dir, "labels").where(~aside("doc_id"))
    scores = quality_scores(_table(spark, source_dir, "documents"), labels)
    return scores.select("doc_id", aside("doc_id").alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.93, and the groups they form."""
    return vector_groups(_table(spark, source_dir, "embeddings"), cosine=0.93)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(_table(spark, source_dir, "documents"), *vocabulary())


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_sequences(_table(spark, source_dir, "documents"), length=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def unique_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document holds: word counts and a digest of the rest."""
    kept = drop_repeated_passages(_table(spark, source_dir, "documents"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def unique_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without lines that at least five documents share: line counts and a digest of the rest."""
    kept = drop_common_lines(_table(spark, source_dir, "documents"), shortest=40, documents=5)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain patterns, their digest, and all spans."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents name or contain."""
    return find_licences(_table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    return simhash_groups(_table(spark, source_dir, "documents"), words_per_shingle=3, distance=3)


def unique_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds: byte counts and a digest of the rest."""
    kept = drop_repeated_bytes(_table(spark, source_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of every embedding along the 32 axes of greatest variance, scaled to unit variance: a row each."""
    rows = whiten(_table(spark, source_dir, "embeddings"), components=32, grid=64, offset=1_000_000)
    return rows.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "axis")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "axis.whitened",
        "axis.explained",
        "identity_error",
    )


def sample_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the texts of ``benchmark``, and a drawn quarter of the longer ones in order."""
    drawn = resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
