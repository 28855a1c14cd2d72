"""Stages of the corpus pipeline: each applies one operator to the documents it is given.

All but the last return the columns of ``documents`` as they came, with
nothing but the stage's own decision applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm import byte_bpe, decontamination, line_crf, secret_scan, simhash
from slidewise.llm.jobs import GOOD_FROM, default_coder
from slidewise.llm.common import read_documents
from slidewise.sources.tables import table_path


def keep_good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good by a field fitted on the labelled documents of ``data_dir``."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    field = line_crf.train_line_field(read_documents(spark, data_dir), labels)
    return line_crf.keep_scored(documents, field, GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.without_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the ``benchmark`` table."""
    return decontamination.without_leaks(documents, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return secret_scan.redact(documents)


def tokenise(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ids are packed little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_documents(documents, default_coder())
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), "ids")
