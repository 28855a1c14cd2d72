"""Jobs over the landed text tables: each takes (spark, data_dir) and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm import (byte_bpe, decontamination, exact_duplicates, line_crf, masked_lm, personal_data, repeated_text,
                           secret_scan, simhash)
from slidewise.llm.common import read_documents
from slidewise.sources.tables import table_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts: the document that stays, the group's size and the text's digest."""
    return exact_duplicates.exact_duplicate_groups(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a test item of ``benchmark``, with the shared wording of question and answer."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.benchmark_leaks(read_documents(spark, data_dir), items)


def default_coder(ranks_path: str | None = None) -> byte_bpe.BytePairCoder:
    """The coder of a base64 rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.BytePairCoder(byte_bpe.read_ranks(path))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    coder = default_coder(ranks_path)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_documents(spark, data_dir), coder), coder)
    return decoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
GOOD_FROM = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by the labels; documents whose doc_id's CRC-32 leaves 2 modulo 4 are held out."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    field = line_crf.train_line_field(documents, labels.where(f"not {HELD_OUT}"))
    return line_crf.score_documents(documents, field).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    base = ("email", "ip", "card", "phone")
    found = personal_data.personal_data(read_documents(spark, data_dir))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"), F.col("findings.score").alias("scores"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents' texts, with their places and the forest's score."""
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select("doc_id", "start", "end", "value", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of its text without passages of earlier documents."""
    kept = repeated_text.without_repeated_text(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood by a network trained on all of them."""
    documents = read_documents(spark, data_dir)
    return masked_lm.score_documents(documents, *masked_lm.train_network(documents))
