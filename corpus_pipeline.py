"""The corpus pipeline: raw documents to clean, tokenised training text, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slidewise.llm import stages
from slidewise.llm.common import read_documents, stored

# Each stage takes (spark, documents, data folder) and returns what it keeps.
STAGES = [
    ("drop low quality", stages.keep_good_quality),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("drop benchmark leaks", stages.drop_benchmark_leaks),
    ("redact secrets", stages.redact_secrets),
    ("tokenise", stages.tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep; every stage's result is stored for the next."""
    documents = read_documents(spark, data_dir)
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), "corpus")
    return documents
