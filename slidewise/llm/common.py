"""Input and intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.session import run_dir
from slidewise.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Cuts the lineage, so that a lost executor costs no recomputation of what
    went before, and lets Spark see the true size of the table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Texts differ widely in length, so what a Python task is handed at once is limited by bytes and not only by rows.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def id_and_text(documents: DataFrame, as_bytes: bool = False) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null read as empty), whatever other columns there are.

    Unless the session sets a limit, Python tasks get about ``BATCH_BYTES`` of rows at a time.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            (text.cast("binary") if as_bytes else text).alias("text"))
