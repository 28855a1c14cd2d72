"""Readers for the landed tables, always with their fixed schemas.

Reading with an explicit schema avoids inference and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slidewise.schema import TABLE_SCHEMAS
from slidewise.session import run_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can read one landed table from.

    The file source lists a folder or a glob; a glob that matches just the
    table's file lets one landed file be replayed as a stream.  A folder of
    landed files is passed as it is.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``readings``, ``messages``, ``reading_lines`` or ``series``)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    For tables that several branches of a plan read: what comes before them
    runs once, and a lost executor costs no second run of it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str, file_format: str = "parquet") -> DataFrame:
    """A table that a job wrote to ``path``, with its known schema: empty if there was nothing to write.

    A partitioned write of no rows leaves a folder without files, and a stream
    without input no folder, so the schema cannot come from what is there.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(file_format).load(path)
