"""Result tables in parts: an update rewrites only the parts that hold its rows.

A table is a folder of Parquet files partitioned by one column, ``part``, that
follows from a row's key (its hour, or a hash bucket).  An update reads the
parts it touches, merges them, stores the merged rows and then replaces just
those folders through Spark's dynamic partition overwrite.  Applying the same
update again gives the same parts.

Spark replaces a folder by a delete and a rename when the job commits.  If the
application dies between the two, that part is missing until its rows are
loaded again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slidewise.session import run_dir
from slidewise.sources.tables import read_written


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that puts updated rows in the place of those with equal keys and keeps all others."""
    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        return current.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)

    return merge


def merge_into_parts(updates: DataFrame, path: str, schema: T.StructType | str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Apply ``merge(current rows, updates)`` to the parts that ``updates`` (with a ``part`` column) touches.

    ``merge`` sees only rows of those parts and returns all of them anew, with the columns of ``schema``.  The
    list of touched parts is all that reaches the driver.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        touched = [row.part for row in updates.select("part").distinct().collect()]
        if not touched:
            return
        current = read_written(spark, path, schema).where(F.col("part").isin(touched))
        merged = run_dir(spark, "merged-parts")
        merge(current, updates).select(*current.columns).write.parquet(merged)
    finally:
        updates.unpersist()
    (spark.read.schema(schema).parquet(merged).hint("rebalance", "part").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
