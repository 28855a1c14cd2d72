"""Keyed result tables on plain Parquet: upserts as copy-on-write versions.

Without a transactional table format on the classpath, a results table is a
folder of versions ``v=000001``, ``v=000002``, ...  Each upsert reads the
latest version, replaces the rows whose key appears in the update (an
anti-join plus a union, one shuffle by key) and writes the next version.  A
version is visible only once Spark's commit protocol has finished writing
it, so readers never see a half-written table, and a failed job leaves the
previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table at ``path``, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = status.getPath().toString() + "/_SUCCESS"
            if fs.exists(_fs(spark, done)[1]):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:06d}"


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None for a new table."""
    found = versions(spark, path)
    return spark.read.parquet(version_path(path, found[-1])) if found else None


def write_next(df: DataFrame, path: str) -> int:
    """Commit ``df`` as the next version of the table; returns the version number."""
    found = versions(df.sparkSession, path)
    version = (found[-1] + 1) if found else 1
    df.write.mode("overwrite").parquet(version_path(path, version))
    return version


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 delete_where: Column | None = None) -> int:
    """Upsert ``updates`` into the table by ``keys``.

    Rows of the current version whose key is in ``updates`` are replaced; if
    ``delete_where`` is given, current rows matching it are removed as well
    (used to clear a recomputed range).  Other rows are kept unchanged.
    """
    current = read_latest(spark, path)
    if current is None:
        return write_next(updates, path)
    kept = current if delete_where is None else current.where(~delete_where)
    kept = kept.join(updates.select(*keys), on=list(keys), how="left_anti")
    return write_next(kept.unionByName(updates.select(*current.columns)), path)
