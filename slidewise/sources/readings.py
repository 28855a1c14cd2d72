"""Conform landed readings to the reading schema.

Landed readings may hold nulls, NaN readings, odd timestamps and copies of
whole chunks (same ``seq``).  Conforming keeps one row per arrival (``seq``)
whose three fields are present; NaN, infinities, zero or seconds-like
timestamps and unknown ids are still valid readings.  Rows with a missing
field are set aside in a quarantine that names the missing fields.

The ``IS NOT NULL`` filters reach the Parquet scan; the one shuffle is the
de-duplication by ``seq``.  Copies are few, so the rows of a large table are
dealt out as they are: looking for copies before that would hold all rows of a
scan task in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.operators.ordered import dealt_out
from slidewise.schema import READING_FIELDS

_COLUMNS = ("seq",) + READING_FIELDS


def _all_present() -> Column:
    cond = F.lit(True)
    for name in READING_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_readings(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` whose id, reading and timestamp are all present."""
    return dealt_out(raw.select(*_COLUMNS).where(_all_present()), ["seq"], raw.count()).dropDuplicates(["seq"])


def null_fields(fields=READING_FIELDS) -> Column:
    """Array of the names of the null fields among ``fields``."""
    return F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull())


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` with a missing field, with ``null_fields`` naming them."""
    return (raw.select(*_COLUMNS).where(~_all_present()).dropDuplicates(["seq"])
            .withColumn("null_fields", null_fields()))


def require_complete(raw: DataFrame) -> DataFrame:
    """Fail the job on the first row with a null field, naming the field.

    The check is a filter, so it runs whatever columns a reader of the result
    needs, inside the tasks that produce the rows: a count fails as a write
    does, and a failed write commits nothing.
    """
    checked = raw.select(*_COLUMNS)
    for name in READING_FIELDS:
        checked = checked.where(F.when(F.col(name).isNotNull(), True).otherwise(
            F.raise_error(F.concat(F.lit(f"reading field '{name}' is null at seq "),
                                   F.coalesce(F.col("seq").cast("string"), F.lit("null")))).cast("boolean")))
    return checked.dropDuplicates(["seq"])


def stamped_in_seconds(time: Column) -> Column:
    """Whether a timestamp looks like epoch seconds instead of milliseconds."""
    return (time > 0) & (time < F.lit(100_000_000_000))


def with_event_time(df: DataFrame, timestamp_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the event time: ``timestamp`` milliseconds after the epoch, never rescaled."""
    return df.withColumn(out, F.timestamp_millis(F.col(timestamp_col)))


def with_ingest_stamp(df: DataFrame, out: str = "ingest_ms") -> DataFrame:
    """Stamp rows with the UTC wall clock in whole milliseconds.

    ``current_timestamp`` is fixed once per query (once per micro-batch in a
    stream), so every row of a run carries the same value.
    """
    return df.withColumn(out, F.unix_millis(F.current_timestamp()))


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Write quarantined rows as Parquet, replacing an earlier run's output."""
    quarantine.write.mode("overwrite").parquet(path)
