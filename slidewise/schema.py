"""Fixed schemas of the service's inputs and outputs.

A reading is ``(id INT, reading DOUBLE, timestamp BIGINT)``, the timestamp in
UTC epoch milliseconds by convention.  Landed tables add ``seq``, the arrival
number, which orders arrivals and breaks timestamp ties.
"""

from __future__ import annotations

from pyspark.sql import types as T

READING_FIELDS = ("id", "reading", "timestamp")

READING = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("reading", T.DoubleType(), False),
    T.StructField("timestamp", T.LongType(), False),
])

# Readings as landed in files: nullable, plus the arrival number.
LANDED_READINGS = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("id", T.IntegerType(), True),
    T.StructField("reading", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

# Topic records as a topic reader delivers them.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Raw JSON lines landed by emitters.
LANDED_LINES = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

# The emitter registry, one row per series id.
SERIES_REGISTRY = T.StructType([
    T.StructField("series_id", T.LongType(), True),
    T.StructField("generator", T.StringType(), True),
    T.StructField("options", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("batch_size", T.IntegerType(), True),
    T.StructField("delay_seconds", T.IntegerType(), True),
    T.StructField("started_at", T.TimestampType(), True),
])

# Window results: bounds, row count and the weighted average.
WINDOW_RESULT = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("n_readings", T.LongType(), True),
    T.StructField("weighted_avg", T.DoubleType(), True),
])

TABLE_SCHEMAS = {
    "readings": LANDED_READINGS,
    "messages": TOPIC_RECORDS,
    "reading_lines": LANDED_LINES,
    "series": SERIES_REGISTRY,
}

# The topic the emitters publish to and the analysis job consumes.
DEFAULT_TOPIC = "ts-events"
