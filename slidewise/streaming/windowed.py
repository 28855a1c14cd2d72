"""Sliding-window averages on Structured Streaming with the exact late-data rule.

Spark's own watermark filters late rows with the watermark of the *previous*
micro-batch, so which rows count depends on how the input happens to be
batched.  The analysis job's rule is per row: a reading is left out of each
of its windows whose end is at or before ``prior_max - delay``, where
``prior_max`` is the largest timestamp of every reading that arrived before
it; a window is emitted once the largest timestamp seen reaches
``end + delay``.  This module applies that rule exactly, whatever the
batching:

* the stream is cleaned with Spark's stateful ``dropDuplicates`` on the
  arrival number, so copies written long apart still count once;
* each micro-batch goes through :class:`ClosedWindowWriter` (a
  ``foreachBatch`` sink), which ranks the batch in arrival order, carries
  the largest timestamp across batches, merges per-window partial state, and
  appends the windows that closed;
* the carried state lives in versioned folders named by batch id under a
  shared folder, and every write of a batch replaces that batch's own
  output, so a retried or restarted batch never emits a window twice.

Windows that can never receive another reading are dropped from the state
as soon as they are emitted, so the state holds only open windows.

Why not a keyed state operator (``applyInPandasWithState``)?  The rule
depends on the largest timestamp over *all* series, so a keyed operator
would need a single key through which every reading passes.  Here each
micro-batch is ranked and aggregated by ordinary distributed Spark jobs;
the only thing carried across batches besides the open-window partial sums
is one number.  :func:`start_watermark_stream` offers Spark's own watermark
semantics where batch-level late handling is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slidewise.operators.late import kept_placements, windows_dropped, with_prior_max
from slidewise.operators.ordered import block_shift, with_order_stats
from slidewise.operators.windows import SHIPPED_DECAY, UNIT, Weight, floor_to, window_bounds
from slidewise.schema import READING, WINDOW_RESULT

_STATE_PREFIX = "batch="


@dataclass(frozen=True)
class WindowSpec:
    """Window size, slide and disorder bound in ms, grouping keys and weight."""

    size_ms: int = 3000
    slide_ms: int = 1000
    delay_ms: int = 1000
    keys: tuple[str, ...] = ()
    weight: Weight = SHIPPED_DECAY
    # Arrival order: leading columns then a unique integer (the arrival number).
    arrival: tuple[str, ...] = ("seq",)
    # Order of readings inside a window for positional weights.
    within: tuple[str, ...] = ("timestamp", "seq")
    # Positional weights only: also report how many of a window's readings weigh nothing.
    weightless: bool = False


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


class ClosedWindowWriter:
    """``foreachBatch`` sink applying the exact late-data rule and emitting closed windows.

    Parameters are the window spec, a folder for the carried state, a folder
    for the emitted windows (Parquet, one sub-folder per batch id) and
    optional extra sinks called with each batch's emitted windows.
    """

    def __init__(self, spec: WindowSpec, state_dir: str, output_dir: str, sinks: Sequence = ()):
        self.spec = spec
        self.state_dir = state_dir.rstrip("/")
        self.output_dir = output_dir.rstrip("/")
        self.sinks = list(sinks)
        # State versions written by this writer in this run; only these are ever removed.
        self._written: set[int] = set()

    # -- state -------------------------------------------------------------
    def _state_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/{_STATE_PREFIX}{batch_id:09d}"

    def _load_state(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return None, None
        path = self._state_path(batch_id - 1)
        if not _exists(spark, f"{path}/_DONE"):
            raise RuntimeError(f"state of batch {batch_id - 1} is missing under {self.state_dir}")
        carry = spark.read.parquet(f"{path}/carry").first()
        open_windows = spark.read.parquet(f"{path}/open")
        return (carry["max_ts"] if carry else None), open_windows

    def _save_state(self, spark: SparkSession, batch_id: int, max_ts, open_windows: DataFrame) -> None:
        path = self._state_path(batch_id)
        schema = T.StructType([T.StructField("max_ts", T.LongType())])
        spark.createDataFrame([(max_ts,)], schema).write.mode("overwrite").parquet(f"{path}/carry")
        open_windows.write.mode("overwrite").parquet(f"{path}/open")
        fs, done = _hadoop_fs(spark, f"{path}/_DONE")
        fs.create(done, True).close()
        self._written.add(batch_id)
        # The previous version stays for a retry of this batch; older ones this
        # run wrote are no longer needed.
        for old_id in [b for b in self._written if b < batch_id - 1]:
            fs.delete(_hadoop_fs(spark, self._state_path(old_id))[1], True)
            self._written.discard(old_id)

    # -- one micro-batch -------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry_max, state = self._load_state(spark, batch_id)
        batch = batch.persist()
        try:
            self._process(spark, batch, batch_id, carry_max, state)
        finally:
            batch.unpersist()

    def _process(self, spark, batch, batch_id, carry_max, state) -> None:
        spec = self.spec
        keys = list(spec.keys)
        positional = spec.weight.positional
        tiebreak = spec.arrival[-1]
        batch_max = batch.agg(F.max("timestamp")).first()[0]
        shift = block_shift(batch, tiebreak) if batch_max is not None else 0
        if len(spec.arrival) == 1:
            ranked = with_prior_max(batch, shift=shift, order=tiebreak)
        else:
            ranked = with_order_stats(batch, [], list(spec.arrival), shift=shift,
                                      max_before=("timestamp", "prior_max"))
        if carry_max is not None:
            ranked = ranked.withColumn("prior_max", F.greatest(F.col("prior_max"), F.lit(carry_max)))
        ranked = ranked.withColumn("dropped", windows_dropped(F.col("timestamp"), F.col("prior_max"),
                                                              spec.size_ms, spec.slide_ms, spec.delay_ms))
        windows = spec.size_ms // spec.slide_ms
        if positional:
            # Positional weights need the kept rows themselves until the window closes.
            kept = kept_placements(ranked, spec.size_ms, spec.slide_ms)
            cols = keys + ["window_start_ms"] + [c for c in spec.within if c not in keys] + ["reading"]
            fresh = kept.select(*dict.fromkeys(cols))
        else:
            # Sums only: rows are summed once per (pane, windows dropped) and the
            # pane sums are fanned out to the windows they are kept in.
            unit = spec.weight in (UNIT, SHIPPED_DECAY)
            w = F.lit(1.0) if unit else spec.weight(F.col("reading"), F.lit(0), F.lit(1))
            panes = ranked.groupBy(*keys, floor_to(F.col("timestamp"), spec.slide_ms).alias("pane_ms"),
                                   "dropped").agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.col("reading") if unit else F.col("reading") * w).alias("num"),
                F.sum(w).alias("den"))
            fanned = panes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(windows - 1)))).where(
                F.col("k") < F.lit(windows) - F.col("dropped"))
            fanned = fanned.withColumn("window_start_ms", F.col("pane_ms") - F.col("k") * F.lit(spec.slide_ms))
            fresh = fanned.groupBy(*keys, "window_start_ms").agg(
                F.sum("n").alias("n"), F.sum("num").alias("num"), F.sum("den").alias("den"))
        if state is not None:
            fresh = state.unionByName(fresh)
            if not positional:
                fresh = fresh.groupBy(*keys, "window_start_ms").agg(
                    F.sum("n").alias("n"), F.sum("num").alias("num"), F.sum("den").alias("den"))

        maxes = [m for m in (carry_max, batch_max) if m is not None]
        new_max = max(maxes) if maxes else None
        if new_max is None:
            closed_cond = F.lit(False)
        else:
            closed_cond = F.col("window_start_ms") + F.lit(spec.size_ms + spec.delay_ms) <= F.lit(new_max)
        merged = fresh.persist()
        try:
            closed = merged.where(closed_cond)
            still_open = merged.where(~closed_cond)
            results = self._results(closed, positional)
            out_path = f"{self.output_dir}/{_STATE_PREFIX}{batch_id:09d}"
            results.write.mode("overwrite").parquet(out_path)
            written = spark.read.parquet(out_path)
            for sink in self.sinks:
                sink(written, batch_id)
            self._save_state(spark, batch_id, new_max, still_open)
        finally:
            merged.unpersist()

    def _results(self, closed: DataFrame, positional: bool) -> DataFrame:
        spec = self.spec
        keys = list(spec.keys)
        if not positional:
            avg = F.try_divide(F.col("num"), F.col("den"))
            return closed.where(F.col("n") > 0).select(
                *keys, *window_bounds(F.col("window_start_ms"), spec.size_ms),
                F.col("n").alias("n_readings"), avg.alias("weighted_avg"))
        shift = block_shift(closed, spec.within[-1])
        placed = with_order_stats(closed, keys + ["window_start_ms"], list(spec.within), shift=shift,
                                  position="position", group_count="window_count")
        w = F.col("_w")
        sums = placed.withColumn(
            "_w", spec.weight(F.col("reading"), F.col("position"), F.col("window_count"))).groupBy(
            *keys, "window_start_ms").agg(
            F.count(F.lit(1)).alias("n_readings"), F.count(F.when(w == 0, 1)).alias("n_weightless"),
            F.sum(F.col("reading") * w).alias("_num"), F.sum(w).alias("_den"))
        counts = ["n_readings", "n_weightless"] if spec.weightless else ["n_readings"]
        return sums.select(*keys, *window_bounds(F.col("window_start_ms"), spec.size_ms), *counts,
                           F.try_divide("_num", "_den").alias("weighted_avg"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (the seen arrival numbers of the de-duplication) in RocksDB.

    The set of seen keys grows with the stream, so it must live off-heap and
    spill to local disk, checkpointed with the query, rather than in the
    executors' heap.  Only switches from Spark's default provider.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_window_stream(readings: DataFrame, spec: WindowSpec, *, checkpoint_dir: str, state_dir: str,
                        output_dir: str, sinks: Sequence = (), available_now: bool = True,
                        dedupe_on: Sequence[str] = ("seq",)) -> StreamingQuery:
    """Start the windowed stream over a streaming DataFrame of readings.

    ``readings`` must carry ``timestamp``, ``reading``, the arrival columns
    and the keys; rows with a null field should already be filtered out.
    """
    use_rocksdb_state(readings.sparkSession)
    deduped = readings.dropDuplicates(list(dedupe_on)) if dedupe_on else readings
    writer = ClosedWindowWriter(spec, state_dir, output_dir, sinks)
    stream = deduped.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 second")
    return stream.start()


def start_watermark_stream(readings: DataFrame, spec: WindowSpec, *, checkpoint_dir: str, output_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """The same window means with Spark's own event-time watermark and append mode.

    Spark advances the watermark (largest event time minus ``delay``) between
    micro-batches and drops rows older than the previous batch's watermark,
    so late rows are judged per batch rather than per row; windows are
    emitted once the watermark passes their end.  State and eviction are
    handled entirely by Spark's state store.  Use it when batch-level late
    handling is acceptable; :func:`start_window_stream` applies the per-row
    rule.
    """
    if spec.weight.positional:
        raise ValueError("the watermark stream supports weights of value only")
    use_rocksdb_state(readings.sparkSession)
    w = spec.weight(F.col("reading"), F.lit(0), F.lit(1))
    timed = readings.withColumn("event_time", F.timestamp_millis("timestamp"))
    timed = timed.withWatermark("event_time", f"{spec.delay_ms} milliseconds")
    windows = F.window("event_time", f"{spec.size_ms} milliseconds", f"{spec.slide_ms} milliseconds")
    agg = timed.groupBy(windows.alias("w"), *spec.keys).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(F.col("reading") * w).alias("_num"), F.sum(w).alias("_den"))
    out = agg.select(*spec.keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "n_readings", F.try_divide("_num", "_den").alias("weighted_avg"))
    stream = (out.writeStream.outputMode("append").format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir))
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 second")
    return stream.start()


def read_emitted(spark: SparkSession, output_dir: str, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Every window the stream emitted, across all batches; none if no input came yet."""
    if not _exists(spark, output_dir):
        start, end, count, average = WINDOW_RESULT.fields
        weightless = [T.StructField("n_weightless", T.LongType())] if spec.weightless else []
        return spark.createDataFrame([], T.StructType(
            [*[READING[key] for key in spec.keys], start, end, count, *weightless, average]))
    return spark.read.parquet(output_dir).drop("batch")
