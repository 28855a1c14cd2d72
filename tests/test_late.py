import math

from pyspark.sql import functions as F

from slidewise.operators.late import late_window_stats, windows_dropped, with_prior_max
from slidewise.streaming.windowed import ClosedWindowWriter, WindowSpec

# Four arrivals and a pair, in this order: (10000, 1); (13000, 2); (10500, 4); (10600, 8) and (5000, 16).
ARRIVALS = [(0, 0, 1.0, 10000), (1, 0, 2.0, 13000), (2, 0, 4.0, 10500), (3, 0, 8.0, 10600), (4, 0, 16.0, 5000)]
SCHEMA = "seq long, id int, reading double, timestamp long"


def replay(df):
    placed = with_prior_max(df, shift=2).withColumn(
        "dropped", windows_dropped(F.col("timestamp"), F.col("prior_max"), 3000, 1000, 1000))
    stats = late_window_stats(placed, 3000, 1000)
    return {r.window_start_ms: (r.n_kept, r.n_late, None if not r.n_kept else r.sum_kept / r.n_kept)
            for r in stats.collect()}


def test_replay_of_late_rule(spark):
    out = replay(spark.createDataFrame(ARRIVALS, SCHEMA))
    for start in (3000, 4000, 5000):
        assert out[start] == (0, 1, None)
    for start in (8000, 9000):
        assert out[start][:2] == (1, 2) and out[start][2] == 1.0
    assert out[10000][:2] == (3, 0) and math.isclose(out[10000][2], 13 / 3)
    for start in (11000, 12000, 13000):
        assert out[start] == (1, 0, 2.0)


def test_first_reading_never_late(spark):
    df = spark.createDataFrame([(5, 0, 1.0, 0), (9, 0, 2.0, -999_999)], SCHEMA)
    placed = with_prior_max(df, shift=1).withColumn(
        "dropped", windows_dropped(F.col("timestamp"), F.col("prior_max"), 3000, 1000, 1000))
    got = {r.seq: (r.prior_max, r.dropped) for r in placed.collect()}
    assert got == {5: (None, 0), 9: (0, 3)}


def test_stream_writer_matches_rule_in_any_batching_and_retries(spark, tmp_path):
    rows = ARRIVALS + [(5, 0, 32.0, 17000)]
    spec = WindowSpec()
    for cut in ([6], [1, 2, 3, 4, 5, 6], [2, 4, 6]):
        base = tmp_path / f"cut{len(cut)}"
        writer = ClosedWindowWriter(spec, str(base / "state"), str(base / "out"))
        lo = 0
        for batch_id, hi in enumerate(cut):
            batch = spark.createDataFrame(rows[lo:hi], SCHEMA)
            writer(batch, batch_id)
            writer(batch, batch_id)  # a retried batch must not emit twice
            lo = hi
        out = spark.read.parquet(str(base / "out"))
        got = {r.s: (r.n_readings, r.weighted_avg) for r in
               out.select(F.unix_millis("window_start").alias("s"), "n_readings", "weighted_avg").collect()}
        assert set(got) == {8000, 9000, 10000, 11000, 12000, 13000}
        assert got[8000] == (1, 1.0) and got[9000] == (1, 1.0)
        assert got[10000][0] == 3 and math.isclose(got[10000][1], 13 / 3)
        assert got[13000] == (1, 2.0)


def _land_batches(spark, folder, batches):
    import os

    for k, rows in enumerate(batches):
        part = os.path.join(folder, f"batch-{k:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"b{k:03d}.parquet")
                os.rename(os.path.join(part, f), target)
                os.utime(target, (1_000_000 + k, 1_000_000 + k))


def test_watermark_stream_and_exact_stream_on_late_rows(spark, tmp_path):
    from slidewise.plans.stream_jobs import closed_window_stream
    from slidewise.streaming.windowed import start_watermark_stream

    batches = [[ARRIVALS[0]], [ARRIVALS[1]], [ARRIVALS[2]], ARRIVALS[3:5], [(5, 0, 32.0, 17000)]]
    source = tmp_path / "landed"
    source.mkdir()
    _land_batches(spark, str(source), batches)
    reader = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1")
    q = start_watermark_stream(reader.parquet(str(source) + "/*.parquet"), WindowSpec(),
                               checkpoint_dir=str(tmp_path / "ck"), output_dir=str(tmp_path / "out"))
    q.awaitTermination()
    native = {r.s: (r.n_readings, r.weighted_avg) for r in spark.read.parquet(str(tmp_path / "out")).select(
        F.unix_millis("window_start").alias("s"), "n_readings", "weighted_avg").collect()}
    # Spark judges lateness with the previous batch's watermark, so the row at 10500 still counts at 8000.
    assert native[8000] == (2, 2.5) and native[9000] == (2, 2.5)
    assert 5000 not in native
    exact = closed_window_stream(spark, str(source) + "/*.parquet", work_dir=str(tmp_path / "exact"),
                                 max_files_per_trigger=1)
    got = {r.s: r.n_readings for r in exact.select(F.unix_millis("window_start").alias("s"), "n_readings").collect()}
    assert got[8000] == 1 and got[9000] == 1 and got[10000] == 3 and 5000 not in got


def test_moving_average_with_delay_matches_closed_windows_of_the_stream(spark, small_dir, tmp_path):
    from slidewise.operators.moving import weighted_moving_average
    from slidewise.operators.windows import DECAY
    from slidewise.plans.common import conformed
    from slidewise.plans.stream_jobs import stream_closed_windows, stream_keyed_decay

    readings = conformed(spark, small_dir)
    top = readings.agg(F.max("timestamp")).first()[0]

    def closed(df):
        return {(getattr(r, "id", None), r.window_start): (r.n_readings, r.weighted_avg)
                for r in df.where(F.unix_millis("window_end") + 1000 <= top).collect()}

    def same(a, b):
        assert set(a) == set(b)
        for k in a:
            assert a[k][0] == b[k][0]
            x, y = a[k][1], b[k][1]
            assert (x != x and y != y) or math.isclose(x, y, rel_tol=1e-9)

    same(closed(weighted_moving_average(readings, delay="1 second")),
         closed(stream_closed_windows(spark, small_dir, str(tmp_path / "a"))))
    same(closed(weighted_moving_average(readings, DECAY, delay="1 second", keys=["id"])),
         closed(stream_keyed_decay(spark, small_dir, str(tmp_path / "b"))))


def test_position_that_never_advances_gives_the_mean(spark):
    from slidewise.operators.moving import weighted_moving_average
    from slidewise.operators.windows import DECAY

    rows = [(k, 0, float(v), 1000 + k) for k, v in enumerate([1, 2, 3, 10])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.window_start: r.weighted_avg for r in weighted_moving_average(df, DECAY, advance_position=False)
           .collect()}
    assert all(math.isclose(v, 4.0) for v in got.values())
