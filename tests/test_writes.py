import datetime

from pyspark.sql import functions as F

from slidewise.plans import readings_jobs, windowed
from slidewise.plans.common import conformed
from slidewise.sinks.tables import read_latest, write_next

SCHEMA = "seq long, id int, reading double, timestamp long"


def test_partitioned_rewrite_replaces_only_touched_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "by_hour")
    frame = readings_jobs.partitioned_readings_frame(conformed(spark, small_dir))
    readings_jobs.write_partitioned(frame, path)
    readings_jobs.write_partitioned(frame, path)
    assert spark.read.parquet(path).count() == frame.count()
    one_hour = frame.where((F.col("dt") == "2024-03-04") & (F.col("hour") == 3))
    readings_jobs.write_partitioned(one_hour.limit(1), path)
    back = spark.read.parquet(path)
    assert back.where("dt = '2024-03-04' AND hour = 3").count() == 1
    assert back.where("NOT (dt = '2024-03-04' AND hour = 3)").count() == frame.count() - one_hour.count()


def test_dedupe_resent_is_idempotent(spark, small_dir):
    once = readings_jobs.dedupe_resent_frame(conformed(spark, small_dir))
    twice = readings_jobs.dedupe_resent_frame(once)
    def rows(df):
        return sorted((r.seq, r.id, "NaN" if r.reading != r.reading else r.reading, r.timestamp)
                      for r in df.collect())

    assert rows(once) == rows(twice)
    groups = once.groupBy("id", "timestamp", "reading").count().where("count > 1").count()
    assert groups == 0


def test_range_recompute_inserts_updates_and_deletes(spark, tmp_path):
    path = str(tmp_path / "results")
    old = spark.createDataFrame(
        [(datetime.datetime(1970, 1, 1, 0, 0, s), datetime.datetime(1970, 1, 1, 0, 0, s + 3), 1, 99.0)
         for s in (5, 10, 11, 30)], "window_start timestamp, window_end timestamp, n_readings long, weighted_avg double")
    write_next(old, path)
    readings = spark.createDataFrame([(1, 0, 2.0, 10_500), (2, 0, 4.0, 12_200)], SCHEMA)
    readings.write.parquet(str(tmp_path / "landing" / "readings.parquet"))
    fresh = windowed.recompute_window_range(spark, str(tmp_path / "landing"), from_ms=9_000, to_ms=20_000,
                                            results_path=path)
    got = {r.window_start.second: (r.n_readings, r.weighted_avg) for r in read_latest(spark, path).collect()}
    # Outside the range: untouched.  Inside: recomputed, and windows now empty are gone.
    assert got[5] == (1, 99.0) and got[30] == (1, 99.0)
    assert got[9] == (1, 2.0) and got[10] == (2, 3.0) and got[11] == (1, 4.0) and got[12] == (1, 4.0)
    assert set(got) == {5, 9, 10, 11, 12, 30}
    assert fresh.count() == 4


def test_range_recompute_from_hourly_table_reads_only_its_hours(spark, small_dir, tmp_path):
    hourly = str(tmp_path / "hourly")
    readings_jobs.write_partitioned(readings_jobs.partitioned_readings_frame(conformed(spark, small_dir)), hourly)
    lo = 1_709_514_000_000  # 2024-03-04 01:00 UTC
    hi = lo + 2 * 3_600_000
    pruned = readings_jobs.read_partitioned_range(spark, hourly, lo, hi)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan
    a = windowed.recompute_window_range(spark, small_dir, lo, hi, str(tmp_path / "r1"), hourly_table=hourly)
    b = windowed.recompute_window_range(spark, small_dir, lo, hi, str(tmp_path / "r2"))
    assert sorted((r.window_start, r.n_readings) for r in a.collect()) == \
           sorted((r.window_start, r.n_readings) for r in b.collect())


def test_corrections_are_merged_into_the_results_table(spark, small_dir, tmp_path):
    from slidewise.plans import late_jobs

    path = str(tmp_path / "results")
    feed = {r.window_start: r for r in late_jobs.late_window_corrections(spark, small_dir, path).collect()}
    replay = {r.window_start: r for r in late_jobs.late_data_replay(spark, small_dir).collect()}
    table = {r.window_start: r for r in read_latest(spark, path).collect()}
    assert feed and set(table) == {w for w, r in replay.items() if r.n_readings > 0} | set(feed)
    for w, row in table.items():
        want = feed[w].corrected_n if w in feed else replay[w].n_readings
        assert row.n_readings == want
