import math

from pyspark.sql import functions as F

from slidewise.plans import readings_jobs, windowed
from slidewise.plans.common import conformed


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_reading_quantiles_within_rank_error(spark, small_dir):
    finite = conformed(spark, small_dir).where(~F.isnan("reading"))
    by_id = {}
    for r in finite.select("id", "reading").collect():
        by_id.setdefault(r.id, []).append(r.reading)
    for r in readings_jobs.approx_reading_quantiles(spark, small_dir).collect():
        vals = by_id[r.id]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)


def test_window_median_within_rank_error(spark, small_dir):
    out = windowed.approx_window_median(spark, small_dir).select(
        F.unix_millis("window_start").alias("s"), "n_readings", "approx_median").collect()
    finite = conformed(spark, small_dir).where(~F.isnan("reading")).select("timestamp", "reading").collect()
    windows = {}
    for r in finite:
        last = r.timestamp - r.timestamp % 1000
        for k in range(3):
            windows.setdefault(last - 1000 * k, []).append(r.reading)
    assert len(out) == len(windows)
    for r in out:
        assert r.n_readings == len(windows[r.s])
        assert _rank_ok(windows[r.s], 0.5, r.approx_median)


def test_distinct_series_per_minute(spark, small_dir):
    exact = conformed(spark, small_dir).groupBy(
        (F.col("timestamp") - F.pmod("timestamp", F.lit(60000))).alias("m")).agg(F.count_distinct("id").alias("d"))
    want = {r.m: r.d for r in exact.collect()}
    for r in readings_jobs.approx_series_per_window(spark, small_dir).select(
            F.unix_millis("window_start").alias("m"), "approx_series").collect():
        d = want[r.m]
        assert r.approx_series == d if d <= 10 else abs(r.approx_series - d) <= 0.1 * d
