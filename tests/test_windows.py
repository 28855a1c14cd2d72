import math

import pytest
from pyspark.sql import functions as F

from slidewise.operators.windows import DECAY, SHIPPED_DECAY, UNIT, Weight, weighted_average, window_positions

SCHEMA = "seq long, id int, reading double, timestamp long"

# The 12-row sample of the shipped job: series 0 arrives first (seq 0-5), then series 1.
SAMPLE_TS = [1607805624, 1607805625, 1607805626, 1607805627, 1607805628, 1607805629]
SERIES_0 = [2.5, 2.38, 10.0, 10002.334, 8893.3, 3.3]
SERIES_1 = [10.5, 8.38, 1232.0, 5.334, 22.3, 332.113]


def sample(spark, scale=1):
    rows = [(k, 0, v, t * scale) for k, (t, v) in enumerate(zip(SAMPLE_TS, SERIES_0))]
    rows += [(6 + k, 1, v, t * scale) for k, (t, v) in enumerate(zip(SAMPLE_TS, SERIES_1))]
    return spark.createDataFrame(rows, SCHEMA)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def ms(df):
    return df.withColumn("s", F.unix_millis("window_start"))


def test_single_reading_gives_three_windows(spark):
    df = spark.createDataFrame([(0, 1, 2.4, 12)], SCHEMA)
    out = collect(ms(weighted_average(df, UNIT)), "s", "n_readings", "weighted_avg")
    assert out == [(-2000, 1, 2.4), (-1000, 1, 2.4), (0, 1, 2.4)]


def test_sample_read_as_milliseconds(spark):
    for weight, want in ((SHIPPED_DECAY, 1710.370083333), (UNIT, 1710.370083333), (DECAY, 1469.850526009)):
        out = collect(ms(weighted_average(sample(spark), weight)), "s", "n_readings", "weighted_avg")
        assert [o[0] for o in out] == [1607803000, 1607804000, 1607805000]
        assert all(o[1] == 12 and math.isclose(o[2], want, abs_tol=1e-6) for o in out)


def test_sample_in_milliseconds_scaled(spark):
    want_mean = {1607805622000: (2, 6.5), 1607805623000: (4, 5.94), 1607805624000: (6, 210.96),
                 1607805625000: (6, 1876.738), 1607805626000: (6, 3360.878),
                 1607805627000: (6, 3209.780166667), 1607805628000: (4, 2312.75325),
                 1607805629000: (2, 167.7065)}
    want_decay = {1607805622000: 5.520325350, 1607805623000: 5.626690759, 1607805624000: 135.695758227,
                  1607805625000: 1433.269619911, 1607805626000: 3108.334365956, 1607805627000: 4016.635237438,
                  1607805628000: 3173.725108732, 1607805629000: 127.440279930}
    df = sample(spark, 1000)
    for s, n, v in collect(ms(weighted_average(df, UNIT)), "s", "n_readings", "weighted_avg"):
        assert (n, round(v, 6)) == (want_mean[s][0], round(want_mean[s][1], 6))
    for s, n, v in collect(ms(weighted_average(df, DECAY)), "s", "n_readings", "weighted_avg"):
        assert math.isclose(v, want_decay[s], abs_tol=1e-6)


def test_sample_keyed_by_series(spark):
    mean = collect(weighted_average(sample(spark), UNIT, keys=["id"]), "id", "n_readings", "weighted_avg")
    decay = collect(weighted_average(sample(spark), DECAY, keys=["id"]), "id", "n_readings", "weighted_avg")
    assert len(mean) == len(decay) == 6
    for (i, n, m), (_, _, d) in zip(mean, decay):
        assert n == 6
        assert math.isclose(m, {0: 3152.302333333, 1: 268.437833333}[i], abs_tol=1e-6)
        assert math.isclose(d, {0: 2585.465990735, 1: 257.283559690}[i], abs_tol=1e-6)


def test_edges(spark):
    df = spark.createDataFrame([(0, 0, 1.0, 3000), (1, 0, 2.0, -1), (2, 0, float("nan"), 100_000)], SCHEMA)
    out = collect(ms(weighted_average(df, UNIT)), "s", "n_readings", "weighted_avg")
    starts = [o[0] for o in out]
    assert starts == [-3000, -2000, -1000, 1000, 2000, 3000, 98000, 99000, 100000]
    assert all(math.isnan(o[2]) for o in out if o[0] >= 98000)


def test_zero_weight_sum_is_null(spark):
    df = spark.createDataFrame([(0, 0, 1.0, 10), (1, 0, 2.0, 20)], SCHEMA)
    zero = Weight(lambda v, i, n: F.lit(0.0), positional=True)
    assert all(r.weighted_avg is None for r in weighted_average(df, zero).collect())
    zero_value_only = Weight(lambda v, i, n: F.lit(0.0), positional=False)
    assert all(r.weighted_avg is None for r in weighted_average(df, zero_value_only).collect())


def test_slide_longer_than_window_is_rejected(spark):
    with pytest.raises(ValueError):
        weighted_average(sample(spark), UNIT, size=1000, slide=3000)


def test_plans_agree_and_scaling_weights_changes_nothing(spark, small_dir):
    from slidewise.plans.common import conformed

    readings = conformed(spark, small_dir)
    pane = collect(weighted_average(readings, UNIT, size="1 hour", slide="15 minutes"),
                   "window_start", "n_readings", "weighted_avg")
    ones = Weight(lambda v, i, n: F.lit(3.0), positional=True)
    ranked = collect(weighted_average(readings, ones, size="1 hour", slide="15 minutes"),
                     "window_start", "n_readings", "weighted_avg")
    assert [p[:2] for p in pane] == [r[:2] for r in ranked]
    for p, r in zip(pane, ranked):
        assert (math.isnan(p[2]) and math.isnan(r[2])) or math.isclose(p[2], r[2], rel_tol=1e-9)


def test_each_reading_counted_three_times(spark, small_dir):
    from slidewise.plans.common import conformed

    readings = conformed(spark, small_dir)
    total = weighted_average(readings, UNIT).agg(F.sum("n_readings")).first()[0]
    assert total == 3 * readings.count()


def test_repartitioning_changes_nothing(spark, small_dir):
    from slidewise.plans.common import conformed

    readings = conformed(spark, small_dir)
    a = collect(weighted_average(readings, DECAY), "window_start", "n_readings", "weighted_avg")
    b = collect(weighted_average(readings.repartition(7, "reading"), DECAY), "window_start", "n_readings",
                "weighted_avg")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert (math.isnan(x[2]) and math.isnan(y[2])) or math.isclose(x[2], y[2], rel_tol=1e-9)


def test_crowded_panes_are_ranked_in_blocks(spark):
    rows = spark.range(600).select((F.col("id") % 2).alias("k"), F.col("id").alias("seq"), F.when(
        F.col("id") % 5 == 0, F.lit(0)).otherwise(F.col("id") * 31 % 9000).alias("t"))
    plain, split = (sorted(map(tuple, window_positions(rows, "t", "seq", 3000, 1000, ["k"], crowded_from=n).select(
        "k", "window_start_ms", "seq", "position", "window_count").collect())) for n in (10_000, 50))
    assert plain == split and len(plain) == 1800
