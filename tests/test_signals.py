"""Spikes and backtests of series against plain Python, with blocks small enough that neighbourhoods cross their borders."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from slidewise.operators import neighbours
from slidewise.plans import signal_jobs
from slidewise.schema import LANDED_READINGS


@pytest.fixture
def landed(spark, tmp_path):
    """Made-up readings of which series 0 sends most; ties in time, spikes, odd values, nulls and a copied row."""
    rnd = random.Random(5)
    rows = []
    for seq in range(3000):
        series = 0 if rnd.random() < 0.8 else rnd.randrange(1, 6)
        value = rnd.choice([rnd.gauss(20, 3)] * 30 + [20.0, 2e4, float("nan"), float("inf"), None])
        rows.append((seq, series, value, rnd.randrange(0, 600_000) // 50 * 50 - 5000))
    rows += [rows[7], (3000, 9, 1.0, 0), (3001, None, 1.0, 0), (3002, 8, 4.0, 10), (3003, 8, 5.0, 90_000)]
    spark.createDataFrame(rows, LANDED_READINGS).write.parquet(str(tmp_path / "readings.parquet"))
    series = defaultdict(list)
    for seq, i, value, at in set(rows[:3000]) | set(rows[3001:]):
        if i is not None and value is not None and math.isfinite(value):
            series[i].append((at, seq, value))
    return str(tmp_path), {i: sorted(points) for i, points in series.items()}


def test_spikes_equal_a_plain_search(spark, landed):
    folder, series = landed
    want = {}
    for points in series.values():
        values = [value for *_, value in points]
        for k, (_, seq, value) in enumerate(points):
            near = values[max(0, k - 10):k + 11]
            middle = median(near)
            if abs(value - middle) > 6 * 1.4826 * median(abs(x - middle) for x in near):
                want[seq] = middle
    got = {row.seq: row.local_median for row in signal_jobs.series_spikes(spark, folder, block_rows=64).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(math.isclose(got[seq], want[seq]) for seq in want)


def test_a_neighbourhood_is_sorted_once_for_each_median(spark, landed):
    plan = signal_jobs.series_spikes(spark, landed[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") == 2


def test_neighbourhoods_do_not_depend_on_the_blocks(spark):
    rows = spark.range(500).select((F.col("id") % 2).alias("g"), "id", (F.col("id") * 1.0).alias("v"))
    found = [{row.id: row.neighbours for row in neighbours.with_neighbours(
        rows, ["g"], ["id"], "v", 3, shift=4, block_rows=size).collect()} for size in (6, 7, 1000)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 500
    assert found[0][0] == [0.0, 2.0, 4.0, 6.0] and found[0][101] == [95.0, 97.0, 99.0, 101.0, 103.0, 105.0, 107.0]


def test_forecast_errors_equal_a_plain_backtest(spark, landed):
    folder, series = landed
    want = {}
    for i, points in series.items():
        windows = defaultdict(list)
        for at, _, value in points:
            for back in range(3):
                windows[(at // 1000 - back) * 1000].append(value)
        errors = []
        for start, values in windows.items():
            after = next((value for at, _, value in points if at >= start + 3000), None)
            if after is not None:
                weights = [math.exp(-k / len(values)) for k in range(len(values))]
                decay = sum(map(math.prod, zip(values, weights))) / sum(weights)
                errors.append((abs(sum(values) / len(values) - after), abs(decay - after)))
        if errors:
            want[i] = (len(errors), *[sum(column) / len(errors) for column in zip(*errors)])
    got = {row.id: tuple(row)[1:] for row in signal_jobs.compare_weight_functions(spark, folder).collect()}
    assert got.keys() == want.keys() and 9 not in got and got[8][0] == 3
    for i in want:
        assert got[i] == pytest.approx(want[i])


def test_level_shifts_equal_a_plain_search(spark, landed):
    folder, series = landed
    want = {}
    for i, points in series.items():
        values, n = [value for *_, value in points], len(points)
        if n < 2:
            continue
        ranks = [2 * sum(x < value for x in values) + values.count(value) + 1 for value in values]
        found = [abs(sum(ranks[:k]) - k * (n + 1)) for k in range(1, n)]
        u, k = max(found), found.index(max(found)) + 1
        want[i] = (n, points[k][1], points[k][0], u, min(1, 2 * math.exp(-6 * u ** 2 / (n ** 3 + n ** 2))),
                   median(values[:k]), median(values[k:]))
    got = {row.id: tuple(row)[1:] for row in signal_jobs.series_level_shifts(spark, folder).collect()}
    assert got.keys() == want.keys() and 9 not in got and 8 in got
    for i in want:
        assert got[i] == pytest.approx(want[i])


def test_a_level_shift_is_found_beside_spikes_and_extreme_values(spark, tmp_path):
    # Made-up readings: the level falls from 5 to -5 at number 60; one spike, both zeros and huge values are in between.
    values = [5.0 + k % 3 for k in range(60)] + [-5.0 - k % 3 for k in range(40)]
    values[10], values[70], values[80], values[81] = 1e300, -1e300, 0.0, -0.0
    spark.createDataFrame([(k, 1, value, 1000 * k) for k, value in enumerate(values)], LANDED_READINGS).write.parquet(
        str(tmp_path / "readings.parquet"))
    row, = signal_jobs.series_level_shifts(spark, str(tmp_path)).collect()
    assert (row.shift_seq, row.shift_timestamp, row.u) == (60, 60_000, 2400) and row.p_value < 1e-9
    assert (row.level_before, row.level_after) == (6.0, -6.0)


def test_side_medians_count_ranks_and_move_few_rows(spark):
    # Made-up series: a long one in two sides, one of equal values, and one with a reading on either side.
    series = {1: [float(k * 37 % 5001) for k in range(5001)], 2: [4.0] * 300, 3: [1.0, 9.0]}
    rows = []
    for i, values in series.items():
        order = sorted(values)
        first, last = {x: k for k, x in reversed([*enumerate(order)])}, {x: k for k, x in enumerate(order)}
        rows += [(i, k >= len(values) // 2, x, first[x] + last[x] + 2, len(values)) for k, x in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, after boolean, value double, twice_rank long, n long")
    got = {row.id: (row.level_before, row.level_after) for row in signal_jobs.side_medians(df).collect()}
    assert got == {i: (median(x[:len(x) // 2]), median(x[len(x) // 2:])) for i, x in series.items()}
