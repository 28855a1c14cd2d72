"""Delays, batches, wrong units and regular grids against plain Python over made-up readings."""

import datetime
import math
import random
from collections import defaultdict

import pytest

from slidewise.plans import late_jobs, timing_jobs
from slidewise.schema import LANDED_READINGS, SERIES_REGISTRY

EPOCH = datetime.datetime(1970, 1, 1)


def ms(moment):
    return round((moment - EPOCH).total_seconds() * 1000)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Readings in order of arrival: bursts with pauses, late and resent ones, some stamped in seconds, some nulls."""
    rnd, rows, at = random.Random(6), [], 200_000_000_000
    for seq in range(2500):
        at += rnd.choice([0, 3, 40, 40, 499, 500, 1500, 12_000])
        stamp = at - rnd.choice([0] * 12 + [2500, 70_000])
        series = rnd.choice([0, 0, 0, 1, 2])
        rows.append((seq, series, rnd.choice([float(seq % 90)] * 40 + [math.nan, None]), stamp // 1000 if series == 2 else stamp))
        if rnd.random() < 0.03:
            rows.append((5000 + seq, *rows[-1][1:]))
    rows += [(9000, 3, 1.5, 1), (9001, 3, 2.5, 2999)]
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(rows + rows[:5], LANDED_READINGS).write.parquet(f"{folder}/readings.parquet")
    registry = [(k, "gaussian_noise", None, "ts-events", 10 * k + 5, 1, None) for k in (0, 1)]
    spark.createDataFrame(registry, SERIES_REGISTRY).write.parquet(f"{folder}/series.parquet")
    return folder, sorted(row for row in rows if row[2] is not None)


def test_every_delay_is_judged_as_by_itself(spark, landed):
    folder, rows = landed
    want, seen, lags = {}, -math.inf, []
    windows = defaultdict(list)
    for _, _, _, at in rows:
        ends = [at // 1000 * 1000 + 1000 * k for k in (1, 2, 3)]
        lags.append([seen - end for end in ends])
        for end in ends:
            windows[end].append(seen - end)
        seen = max(seen, at)
    for d in timing_jobs.DELAYS_MS:
        want[d] = (sum(max(lag) >= d for lag in lags), sum(min(lag) >= d for lag in lags),
                   sum(max(lag) >= d for lag in windows.values()), sum(min(lag) >= d for lag in windows.values()))
    got = {row.delay_ms: tuple(row)[1:] for row in timing_jobs.choose_watermark_delay(spark, folder).collect()}
    assert got == want and want[1000][0] == late_jobs.late_rows_dropped(spark, folder).count() > 0


def test_rescaled_windows(spark, landed):
    folder, rows = landed
    was, now = defaultdict(dict), defaultdict(dict)
    for seq, _, value, at in rows:
        for windows, stamp in ((was, at), (now, at * 1000 if 0 < at < 10**11 else at)):
            for k in range(3):
                windows[(stamp // 1000 - k) * 1000][seq] = value
    got = {ms(row.window_start): tuple(row)[2:] for row in timing_jobs.seconds_stamped_rescaled_average(spark, folder).collect()}
    assert got.keys() == was.keys() | now.keys()
    for start, row in got.items():
        old, new = was[start], now[start]
        means = [sum(side.values()) / len(side) if side else None for side in (old, new)]
        assert row == pytest.approx((len(old), means[0], len(new), means[1], len(new.keys() - old.keys()),
                                     len(old.keys() - new.keys())), nan_ok=True)


def test_batches_are_put_together_again(spark, landed):
    folder, rows = landed
    late = {row.seq for row in late_jobs.late_rows_dropped(spark, folder).collect()}
    first, series, want = {}, defaultdict(list), []
    for seq, i, value, at in rows:
        first.setdefault((i, at, str(value)), seq)
        series[i].append((at, seq, str(value)))
    for i, points in series.items():
        batches = []
        for point in sorted(points):
            if not batches or point[0] - batches[-1][-1][0] >= 500:
                batches.append([])
            batches[-1].append(point)
        for batch in batches:
            resent = sum(first[i, at, value] != seq for at, seq, value in batch)
            size = {0: 5, 1: 15}.get(i)
            want.append((i, batch[0][0], batch[-1][0], len(batch), resent, sum(seq in late for _, seq, _ in batch), size,
                         None if size is None else size - len(batch) + resent))
    got = [tuple(row) for row in timing_jobs.emitter_batches(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(row[4] for row in want) > 10 and sum(row[5] for row in want) > 10


def test_resent_readings_are_found_without_sorting(spark, landed, monkeypatch, capsys):
    store = timing_jobs.written_once

    def shown(df, name):
        df.explain()
        return store(df, name)

    monkeypatch.setattr(timing_jobs, "written_once", shown)
    timing_jobs.emitter_batches(spark, landed[0])
    plans = capsys.readouterr().out
    assert "Window" in plans and "SortAggregate" not in plans


def test_grid_lies_on_the_lines_between_points(spark, landed):
    folder, rows = landed
    series, want = defaultdict(lambda: defaultdict(list)), {}
    for _, i, value, at in rows:
        if math.isfinite(value):
            series[i][at].append(value)
    for i, points in series.items():
        line = sorted((at, sum(values) / len(values)) for at, values in points.items())
        want |= {(i, at): (value, 0) for at, value in line if at % 1000 == 0}
        for (a, x), (b, y) in zip(line, line[1:]):
            if b - a <= 10_000:
                want |= {(i, at): (x + (y - x) * (at - a) / (b - a), b - a) for at in range(a // 1000 * 1000 + 1000, b, 1000)}
    rows = timing_jobs.regular_series_grid(spark, folder).collect()
    got = {(row.id, ms(row.instant)): (row.value, row.gap_ms) for row in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)
