"""Result tables that rewrite only what changed, and the export of readings as JSON lines."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from slidewise.plans import lines_jobs, results_jobs, stream_jobs, windowed
from slidewise.plans.common import conformed
from slidewise.schema import LANDED_READINGS
from slidewise.sinks.lines import export_report, reading_lines, write_reading_lines
from slidewise.sinks.parts import merge_into_parts, replace_rows
from slidewise.sources.tables import read_written

HOUR = 3_600_000


def test_an_update_leaves_other_parts_alone(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k int, v int, part int"

    def upsert(*rows):
        merge_into_parts(spark.createDataFrame([(k, v, k % 4) for k, v in rows], schema), path, schema, replace_rows(["k"]))
        found = read_written(spark, path, schema).collect()
        return sorted((r.k, r.v) for r in found), {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}

    rows, before = upsert(*[(k, 0) for k in range(20)])
    assert len(rows) == 20
    rows, after = upsert((5, 1), (21, 1))
    assert rows == sorted([(k, int(k == 5)) for k in range(20)] + [(21, 1)])
    assert {f for f in before if f not in after} and all("part=1" in f for f in before.keys() ^ after.keys())
    assert upsert((5, 1), (21, 1))[0] == rows
    assert upsert()[0] == rows


def loaded(spark, path):
    return {r.window_start.timestamp(): tuple(r)[2:] for r in results_jobs.window_results(spark, path).collect()}


def test_loads_add_up_and_the_latest_can_be_repeated(spark, tmp_path):
    def load(hour, *rows):
        results_jobs.apply_load(spark.createDataFrame(rows, "timestamp long, reading double"),
                                F.timestamp_millis(F.lit(hour * HOUR)), str(tmp_path / "table"))
        return loaded(spark, str(tmp_path / "table"))

    first, second = (datetime.datetime.fromtimestamp(h * 3600, datetime.timezone.utc).replace(tzinfo=None) for h in (1, 2))
    load(1, (5_000, 1.0), (5_100, 3.0))
    found = load(2, (5_200, 8.0), (2 * HOUR, float("nan")))
    utc = {k: (n, avg, loads, *[t.astimezone(datetime.timezone.utc).replace(tzinfo=None) for t in times])
           for k, (n, avg, loads, *times) in found.items()}
    assert utc[5.0] == (3, 4.0, 2, first, second) and len(found) == 6 and found[7200.0][1] != found[7200.0][1]
    again = load(2, (5_200, 8.0), (2 * HOUR, float("nan")))
    assert str(sorted(again.items())) == str(sorted(found.items()))


def test_the_table_equals_a_batch_over_all_loads(spark, small_dir):
    got = {r.window_start: r for r in results_jobs.maintain_results_table(spark, small_dir).collect()}
    want = {r.window_start: r for r in windowed.sliding_average_unit(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for start, row in want.items():
        assert got[start].n_readings == row.n_readings
        assert got[start].weighted_avg == pytest.approx(row.weighted_avg, nan_ok=True)


def test_latest_readings_do_not_depend_on_the_parts(spark, small_dir):
    one, many = (sorted(map(str, stream_jobs.stream_latest_reading_upsert(spark, small_dir, parts=n).collect())) for n in (1, 5))
    assert one == many and one


def test_exported_lines_land_again(spark, small_dir, tmp_path):
    path, most = str(tmp_path / "lines"), 4096
    report = lines_jobs.export_reading_lines(spark, small_dir, path, most).collect()
    finite = conformed(spark, small_dir).where(F.abs("reading") != float("inf"))
    assert sum(r.lines for r in report) == finite.count()
    for row in report:
        sizes = sorted(map(os.path.getsize, glob.glob(f"{path}/{row.folder}/part-*")))
        assert (len(sizes), sum(sizes), sizes[-1]) == (row.files, row.bytes, row.largest_file)
        assert sizes[-1] <= most and (len(sizes) == 1 or sizes[0] + sizes[1] > most)
    crowded = max(report, key=lambda r: r.files)
    assert crowded.files > 2
    text = [line for name in sorted(glob.glob(f"{path}/{crowded.folder}/part-*")) for line in open(name, encoding="utf-8")]
    stamps = [int(line.split(": ")[-1].rstrip("}\n")) for line in text]
    assert stamps == sorted(stamps)

    lines = spark.read.text(path).select(F.concat(F.lit("landing/"), F.regexp_extract(
        "_metadata.file_path", "dt=.*", 0)).alias("path"), F.monotonically_increasing_id().alias("line_no"), "value")
    lines.write.parquet(str(tmp_path / "landed" / "reading_lines.parquet"))
    back = lines_jobs.land_lines_to_table(spark, str(tmp_path / "landed")).select("id", "timestamp", "reading")
    assert sorted(map(str, back.collect())) == sorted(map(str, finite.select("id", "timestamp", "reading").collect()))


def test_a_second_export_replaces_the_first(spark, tmp_path):
    path = str(tmp_path / "lines")
    for day in (1, 2):
        rows = spark.createDataFrame([(n, 1, 0.5, day * 86_400_000 + n) for n in range(5)],
                                     "seq long, id int, reading double, timestamp long")
        write_reading_lines(reading_lines(rows), path, shift=4)
    assert [(r.folder, r.lines, r.files) for r in export_report(spark, path).collect()] == [("dt=1970-01-03/series=1", 5, 1)]


def test_exported_lines_are_made_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 7, 2.5, 1000)], LANDED_READINGS).write.parquet(str(tmp_path / "readings.parquet"))
    plans = []
    monkeypatch.setattr(lines_jobs, "write_reading_lines", lambda lines, *args, **kwargs: plans.append(
        lines._jdf.queryExecution().optimizedPlan().toString()))
    monkeypatch.setattr(lines_jobs, "export_report", lambda *args: None)
    lines_jobs.export_small_files(spark, str(tmp_path))
    assert plans and "_format_udf" not in plans[0]
