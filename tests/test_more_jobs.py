import math
import os
import time

from pyspark.sql import functions as F
from slidewise.operators.windows import DECAY, weighted_average
from slidewise.plans import readings_jobs, sink_jobs
from slidewise.plans.common import conformed
from slidewise.sinks.text import format_double, hour_bucket
from slidewise.sources.tables import read_table


def test_ingestion_stamp_laws(spark, small_dir):
    start = int(time.time() * 1000)
    rows = readings_jobs.ingestion_stamp(spark, small_dir).select("ingest_ms").distinct().collect()
    end = int(time.time() * 1000)
    assert len(rows) == 1 and start <= rows[0].ingest_ms <= end


def test_decay_text_lines_per_hour(spark, small_dir, tmp_path):
    lines = sink_jobs.text_sink_hourly(spark, small_dir, str(tmp_path / "text"))
    results = weighted_average(conformed(spark, small_dir), DECAY, exact=True)
    want = sorted((r.b, format_double(r.weighted_avg))
                  for r in results.select(hour_bucket("window_start").alias("b"), "weighted_avg").collect())
    assert sorted((r.bucket, r.line) for r in lines.collect()) == want
    assert all(os.path.isdir(os.path.join(str(tmp_path / "text"), f"bucket={b}")) for b, _ in want)


def test_exact_sums_repeat_across_partitionings(spark, small_dir):
    readings = conformed(spark, small_dir)
    runs = []
    for parts in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        runs.append(sorted((r.window_start, r.weighted_avg) for r in
                           weighted_average(readings.repartition(parts), DECAY, exact=True).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [(w, format_double(v)) for w, v in runs[0]] == [(w, format_double(v)) for w, v in runs[1]]
    plain = dict((r.window_start, r.weighted_avg) for r in weighted_average(readings, DECAY).collect())
    for w, v in runs[0]:
        assert (math.isnan(v) and math.isnan(plain[w])) or math.isclose(v, plain[w], rel_tol=1e-12)


def test_exact_sum_special_values(spark):
    from slidewise.functions.exact import partial_sums, total_sums

    cases = {"nan": [1.0, float("nan")], "inf": [1.0, float("inf")], "both": [float("inf"), float("-inf")],
             "big": [1e30, 1e30, -5.0], "plain": [0.1, 0.2, 0.3]}
    rows = [(k, v) for k, vals in cases.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.x for r in total_sums(partial_sums(df, ["k"], {"x": F.col("x")}), ["k"], ["x"]).collect()}
    assert math.isnan(got["nan"]) and got["inf"] == float("inf") and math.isnan(got["both"])
    assert math.isclose(got["big"], 2e30) and got["plain"] == 0.6
