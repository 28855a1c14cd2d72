"""Values and volumes at the edges: tiny sums, crowded time ranges, hostile lines, missing fields, empty series."""

import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slidewise.functions.exact import partial_sums, total_sums
from slidewise.operators import ordered
from slidewise.operators.ordered import split_ranges
from slidewise.operators.windows import SHIPPED_DECAY, weighted_average
from slidewise.plans import late_jobs, series_jobs, stream_jobs
from slidewise.schema import TOPIC_RECORDS
from slidewise.sinks.tables import read_latest, write_next
from slidewise.sources.readings import require_complete, valid_readings

SINGLE = [1e-300, 5e-324, 1e-20, 1.2345678901234567e-5, 2.4, -0.1, 1e15 + 0.5, 1e30, -1.7976931348623157e308, 0.0,
          *[2.0 ** k for k in range(-1070, 1023, 61)]]


def test_window_of_one_reading_returns_it_exactly(spark):
    rows = [(i, 1, x, 10_000 * i) for i, x in enumerate(SINGLE)]
    df = spark.createDataFrame(rows, "seq long, id int, reading double, timestamp long")
    got = weighted_average(df, SHIPPED_DECAY, exact=True).select(
        F.floor(F.unix_millis("window_end") / 10_000).alias("i"), "weighted_avg").distinct().collect()
    assert {r.i: r.weighted_avg for r in got} == dict(enumerate(SINGLE))


def test_sums_do_not_depend_on_the_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), (F.rand(5) * F.pow(F.lit(10.0), F.col("id") % 40 - 20)).alias("x")).cache()
    results = {tuple(sorted(map(tuple, total_sums(partial_sums(df.repartition(n), ["k"], {"x": F.col("x")}), ["k"],
                                                 ["x"]).collect()))) for n in (1, 3, 11)}
    assert len(results) == 1
    plain = dict(df.groupBy("k").agg(F.sum("x")).collect())
    assert {k: pytest.approx(v, rel=1e-12) for k, v in plain.items()} == {k: x for k, _, x in results.pop()}


def test_blocks_stay_near_rows_over_target(spark):
    even = spark.range(20_000).select(F.lit(0).alias("g"), F.col("id").alias("t"), F.col("id").alias("seq"))
    one_third = even.withColumn("t", F.when(F.col("seq") % 3 == 0, 7_000).otherwise(F.col("t")))
    for df in (even, one_third):
        rows, keys = split_ranges(df, ["g"], ["t", "seq"], shift=10, lead_shift=14, rows_per_block=1000)
        sizes = [r["count"] for r in rows.groupBy("g", *keys).count().collect()]
        assert len(sizes) <= 60 and max(sizes) <= 2500


def test_rows_are_shuffled_once_for_their_order_in_tasks_of_limited_size(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    spark.range(20_000).select((F.col("id") % 7).alias("g"), F.col("id").alias("t"), F.col("id").alias("seq")).write.parquet(
        str(tmp_path / "rows"))
    df = ordered.with_order_stats(spark.read.parquet(str(tmp_path / "rows")), ["g"], ["t", "seq"], shift=10, lead_shift=9,
                                  position="at", nullable_groups=False)
    tasks = df.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 10 and max(row["count"] for row in tasks) < 5000
    assert df.where("at != t div 7").isEmpty()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One for the rows; the small tables of ranges and blocks take the others.
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2


def test_missing_fields_fail_every_use(spark, tmp_path):
    raw = spark.createDataFrame([(1, 1, 2.0, 5), (2, 1, None, 6)], "seq long, id int, reading double, timestamp long")
    strict = require_complete(raw)
    for use in (strict.count, strict.select("seq").collect, lambda: strict.write.parquet(str(tmp_path / "out"))):
        with pytest.raises(PySparkException):
            use()
    assert require_complete(raw.where("seq = 1")).count() == 1


def test_corrections_keep_unrelated_results(spark, small_dir, tmp_path):
    path = str(tmp_path / "results")
    own = spark.sql("select timestamp'1999-01-01' window_start, timestamp'1999-01-01 00:00:03' window_end, "
                    "7L n_readings, 1.5D weighted_avg")
    write_next(own, path)
    feed = late_jobs.late_window_corrections(spark, small_dir, path)
    table = read_latest(spark, path)
    assert table.where("year(window_start) = 1999").count() == 1
    assert table.count() == feed.count() + 1


def test_generated_stamps_lie_within_the_run(spark):
    series = spark.createDataFrame(
        [(1, "gaussian_noise", "mean=0", "ts-events", 5, 60, None), (2, "gaussian_noise", "mean=0", "ts-events", 0, 1, None)],
        "series_id long, generator string, options string, topic string, batch_size int, delay_seconds int, "
        "started_at timestamp")
    before = int(time.time() * 1000)
    rows = series_jobs.generate_readings(series, 3)[0].collect()
    assert len(rows) == 15 and {r.id for r in rows} == {1}
    assert all(before <= r.timestamp <= time.time() * 1000 for r in rows)


def test_topic_job_runs_until_stopped(spark, small_dir, tmp_path):
    landed = spark.read.schema(TOPIC_RECORDS).parquet(f"{small_dir}/messages.parquet").where("topic = 'ts-events'")
    first, second = landed.orderBy("timestamp", "partition", "offset").limit(400), landed
    folder, work = str(tmp_path / "topic"), str(tmp_path / "work")
    first.coalesce(1).write.parquet(folder)
    query = stream_jobs.start_topic_analysis(spark, work, folder, on_bad="skip", group_id="second-deployment")
    try:
        query.processAllAvailable()
        before = stream_jobs.read_emitted(spark, f"{work}/windows").count()
        second.coalesce(1).write.mode("append").parquet(folder)
        query.processAllAvailable()
        assert query.isActive
        assert stream_jobs.read_emitted(spark, f"{work}/windows").count() > before
    finally:
        query.stop()


def test_copies_are_looked_for_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    raw = spark.range(20_000).selectExpr("id div 2 seq", "1 id", "2.0D reading", "id div 2 timestamp")
    tasks = valid_readings(raw).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 20 and sum(row["count"] for row in tasks) == 10_000
