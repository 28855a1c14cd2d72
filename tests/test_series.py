import math

from pyspark.sql import functions as F

from slidewise.functions.noise import standard_normal
from slidewise.plans import series_jobs


def test_noise_vectors(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 2)], "id int, seq long")
    got = [r.z for r in df.select(standard_normal("id", "seq").alias("z")).orderBy("seq").collect()]
    for g, want in zip(got, (-0.272040234, 0.218838282, 1.762881550)):
        assert math.isclose(g, want, abs_tol=1e-9)


def test_noise_moments(spark):
    df = spark.range(100_000).select(F.lit(7).alias("id"), F.col("id").alias("seq"))
    row = df.select(standard_normal("id", "seq").alias("z")).agg(F.avg("z"), F.stddev_samp("z")).first()
    assert abs(row[0]) < 4 / math.sqrt(100_000)
    assert abs(row[1] - 1.0) < 4 / math.sqrt(2 * 100_000)


def test_random_walk_starts_at_start_and_differences_are_steps(spark):
    rows = spark.range(200).select((F.col("id") % 3).cast("int").alias("id"), (F.col("id") * 11).alias("seq"))
    walk = series_jobs.random_walk_frame(rows, mean=0.0, std=8.0, start=-1.8, seed=42, shift=4)
    walk = walk.withColumn("step", 8.0 * standard_normal("id", "seq"))
    by_id = {}
    for r in walk.collect():
        by_id.setdefault(r.id, []).append((r.seq, r.walk, r.step))
    for items in by_id.values():
        items.sort()
        assert items[0][1] == -1.8
        for (s0, w0, st0), (s1, w1, _) in zip(items, items[1:]):
            assert math.isclose(w1 - w0, st0, abs_tol=1e-9)


def test_classifier_quality_and_labels(spark, mid_dir):
    out = series_jobs.classify_series_generator(spark, mid_dir)
    labels = series_jobs.parse_series_options(spark, mid_dir).where("runnable").select(
        F.col("series_id").cast("int").alias("id"), "generator")
    scored = out.where("labelled").join(labels, "id").collect()
    assert scored
    accuracy = sum(r.predicted == r.generator for r in scored) / len(scored)
    assert accuracy >= 0.95


def test_generate_job_distribution(spark, small_dir, tmp_path):
    out = series_jobs.generate_job(spark, small_dir, batches=2, landing_dir=str(tmp_path / "gen"))
    registry = series_jobs.parse_series_options(spark, small_dir).where("runnable")
    stats = out.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("reading").alias("m"),
                                  F.stddev_samp("reading").alias("s"), F.min("seq").alias("first_seq"))
    joined = stats.join(registry.select(F.col("series_id").cast("int").alias("id"), "generator", "mean", "std",
                                        "start"), "id").collect()
    assert joined
    for r in joined:
        assert r.first_seq == 0
        if r.generator == "gaussian_noise" and r.n > 50:
            assert abs(r.m - r.mean) <= 4 * r.std / math.sqrt(r.n)
    walks = out.join(registry.where("generator = 'gaussian_process'").select(
        F.col("series_id").cast("int").alias("id"), "start"), "id").where("seq = 0").collect()
    assert all(r.reading == r.start for r in walks)
