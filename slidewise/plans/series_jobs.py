"""Series-level jobs: the emitter's generators as columns, the registry, and checks of
series against the parameters they were configured with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.functions.noise import DEFAULT_SEED, gaussian
from slidewise.functions.payload import encode_reading
from slidewise.operators.ordered import with_order_stats
from slidewise.plans.common import conformed, conformed_once, order_shifts, seq_shift, written_once
from slidewise.session import apply_defaults, run_dir
from slidewise.sinks.topics import publish
from slidewise.sources.registry import parse_registry, runnable_series
from slidewise.sources.tables import read_table


def _finite(col: str = "reading") -> Column:
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def gaussian_column(spark: SparkSession, data_dir: str, mean: float = 25.98, std: float = 8.0,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable Gaussian-noise column over the readings' (id, seq)."""
    return conformed(spark, data_dir).select("seq", "id", gaussian("id", "seq", mean, std, seed).alias("noise"))


def random_walk_frame(rows: DataFrame, *, mean: float, std: float, start: float, seed: int, shift: int) -> DataFrame:
    """Add ``walk``: ``start`` for each id's first row by seq, plus the sum of earlier steps."""
    steps = rows.withColumn("_step", gaussian("id", "seq", mean, std, seed))
    walked = with_order_stats(steps, ["id"], ["seq"], shift=shift, sum_before=("_step", "_before"))
    return walked.withColumn("walk", F.lit(float(start)) + F.col("_before")).drop("_step", "_before")


def random_walk(spark: SparkSession, data_dir: str, mean: float = 0.0, std: float = 8.0, start: float = -1.8,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable random-walk column per series, ordered by seq."""
    rows = conformed_once(spark, data_dir).select("seq", "id")
    return random_walk_frame(rows, mean=mean, std=std, start=start, seed=seed,
                             shift=seq_shift(spark, data_dir)).select("seq", "id", "walk")


def _with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    finite = conformed_once(spark, data_dir).where(_finite())
    seq, ts = order_shifts(spark, data_dir)
    return with_order_stats(finite, ["id"], ["timestamp", "seq"], shift=seq, lead_shift=ts,
                            previous=(["seq", "reading"], "prev"))


def walk_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' readings differenced in (timestamp, seq) order."""
    return _with_previous(spark, data_dir).where(F.col("prev").isNotNull()).select(
        "id", "seq", F.col("prev.seq").alias("prev_seq"), (F.col("reading") - F.col("prev.reading")).alias("step"))


def series_gap_report(spark: SparkSession, data_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per series, silences longer than ``gap_ms`` between consecutive readings in event order.

    An emitter that stops and restarts leaves such gaps; windows during a gap
    are simply absent from the window results, so they are easy to miss.
    Returns ``id, readings, gaps, longest_gap_ms, silent_ms`` (the total of
    the gaps) for every series with at least one gap.
    """
    readings = conformed_once(spark, data_dir)
    seq, ts = order_shifts(spark, data_dir)
    placed = with_order_stats(readings, ["id"], ["timestamp", "seq"], shift=seq, lead_shift=ts,
                              previous=(["timestamp"], "prev"))
    gap = F.col("timestamp") - F.col("prev.timestamp")
    per_id = placed.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(gap > gap_ms, 1)).alias("gaps"),
        F.max(F.when(gap > gap_ms, gap)).alias("longest_gap_ms"),
        F.coalesce(F.sum(F.when(gap > gap_ms, gap)), F.lit(0)).cast("long").alias("silent_ms"))
    return per_id.where(F.col("gaps") > 0)


def parse_series_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry row parsed into the parameters the emitter would use, or why it cannot start."""
    apply_defaults(spark)
    parsed = parse_registry(read_table(spark, data_dir, "series"))
    return parsed.select("series_id", "generator", "runnable", "reason", "mean", "std", "start")


def _series_features(spark: SparkSession, data_dir: str, quartiles: bool = False) -> DataFrame:
    """Per id: count, moments of readings and of successive differences, first reading,
    and optionally the quartiles of readings and of differences."""
    placed = _with_previous(spark, data_dir)
    diff = F.col("reading") - F.col("prev.reading")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("reading").alias("mean"), F.stddev_samp("reading").alias("std"),
            F.avg(diff).alias("diff_mean"), F.stddev_samp(diff).alias("diff_std"),
            F.min_by("reading", F.struct("timestamp", "seq")).alias("first")]
    if quartiles:
        aggs += [F.percentile_approx("reading", [0.25, 0.75], 1000).alias("xq"),
                 F.percentile_approx(diff, [0.25, 0.75], 1000).alias("dq")]
    return placed.groupBy("id").agg(*aggs)


def estimate_generator_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured and estimated parameters side by side for every runnable series."""
    registry = runnable_series(read_table(spark, data_dir, "series"))
    feats = _series_features(spark, data_dir).where(F.col("n") >= 3)
    joined = feats.join(registry.select("id", "generator", "mean", "std", "start")
                        .withColumnRenamed("mean", "cfg_mean").withColumnRenamed("std", "cfg_std")
                        .withColumnRenamed("start", "cfg_start"), on="id")
    walk = F.col("generator") == "gaussian_process"
    return joined.select(
        "id", "generator", "cfg_mean", "cfg_std", "cfg_start",
        F.when(walk, F.col("diff_mean")).otherwise(F.col("mean")).alias("est_mean"),
        F.when(walk, F.col("diff_std")).otherwise(F.col("std")).alias("est_std"),
        F.when(walk, F.col("first")).alias("est_start"))


def noise_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running noise emitters: sample mean and deviation within four standard errors of the configuration."""
    registry = runnable_series(read_table(spark, data_dir, "series")).where(
        F.col("generator") == "gaussian_noise").select("id", F.col("mean").alias("cfg_mean"),
                                                       F.col("std").alias("cfg_std"))
    finite = conformed(spark, data_dir).where(_finite())
    stats = finite.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("reading").alias("mean"),
                                     F.stddev_samp("reading").alias("std")).where(F.col("n") >= 2)
    j = stats.join(registry, on="id")
    return j.select(
        "id", "n", "mean", "std",
        (F.abs(F.col("mean") - F.col("cfg_mean")) <= F.lit(4.0) * F.col("cfg_std") / F.sqrt("n")).alias("mean_ok"),
        (F.abs(F.col("std") - F.col("cfg_std")) <=
         F.lit(4.0) * F.col("cfg_std") / F.sqrt(F.lit(2.0) * (F.col("n") - 1))).alias("std_ok"))


def classify_series_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every series with 30+ finite readings as Gaussian noise or a random walk.

    The feature is the log ratio of the interquartile range of successive
    differences to that of the readings: about log(sqrt 2) for noise and far
    below zero for a walk, whose level wanders.  Quartiles ignore spikes.
    Each class is modelled as a normal distribution of the feature (its own
    mean and variance, and its share of the labels as prior), fitted on the
    registry's labels; a labelled series is scored by class statistics with
    its own contribution removed (leave one out, in closed form), unlabelled
    series by the full statistics.  The features are stored once and all class
    statistics come from one aggregate over them.
    """
    eps = F.lit(1e-12)
    feats = _series_features(spark, data_dir, quartiles=True).where(F.col("n") >= 30).select(
        "id", F.log((F.col("dq")[1] - F.col("dq")[0] + eps) / (F.col("xq")[1] - F.col("xq")[0] + eps)).alias("f"))
    labels = runnable_series(read_table(spark, data_dir, "series")).select("id", F.col("generator").alias("label"))
    data = written_once(feats.join(labels, on="id", how="left"), "series-features")
    f = F.col("f")
    scores = {}
    classes = {name: F.when(F.col("label") == name, f) for name in ("gaussian_noise", "gaussian_process")}
    sums = data.agg(F.struct(F.count("label").alias("total"), *[
        F.struct(F.count(own_f).alias("n"), F.sum(own_f).alias("s1"), F.sum(own_f * own_f).alias("s2")).alias(name)
        for name, own_f in classes.items()])).scalar()
    total = sums["total"]
    for name in classes:
        n, s1, s2 = (sums[name][stat] for stat in ("n", "s1", "s2"))
        own = F.col("label") == name
        n_fit = F.when(own, n - 1).otherwise(n)
        s1_fit = F.when(own, s1 - f).otherwise(s1)
        s2_fit = F.when(own, s2 - f * f).otherwise(s2)
        mean = s1_fit / n_fit
        var = F.greatest((s2_fit - n_fit * mean * mean) / (n_fit - 1), F.lit(1e-6))
        prior = n_fit / F.when(F.col("label").isNotNull(), total - 1).otherwise(total)
        scores[name] = F.log(prior) - F.lit(0.5) * F.log(var) - (f - mean) * (f - mean) / (F.lit(2.0) * var)
    noise_wins = F.coalesce(scores["gaussian_noise"] >= scores["gaussian_process"], F.lit(True))
    return data.select("id", F.when(noise_wins, F.lit("gaussian_noise")).otherwise(F.lit("gaussian_process"))
                       .alias("predicted"), F.col("label").isNotNull().alias("labelled"))


def generate_readings(series: DataFrame, batches: int, *, seed: int = DEFAULT_SEED,
                      rows_per_task: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Readings for every runnable series, and the series that were skipped.

    Each runnable series makes ``batches * batch_size`` readings numbered by
    ``seq`` from 0.  Rows are produced in chunks spread over the cluster, so
    one large series does not land in one task.  Noise is ``mean + std z``;
    a walk starts at ``start`` and adds such a step per reading.  Every reading
    is stamped with the run clock; a series whose batches are empty sends
    nothing.
    """
    parsed = parse_registry(series)
    fits = F.col("series_id").between(-(2 ** 31), 2 ** 31 - 1)
    skipped = parsed.where(~F.col("runnable") | ~fits).select(
        "series_id", "generator", F.coalesce("reason", F.lit("id_out_of_range")).alias("reason"))
    runs = parsed.where(F.col("runnable") & fits).select(
        F.col("series_id").cast("int").alias("id"), "generator", "mean", "std", "start", "topic", "batch_size",
        "delay_seconds", (F.col("batch_size").cast("long") * F.lit(batches)).alias("total"))
    chunks = runs.where(F.col("total") > 0).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.floor((F.col("total") - 1) / rows_per_task))))
    chunks = chunks.repartition("id", "chunk")
    rows = chunks.withColumn("seq", F.explode(F.sequence(
        F.col("chunk") * rows_per_task, F.least(F.col("total"), (F.col("chunk") + 1) * rows_per_task) - 1)))
    rows = rows.where(F.col("seq") < F.col("total"))
    step = gaussian("id", "seq", F.col("mean"), F.col("std"), seed)
    noise = rows.where(F.col("generator") == "gaussian_noise").withColumn("reading", step)
    walks = random_walk_frame(rows.where(F.col("generator") == "gaussian_process"), mean=0.0, std=1.0, start=0.0,
                              seed=seed, shift=20)
    # random_walk_frame sums unit steps; rescale to the series' own mean, std and start.
    count_before = F.col("seq")
    walks = walks.withColumn("reading", F.col("start") + F.col("mean") * count_before.cast("double") +
                             F.col("std") * F.col("walk"))
    cols = ["id", "seq", "reading", "topic"]
    out = noise.select(*cols).unionByName(walks.select(*cols))
    out = out.withColumn("timestamp", F.unix_millis(F.current_timestamp()))
    out = out.withColumn("value", encode_reading())
    return out.select("id", "seq", "reading", "timestamp", "value", "topic"), skipped


def generate_job(spark: SparkSession, data_dir: str, batches: int = 3, landing_dir: str | None = None,
                 bootstrap_servers: str | None = None) -> DataFrame:
    """Re-aimed emitter: generate, stamp, encode and publish readings for every runnable series.

    Skipped series are reported beside the published records; records are
    keyless and go to each series' topic.
    """
    apply_defaults(spark)
    folder = landing_dir or run_dir(spark, "generate")
    readings, skipped = generate_readings(read_table(spark, data_dir, "series"), batches)
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped")
    readings.write.mode("overwrite").parquet(f"{folder}/readings")
    written = spark.read.parquet(f"{folder}/readings")
    publish(written.select(F.lit(None).cast("binary").alias("key"), "value", "topic"),
            bootstrap_servers=bootstrap_servers, folder=f"{folder}/topics")
    return written
