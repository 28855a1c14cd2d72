"""Session settings and the shared work folder.

Jobs that persist intermediate tables, quarantines or sink output need a
folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; we read that setting and only fall back to a
private temporary folder when running in local mode with nothing configured
(as in unit tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time (window bounds and
# hour buckets are UTC by definition), AQE for runtime re-planning of joins
# and skewed partitions, and Arrow for the few vectorised Python helpers.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "slidewise",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    if shuffle_partitions is None and master.startswith("local"):
        # One machine: as many shuffle partitions as cores, not Spark's cluster default of 200.
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the library's time semantics depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh temporary folder is
    created and registered as the checkpoint folder.  On a cluster an unset
    value is an error: a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="slidewise-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared folder.

    Nothing is created here: Spark's writers create the folder on whatever
    file system the path names.
    """
    return f"{shared_dir(spark)}/slidewise/{job}/{uuid.uuid4().hex}"


# Upper bound on shuffle partitions: beyond it the map-output bookkeeping on
# the driver grows faster than the tasks shrink.
MAX_SHUFFLE_PARTITIONS = 100_000


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of landed data.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of the largest shuffle (the raw readings, shuffled once by arrival number
    for de-duplication), with at least two waves of tasks and at most
    ``MAX_SHUFFLE_PARTITIONS``; AQE then coalesces
    small partitions and splits skewed ones at run time.  Scan splits are kept
    at 128 MiB so each task reads a bounded slice of the Parquet files.
    """
    slots = max(1, executor_cores * executors)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * slots, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
