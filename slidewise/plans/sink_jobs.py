"""Batch jobs that write window results as text: the shipped analysis job and its sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slidewise.operators.windows import DECAY, SHIPPED_DECAY, weighted_average
from slidewise.plans.common import conformed, conformed_once
from slidewise.session import run_dir
from slidewise.sinks.text import print_results, read_text_lines, write_batch, write_hourly_text

SIZE_MS, SLIDE_MS = 3000, 1000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shipped_analysis_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         console: bool | None = None) -> DataFrame:
    """The shipped analysis job on landed readings.

    Reads readings with the fixed three-field schema, drops rows with a null
    field, averages every 3 s window sliding by 1 s across all series (the
    decay weight whose position never advances, so the plain mean), writes one
    text line per window into hourly folders and, in local mode, prints the
    first results to the console.  The results are computed once and
    checkpointed, so the text sink and the console read the same rows.
    """
    results = weighted_average(conformed(spark, data_dir), SHIPPED_DECAY, size=SIZE_MS, slide=SLIDE_MS, exact=True)
    from slidewise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    results = results.checkpoint(eager=True)
    write_hourly_text(results, output_dir or run_dir(spark, "shipped-job-text"))
    if console if console is not None else _is_local(spark):
        print_results(results.orderBy("window_start"))
    return results


def text_sink_hourly(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Designed decay averages written as hourly text files, read back as ``bucket, line``."""
    results = weighted_average(conformed_once(spark, data_dir), DECAY, size=SIZE_MS, slide=SLIDE_MS, exact=True)
    path = output_dir or run_dir(spark, "decay-text")
    write_hourly_text(results, path)
    return read_text_lines(spark, path)


def sink_fanout(spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_id: int = 0,
                console: bool | None = None) -> DataFrame:
    """Window means sent to hourly text files and to the console as one batch.

    The text write replaces exactly the files of ``batch_id``, so writing the
    same batch again (a retry) leaves each line once.  Returns the files read
    back as ``bucket, line``.
    """
    from slidewise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    results = weighted_average(conformed(spark, data_dir), SHIPPED_DECAY, size=SIZE_MS,
                               slide=SLIDE_MS, exact=True).checkpoint(eager=True)
    path = output_dir or run_dir(spark, "fanout-text")
    write_batch(results, path, batch_id)
    if console if console is not None else _is_local(spark):
        print_results(results.orderBy("window_start"))
    return read_text_lines(spark, path)
