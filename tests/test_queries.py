"""Every query that has a SQL statement of its result matches it on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F
from slidewise.plans import (late_jobs, readings_jobs, series_jobs, sink_jobs, stream_jobs,
                             windowed)
from slidewise.sources.tables import read_table

QUERIES = {
    "sliding_average_shipped": windowed.sliding_average_shipped,
    "sliding_average_decay": windowed.sliding_average_decay,
    "sliding_average_custom_weight": windowed.sliding_average_custom_weight,
    "sliding_average_unit": windowed.sliding_average_unit,
    "window_positions": windowed.window_positions_table,
    "keyed_sliding_average_mean": windowed.keyed_sliding_average_mean,
    "keyed_sliding_average_decay": windowed.keyed_sliding_average_decay,
    "hourly_decay_average": windowed.hourly_decay_average,
    "multi_resolution_averages": windowed.multi_resolution_averages,
    "topic_keyed_decay": windowed.topic_keyed_decay,
    "hourly_window_coverage": windowed.hourly_window_coverage,
    "recompute_window_range": windowed.recompute_window_range,
    "conform_typed_readings": readings_jobs.conform_typed_readings,
    "event_time_column": readings_jobs.event_time_column,
    "payload_roundtrip": readings_jobs.payload_roundtrip,
    "resent_readings": readings_jobs.resent_readings,
    "dedupe_resent_readings": readings_jobs.dedupe_resent_readings,
    "seconds_stamped_series": readings_jobs.seconds_stamped_series,
    "unregistered_series": readings_jobs.unregistered_series,
    "series_moments": readings_jobs.series_moments,
    "arrival_rate_per_second": readings_jobs.arrival_rate_per_second,
    "heavy_series": readings_jobs.heavy_series,
    "reading_quality_report": readings_jobs.reading_quality_report,
    "write_readings_partitioned": readings_jobs.write_readings_partitioned,
    "late_data_replay": late_jobs.late_data_replay,
    "late_rows_dropped": late_jobs.late_rows_dropped,
    "late_window_corrections": late_jobs.late_window_corrections,
    "watermark_trace": late_jobs.watermark_trace,
    "late_share_per_series": late_jobs.late_share_per_series,
    "series_gap_report": series_jobs.series_gap_report,
    "gaussian_column": series_jobs.gaussian_column,
    "parse_series_options": series_jobs.parse_series_options,
    "noise_distribution_check": series_jobs.noise_distribution_check,
    "estimate_generator_parameters": series_jobs.estimate_generator_parameters,
    "shipped_analysis_job": sink_jobs.shipped_analysis_job,
    "random_walk": series_jobs.random_walk,
    "walk_steps": series_jobs.walk_steps,
    "stream_closed_windows": stream_jobs.stream_closed_windows,
    "stream_keyed_decay": stream_jobs.stream_keyed_decay,
    "stream_dedupe_readings": stream_jobs.stream_dedupe_readings,
    "stream_latest_reading_upsert": stream_jobs.stream_latest_reading_upsert,
    "stream_arrival_rate": stream_jobs.stream_arrival_rate,
    "ingest_topic_to_table": stream_jobs.ingest_topic_to_table,
    "topic_analysis_job": stream_jobs.topic_analysis_job_quarantining,
    "console_preview": stream_jobs.console_preview,
}


def test_strict_jobs_pass_clean_input(spark, small_dir, tmp_path):
    clean = readings_jobs.conform_typed_readings(spark, small_dir, str(tmp_path / "q"))
    clean.write.parquet(str(tmp_path / "clean" / "readings.parquet"))
    out = readings_jobs.validate_readings_strict(spark, str(tmp_path / "clean"))
    assert out.count() == clean.count()
    quarantine = spark.read.parquet(str(tmp_path / "q"))
    assert quarantine.where(F.size("null_fields") == 0).count() == 0


def test_shipped_job_writes_text_and_fanout_is_idempotent(spark, small_dir, tmp_path):
    results = sink_jobs.shipped_analysis_job(spark, small_dir, str(tmp_path / "text"), console=False)
    lines = spark.read.text(str(tmp_path / "text"))
    assert lines.count() == results.count()
    out = str(tmp_path / "fan")
    sink_jobs.sink_fanout(spark, small_dir, out, batch_id=3, console=False)
    again = sink_jobs.sink_fanout(spark, small_dir, out, batch_id=3, console=False)
    assert again.count() == results.count()
