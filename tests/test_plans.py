"""Physical plans: input is de-duplicated and decoded once, however many branches use it."""

import pytest

from slidewise.plans import late_jobs, series_jobs, windowed


@pytest.mark.parametrize("job", [
                                 windowed.sliding_average_unit])
def test_records_are_decoded_in_one_step(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [windowed.sliding_average_decay, windowed.hourly_decay_average,
                                 windowed.topic_keyed_decay, late_jobs.late_data_replay, series_jobs.random_walk])
def test_ranking_jobs_start_from_stored_rows(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "ArrowEvalPython" not in plan and "hashpartitioning(seq#" not in plan
