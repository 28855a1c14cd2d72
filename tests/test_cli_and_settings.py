from slidewise.__main__ import jobs, main
from slidewise.session import MAX_SHUFFLE_PARTITIONS, cluster_settings


def test_cluster_settings_scale_with_input_and_cap():
    small = cluster_settings(10 << 30, executor_cores=4, executors=10)
    assert int(small["spark.sql.shuffle.partitions"]) == 80  # two waves of 40 cores beat 20 partitions of 512 MiB
    big = cluster_settings(100 << 40, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert big["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_command_line_lists_and_runs(spark, small_dir, tmp_path, capsys):
    assert "sliding_average_shipped" in jobs() and "late_window_corrections_frame" not in jobs()
    assert main(["list"]) == 0
    assert "late_data_replay" in capsys.readouterr().out
    out = str(tmp_path / "heavy")
    assert main(["run", "heavy_series", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
