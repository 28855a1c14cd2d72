import math
from slidewise.sources.registry import parse_registry


def test_registry_parsing(spark):
    rows = [
        (1, "gaussian_noise", "std=6.5,mean=31.4"),
        (2, "gaussian_process", "mean=1,std=2,start=-3,mean=5"),
        (3, "gaussian_noise", "start=1"),
        (4, " gaussian_noise", "std=1"),
        (5, "Gaussian_Noise", "std=1"),
        (6, None, "std=1"),
        (7, "gaussian_noise", None),
        (8, "gaussian_noise", "std = 8.0"),
        (9, "gaussian_noise", "std8.0;mean1"),
        (10, "gaussian_process", "mean= 2.5 "),
        (11, "gaussian_noise", "mean=abc"),
        (12, "gaussian_process", "std=1,,mean=2"),
    ]
    df = spark.createDataFrame(rows, "series_id long, generator string, options string")
    got = {r.series_id: (r.runnable, r.reason, r.mean, r.std, r.start) for r in parse_registry(df).collect()}
    assert got[1] == (True, None, 31.4, 6.5, None)
    assert got[2] == (True, None, 5.0, 2.0, -3.0)
    assert got[3] == (False, "bad_options", None, None, None)
    assert got[4][1] == got[5][1] == got[6][1] == "unknown_generator"
    assert got[7][1] == got[8][1] == got[9][1] == got[11][1] == got[12][1] == "bad_options"
    assert got[10] == (True, None, 2.5, 1.0, 0.0)
