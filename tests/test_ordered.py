import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slidewise.operators.ordered import block_shift, with_order_stats


def brute(rows, group_idx, order_idx):
    """Per-row (position, count, sum of earlier v, max of earlier t, previous seq) by plain sorting."""
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[i] for i in group_idx), []).append(r)
    out = {}
    for members in groups.values():
        members.sort(key=lambda r: tuple(r[i] for i in order_idx))
        run_sum, run_max, prev = 0.0, None, None
        for pos, r in enumerate(members):
            out[r[0]] = (pos, len(members), run_sum, run_max, prev)
            run_sum += r[3]
            run_max = r[2] if run_max is None else max(run_max, r[2])
            prev = r[0]
    return out


def test_hot_groups_split_into_blocks_match_plain_sorting(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(3000):
        # One hot series with many equal timestamps, and a spread of other series.
        g = 0 if seq % 3 else rnd.randint(1, 20)
        t = 0 if (g == 0 and seq % 2) else rnd.randint(-50, 5000)
        rows.append((seq * 7 + 3, g, t, rnd.random()))
    df = spark.createDataFrame(rows, "seq long, g int, t long, v double")
    want = brute(rows, [1], [2, 0])
    for rows_per_block, shift, lead_shift in ((16, 3, 4), (1 << 22, 40, 40)):
        got = with_order_stats(df, ["g"], ["t", "seq"], shift=shift, lead_shift=lead_shift,
                               rows_per_block=rows_per_block, position="pos", group_count="n",
                               sum_before=("v", "sb"), max_before=("t", "mb"), previous=(["seq"], "prev"))
        seen = 0
        for r in got.collect():
            pos, n, sb, mb, prev = want[r.seq]
            assert (r.pos, r.n, r.mb) == (pos, n, mb)
            assert abs(r.sb - sb) < 1e-9
            assert (r.prev.seq if r.prev else None) == prev
            seen += 1
        assert seen == len(rows)


def test_global_running_max_without_groups(spark):
    rnd = random.Random(3)
    rows = [(s, 0, rnd.randint(0, 10_000), 0.0) for s in rnd.sample(range(10**9), 2000)]
    df = spark.createDataFrame(rows, "seq long, g int, t long, v double")
    want = brute(rows, [], [0])
    got = with_order_stats(df, [], ["seq"], shift=block_shift(df, "seq", 50), max_before=("t", "mb"))
    for r in got.collect():
        assert r.mb == want[r.seq][3]


def test_block_shift_is_bounded(spark):
    df = spark.range(1000).select(F.col("id").alias("x"))
    assert 0 <= block_shift(df, "x", 10) <= 62


def test_null_group_is_its_own_group(spark):
    rows = [(1, None, 5, 1.0), (2, None, 3, 2.0), (3, 7, 1, 4.0)]
    df = spark.createDataFrame(rows, "seq long, g int, t long, v double")
    got = {r.seq: (r.pos, r.n) for r in with_order_stats(df, ["g"], ["t", "seq"], shift=1, lead_shift=1,
                                                         position="pos", group_count="n").collect()}
    assert got == {1: (1, 2), 2: (0, 2), 3: (0, 1)}


@pytest.mark.parametrize("order, cols", [(["t", "seq"], ["t"]), (["seq"], ["t", "v"])])
def test_rows_are_not_sorted_to_find_the_last_of_each_block(spark, capsys, order, cols):
    df = spark.range(3000).selectExpr("id % 3 g", "id * 7919 % 500 t", "id seq", "if(id % 5 = 0, null, id / 2D) v")
    got = with_order_stats(df, ["g"], order, shift=6, lead_shift=5, previous=(cols, "prev"))
    got.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    before = F.lag(F.struct(*cols)).over(Window.partitionBy("g").orderBy(*order))
    expected = {row.seq: row.prev for row in df.withColumn("prev", before).collect()}
    assert {row.seq: row.prev for row in got.collect()} == expected
