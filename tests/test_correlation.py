"""Correlated pairs of many series, made up in groups that move alike."""

import numpy as np
import pandas as pd

from panelcast.operators import correlation


def made_up(spark):
    turn = np.random.default_rng(2)
    common = turn.normal(size=(12, 60))
    series = {}
    for i in range(240):
        sign = -1 if i % 7 == 0 else 1
        series[f"S{i:03d}"] = sign * common[i % 12] * (1 + i) + turn.normal(size=60) * (1 + i) * turn.choice([0.1, 0.3])
    series["S240"] = np.zeros(60)
    frame = pd.DataFrame(series)
    frame.iloc[5, 3] = frame.iloc[7, 40] = frame.iloc[0, 41] = np.nan
    long = frame.reset_index(names="t").melt("t", var_name="key", value_name="value").dropna()
    return frame, spark.createDataFrame(long.assign(g=1)).repartition(4)


def test_distant_blocks_are_left_out_and_no_pair_is_lost(spark, monkeypatch):
    compared = []
    near = correlation._near_blocks

    def counted(*args):
        found = near(*args)
        sizes = found.groupBy("_lo", "_hi", "_blk").count().collect()
        n = {(r._lo, r._hi, r._blk): r["count"] for r in sizes}
        compared.append(sum(n[lo, hi, lo] * n[lo, hi, hi] / (2 if lo == hi else 1) for lo, hi in {k[:2] for k in n}))
        return found

    monkeypatch.setattr(correlation, "_near_blocks", counted)
    frame, rows = made_up(spark)
    expected = frame.corr().abs()
    found = correlation.pairwise_correlation(rows, ["g"], "key", threshold=0.9, block_size=16).collect()
    pairs = {(r.key_a, r.key_b) for r in found}
    assert pairs == {(a, b) for a in frame for b in frame if a < b and expected.loc[a, b] > 0.9} and len(found) == len(pairs) > 500
    assert compared[0] < 0.4 * 241 * 240 / 2
    first = correlation.pairwise_correlation(rows, ["g"], "key", threshold=0.9, earliest=True, block_size=16)
    assert {r.key_b: r.a for r in first.groupBy("key_b").agg({"key_a": "min"}).toDF("key_b", "a").collect()} == {b: min(a for a, c in pairs if c == b) for _, b in pairs}


def test_whole_series_are_sent_only_to_blocks_with_a_partner(spark, monkeypatch):
    sent = []
    near = correlation._near_blocks

    def counted(*args):
        found = near(*args)
        sent.append(found.count())
        return found

    monkeypatch.setattr(correlation, "_near_blocks", counted)
    series = np.random.default_rng(3).normal(size=(100, 200))
    series[:, 150] = series[:, 20] + 0.1 * series[:, 150]
    rows = pd.DataFrame(series, columns=[f"S{i:03d}" for i in range(200)]).reset_index(names="t").melt("t", var_name="key", value_name="value")
    found = correlation.pairwise_correlation(spark.createDataFrame(rows.assign(g=1)), ["g"], "key", threshold=0.9, block_size=16).collect()
    assert [(r.key_a, r.key_b, r.n) for r in found] == [("S020", "S150", 100)]
    assert sent[0] <= 200


def test_pruning_sends_many_alike_series_to_few_blocks(spark):
    """120 series that all move alike: each later one needs its earliest partner, not all of them."""
    common = np.random.default_rng(4).normal(size=50)
    series = common[:, None] + 0.01 * np.random.default_rng(5).normal(size=(50, 120))
    rows = pd.DataFrame(series, columns=[f"S{i:03d}" for i in range(120)]).reset_index(names="t").melt("t", var_name="key", value_name="value")
    pairs = correlation.pairwise_correlation(spark.createDataFrame(rows.assign(g=1)), ["g"], "key", threshold=0.9, earliest=True, block_size=16)
    first = {r.key_b: r.a for r in pairs.groupBy("key_b").agg({"key_a": "min"}).toDF("key_b", "a").collect()}
    assert first == {f"S{i:03d}": "S000" for i in range(1, 120)}
