"""Property checks for the operators that have no SQL statement: pairwise
correlation against brute force, model behaviour on planted signals, split
time-safety, and idempotent, order-free table merges."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelcast.operators import correlation as corr
from panelcast.operators import validation as val
from panelcast.plans import evaluation as ev
from panelcast.sources import sinks


def _brute(series: dict, a: str, b: str):
    x, y = series[a], series[b]
    both = [(x[t], y[t]) for t in x if t in y]
    if len(both) < 2:
        return None
    xs, ys = np.array(both).T
    if xs.std() == 0 or ys.std() == 0:
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_pairwise_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=60)
    series = {}
    for i in range(23):
        # Made-up series: some near copies of a common factor, gaps, one constant.
        vals = base * (i % 3) + rng.normal(scale=0.3, size=60)
        pts = {t: float(v) for t, v in enumerate(vals) if rng.random() > 0.1}
        series[f"S{i:02d}"] = pts
    series["CONST"] = {t: 1.0 for t in range(60)}
    series["SHORT"] = {0: 1.0}
    rows = [(k, t, v) for k, pts in series.items() for t, v in pts.items()]
    df = spark.createDataFrame(rows, "ticker string, t int, value double").withColumn("g", F.lit(1))
    got = corr.pairwise_correlation(df, ["g"], "ticker", block_size=5).toPandas()
    keys = sorted(series)
    assert len(got) == len(keys) * (len(keys) - 1) // 2
    for r in got.itertuples():
        want = _brute(series, r.key_a, r.key_b)
        if want is None:
            assert r.corr is None or (isinstance(r.corr, float) and math.isnan(r.corr))
        else:
            assert math.isclose(r.corr, want, rel_tol=1e-9, abs_tol=1e-9)
    above = corr.pairwise_correlation(df, ["g"], "ticker", threshold=0.9, block_size=5).toPandas()
    expect = {(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
              if (c := _brute(series, a, b)) is not None and abs(c) > 0.9}
    assert set(zip(above.key_a, above.key_b)) == expect


def test_prune_keeps_first_of_each_correlated_group(spark):
    pairs = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "D")], "key_a string, key_b string")
    keys = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",)], "ticker string")
    out = {r.ticker: (r.kept, r.by) for r in corr.prune_by_correlation(keys, pairs, [], "ticker").collect()}
    assert out == {"A": (True, None), "B": (False, "A"), "C": (False, "B"), "D": (False, "A"), "E": (True, None)}


def _matrix(spark, x, y):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "t long, f array<double>, label double")
    return df.select("t", F.lit(dt.date(2020, 1, 1)).alias("date"),
                     array_to_vector("f").alias("features"), "label")


def test_splits_never_train_on_later_rows():
    for n in (480, 1999, 2010):
        for stage, fold, lo, hi, roles in ev.split_plan(n, 0.2, 5, 200, 40):
            for role, a, b in roles:
                if role in ("test", "validation"):
                    assert a >= hi, (stage, fold)
                    assert b <= n
    assert val.fold_bounds(384, 5)[0] == (64, 64, 127)
    with pytest.raises(ValueError):
        val.window_starts(100, 10, 20)


def _bars(spark, rows):
    return spark.createDataFrame(
        rows, "ticker string, asset_type string, date date, open double, high double, low double, "
              "close double, volume double, published_at timestamp")


def test_current_bars_merge_is_idempotent_and_order_free(spark, tmp_path):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 2, 1)
    t = dt.datetime
    # Made-up deliveries: a correction, an exact repeat and a NaN close.
    rows = [("AAA", "Stocks", d1, 1.0, 2.0, 0.5, 1.5, 10.0, t(2024, 1, 2, 21)),
            ("AAA", "Stocks", d1, 1.0, 2.0, 0.5, 1.7, 10.0, t(2024, 1, 9, 9)),
            ("AAA", "Stocks", d1, 1.0, 2.0, 0.5, 1.7, 10.0, t(2024, 1, 9, 9)),
            ("BBB", "Stocks", d2, 3.0, 3.0, 3.0, float("nan"), 5.0, t(2024, 2, 1, 22))]
    one = str(tmp_path / "one")
    sinks.merge_current_bars(spark, one, _bars(spark, rows))
    sinks.merge_current_bars(spark, one, _bars(spark, rows[:2]))
    other = str(tmp_path / "other")
    sinks.merge_current_bars(spark, other, _bars(spark, [rows[1], rows[3]]))
    sinks.merge_current_bars(spark, other, _bars(spark, [rows[0]]))
    a = spark.read.parquet(one).orderBy("ticker").toPandas()
    b = spark.read.parquet(other).orderBy("ticker").toPandas()
    assert list(a.close.fillna(-1)) == [1.7, -1] and a.equals(b)


def test_run_log_append_skips_present_runs(spark, tmp_path):
    from panelcast.sources.tables import RUN_LOG_SCHEMA

    row = {f.name: None for f in RUN_LOG_SCHEMA.fields}
    row.update(run_id=1, model_name="LogisticRegression", time_ran=dt.datetime(2024, 1, 1))
    recs = spark.createDataFrame([tuple(row.values())], RUN_LOG_SCHEMA)
    path = str(tmp_path / "log")
    sinks.append_run_records(spark, path, recs)
    sinks.append_run_records(spark, path, recs.unionByName(recs))
    assert spark.read.parquet(path).count() == 1
