"""Features of a lookback window on made-up prices."""

import re

import numpy as np
import pandas as pd

from panelcast.operators import features as feat


def _series(spark):
    turn = np.random.default_rng(6)
    prices = pd.DataFrame(turn.uniform(5, 9, size=(40, 5)), columns=["open", "high", "low", "close", "volume"])
    prices.loc[20:30, ["close", "high", "low"]] = 7.0
    return prices, spark.createDataFrame(prices.assign(t=range(40), date="2024-01-01", ticker="A", asset_type="Stocks"))


def test_each_value_of_a_window_is_computed_once(spark):
    _, df = _series(spark)
    rows = feat.to_long(feat.with_lookback(df, 5), feat.lookback_cells(5, feat.EMA_COLS))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    windows = "".join(x for x in plan.splitlines() if re.search(r"\bWindow \[", x))
    counts = {f: len(re.findall(rf"\b{f}\(", windows)) for f in ("stddev_samp", "max", "min")}
    assert counts["stddev_samp"] == 2 and counts["max"] == 1 and counts["min"] <= 2


def test_cells_equal_those_of_pandas(spark):
    prices, df = _series(spark)
    rows = feat.to_long(feat.with_lookback(df, 5), feat.lookback_cells(5, feat.EMA_COLS), id_cols=("t",)).toPandas()
    found = rows.pivot(index="t", columns="metric", values="value")
    std, mean = prices["close"].rolling(5).std(), prices["close"].ewm(span=5, adjust=False).mean()
    top, bottom = prices["high"].rolling(5).max(), prices["low"].rolling(5).min()
    place = ((prices["close"] - bottom) / (top - bottom)).where(top != bottom, 0.5).where(top.notna())
    assert np.allclose(found["Close VOL 5"], std / mean, atol=1e-7, equal_nan=True)
    assert np.allclose(found["Channel Position Close 5"], place, equal_nan=True) and found.loc[26, "Close Z-Score 5"] == 0


def test_a_lookback_sorts_each_ticker_once(spark):
    _, df = _series(spark)
    rows = feat.to_long(feat.with_lookback(df, 5), feat.lookback_cells(5, feat.EMA_COLS))
    assert len(re.findall(r"\bSort \[", rows._jdf.queryExecution().executedPlan().toString())) == 1


def test_a_window_with_a_gap_is_not_full(spark):
    close = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    df = spark.createDataFrame([("A", t, 1.0, 9.0, 1.0, x) for t, x in enumerate(close)], "ticker string, t long, open double, high double, low double, close double")
    got = feat.with_lookback(df, 5).orderBy("t").select("_whole_close", "_whole_open").collect()
    assert [bool(r[0]) for r in got] == [t >= 7 for t in range(9)]
    assert [bool(r[1]) for r in got] == [t >= 4 for t in range(9)]
