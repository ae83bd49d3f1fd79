"""Checks for queries that SQL cannot state exactly.

Approximate sketches are held to their error bounds against exact DuckDB
answers; the prepared panel must be the union of the parts that have
statements; the design matrix must be the long feature rows pivoted in name
order; clustering must assign each stock to its nearest centre.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.plans import clustering as clus
from panelcast.plans.panel import PanelInputs
from tests.compare import duck, same
from tests.conftest import data_dir

CURRENT_STOCK_CLOSE = """
WITH versions AS (
    SELECT ticker, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC) AS rn
    FROM daily_bars WHERE asset_type = 'Stocks'
), cur AS (SELECT ticker, date, close FROM versions WHERE rn = 1),
ret AS (
    SELECT ticker, date,
           CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) = 0 THEN NULL
                ELSE close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS ret
    FROM cur
)
SELECT ticker, ret FROM ret WHERE ret IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    got = jobs.approx_return_quantiles(spark, base).toPandas().set_index("ticker")
    exact = duck(base).execute(CURRENT_STOCK_CLOSE).fetchdf()
    groups = dict(tuple(exact.groupby("ticker")["ret"]))
    assert set(got.index) == set(groups)
    accuracy = 10000
    for ticker, row in got.iterrows():
        x = np.sort(groups[ticker].to_numpy())
        n = len(x)
        assert row["n"] == n
        tol = n / accuracy + 1
        for p, col in [(0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = row[col]
            below = int(np.searchsorted(x, v, side="left"))
            upto = int(np.searchsorted(x, v, side="right"))
            assert upto > below, f"{ticker} {col}: {v} is not one of the returns"
            assert below <= p * n + tol and upto >= p * n - tol, (ticker, col, below, upto, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_tickers_close_to_exact(spark, scale):
    base = data_dir(scale)
    got = jobs.approx_active_tickers(spark, base).toPandas().set_index("date")["tickers"]
    exact = duck(base).execute("""
        SELECT date, count(DISTINCT ticker) AS tickers FROM daily_bars
        WHERE asset_type = 'Stocks' AND close IS NOT NULL AND NOT isnan(close)
        GROUP BY date""").fetchdf()
    exact["date"] = pd.to_datetime(exact["date"]).dt.date
    exact = exact.set_index("date")["tickers"]
    assert set(got.index) == set(exact.index)
    for d, e in exact.items():
        assert abs(int(got[d]) - int(e)) <= max(1, math.ceil(0.05 * e)), (d, got[d], e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepared_panel_is_the_union_of_its_parts(spark, scale):
    base = data_dir(scale)
    panel = jobs.prepare_panel(spark, base)
    cols = ["date", "ticker", "metric", "value"]

    stocks = panel.where((F.col("asset_type") == "Stocks") & ~F.col("metric").endswith(" PC"))
    ok, why = same(stocks.select(*cols).toPandas(), jobs.clean_stock_panel(spark, base).toPandas())
    assert ok, why

    returns = panel.where((F.col("asset_type") == "Stocks") & F.col("metric").endswith(" PC"))
    first = jobs.trading_calendar(spark, base).agg(F.min("date")).first()[0]
    at_first = returns.where(F.col("date") == first)
    prices = stocks.where((F.col("date") == first) & (F.col("metric") != "Volume"))
    assert at_first.where("value IS NULL").count() == at_first.count() == prices.count()
    returns = returns.where(F.col("date") > first)
    ok, why = same(returns.select(*cols).toPandas(), jobs.stock_returns(spark, base).toPandas())
    assert ok, why

    target = panel.where(F.col("metric") == "Target").select("date", "value")
    want = jobs.next_day_target(spark, base).where(F.col("target").isNotNull()).select(
        "date", F.col("target").alias("value"))
    ok, why = same(target.toPandas(), want.toPandas())
    assert ok, why

    days = panel.where(F.col("asset_type") == "Calendar").select(
        "date", F.col("value").cast("int").alias("day_of_week"))
    cal = jobs.trading_calendar(spark, base).select("date", "day_of_week")
    ok, why = same(days.toPandas(), cal.toPandas())
    assert ok, why


def test_feature_matrix_is_the_long_rows_in_name_order(spark):
    base = data_dir("sf0.01")
    long = jobs.build_features(spark, base).toPandas()
    matrix = jobs.feature_matrix(spark, base).toPandas().sort_values("t")
    long["name"] = np.where(long["entity"] == "", long["metric"], long["metric"] + " | " + long["entity"])
    cols = long[["metric", "asset_type", "entity"]].drop_duplicates().sort_values(
        ["metric", "asset_type", "entity"])
    order = [m if e == "" else f"{m} | {e}" for m, e in zip(cols["metric"], cols["entity"])]
    wide = long.pivot_table(index="t", columns="name", values="value", aggfunc="first")
    wide = wide.reindex(columns=order)
    assert list(matrix["t"]) == list(wide.index)
    got = np.vstack(matrix["features"].to_numpy())
    assert got.shape == wide.shape
    np.testing.assert_allclose(got, wide.to_numpy(), rtol=1e-12, atol=1e-12)
    labels = jobs.next_day_target(spark, base).toPandas().set_index("date")["label"]
    assert list(matrix["label"].astype(int)) == [int(labels[d]) for d in matrix["date"]]


def test_each_stock_sits_in_its_nearest_cluster(spark):
    inputs = PanelInputs(spark, data_dir("sf0.01"), reuse=True)
    out, model = clus.cluster_tickers(inputs, k=20)
    got = out.toPandas().set_index("ticker")
    vectors = clus.return_vectors(inputs).select("ticker", vector_to_array("features").alias("x")).toPandas()
    kept = inputs.stocks.where(F.col("close").isNotNull()).select("ticker").distinct().toPandas()
    assert sorted(got.index) == sorted(kept["ticker"])
    centres = np.array([np.asarray(c) for c in model.clusterCenters()])
    for ticker, x in zip(vectors["ticker"], vectors["x"]):
        d = np.sqrt(((centres - np.asarray(x)) ** 2).sum(axis=1))
        row = got.loc[ticker]
        assert math.isclose(row["distance"], d[int(row["cluster"])], rel_tol=1e-9, abs_tol=1e-12)
        assert d[int(row["cluster"])] <= d.min() + 1e-9

    reps = clus.cluster_representatives(out).toPandas().set_index("cluster")
    flat = got.reset_index().sort_values(["cluster", "distance", "ticker"])
    want = flat.groupby("cluster").head(1).set_index("cluster")
    assert sorted(reps.index) == sorted(want.index)
    for c in want.index:
        assert reps.loc[c, "ticker"] == want.loc[c, "ticker"]
