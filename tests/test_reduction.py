"""Pruning of stocks that move alike, on made-up bars."""

import datetime as dt

from panelcast import jobs
from panelcast.sources.tables import DAILY_BARS_SCHEMA


def _bars(spark, folder, closes):
    rows = [(k, "Stocks", dt.date(2024, 1, 1 + t), None, None, None, float(v), None, dt.datetime(2024, 1, 1 + t, 22)) for k, x in closes.items() for t, v in enumerate(x)]
    spark.createDataFrame(rows, DAILY_BARS_SCHEMA).write.parquet(f"{folder}/daily_bars.parquet")
    return str(folder)


def test_stocks_are_read_once_for_names_and_returns(spark, tmp_path):
    closes = {"A": [4, 5, 4, 6], "B": [8, 10, 8, 12], "C": [5, 5, 5, 5], "D": [0, 0, 0, 0], "E": [9, 1, 8, 7]}
    found = jobs.prune_correlated_tickers(spark, _bars(spark, tmp_path, closes))
    assert "Scan parquet" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.ticker: (r.kept, r.by) for r in found.collect()} == {"A": (True, None), "B": (False, "A"), "C": (True, None), "D": (True, None), "E": (True, None)}


def test_stocks_without_any_return_stay(spark, tmp_path):
    found = jobs.prune_correlated_tickers(spark, _bars(spark, tmp_path, {"A": [4], "B": [4]}))
    assert sorted(map(tuple, found.collect())) == [("A", True, None), ("B", True, None)]
