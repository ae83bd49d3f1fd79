"""The forecast of the next session, and the panel that feature jobs can read."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.plans import forecast
from panelcast.plans.panel import PanelInputs, StoredPanel, write_prepared_panel
from panelcast.sources.tables import DAILY_BARS_SCHEMA
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def made(spark, folder, tmp_path_factory):
    table = str(tmp_path_factory.mktemp("forecast") / "forecasts")
    return table, jobs.forecast_next_session(spark, folder, table).collect()


def least_loss(x, y, weights):
    """Coefficients and intercept that minimise weighted log loss plus absolute coefficients, by plain proximal steps."""
    x = np.column_stack([x, np.ones(len(x))])
    now, step = np.zeros(x.shape[1]), 4 / np.linalg.norm(x * np.sqrt(weights)[:, None], 2) ** 2
    ahead, speed = now, 1.0
    for _ in range(30_000):
        moved = ahead - step * (x.T @ (weights * (1 / (1 + np.exp(-x @ ahead)) - y)))
        new = np.append(np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step, 0), moved[-1])
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        now, ahead, speed = new, new + (speed - 1) / faster * (new - now), faster
    return now


def test_forecast_matches_a_plain_solution(spark, folder, made):
    _, (row,) = made
    inputs = PanelInputs(spark, folder, reuse=True)
    means = forecast.sector_features(inputs, forecast.FORECAST_SETTING).toPandas()
    wide = means.pivot(index="date", columns=["metric", "sector"], values="value").sort_index(axis=1).dropna()
    label = inputs.target.where("label IS NOT NULL").toPandas().set_index("date")["label"]
    train = wide[wide.index < wide.index[-1]]
    train = train[train.index.isin(label.index)]
    keep = []
    for metric in train.columns.levels[0]:
        found = train[metric].corr().abs().to_numpy()
        keep += [(metric, s) for i, s in enumerate(train[metric].columns) if not (found[i, :i] > 0.9).any()]
    x, y = train[keep].to_numpy(), label[train.index].to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1
    weights = len(y) / (2 * np.bincount(y)[y])
    solution = least_loss((x - mean) / std, y, weights)
    chance = 1 / (1 + np.exp(-((wide[keep].iloc[-1].to_numpy() - mean) / std @ solution[:-1] + solution[-1])))
    calendar = [r.date for r in inputs.calendar.orderBy("date").collect()]
    assert (row.date, row.session) == (wide.index[-1], calendar[calendar.index(row.date) + 1])
    assert (row.train_rows, row.train_cols) == x.shape
    assert row.probability_up == pytest.approx(chance, abs=0.01) and row.prediction == (row.probability_up > 0.5)


def with_bars(spark, folder, path, change):
    """A copy of the tables in which ``change`` altered the bars."""
    change(spark.read.schema(DAILY_BARS_SCHEMA).parquet(f"{folder}/daily_bars.parquet")).write.parquet(f"{path}/daily_bars.parquet")
    spark.read.parquet(f"{folder}/sector_lookup.parquet").write.parquet(f"{path}/sector_lookup.parquet")
    return str(path)


def test_the_result_of_the_session_does_not_matter(spark, folder, made, tmp_path):
    table, before = made
    # Made-up result: the index falls to half its open during the session that is forecast.
    fallen = (F.col("ticker") == "^CMPX") & (F.col("date") == F.lit(before[0].session))
    other = with_bars(spark, folder, tmp_path, lambda bars: bars.withColumn("close", F.when(fallen, F.col("open") / 2).otherwise(F.col("close"))))
    assert jobs.forecast_next_session(spark, other, table).collect() == before
    assert spark.read.parquet(table).collect() == before


def test_no_forecast_without_features_or_with_one_direction(spark, folder, tmp_path):
    none = with_bars(spark, folder, tmp_path / "none", lambda bars: bars.limit(0))
    assert jobs.forecast_next_session(spark, none).count() == 0
    up = F.when(F.col("ticker") == "^CMPX", F.col("open") + 1).otherwise(F.col("close"))
    rising = with_bars(spark, folder, tmp_path / "up", lambda bars: bars.withColumn("close", up))
    assert jobs.forecast_next_session(spark, rising).count() == 0


def test_a_stored_panel_gives_the_frames_that_it_was_made_from(spark, folder, tmp_path):
    inputs = PanelInputs(spark, folder, reuse=True)
    write_prepared_panel(inputs, str(tmp_path / "out"))
    stored = StoredPanel(spark, folder, str(tmp_path / "out"), reuse=True)
    for frame in ("calendar", "stocks", "series"):
        columns = sorted(getattr(inputs, frame).columns)
        assert sorted(map(repr, getattr(stored, frame).select(columns).collect())) == sorted(map(repr, getattr(inputs, frame).select(columns).collect()))
    known = inputs.target.where("target IS NOT NULL")
    assert sorted(stored.target.select(known.columns).collect()) == sorted(known.collect())


def test_features_hold_only_stocks_of_the_reduced_panel(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    stocks = {r.ticker for r in jobs.reduce_panel(spark, folder, out, threshold=0.5).where("asset_type = 'Stocks'").select("ticker").distinct().collect()}
    left = {r.ticker for r in spark.read.parquet(f"{out}/dropped_stocks").collect()}
    grid = spark.read.parquet(f"{folder}/search_grid.parquet").where("NOT sector").select("config_id").first()
    if grid is None:
        inputs = StoredPanel(spark, folder, out, reuse=True)
        found = {r.ticker for r in inputs.stocks.select("ticker").distinct().collect()}
    else:
        found = {r.entity for r in jobs.build_features(spark, folder, grid.config_id, out).where("asset_type = 'Stocks'").select("entity").distinct().collect()}
    assert left and stocks and not left & stocks and found and found <= stocks


def test_one_stock_of_each_cluster_may_stay(spark, folder):
    kept = jobs.reduce_panel(spark, folder, clusters=3).where("asset_type = 'Stocks'").select("ticker").distinct()
    assert kept.count() == 3
