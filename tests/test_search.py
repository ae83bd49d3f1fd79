"""Search bookkeeping: staged rounds fix the previous winner, and the best
utility is flagged (model evaluation replaced by a made-up score)."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelcast.operators import validation as val
from panelcast.plans import evaluation as ev
from panelcast.plans import runs
from panelcast.sources.sinks import read_run_records
from panelcast.sources.tables import RUN_LOG_SCHEMA


def test_staged_search_fixes_each_winner(spark, monkeypatch):
    seen, families = [], {}

    def fake(inputs, setting, recipe, run_id, family=None, shared=None):
        seen.append(setting)
        families[setting.config_id] = family
        assert recipe.balanced
        # Made-up utility: best lag is [3], best lookback 14, best threshold 0.9.
        score = -abs(max(setting.lags) - 3) - abs(setting.lookback - 14) / 10 - abs(setting.corr_threshold - 0.9)
        return spark.createDataFrame([(int(setting.config_id), float(score))], "config_id long, utility double")

    monkeypatch.setattr(runs, "evaluate_setting", fake)
    grid = spark.createDataFrame(
        [(1, "lag_period", [1], 0, True, 0.95, 2), (2, "lag_period", [3], 0, True, 0.95, 2),
         (3, "lookback_period", [2], 7, True, 0.95, 2), (4, "lookback_period", [2], 14, True, 0.95, 2),
         (5, "corr_threshold", [2], 18, True, 0.8, 2), (6, "corr_threshold", [2], 18, True, 0.9, 2)],
        "config_id long, stage string, lag_period array<int>, lookback_period int, sector boolean, "
        "corr_threshold double, corr_level int")
    out = runs.staged_search(None, grid).where("best").orderBy("config_id").select("config_id", "stage")
    assert [tuple(r) for r in out.collect()] == [(2, "lag_period"), (4, "lookback_period"), (6, "corr_threshold")]
    assert families == {1: "lags", 2: "lags", 3: None, 4: None, 5: None, 6: None}
    by_id = {s.config_id: s for s in seen}
    assert by_id[3].lags == [3] and by_id[4].lags == [3]
    assert by_id[5].lags == [3] and by_id[5].lookback == 14 and by_id[6].lookback == 14


def test_feature_search_flags_one_best(spark, monkeypatch):
    def fake(inputs, setting, recipe, run_id, family=None, shared=None):
        return spark.createDataFrame([(int(setting.config_id), float(setting.lookback))],
                                     "config_id long, utility double")

    monkeypatch.setattr(runs, "evaluate_setting", fake)
    grid = spark.createDataFrame(
        [(1, "lookback_period", [2], 7, True, 0.95, 2), (2, "lookback_period", [2], 14, True, 0.95, 2)],
        "config_id long, stage string, lag_period array<int>, lookback_period int, sector boolean, "
        "corr_threshold double, corr_level int")
    out = runs.feature_search(None, grid)
    assert out.where(F.col("best")).select("config_id").first()[0] == 2


def test_settings_alike_are_evaluated_once(spark, monkeypatch):
    seen = []

    def fake(inputs, setting, recipe, run_id, family=None, shared=None):
        seen.append(setting.config_id)
        return spark.createDataFrame([(run_id, setting.config_id, 0.5)], "run_id long, config_id long, utility double")

    monkeypatch.setattr(runs, "evaluate_setting", fake)
    grid = spark.createDataFrame([(i, "lookback_period", [2], 7, True, 0.95, 2) for i in (1, 2)],
                                 "config_id long, stage string, lag_period array<int>, lookback_period int, "
                                 "sector boolean, corr_threshold double, corr_level int")
    out = runs.feature_search(None, grid).orderBy("config_id").collect()
    assert [(r.run_id, r.config_id, r.best) for r in out] == [(1, 1, True), (2, 2, False)] and len(seen) == 1


def test_a_stopped_search_goes_on_with_the_pending_settings(spark, monkeypatch, tmp_path):
    stopped, seen = [True], []

    def fake(inputs, setting, recipe, run_id, family=None, shared=None):
        if setting.config_id == 3 and stopped[0]:
            raise RuntimeError("stopped")
        seen.append(setting.config_id)
        # Made-up counts: a longer lookback hits more often.
        row = {f.name: None for f in RUN_LOG_SCHEMA.fields} | {
            "run_id": run_id, "config_id": setting.config_id, "model_name": recipe.name, "time_ran": dt.datetime(2024, 1, 1), "w": 4.0,
            "test_true_down": 10 + setting.lookback, "test_true_up": 10 + setting.lookback, "test_negative_down": 5, "test_negative_up": 5,
            "validation_avg_accuracy": 0.5, "validation_std_accuracy": 0.1, "mwfv_test_avg_accuracy": 0.5, "mwfv_test_std_accuracy": 0.1}
        return ev.scored_records(val.run_scores(spark.createDataFrame([tuple(row.values())], RUN_LOG_SCHEMA)))

    monkeypatch.setattr(runs, "evaluate_setting", fake)
    monkeypatch.setattr(runs, "SEARCH_THREADS", 1)
    grid = spark.createDataFrame([(i, "lookback_period", [2], 5 + i, True, 0.95, 2) for i in range(1, 6)],
                                 "config_id long, stage string, lag_period array<int>, lookback_period int, "
                                 "sector boolean, corr_threshold double, corr_level int")
    inputs, log = SimpleNamespace(spark=spark), str(tmp_path / "log")
    with pytest.raises(RuntimeError):
        runs.feature_search(inputs, grid, log_path=log)
    pending = {r.config_id for r in val.pending_configs(read_run_records(spark, log), grid).collect()}
    assert 3 in pending and seen and pending == {1, 2, 3, 4, 5} - set(seen)

    stopped[0] = False
    seen.clear()
    found = runs.feature_search(inputs, grid, log_path=log).orderBy("config_id").collect()
    assert set(seen) == pending
    assert [(r.config_id, r.best) for r in found] == [(i, i == 5) for i in range(1, 6)]
    assert sorted(r.run_id for r in found) == [1, 2, 3, 4, 5]
    seen.clear()
    assert runs.feature_search(inputs, grid, log_path=log).orderBy("config_id").collect() == found and not seen
