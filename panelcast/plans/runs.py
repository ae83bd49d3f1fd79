"""Model runs and feature searches.

A run builds the design matrix for one feature setting, tunes the model's
parameters on expanding folds of the training part, refits, backtests on
walk-forward windows, reports hold-out and cross-validation scores, and
returns one run-log record with its utility score. A search repeats the
evaluation for each setting of the grid and picks the best utility.
"""

from __future__ import annotations

import threading
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import validation as val
from panelcast.plans import evaluation as ev
from panelcast.plans.design import FeatureSetting, SharedSums, build_features, feature_matrix, settings_from_grid
from panelcast.plans.models import LassoForest, LogisticL1, RbfSvm, as_recipe, lasso_mask
from panelcast.plans.panel import PanelInputs
from panelcast.session import materialize
from panelcast.sources.sinks import append_run_records, next_run_id, read_run_records

# Feature settings of the three entry jobs: (lags, lookback, sector, threshold, corr_level).
LOGISTIC_SETTING = FeatureSetting([2], 18, True, 0.9, 2)
FOREST_SETTING = FeatureSetting([1, 2, 3, 4], 28, True, 0.95, 2)
SVM_SETTING = FeatureSetting([2], 25, True, 0.95, 2)

# Parameter grids searched by the entry jobs.
LOGISTIC_CS = [0.05, 0.1, 1, 10]
FOREST_GRID = ev.expand_grid(C_select=[0.001, 0.01, 0.1, 1], max_depth=[2, 3, 5, 10])
SVM_GRID = ev.expand_grid(C=[0.1, 1, 10], gamma=["scale", "auto", 0.01, 0.1, 1])

WINDOW, HORIZON, TEST_SIZE, UTILITY_W = 200, 40, 0.2, 4.0


class Design:
    """The design matrix of one setting, with its size and column index."""

    def __init__(self, inputs: PanelInputs, setting: FeatureSetting, family: str | None = None, shared: SharedSums | None = None):
        self.setting = setting
        self.long = build_features(inputs, setting, family, shared)
        self.matrix, self.index = feature_matrix(inputs, self.long)
        self.n = self.matrix.count()
        self.n_cols = self.index.count()
        self.n_train, self.n_test = ev.split_sizes(self.n, TEST_SIZE)

    def train(self) -> DataFrame:
        return ev.rows_between(self.matrix, 0, self.n_train)


def logistic_cv_path(design: Design, cs=LOGISTIC_CS, folds: int = 5) -> DataFrame:
    """Mean expanding-fold accuracy of balanced L1 logistic models per C."""
    grid = [{"C": float(c)} for c in cs]
    scores = ev.cv_scores(design.matrix, lambda C: LogisticL1(C=C, balanced=True), grid,
                          design.n_train, folds, "accuracy")
    best = ev.best_combo(scores)
    return scores.select(F.col("combo").cast("int").alias("combo"),
                         F.element_at(F.split(F.col("params"), "="), 2).cast("double").alias("C"),
                         "mean_score", "std_score", F.col("folds").cast("long").alias("folds"),
                         (F.col("combo") == best).alias("best"))


def grid_search(design: Design, make, grid: list[dict], scoring: str = "accuracy",
                folds: int = 5) -> tuple[DataFrame, dict]:
    """Scores of every combination on expanding folds and the best one."""
    scores = ev.cv_scores(design.matrix, make, grid, design.n_train, folds, scoring)
    best = ev.best_combo(scores)
    w = Window.orderBy(F.desc_nulls_last("mean_score"), "combo")
    table = scores.select(F.col("combo").cast("int").alias("combo"), "params", "mean_score", "std_score",
                          F.row_number().over(w).cast("int").alias("rank"),
                          (F.col("combo") == best).alias("best"))
    return table, grid[best]


def _run(inputs, design: Design, recipe, run_id: int, cv_folds: int) -> DataFrame:
    preds = ev.evaluate(design.matrix, recipe, run_id, design.n, TEST_SIZE, cv_folds, WINDOW, HORIZON)
    return ev.run_record(preds, recipe, design.setting, run_id, design.n_cols, UTILITY_W)


def run_logistic(inputs: PanelInputs, run_id: int = 1) -> DataFrame:
    design = Design(inputs, LOGISTIC_SETTING)
    path = logistic_cv_path(design)
    c = path.where("best").first()["C"]
    return _run(inputs, design, LogisticL1(C=float(c)), run_id, cv_folds=10)


def run_forest(inputs: PanelInputs, run_id: int = 1, search_trees: int = 500,
               final_trees: int = 500) -> DataFrame:
    design = Design(inputs, FOREST_SETTING)
    _, best = grid_search(design, lambda C_select, max_depth: LassoForest(C_select, max_depth, search_trees),
                          FOREST_GRID)
    recipe = LassoForest(best["C_select"], best["max_depth"], final_trees)
    return _run(inputs, design, recipe, run_id, cv_folds=5)


def run_svm(inputs: PanelInputs, run_id: int = 1) -> DataFrame:
    design = Design(inputs, SVM_SETTING)
    _, best = grid_search(design, lambda C, gamma: RbfSvm(C=C, gamma=gamma), SVM_GRID, "balanced_accuracy")
    return _run(inputs, design, RbfSvm(**best), run_id, cv_folds=5)


def rolling_backtest(design: Design, recipe, run_id: int = 1) -> DataFrame:
    """Per walk-forward window: refit on the window, accuracy on its horizon."""
    plan = [step for step in ev.split_plan(design.n, TEST_SIZE, 5, WINDOW, HORIZON) if step[0] == "backtest"]
    preds = ev.predictions(design.matrix, recipe, run_id, design.n, plan)
    acc = val.direction_accuracy(preds)
    up = preds.groupBy("fold").agg(F.avg(F.col("label").cast("double")).alias("up_rate"))
    seg = F.when(F.col("fold") <= design.n_train, F.lit("train")).otherwise(F.lit("test"))
    return (acc.join(up, "fold")
            .select(F.col("fold").cast("long").alias("window_start"), seg.alias("segment"),
                    F.col("rows").alias("test_rows"), "accuracy",
                    F.col("up_share").alias("pred_up_rate"), "up_rate"))


def _named(design: Design, values: np.ndarray, value_name: str, positions=None) -> DataFrame:
    spark = design.matrix.sparkSession
    positions = list(range(len(values))) if positions is None else positions
    rows = [(int(p), float(v)) for p, v in zip(positions, values)]
    df = spark.createDataFrame(rows, f"pos int, {value_name} double")
    return df.join(design.index.select("pos", "name"), "pos")


def tree_importances(design: Design, recipe: LassoForest) -> DataFrame:
    fitted = recipe.fit(design.train())
    imp = _named(design, fitted.info["importances"], "importance", fitted.info["selected"])
    w = Window.orderBy(F.desc("importance"), "pos")
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), F.col("name").alias("feature"),
                      "importance")


def coef_importances(design: Design, recipe: LogisticL1) -> DataFrame:
    fitted = recipe.fit(design.train())
    coefs = _named(design, fitted.info["coefficients"], "coefficient")
    w = Window.orderBy(F.desc(F.abs("coefficient")), "pos")
    return coefs.select(F.row_number().over(w).cast("int").alias("rank"), F.col("name").alias("feature"),
                        "coefficient", F.abs("coefficient").alias("importance"))


def lasso_select(design: Design, C: float = 0.01) -> DataFrame:
    fitted = LogisticL1(C=C, balanced=True).fit(design.train())
    coefs = fitted.info["coefficients"]
    keep = set(lasso_mask(coefs))
    df = _named(design, coefs, "coefficient")
    kept = F.col("pos").isin(sorted(keep)) if keep else F.lit(False)
    return df.select("pos", F.col("name").alias("feature"), "coefficient",
                     F.abs("coefficient").alias("magnitude"), kept.alias("kept"))


# ---------------------------------------------------------------- feature search


def evaluate_setting(inputs: PanelInputs, setting: FeatureSetting, recipe, run_id: int,
                     family: str | None = None, shared: SharedSums | None = None) -> DataFrame:
    design = Design(inputs, setting, family, shared)
    preds = ev.evaluate(design.matrix, recipe, run_id, design.n, TEST_SIZE, 5, WINDOW, HORIZON)
    return ev.run_record(preds, recipe, setting, run_id, design.n_cols, UTILITY_W)


def feature_search(inputs: PanelInputs, grid: DataFrame, recipe=None, log_path: str | None = None) -> DataFrame:
    """Evaluate every setting of the grid; the best utility is flagged.

    With the run log at ``log_path``, each setting is logged when it is done, and
    a search that was stopped goes on with the settings that the log lacks
    (:func:`validation.pending_configs`).
    """
    recipe = as_recipe(recipe or LogisticL1(C=1.0, balanced=True))
    return _flag_best(_search_round(inputs, settings_from_grid(grid), recipe, None, log_path))


SEARCH_THREADS = 4
# Settings finish on several threads; one at a time takes run ids and appends.
_LOGGING = threading.Lock()


def _search_round(inputs: PanelInputs, settings: list[FeatureSetting], recipe, family: str | None,
                  log_path: str | None) -> DataFrame:
    """Records of all settings. Those that the log has are read from it."""
    if not log_path:
        return _evaluate_all(inputs, settings, recipe, family)
    log = read_run_records(inputs.spark, log_path)
    done = set() if log is None else {r[0] for r in log.where(F.col("model_name") == recipe.name).select("config_id").distinct().collect()}
    pending = [s for s in settings if s.config_id not in done]
    if pending:
        _evaluate_all(inputs, pending, recipe, family, log_path)
    ours = (F.col("model_name") == recipe.name) & F.col("config_id").isin([s.config_id for s in settings])
    return ev.scored_records(val.latest_per_config(read_run_records(inputs.spark, log_path).where(ours)))


def _log(records: list[DataFrame], log_path: str) -> None:
    with _LOGGING:
        spark = records[0].sparkSession
        first = next_run_id(spark, log_path)
        append_run_records(spark, log_path, ev._union([r.withColumn("run_id", F.lit(first + i)) for i, r in enumerate(records)]))


def _evaluate_all(inputs: PanelInputs, settings: list[FeatureSetting], recipe, family: str | None = None,
                  log_path: str | None = None) -> DataFrame:
    """Evaluate settings concurrently (each submits its own Spark jobs), and log
    each one that is done. Settings that differ in their id alone share one evaluation."""
    alike: dict[str, list[FeatureSetting]] = {}
    for s in settings:
        alike.setdefault(repr(replace(s, config_id=None)), []).append(s)
    shared = SharedSums(inputs, settings, family)

    def task(group: list[FeatureSetting]) -> list[DataFrame]:
        record = materialize(evaluate_setting(inputs, group[0], recipe, group[0].config_id, family, shared))
        ids = [c for c in ("run_id", "config_id") if c in record.columns]
        records = [record.withColumns({c: F.lit(s.config_id).cast("long") for c in ids}) for s in group]
        if log_path:
            _log(records, log_path)
        return records

    done = ev.run_parallel([lambda g=g: task(g) for g in alike.values()], SEARCH_THREADS)
    return ev._union([record for records in done for record in records])


def _flag_best(records: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc_nulls_last("utility"), "config_id")
    ranked = records.withColumn("_rank", F.row_number().over(w))
    return ranked.withColumn("best", F.col("_rank") == 1).drop("_rank")


def staged_search(inputs: PanelInputs, grid: DataFrame, recipe=None, log_path: str | None = None) -> DataFrame:
    """Lags, then lookback, then threshold; each round fixes the last winner.
    The first round builds lag features alone. With ``log_path``, a log that only
    this search writes, it goes on where it was stopped."""
    recipe = as_recipe(recipe or LogisticL1(C=1.0, balanced=True))
    settings = settings_from_grid(grid)
    stages = [r["stage"] for r in grid.orderBy("config_id").select("stage").collect()]
    winner: FeatureSetting | None = None
    out = []
    for stage in ("lag_period", "lookback_period", "corr_threshold"):
        round_settings = [s for s, st in zip(settings, stages) if st == stage]
        if winner is not None:
            if stage == "lookback_period":
                round_settings = [replace(s, lags=list(winner.lags)) for s in round_settings]
            else:
                round_settings = [replace(s, lags=list(winner.lags), lookback=winner.lookback)
                                  for s in round_settings]
        if not round_settings:
            continue
        scored = _flag_best(_search_round(inputs, round_settings, recipe, "lags" if stage == "lag_period" else None, log_path).withColumn("stage", F.lit(stage)))
        out.append(scored)
        best = scored.where("best").select("config_id").first()
        if best is not None:
            winner = next(s for s in round_settings if s.config_id == best["config_id"])
    return ev._union(out)
