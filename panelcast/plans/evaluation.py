"""Time-ordered evaluation of a classifier recipe on a design matrix.

Every split is a range of design-matrix positions ``t``: the hold-out split
(last fifth), expanding cross-validation folds inside the training part, and
walk-forward backtest windows. Each split refits the whole recipe on its own
training rows. L1 logistic models of all splits are fitted together, and so are
those that select a forest's features. Other fits are Spark jobs of their own,
submitted concurrently from a small thread pool.

All predictions land in one table with the schema of the ``predictions``
table (``run_id, stage, fold, role, date, t, label, prediction``); the
reports (hold-out ratios, cross-validation summary, backtest summary,
utility) are then ordinary grouped aggregates over it.
"""

from __future__ import annotations

import datetime as _dt
import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import validation as val
from panelcast.plans.joint_fits import batches, label_splits, split_coefficients
from panelcast.plans.models import LassoForest, LogisticL1, as_recipe, lasso_mask
from panelcast.session import materialize
from panelcast.sources.tables import RUN_LOG_SCHEMA

PRED_COLS = ["run_id", "stage", "fold", "role", "date", "t", "label", "prediction"]
# Fewest and most fits in flight at once. A fit on the design matrix keeps
# only a few cores busy per iteration, so a larger cluster takes more
# concurrent fits; the upper bound keeps the driver's job threads modest.
MIN_FIT_THREADS = 8
MAX_FIT_THREADS = 64


def rows_between(matrix: DataFrame, lo: int, hi: int) -> DataFrame:
    return matrix.where((F.col("t") >= lo) & (F.col("t") < hi))


def fit_threads() -> int:
    """Concurrent fits for the active session: one per core, within bounds."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    cores = spark.sparkContext.defaultParallelism if spark is not None else MIN_FIT_THREADS
    return max(MIN_FIT_THREADS, min(MAX_FIT_THREADS, cores))


def run_parallel(tasks, threads: int | None = None) -> list:
    """Run callables concurrently (each submits its own Spark jobs)."""
    if not tasks:
        return []
    threads = threads or fit_threads()
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda f: f(), tasks))


def _predict(fitted, df: DataFrame, run_id: int, stage: str, fold: int, role: str) -> DataFrame:
    out = fitted.transform(df)
    return out.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(stage).alias("stage"),
                      F.lit(fold).cast("int").alias("fold"), F.lit(role).alias("role"), "date", "t",
                      F.col("label").cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"))


def split_sizes(n: int, test_size: float = 0.2) -> tuple[int, int]:
    n_test = val.test_rows(n, test_size)
    return n - n_test, n_test


def split_plan(n: int, test_size: float, cv_folds: int, window: int, horizon: int) -> list[tuple]:
    """``(stage, fold, train_lo, train_hi, [(role, lo, hi), ...])`` for every fit."""
    n_train, _ = split_sizes(n, test_size)
    plan = [("holdout", 0, 0, n_train, [("train", 0, n_train), ("test", n_train, n)])]
    for j, (tr, vf, vl) in enumerate(val.fold_bounds(n_train, cv_folds)):
        plan.append(("cv", j, 0, tr, [("train", 0, tr), ("validation", vf, vl + 1)]))
    for i in val.window_starts(n, window, horizon):
        plan.append(("backtest", i, i - window, i, [("test", i, i + horizon)]))
    return plan


def evaluate(matrix: DataFrame, recipe, run_id: int, n: int, test_size: float = 0.2,
             cv_folds: int = 5, window: int = 200, horizon: int = 40) -> DataFrame:
    """Refit ``recipe`` for the hold-out split, each fold and each window.
    Returns the materialised predictions."""
    return predictions(matrix, recipe, run_id, n, split_plan(n, test_size, cv_folds, window, horizon))


def predictions(matrix: DataFrame, recipe, run_id: int, n: int, plan: list[tuple]) -> DataFrame:
    """Predictions of ``recipe``, refitted for each step of a :func:`split_plan`.
    An MLlib estimator may take the place of the recipe."""
    recipe = as_recipe(recipe)
    return _fit_all(matrix, [(recipe, run_id, *step) for step in plan])


def _fit_all(matrix: DataFrame, fits: list[tuple]) -> DataFrame:
    """Materialised predictions of fits, each a recipe, a run id and a step of a plan."""
    if all(isinstance(fit[0], LogisticL1) for fit in fits):
        return materialize(_union(run_parallel([lambda b=b: label_splits(matrix, b) for b in batches(matrix, fits)])))
    # Forests of different depths share the feature selection of their training rows.
    chosen = {(fit[0].C_select, *fit[4:6]): (fit[0].selector(), *fit[1:]) for fit in fits if isinstance(fit[0], LassoForest)}
    parts = run_parallel([lambda b=b: split_coefficients(matrix, b) for b in batches(matrix, list(chosen.values()))]) if chosen else []
    kept = dict(zip(chosen, (lasso_mask(row) for part in parts for row in part)))

    def job(fit):
        recipe, run_id, stage, fold, lo, hi, roles = fit
        train = rows_between(matrix, lo, hi)
        fitted = recipe.fit(train, kept[recipe.C_select, lo, hi]) if isinstance(recipe, LassoForest) else recipe.fit(train)
        parts = [_predict(fitted, rows_between(matrix, a, b), run_id, stage, fold, role)
                 for role, a, b in roles]
        # Materialise here so the model is applied inside this thread's jobs.
        return materialize(_union(parts))

    return materialize(_union(run_parallel([lambda f=f: job(f) for f in fits])))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cv_scores(matrix: DataFrame, make, grid: list[dict], n_train: int, folds: int = 5,
              scoring: str = "accuracy") -> DataFrame:
    """Mean and population std of the validation score over expanding folds
    for every parameter combination: ``combo, params, mean_score, std_score``."""
    bounds = val.fold_bounds(n_train, folds)
    recipes = [as_recipe(make(**g)) for g in grid]
    preds = _fit_all(matrix, [(recipe, ci, "cv", j, 0, tr, [("validation", vf, vl + 1)])
                              for ci, recipe in enumerate(recipes) for j, (tr, vf, vl) in enumerate(bounds)])
    if scoring == "balanced_accuracy":
        per_fold = val.balanced_accuracy(preds).withColumnRenamed("value", "score")
    else:
        per_fold = val.direction_accuracy(preds).withColumnRenamed("accuracy", "score")
    spark = matrix.sparkSession
    params = spark.createDataFrame([(i, _params_text(g)) for i, g in enumerate(grid)],
                                   "combo long, params string")
    scores = (per_fold.groupBy(F.col("run_id").alias("combo"))
              .agg(F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"),
                   F.count("*").alias("folds")))
    return params.join(scores, "combo").orderBy("combo")


def _params_text(params: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in params.items())


def best_combo(scores: DataFrame) -> int:
    """Highest mean score, the first combination on a tie (one row to the driver)."""
    row = scores.orderBy(F.desc_nulls_last("mean_score"), "combo").first()
    return int(row["combo"])


def expand_grid(**values) -> list[dict]:
    keys = list(values)
    return [dict(zip(keys, combo)) for combo in itertools.product(*[values[k] for k in keys])]


def run_record(preds: DataFrame, recipe, setting, run_id: int, n_cols: int, w: float = 4.0) -> DataFrame:
    """One run-log row from the predictions of a run, with its utility score."""
    spark = preds.sparkSession
    hold = val.holdout_report(preds)
    conf = val.confusion_matrix(preds)
    cv = val.cv_summary(preds)
    bt = val.backtest_summary(preds)
    bt_tr = bt.where(F.col("segment") == "train").select(
        "run_id", F.col("avg_accuracy").alias("mwfv_train_avg_accuracy"),
        F.col("std_accuracy").alias("mwfv_train_std_accuracy"))
    bt_te = bt.where(F.col("segment") == "test").select(
        "run_id", F.col("avg_accuracy").alias("mwfv_test_avg_accuracy"),
        F.col("std_accuracy").alias("mwfv_test_std_accuracy"))
    now = _dt.datetime.now().replace(microsecond=0)
    meta = spark.createDataFrame(
        [(run_id, setting.config_id, recipe.name, recipe.label_text, now, float(w), recipe.params_text(),
          setting.lag_text, setting.lookback, setting.sector, float(setting.corr_threshold),
          setting.corr_level, n_cols)],
        "run_id long, config_id long, model_name string, label string, time_ran timestamp_ntz, "
        "w double, parameters string, lag_period string, lookback_period long, sector boolean, "
        "corr_threshold double, corr_level long, n_cols long")
    rec = (meta.join(hold, "run_id", "left").join(conf, "run_id", "left").join(cv, "run_id", "left")
           .join(bt_tr, "run_id", "left").join(bt_te, "run_id", "left"))
    rec = rec.select(
        "run_id", "config_id", "model_name", "label", "time_ran",
        "train_avg_accuracy", "train_std_accuracy", "validation_avg_accuracy", "validation_std_accuracy",
        "validation_avg_precision", "validation_avg_recall",
        F.col("true_down").alias("test_true_down"), F.col("true_up").alias("test_true_up"),
        F.col("negative_down").alias("test_negative_down"), F.col("negative_up").alias("test_negative_up"),
        "train_rows", F.col("n_cols").alias("train_cols"), "test_rows", F.col("n_cols").alias("test_cols"),
        "w", "parameters", "mwfv_train_avg_accuracy", "mwfv_train_std_accuracy",
        "mwfv_test_avg_accuracy", "mwfv_test_std_accuracy",
        "lag_period", "lookback_period", "sector", "corr_threshold", "corr_level")
    return scored_records(val.run_scores(rec))


def scored_records(scored: DataFrame) -> DataFrame:
    """Run-log rows with the scores that :func:`validation.run_scores` adds."""
    return scored.select(*RUN_LOG_SCHEMA.fieldNames(), F.col("_accuracy").alias("accuracy"),
                         F.col("_up_recall").alias("up_recall"), F.col("_down_recall").alias("down_recall"),
                         F.col("_utility").alias("utility"))
