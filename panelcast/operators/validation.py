"""Time-ordered splits and the scoring of predictions and logged runs.

Splits are described by positions on the trading calendar: a handful of
scalars (the number of usable dates) decides every boundary, and the rows are
generated with ``range`` and joined to the calendar, never collected.

Scores are grouped aggregates over prediction rows. Exact repeats are removed
first with ``dropDuplicates`` on the columns that identify a prediction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import nan_to_null, ratio3, round3
from panelcast.operators.joins import bounded_side

PREDICTION_KEY = ["run_id", "stage", "fold", "role", "t"]
GROUP = ["run_id", "stage", "fold", "role"]


# ---------------------------------------------------------------- splits


def test_rows(n: int, test_size: float = 0.2) -> int:
    return int(math.ceil(test_size * n))


def usable_dates(calendar: DataFrame, n_dates: int) -> DataFrame:
    """Trading dates except the last (it has no next-day target)."""
    return calendar.where(F.col("t") < n_dates - 1).select("date", "t")


def chronological_split(calendar: DataFrame, n_dates: int, test_size: float = 0.2) -> DataFrame:
    n = max(n_dates - 1, 0)
    cut = n - test_rows(n, test_size)
    return usable_dates(calendar, n_dates).select(
        "date", "t", F.when(F.col("t") < cut, F.lit("train")).otherwise(F.lit("test")).alias("role"))


def fold_bounds(n_train: int, k: int) -> list[tuple[int, int, int]]:
    """Expanding folds: ``(train_rows, valid_first, valid_last)`` for each fold."""
    if k < 2:
        raise ValueError("k must be at least 2")
    s = n_train // (k + 1)
    if s < 1:
        raise ValueError(f"too few rows ({n_train}) for {k} folds")
    out = []
    for j in range(k):
        start = n_train - (k - j) * s
        out.append((start, start, start + s - 1))
    return out


def expanding_folds(spark: SparkSession, n_train: int, k: int = 5) -> DataFrame:
    rows = [(j, *b) for j, b in enumerate(fold_bounds(n_train, k))]
    return spark.createDataFrame(rows, "fold int, train_rows long, valid_first long, valid_last long")


def window_starts(n: int, window: int, horizon: int) -> list[int]:
    """Walk-forward window starts ``i`` in ``range(window, n - horizon, horizon)``."""
    if horizon > window:
        raise ValueError("horizon must not exceed the window")
    if window < 1 or horizon < 1:
        raise ValueError("window and horizon must be positive")
    return list(range(window, n - horizon, horizon))


def rolling_windows(calendar: DataFrame, n_dates: int, window: int = 200, horizon: int = 40,
                    test_size: float = 0.2) -> DataFrame:
    spark = calendar.sparkSession
    n = max(n_dates - 1, 0)
    n_train = n - test_rows(n, test_size)
    starts = window_starts(n, window, horizon)
    w = spark.createDataFrame([(i,) for i in starts], "window_start long")
    cal = bounded_side(calendar.select("t", "date"))

    def at(name: str) -> DataFrame:
        return cal.select(F.col("t").alias(f"_{name}"), F.col("date").alias(name))

    spans = w.select("window_start",
                     (F.col("window_start") - window).alias("_train_first"),
                     (F.col("window_start") - 1).alias("_train_last"),
                     F.col("window_start").alias("_test_first"),
                     (F.col("window_start") + horizon - 1).alias("_test_last"))
    for name in ("train_first", "train_last", "test_first", "test_last"):
        spans = spans.join(at(name), f"_{name}", "left")
    return spans.select("window_start", "train_first", "train_last", "test_first", "test_last",
                        F.when(F.col("window_start") <= n_train, F.lit("train"))
                        .otherwise(F.lit("test")).alias("segment"))


# ---------------------------------------------------------------- predictions


def distinct_predictions(pred: DataFrame) -> DataFrame:
    return pred.dropDuplicates(PREDICTION_KEY)


def direction_accuracy(pred: DataFrame) -> DataFrame:
    p = distinct_predictions(pred)
    return p.groupBy(*GROUP).agg(
        F.count("*").cast("long").alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("prediction") > 0).cast("double")).alias("up_share"))


def _confusion_aggs() -> list[Column]:
    lab, pr = F.col("label"), F.col("prediction")
    return [F.count_if((lab == 0) & (pr == 0)).cast("long").alias("true_down"),
            F.count_if((lab == 1) & (pr == 1)).cast("long").alias("true_up"),
            F.count_if((lab == 1) & (pr == 0)).cast("long").alias("negative_down"),
            F.count_if((lab == 0) & (pr == 1)).cast("long").alias("negative_up")]


def confusion_matrix(pred: DataFrame) -> DataFrame:
    p = distinct_predictions(pred).where((F.col("stage") == "holdout") & (F.col("role") == "test"))
    return p.groupBy("run_id").agg(*_confusion_aggs())


def holdout_report(pred: DataFrame) -> DataFrame:
    p = distinct_predictions(pred).where(F.col("stage") == "holdout")
    lab, pr = F.col("label"), F.col("prediction")
    is_test = F.col("role") == "test"
    g = p.groupBy("run_id").agg(
        F.count_if(is_test).alias("n"),
        F.count_if(is_test & (lab == pr)).alias("hit"),
        F.count_if(is_test & (pr == 1)).alias("p1"),
        F.count_if(is_test & (lab == 1)).alias("l1"),
        F.count_if(is_test & (lab == 0)).alias("l0"),
        F.count_if(is_test & (pr == 0)).alias("p0"),
        F.count_if(is_test & (lab == 1) & (pr == 1)).alias("tp"),
        F.count_if(is_test & (lab == 0) & (pr == 0)).alias("tn"),
        F.count_distinct(F.when(F.col("role") == "train", F.col("t"))).alias("train_rows"),
        F.count_distinct(F.when(is_test, F.col("t"))).alias("test_rows"))
    return g.where(F.col("n") > 0).select(
        "run_id",
        ratio3("hit", "n").alias("accuracy"),
        ratio3("p1", "n").alias("pred_up_rate"),
        ratio3("l1", "n").alias("up_rate"),
        ratio3("l0", "n").alias("down_rate"),
        ratio3("tp", "p1").alias("up_precision"),
        ratio3("tp", "l1").alias("up_recall"),
        ratio3("tn", "p0").alias("down_precision"),
        ratio3("tn", "l0").alias("down_recall"),
        F.col("train_rows").cast("long").alias("train_rows"),
        F.col("test_rows").cast("long").alias("test_rows"))


def _ratio0(n: Column, d: Column) -> Column:
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def cv_summary(pred: DataFrame) -> DataFrame:
    p = distinct_predictions(pred).where(F.col("stage") == "cv")
    lab, pr = F.col("label"), F.col("prediction")
    tr, va = F.col("role") == "train", F.col("role") == "validation"
    folds = p.groupBy("run_id", "fold").agg(
        F.count_if(tr).alias("n_tr"), F.count_if(tr & (lab == pr)).alias("hit_tr"),
        F.count_if(va).alias("n_va"), F.count_if(va & (lab == pr)).alias("hit_va"),
        F.count_if(va & (pr == 1)).alias("p1"), F.count_if(va & (lab == 1)).alias("l1"),
        F.count_if(va & (lab == 1) & (pr == 1)).alias("tp"))
    folds = folds.select(
        "run_id", "fold",
        _ratio0(F.col("hit_tr"), F.col("n_tr")).alias("acc_tr"),
        _ratio0(F.col("hit_va"), F.col("n_va")).alias("acc_va"),
        _ratio0(F.col("tp"), F.col("p1")).alias("prec"),
        _ratio0(F.col("tp"), F.col("l1")).alias("rec"))
    g = folds.groupBy("run_id").agg(
        F.count("*").cast("long").alias("folds"),
        F.avg("acc_tr").alias("a_tr"), F.stddev_pop("acc_tr").alias("s_tr"),
        F.avg("acc_va").alias("a_va"), F.stddev_pop("acc_va").alias("s_va"),
        F.avg("prec").alias("prec"), F.avg("rec").alias("rec"))
    return g.select("run_id", "folds",
                    round3("a_tr").alias("train_avg_accuracy"), round3("s_tr").alias("train_std_accuracy"),
                    round3("a_va").alias("validation_avg_accuracy"),
                    round3("s_va").alias("validation_std_accuracy"),
                    round3("prec").alias("validation_avg_precision"),
                    round3("rec").alias("validation_avg_recall"))


def balanced_accuracy(pred: DataFrame) -> DataFrame:
    p = distinct_predictions(pred)
    per_label = p.groupBy(*GROUP, "label").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("recall"))
    return per_label.groupBy(*GROUP).agg(F.avg("recall").alias("value"))


def balanced_weights(pred: DataFrame) -> DataFrame:
    """Weight ``n / (2 * count)`` per label within each training set."""
    p = distinct_predictions(pred).where(F.col("role") == "train")
    per = p.groupBy("run_id", "stage", "fold", "label").agg(F.count("*").alias("count"))
    w = Window.partitionBy("run_id", "stage", "fold")
    return per.select("run_id", "stage", "fold", "label",
                      F.sum("count").over(w).cast("long").alias("n"),
                      F.col("count").cast("long").alias("count"),
                      (F.sum("count").over(w) / (F.lit(2.0) * F.col("count"))).alias("weight"))


def backtest_summary(pred: DataFrame) -> DataFrame:
    """Walk-forward accuracy averaged over windows in the training segment
    (start at or before the hold-out training size) and the test segment."""
    p = distinct_predictions(pred)
    n_train = (p.where((F.col("stage") == "holdout") & (F.col("role") == "train"))
               .groupBy("run_id").agg(F.count_distinct("t").alias("n_train")))
    windows = (p.where(F.col("stage") == "backtest")
               .groupBy("run_id", "fold")
               .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")))
    seg = F.when(F.col("fold") <= F.coalesce(F.col("n_train"), F.lit(0)), F.lit("train")) \
        .otherwise(F.lit("test"))
    g = (windows.join(n_train, "run_id", "left").withColumn("segment", seg)
         .groupBy("run_id", "segment")
         .agg(F.count("*").cast("long").alias("windows"),
              F.avg("acc").alias("a"), F.stddev_pop("acc").alias("s")))
    return g.select("run_id", "segment", "windows", round3("a").alias("avg_accuracy"),
                    round3("s").alias("std_accuracy"))


# ---------------------------------------------------------------- run log


def distinct_runs(run_log: DataFrame) -> DataFrame:
    return run_log.dropDuplicates(["run_id"])


def utility_expr(acc: Column, up: Column, down: Column, v_std: Column, v_avg: Column,
                 m_std: Column, m_avg: Column, w: Column) -> Column:
    """``(acc + up + down - 1.5) - (v_std / v_avg + 3 m_std / m_avg) / w``, to 3
    decimals; NULL if an input is NULL or a divisor is 0."""
    penalty = F.try_divide(F.try_divide(v_std, v_avg) + F.lit(3.0) * F.try_divide(m_std, m_avg), w)
    return round3((acc + up + down - F.lit(1.5)) - penalty)


def run_scores(run_log: DataFrame) -> DataFrame:
    """Recomputed hold-out ratios and utility for each distinct run."""
    r = distinct_runs(run_log)
    td, tu = F.col("test_true_down"), F.col("test_true_up")
    nd, nu = F.col("test_negative_down"), F.col("test_negative_up")
    acc = ratio3(td + tu, td + tu + nd + nu)
    up = ratio3(tu, tu + nd)
    down = ratio3(td, td + nu)
    util = utility_expr(acc, up, down, nan_to_null("validation_std_accuracy"),
                        nan_to_null("validation_avg_accuracy"), nan_to_null("mwfv_test_std_accuracy"),
                        nan_to_null("mwfv_test_avg_accuracy"), nan_to_null("w"))
    return r.select("*", acc.alias("_accuracy"), up.alias("_up_recall"),
                    down.alias("_down_recall"), util.alias("_utility"))


def utility_score(run_log: DataFrame) -> DataFrame:
    return run_scores(run_log).select(
        "run_id", F.col("_accuracy").alias("accuracy"), F.col("_up_recall").alias("up_recall"),
        F.col("_down_recall").alias("down_recall"), F.col("_utility").alias("utility"))


def latest_per_config(run_log: DataFrame) -> DataFrame:
    """The latest run (greatest ``time_ran``, then smallest ``run_id``) of each
    model and setting; runs without a setting are ignored."""
    s = run_scores(run_log).where(F.col("config_id").isNotNull())
    w = Window.partitionBy("model_name", "config_id").orderBy(F.col("time_ran").desc(), "run_id")
    return s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_config(run_log: DataFrame) -> DataFrame:
    s = latest_per_config(run_log).where(F.col("_utility").isNotNull())
    w = Window.partitionBy("model_name").orderBy(F.col("_utility").desc(), "config_id")
    return (s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("model_name", "config_id", F.col("_utility").alias("utility")))


SEARCH_STAGES = ("lag_period", "lookback_period", "corr_threshold")


def score_curve(run_log: DataFrame, grid: DataFrame, stage: str = "lookback_period") -> DataFrame:
    if stage not in SEARCH_STAGES:
        raise ValueError(f"stage must be one of {SEARCH_STAGES}")
    g = grid.where(F.col("stage") == stage)
    if stage == "lag_period":
        setting = F.array_join(F.col("lag_period").cast("array<string>"), ", ")
        order = F.array_max("lag_period")
    else:
        setting = F.col(stage).cast("string")
        order = F.col(stage)
    g = bounded_side(g.select("config_id", setting.alias("setting"), order.alias("_order")))
    s = latest_per_config(run_log).join(g, "config_id")
    w = Window.partitionBy("model_name").orderBy("_order", "config_id")
    return s.select("model_name", "config_id", "setting",
                    F.row_number().over(w).cast("int").alias("rank"),
                    "train_avg_accuracy", "validation_avg_accuracy", "mwfv_test_avg_accuracy")


def run_log_current(run_log: DataFrame) -> DataFrame:
    return distinct_runs(run_log)


def pending_configs(run_log: DataFrame, grid: DataFrame) -> DataFrame:
    """Settings of the grid each logged model has not run yet.

    The grid is a fixed, size-checked table, so the model-by-setting product
    is as small as the grid times the number of model classes.
    """
    models = run_log.select("model_name").distinct()
    todo = models.crossJoin(bounded_side(grid.select("config_id")))
    done = run_log.where(F.col("config_id").isNotNull()).select("model_name", "config_id").distinct()
    return todo.join(done, ["model_name", "config_id"], "left_anti")


# ---------------------------------------------------------------- feature names


def feature_names(grid: DataFrame) -> DataFrame:
    """Per setting, the sorted feature names and their design-matrix positions."""
    lags = F.array_distinct(F.col("lag_period"))
    lb = F.col("lookback_period")
    lag_names = F.flatten(F.transform(lags, lambda k: F.array(
        F.concat(F.lit("Close PC Lag "), k.cast("string")),
        F.concat(F.lit("Open PC Lag "), k.cast("string")))))
    lb_s = lb.cast("string")
    lookback = F.when(lb > 0, F.array(
        *[F.concat(F.lit(f"{m} VOL "), lb_s) for m in ("Close", "Open")],
        *[F.concat(F.lit(f"{m} Z-Score "), lb_s) for m in ("Close", "Open")],
        *[F.concat(F.lit(f"Channel Position {m} "), lb_s) for m in ("Close", "Open")],
    )).otherwise(F.array().cast("array<string>"))
    always = F.array(*[F.lit(n) for n in BASE_FEATURES])
    names = F.array_distinct(F.concat(lag_names, lookback, always))
    ex = grid.select("config_id", F.explode(names).alias("name"))
    w = Window.partitionBy("config_id").orderBy("name")
    return ex.select("config_id", "name", (F.row_number().over(w) - 1).cast("int").alias("pos"))


# Feature metrics every setting produces, besides its lags and lookback family.
BASE_FEATURES = ["Volume", "Close PC", "High PC", "Low PC", "Open Forward Lag",
                 "Open PC Forward Lag", "Day of Week"]
