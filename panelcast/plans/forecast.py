"""Forecasting the direction of a session whose result is not known yet.

At a session's open, the features of the date before it are complete: they use
that open, but nothing after it. Everything that is learned (which features stay,
their means and deviations, class weights and the model) comes from earlier
dates with a known result.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.correlation import pairwise_correlation, prune_by_correlation
from panelcast.operators.joins import bounded_side
from panelcast.plans.design import FeatureSetting, matrix_partitions, packed_rows, sector_sums, series_cells
from panelcast.plans.models import LogisticL1
from panelcast.plans.panel import PanelInputs
from panelcast.session import materialize

FORECAST_SETTING = FeatureSetting([2], 18, True, 0.9, 2)
FORECAST_SCHEMA = ("date date, session date, train_rows long, train_cols long, "
                   "probability_up double, prediction int")


def sector_features(inputs: PanelInputs, setting: FeatureSetting) -> DataFrame:
    """Each stock feature averaged per date and sector: ``date, t, metric, sector, value``.

    Stocks are averaged before anything is stored, so the result grows with
    sectors and dates and not with stocks.
    """
    sums = sector_sums(inputs, *series_cells(inputs, setting)).where(F.col("sector").isNotNull() & (F.col("n_values") > 0))
    return sums.select("date", "t", "metric", "sector", (F.col("total") / F.col("n_values")).alias("value"))


def forecast_next_session(inputs: PanelInputs, setting: FeatureSetting = FORECAST_SETTING, recipe=None) -> DataFrame:
    """One row for the last date with complete features: the model's
    ``probability_up`` that the index closes the next session at or above its open.

    There is no row without features, without training dates or if these know only
    one direction.
    """
    spark = inputs.spark
    nothing = spark.createDataFrame([], FORECAST_SCHEMA)
    recipe = recipe or LogisticL1(C=1.0, balanced=True, max_iter=1500, tol=1e-9)
    means = materialize(sector_features(inputs, setting))
    series = means.select("metric", "sector").distinct()
    complete = means.groupBy("date", "t").agg(F.count("*").alias("n")).where(F.col("n") == series.count()).select("date", "t")
    last = complete.agg(F.max("t")).first()[0]
    if last is None:
        return nothing

    known = inputs.target.where(F.col("label").isNotNull()).select("date", F.col("label").cast("double").alias("label"))
    training = materialize(complete.where(F.col("t") < last).join(inputs.date_side(known), "date"))
    train_rows, labels = training.agg(F.count("*"), F.count_distinct("label")).first()
    if labels < 2:
        return nothing
    learned = means.join(inputs.date_side(training.select("t")), "t")
    pairs = pairwise_correlation(learned, ["metric"], "sector", threshold=setting.corr_threshold, earliest=True)
    kept = prune_by_correlation(series, pairs.select("metric", "key_a", "key_b"), ["metric"], "sector").where("kept")
    columns = materialize(kept.select("metric", "sector", F.row_number().over(Window.orderBy("metric", "sector")).alias("pos")))

    rows = packed_rows(means.join(bounded_side(columns), ["metric", "sector"]).join(inputs.date_side(complete.select("t")), "t", "left_semi"))
    n_cols = columns.count()
    matrix = rows.join(inputs.date_side(training.select("t", "label")), "t", "left")
    matrix = materialize(matrix.repartition(matrix_partitions(train_rows, n_cols)))
    fitted = recipe.fit(matrix.where(F.col("label").isNotNull()))
    session = inputs.calendar.select(F.col("date").alias("session"), (F.col("t") - 1).alias("t"))
    chance = vector_to_array("probability")[1]
    return (fitted.transform(matrix.where(F.col("t") == last).drop("label")).join(inputs.date_side(session), "t").select(
        "date", "session", F.lit(train_rows).cast("long").alias("train_rows"), F.lit(n_cols).cast("long").alias("train_cols"),
        chance.alias("probability_up"), (chance > 0.5).cast("int").alias("prediction")))
