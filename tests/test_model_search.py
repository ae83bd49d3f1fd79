"""Parameter searches on a made-up design matrix with a planted signal."""

import datetime as dt
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from panelcast.plans import evaluation as ev
from panelcast.plans.selector import LassoSelector


def planted(spark, n=90):
    turn = random.Random(11)
    rows = []
    for t in range(n):
        x = [turn.gauss(0, 1) for _ in range(4)]
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(t), t, Vectors.dense(x), float(x[2] > 0)))
    return spark.createDataFrame(rows, ["date", "t", "features", "label"]).coalesce(1).cache()


def test_any_estimator_can_be_backtested(spark):
    model = GBTClassifier(maxIter=2, maxDepth=2, seed=1)
    plan = [s for s in ev.split_plan(90, 0.2, 2, 40, 20) if s[0] == "backtest"]
    found = ev.predictions(planted(spark), model, 7, 90, plan).collect()
    assert sorted(r.t for r in found) == list(range(40, 80)) and {(r.run_id, r.role) for r in found} == {(7, "test")}
    assert sum(r.label == r.prediction for r in found) > 34
    recipe = ev.as_recipe(Pipeline(stages=[model]))
    assert recipe.name == "GBTClassifier" and "maxIter=2" in recipe.params_text()


def test_selection_is_a_pipeline_stage_that_can_be_saved(spark, tmp_path):
    rows = planted(spark)
    pipeline = Pipeline(stages=[LassoSelector(C=0.1), GBTClassifier(featuresCol="selected", maxIter=2, maxDepth=2, seed=1)])
    pipeline.save(str(tmp_path / "pipeline"))
    fitted = Pipeline.load(str(tmp_path / "pipeline")).fit(rows)
    assert fitted.stages[0].getIndices() == [2]
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    before, after = (m.transform(rows).select("t", "selected", "probability", "prediction").orderBy("t").collect() for m in (fitted, loaded))
    assert before == after and sum(r.prediction == r2.label for r, r2 in zip(before, rows.orderBy("t").collect())) > 80
