"""Feature selection by an L1 logistic model, as a stage of an MLlib pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.models import LogisticL1, lasso_mask


class LassoSelectorModel(Model, HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Copies the features at ``indices`` to the output column."""

    indices = Param(Params._dummy(), "indices", "positions of the features that stay", TypeConverters.toListInt)

    def getIndices(self) -> list[int]:
        return self.getOrDefault(self.indices)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), indices=self.getIndices()).transform(dataset)


class LassoSelector(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps features whose coefficient in a class-balanced L1 logistic model is at
    least as large as the mean one; all of them if every coefficient is 0.

    The model learns from scaled features, but the ones that stay are copied as
    they are. A smaller ``C`` keeps fewer features.
    """

    C = Param(Params._dummy(), "C", "inverse strength of the penalty", TypeConverters.toFloat)

    def __init__(self, C: float = 0.01, featuresCol: str = "features", labelCol: str = "label", outputCol: str = "selected"):
        super().__init__()
        self._set(C=C, featuresCol=featuresCol, labelCol=labelCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> LassoSelectorModel:
        train = dataset.select(F.col(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).alias("label"))
        fitted = LogisticL1(C=self.getOrDefault(self.C), balanced=True).fit(train)
        model = LassoSelectorModel()
        return model._set(indices=lasso_mask(fitted.info["coefficients"]), featuresCol=self.getFeaturesCol(), outputCol=self.getOutputCol())
