"""Feature jobs: what settings share, and the order in which series are pruned."""

from panelcast.plans import design
from panelcast.plans.design import FeatureSetting, SharedSums, build_features
from panelcast.plans.panel import PanelInputs
from tests.conftest import data_dir


def test_settings_of_a_search_get_the_features_they_would_get_alone(spark):
    inputs = PanelInputs(spark, data_dir("sf0.001"), reuse=True)
    settings = [FeatureSetting([2], 7, True, 0.9, 2), FeatureSetting([1, 3], 0, True, 0.95, 0), FeatureSetting([2], 14, True, 0.95, 2)]
    shared = SharedSums(inputs, settings)
    for setting in settings:
        alone, together = (sorted(map(tuple, build_features(inputs, setting, shared=s).collect())) for s in (None, shared))
        assert alone and alone == together


def test_the_index_comes_before_stocks_in_pruning(spark):
    # Made-up values: the index and stock A move alike, B does not, and C moves against A.
    values = {"^CMPX": [1, 2, 4, 3], "A": [2, 4, 8, 6], "B": [1, 5, 2, 2], "C": [-1, -2, -4, -3]}
    rows = [(t, "Index" if k == "^CMPX" else "Stocks", k, m, float(v)) for m in ("Open", "Volume") for k, x in values.items() for t, v in enumerate(x) if (m, k) != ("Volume", "^CMPX")]
    left = design._prune(spark.createDataFrame(rows, "t long, asset_type string, ticker string, metric string, value double"), 0.9)
    assert {(r.metric, r.ticker) for r in left.collect()} == {("Open", "^CMPX"), ("Open", "B"), ("Volume", "A"), ("Volume", "B")}
