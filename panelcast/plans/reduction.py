"""Reducing the universe: correlation matrices and correlation pruning.

Returns come from the clean panel; correlation runs through the blocked
pairwise operator, so the number of stocks can grow without any task holding
more than two blocks of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import correlation as corr
from panelcast.operators import features as feat
from panelcast.operators.sector import attach_sector
from panelcast.plans.market import close_returns
from panelcast.plans.panel import PanelInputs

SECTOR_PRUNE_METRICS = ["Close PC", "High PC", "Low PC", "Open PC", "Volume"]


def correlated_stock_pairs(inputs: PanelInputs, threshold: float = 0.95) -> DataFrame:
    ret = close_returns(inputs).withColumn("_g", F.lit("Close PC"))
    pairs = corr.pairwise_correlation(ret, ["_g"], "ticker", threshold=threshold)
    return pairs.select(F.col("key_a").alias("ticker_a"), F.col("key_b").alias("ticker_b"), "corr", "n")


def prune_correlated_tickers(inputs: PanelInputs, threshold: float = 0.95) -> DataFrame:
    # Stocks are cleaned once: the stored series name all stocks, those without a return too.
    series = corr.stored_series(close_returns(inputs, first=True).withColumn("_g", F.lit("Close PC")), ["_g"], "ticker")
    pairs = corr.correlated_series(series, ["_g"], threshold=threshold, earliest=True)
    return corr.prune_by_correlation(series.select(F.col("_key").alias("ticker")), pairs, [], "ticker")


def sector_return_series(inputs: PanelInputs) -> DataFrame:
    ret = close_returns(inputs).where(F.col("value").isNotNull())
    return (attach_sector(ret, inputs.sectors)
            .groupBy("sector", "date", "t").agg(F.avg("value").alias("value")))


def sector_correlation(inputs: PanelInputs) -> DataFrame:
    s = sector_return_series(inputs).withColumn("_g", F.lit(1))
    pairs = corr.pairwise_correlation(s, ["_g"], "sector", diagonal=True)
    return corr.full_matrix(pairs, ["_g"]).select(
        F.col("key_a").alias("sector_a"), F.col("key_b").alias("sector_b"), "corr")


def intra_sector_correlation(inputs: PanelInputs, sector: str = "Technology") -> DataFrame:
    members = inputs.sectors.where(F.col("sector") == sector).select("ticker")
    ret = close_returns(inputs).join(members, "ticker", "left_semi").withColumn("_g", F.lit(1))
    pairs = corr.pairwise_correlation(ret, ["_g"], "ticker", diagonal=True)
    return corr.full_matrix(pairs, ["_g"]).select(
        F.col("key_a").alias("ticker_a"), F.col("key_b").alias("ticker_b"), "corr")


def sector_feature_series(inputs: PanelInputs, metrics: list[str]) -> DataFrame:
    """Per metric, sector and date: plain mean over member stocks."""
    df = feat.with_returns(inputs.stocks.withColumn("asset_type", F.lit("Stocks")))
    cells = {f"{m} PC": feat.present(F.col(f"_hp_{c}"), F.col(f"_pc_{c}"))
             for c, m in feat.PRICE_METRICS.items()}
    cells["Volume"] = feat.present(F.col("volume").isNotNull(), F.col("volume"))
    cells = {k: v for k, v in cells.items() if k in metrics}
    long = feat.to_long(df, cells, id_cols=("date", "t", "ticker"))
    return (attach_sector(long.where(F.col("value").isNotNull()), inputs.sectors)
            .groupBy("metric", "sector", "date", "t").agg(F.avg("value").alias("value")))


def prune_correlated_sector_features(inputs: PanelInputs, threshold: float = 0.9,
                                     metrics: list[str] | None = None) -> DataFrame:
    series = sector_feature_series(inputs, metrics or SECTOR_PRUNE_METRICS)
    keys = series.select("metric", "sector").distinct()
    pairs = corr.pairwise_correlation(series, ["metric"], "sector", threshold=threshold, earliest=True)
    return corr.prune_by_correlation(keys, pairs.select("metric", "key_a", "key_b"), ["metric"], "sector") \
        .select("metric", "sector", "kept")
