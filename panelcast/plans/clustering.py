"""Clustering stocks by their daily close returns and keeping representatives.

Each stock becomes one vector of daily close returns over the trading dates
(bounded by the number of sessions). MLlib's k-means is fitted from several
seeds concurrently and the fit with the lowest cost is kept. The stock nearest
each centre is found with built-in array expressions and a grouped ``min_by``.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.evaluation import run_parallel
from panelcast.plans.market import close_returns
from panelcast.plans.panel import PanelInputs
from panelcast.session import materialize


def return_vectors(inputs: PanelInputs) -> DataFrame:
    """One row per kept stock: its returns from the second trading date on, a
    zero-divisor gap read as 0."""
    r = close_returns(inputs).where(F.col("t") >= 1)
    packed = r.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("t", "value"))).alias("_p"))
    vals = F.transform(F.col("_p.value"), lambda v: F.coalesce(v, F.lit(0.0)))
    return packed.select("ticker", array_to_vector(vals).alias("features"))


def cluster_tickers(inputs: PanelInputs, k: int = 20, starts: int = 10, seed: int = 0) -> tuple[DataFrame, object]:
    """``(assignments, model)``: the best of ``starts`` k-means fits."""
    vectors = materialize(return_vectors(inputs))
    n = vectors.count()
    if n < k:
        raise ValueError(f"{k} clusters asked for, but only {n} stocks have complete returns")

    def fit(s):
        return KMeans(k=k, seed=seed + s, featuresCol="features", predictionCol="cluster").fit(vectors)

    models = run_parallel([lambda s=s: fit(s) for s in range(starts)])
    best = min(models, key=lambda m: m.summary.trainingCost)
    spark = vectors.sparkSession
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(best.clusterCenters())],
                                    "cluster int, centre array<double>")
    assigned = best.transform(vectors).select("ticker", F.col("cluster").cast("int").alias("cluster"),
                                              vector_to_array("features").alias("_x"))
    sq = F.aggregate(F.zip_with("_x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    out = assigned.join(F.broadcast(centres), "cluster").select(
        "ticker", "cluster", F.sqrt(sq).alias("distance"))
    return out, best


def cluster_representatives(assignments: DataFrame) -> DataFrame:
    """The stock nearest each centre (ties to the smaller ticker)."""
    return assignments.groupBy("cluster").agg(
        F.min_by(F.struct("ticker", "distance"), F.struct("distance", "ticker")).alias("r")
    ).select("cluster", "r.ticker", "r.distance")


def not_representative(inputs: PanelInputs, k: int = 20) -> DataFrame:
    """Stocks other than the representatives of ``k`` clusters."""
    assigned, _ = cluster_tickers(inputs, k)
    return inputs.stocks.select("ticker").distinct().join(cluster_representatives(assigned), "ticker", "left_anti")
