"""Index summaries and the distribution of the next-day return.

The index is one ticker with one row per trading date, so these tables are
small. Ranking by date uses a global ``Window.orderBy`` only over the index's
own rows (bounded by the number of sessions); the target distribution reduces
to one row of moments first and fans out from there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import bounded_side


def latest_rows(index: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest index bars, numbered ``rn = 1`` for the latest."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.orderBy(F.col("date").desc())
    return index.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def last_index_bars(index: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` index bars and the largest volume among them."""
    rows = latest_rows(index, n)
    return rows.select("date", "open", "high", "low", "close", "volume",
                       F.max("volume").over(Window.partitionBy(F.lit(1))).alias("max_volume"))


def recent_index_level(index: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` index closes and their mean."""
    rows = latest_rows(index, n)
    return rows.select("date", "close",
                       F.avg("close").over(Window.partitionBy(F.lit(1))).alias("mean_close"))


def recent_index_returns(index: DataFrame, n: int = 101) -> DataFrame:
    """Close-to-close returns within the last ``n`` index bars, NULLs omitted."""
    rows = latest_rows(index, n)
    w = Window.orderBy("date")
    ret = F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1.0)
    return rows.select("date", ret.alias("ret")).where(F.col("ret").isNotNull())


def index_history_episodes(index: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each index close with every episode whose inclusive range holds its date.

    A range join against the fixed, checked-size episode table, broadcast; an
    ongoing episode (no end) runs to the last date, an inverted one holds
    nothing. Dates in no episode keep one row with NULL episode fields.
    """
    ep = bounded_side(episodes.select("episode_id", "name", "start_date", "end_date"))
    cond = ((index["date"] >= ep["start_date"])
            & (ep["end_date"].isNull() | (index["date"] <= ep["end_date"])))
    return (index.select("date", "close").join(ep, cond, "left")
            .select("date", "close", "episode_id", "name"))


def episode_returns(index: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per episode: sessions, first and last close, return and worst drawdown."""
    ep = bounded_side(episodes.select("episode_id", "name", "start_date", "end_date"))
    closes = index.where(F.col("close").isNotNull()).select("date", "close")
    cond = ((closes["date"] >= ep["start_date"])
            & (ep["end_date"].isNull() | (closes["date"] <= ep["end_date"])))
    inside = closes.join(ep.select("episode_id", "start_date", "end_date"), cond)
    w = (Window.partitionBy("episode_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    dd = inside.withColumn("_dd", F.try_divide(F.col("close"), F.max("close").over(w)) - F.lit(1.0))
    stats = dd.groupBy("episode_id").agg(
        F.count("*").alias("sessions"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.min("_dd").alias("max_drawdown"))
    # One row per episode of the checked-size episode table.
    return (episodes.select("episode_id", "name").join(F.broadcast(stats), "episode_id", "left")
            .select("episode_id", "name", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    "first_close", "last_close",
                    (F.try_divide(F.col("last_close"), F.col("first_close")) - F.lit(1.0)).alias("ret"),
                    "max_drawdown"))


def target_moments(target: DataFrame) -> DataFrame:
    """One row: count, mean, sample std, min and max of the non-NULL target."""
    t = target.where(F.col("target").isNotNull())
    return t.agg(F.count("target").alias("n"), F.avg("target").alias("mean"),
                 F.stddev_samp("target").alias("std"),
                 F.min("target").alias("min"), F.max("target").alias("max"))


def return_summary(target: DataFrame) -> DataFrame:
    m = target_moments(target)
    return m.select("n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "max")


def return_histogram(target: DataFrame, bins: int = 500) -> DataFrame:
    """Density histogram with ``bins`` equal-width bins from min to max.

    The bounds are one aggregate row, read as scalars. Values are bucketed
    with ``width_bucket`` (clamped so the maximum falls in the last bin) and
    counted with a grouped aggregate; the bin skeleton comes from ``range``
    so empty bins appear. If all values are equal, bin 1 holds them all and
    the density is NULL.
    """
    spark = target.sparkSession
    t = target.where(F.col("target").isNotNull()).select("target")
    lo, hi, n = t.agg(F.min("target"), F.max("target"), F.count("*")).first()
    if not n:
        return spark.range(0).select(F.lit(1).alias("bin"), F.lit(0.0).alias("lower"),
                                     F.lit(0.0).alias("upper"), F.lit(0).cast("long").alias("count"),
                                     F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins
    if hi == lo:
        bucket = F.lit(1)
    else:
        bucket = F.least(F.width_bucket(F.col("target"), F.lit(lo), F.lit(hi), F.lit(bins)), F.lit(bins))
    counts = t.select(bucket.cast("int").alias("bin")).groupBy("bin").agg(F.count("*").alias("count"))
    skeleton = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    cnt = F.coalesce("count", F.lit(0)).cast("long")
    dens = (cnt.cast("double") / F.lit(n * width)) if width > 0 else F.lit(None).cast("double")
    return (skeleton.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    cnt.alias("count"), dens.alias("density")))


def normal_fit_curve(target: DataFrame, points: int = 250) -> DataFrame:
    """Normal density with the target's mean and sample std at ``points``
    even steps from its minimum to its maximum (moments read as scalars)."""
    spark = target.sparkSession
    n, mean, std, lo, hi = target_moments(target).first()
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    if not n:
        return grid.select("i", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    x = F.lit(lo) + F.col("i") * F.lit((hi - lo) / (points - 1))
    if std is None or std == 0:
        dens = F.lit(None).cast("double")
    else:
        z = (x - F.lit(mean)) / F.lit(std)
        dens = F.exp(-(z * z) / F.lit(2.0)) / F.lit(std * math.sqrt(2.0 * math.pi))
    return grid.select("i", x.alias("x"), dens.alias("density"))


def direction_counts(target: DataFrame) -> DataFrame:
    """Days with the target up, down, and (only if any) exactly zero."""
    t = target.where(F.col("target").isNotNull())
    c = t.agg(F.count_if(F.col("target") > 0).alias("up"),
              F.count_if(F.col("target") < 0).alias("down"),
              F.count_if(F.col("target") == 0).alias("neutral"))
    rows = c.select(F.explode(F.array(
        F.struct(F.lit("up").alias("direction"), F.col("up").alias("days")),
        F.struct(F.lit("down").alias("direction"), F.col("down").alias("days")),
        F.struct(F.lit("neutral").alias("direction"), F.col("neutral").alias("days")),
    )).alias("r")).select("r.direction", F.col("r.days").cast("long").alias("days"))
    return rows.where((F.col("direction") != "neutral") | (F.col("days") > 0))
