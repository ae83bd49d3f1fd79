"""Feed quality reports and approximate distribution summaries.

These read the raw deliveries. Where a report needs distinct rows, it groups by
all columns first (one shuffle spread over every column, so a ticker that floods
the feed, like the index's intraday snapshots, is still spread across tasks),
then rolls the counts up to the ticker with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import nan_to_null
from panelcast.operators.bars import PRICE_COLS


def _is_missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per asset type and ticker: rows, repeats, dates, superseded deliveries,
    NULL or NaN fields, empty rows, non-positive prices and the date range."""
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    nulls = sum((_is_missing(c).cast("int") for c in PRICE_COLS), F.lit(0))
    empty = F.lit(True)
    for c in PRICE_COLS:
        empty = empty & _is_missing(c)
    nonpos = F.lit(False)
    for c in ("open", "high", "low", "close"):
        nonpos = nonpos | F.coalesce(F.col(c) <= 0, F.lit(False))
    per_date = distinct.groupBy("asset_type", "ticker", "date").agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("published_at").alias("versions"),
        F.sum(nulls).alias("null_fields"),
        F.count_if(empty).alias("empty_rows"),
        F.count_if(nonpos).alias("nonpositive"))
    out = per_date.groupBy("asset_type", "ticker").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("_distinct"),
        F.count("*").alias("dates"),
        F.sum("versions").alias("_versions"),
        F.sum("null_fields").alias("null_fields"),
        F.sum("empty_rows").alias("empty_rows"),
        F.sum("nonpositive").alias("nonpositive"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return out.select(
        "asset_type", "ticker", F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeats"),
        F.col("dates").cast("long").alias("dates"),
        (F.col("_versions") - F.col("dates")).cast("long").alias("superseded"),
        F.col("null_fields").cast("long").alias("null_fields"),
        F.col("empty_rows").cast("long").alias("empty_rows"),
        F.col("nonpositive").cast("long").alias("nonpositive"),
        "first_date", "last_date")


def late_corrections(raw: DataFrame) -> DataFrame:
    """Stock bars delivered in two or more versions: first and final close,
    number of versions, hours between them and the close change."""
    stocks = raw.where(F.col("asset_type") == "Stocks").select(
        "ticker", "date", "published_at", nan_to_null("close").alias("close"))
    g = stocks.groupBy("ticker", "date").agg(
        F.count_distinct("published_at").alias("versions"),
        F.min_by("close", "published_at").alias("first_close"),
        F.max_by("close", "published_at").alias("final_close"),
        F.min("published_at").alias("_first"),
        F.max("published_at").alias("_last"))
    delay = (F.unix_micros(F.col("_last")) - F.unix_micros(F.col("_first"))).cast("double") / F.lit(3.6e9)
    return (g.where(F.col("versions") >= 2)
            .select("ticker", "date", F.col("versions").cast("long").alias("versions"),
                    "first_close", "final_close", delay.alias("delay_hours"),
                    (F.try_divide(F.col("final_close"), F.col("first_close")) - F.lit(1.0))
                    .alias("close_change")))


def bar_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return of each stock against its own previous bar."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return (bars.where(F.col("asset_type") == "Stocks")
            .select("ticker", "date", (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("ret"))
            .where(F.col("ret").isNotNull()))


def approx_return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% points of each stock's returns.

    ``percentile_approx`` keeps a mergeable sketch per ticker, so the map side
    sends one sketch per task and ticker; its rank error is at most ``n /
    accuracy``.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    q = F.percentile_approx("ret", probs, accuracy)
    g = bar_returns(bars).groupBy("ticker").agg(F.count("*").alias("n"), q.alias("q"))
    names = ["q01", "q25", "q50", "q75", "q99"]
    return g.select("ticker", F.col("n").cast("long").alias("n"),
                    *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_tickers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stocks with a non-NULL close per date (HyperLogLog++)."""
    rows = raw.where((F.col("asset_type") == "Stocks") & nan_to_null("close").isNotNull())
    return rows.groupBy("date").agg(F.approx_count_distinct("ticker", rsd).cast("long").alias("tickers"))
