"""Aligning stock series on the trading calendar and applying the gap rule.

A series is one ``(ticker, metric)`` over all trading dates. A value is missing
where the ticker has no bar on a trading date or the field is NULL. A series
with exactly one missing value, not on the first trading date, takes the value
of the previous trading date; every other series with a gap is dropped whole.
The rule is per metric, so a ticker may keep ``Close`` and lose ``Volume``.

The dense ``ticker x date`` grid is never built: gaps are found from the
distance between consecutive calendar positions of a ticker's bars, and only
the (at most one) filled row per ticker is inserted. All windows partition by
ticker, and a ticker holds at most one row per trading date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.bars import METRIC_OF, PRICE_COLS
from panelcast.operators.joins import bounded_side


def _stock_rows(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    stocks = bars.where(F.col("asset_type") == "Stocks")
    return stocks.join(bounded_side(calendar.select("date", "t")), "date")


def series_gap_stats(bars: DataFrame, calendar: DataFrame, n_dates: int) -> DataFrame:
    """Per stock ticker and metric: ``missing`` trading dates and the position
    ``first_missing_t`` of the earliest one (NULL when none).

    Every stock ticker with at least one bar is listed, even if none of its
    bars falls on a trading date.
    """
    rows = _stock_rows(bars, calendar)
    w = Window.partitionBy("ticker").orderBy("t")
    gap_start = F.lag("t").over(w) + 1
    rows = rows.select(
        "ticker", "t", *PRICE_COLS,
        F.when(F.col("t") - F.lag("t").over(w) > 1, gap_start).alias("_gap_t"),
    )
    aggs = [F.min("t").alias("_first_t"), F.max("t").alias("_last_t"),
            F.min("_gap_t").alias("_min_gap_t")]
    for c in PRICE_COLS:
        aggs.append(F.count(c).alias(f"_n_{c}"))
        aggs.append(F.min(F.when(F.col(c).isNull(), F.col("t"))).alias(f"_null_t_{c}"))
    per_ticker = rows.groupBy("ticker").agg(*aggs)
    tickers = bars.where(F.col("asset_type") == "Stocks").select("ticker").distinct()
    stats = tickers.join(per_ticker, "ticker", "left")
    last = F.lit(n_dates - 1)
    structural = F.least(
        F.when(F.col("_first_t") > 0, F.lit(0)),
        F.col("_min_gap_t"),
        F.when(F.col("_last_t") < last, F.col("_last_t") + 1),
    )
    out = []
    for c in PRICE_COLS:
        missing = (F.lit(n_dates) - F.coalesce(F.col(f"_n_{c}"), F.lit(0))).cast("long")
        first = F.when(F.col("_first_t").isNull(), F.when(F.lit(n_dates) > 0, F.lit(0)))
        first = F.coalesce(first, F.least(structural, F.col(f"_null_t_{c}")))
        out.append(F.struct(F.lit(METRIC_OF[c]).alias("metric"), missing.alias("missing"),
                            F.when(missing > 0, first).cast("long").alias("first_missing_t")))
    return (stats.select("ticker", F.explode(F.array(*out)).alias("s"))
            .select("ticker", "s.metric", "s.missing", "s.first_missing_t"))


def stock_missing_counts(bars: DataFrame, calendar: DataFrame, n_dates: int) -> DataFrame:
    """Per stock series: trading dates on which the value is absent or NULL, and
    the earliest such date."""
    stats = series_gap_stats(bars, calendar, n_dates)
    cal = bounded_side(calendar.select(F.col("t").alias("first_missing_t"),
                                       F.col("date").alias("first_missing")))
    return (stats.join(cal, "first_missing_t", "left")
            .select("ticker", "metric", "missing", "first_missing"))


def dropped_series(bars: DataFrame, calendar: DataFrame, n_dates: int) -> DataFrame:
    """Stock series the gap rule drops: two or more gaps, or a lone gap on the
    first trading date."""
    stats = series_gap_stats(bars, calendar, n_dates)
    return (stats.where((F.col("missing") >= 2)
                        | ((F.col("missing") == 1) & (F.col("first_missing_t") == 0)))
            .select("ticker", "metric", "missing",
                    F.when(F.col("missing") >= 2, F.lit("gaps"))
                    .otherwise(F.lit("first_date")).alias("reason")))


def clean_stock_wide(bars: DataFrame, calendar: DataFrame, n_dates: int, cols: list[str] = PRICE_COLS) -> DataFrame:
    """Cleaned stock panel, one row per ticker and trading date.

    Columns ``ticker, date, t`` and the five values, or those in ``cols``. A value column is NULL on
    every row of a series that the gap rule drops, and complete (no NULL) for a
    kept series; the single allowed gap is filled from the previous trading
    date. Tickers with no kept series have no rows.
    """
    rows = _stock_rows(bars, calendar)
    n = F.lit(n_dates)
    w = Window.partitionBy("ticker").orderBy("t")
    # In the order of the other window, so that rows are sorted once.
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sel = ["ticker", "t", *cols,
           F.lag("t").over(w).alias("_pt"),
           F.max("t").over(w_all).alias("_last_t")]
    for c in cols:
        sel.append(F.count(c).over(w_all).alias(f"_n_{c}"))
        sel.append(F.max(F.when((F.col("t") == 0) & F.col(c).isNotNull(), 1).otherwise(0))
                   .over(w_all).alias(f"_z_{c}"))
        sel.append(F.lag(c).over(w).alias(f"_p_{c}"))
    rows = rows.select(*sel)
    kept = {c: (F.col(f"_n_{c}") == n) | ((F.col(f"_n_{c}") == n - 1) & (F.col(f"_z_{c}") == 1))
            for c in cols}
    this_row = F.struct(F.col("t").alias("t"),
                        *[F.when(kept[c], F.coalesce(F.col(c), F.col(f"_p_{c}"))).alias(c)
                          for c in cols])
    fill_before = F.when(
        F.col("t") - F.col("_pt") == 2,
        F.struct((F.col("t") - 1).alias("t"),
                 *[F.when(kept[c], F.col(f"_p_{c}")).alias(c) for c in cols]))
    fill_after = F.when(
        (F.col("t") == F.col("_last_t")) & (F.col("t") == n - 2),
        F.struct((F.col("t") + 1).alias("t"),
                 *[F.when(kept[c], F.col(c)).alias(c) for c in cols]))
    out = (rows.select("ticker", F.explode(F.array_compact(
        F.array(fill_before, this_row, fill_after))).alias("r"))
        .select("ticker", "r.*")
        .where(F.coalesce(*[F.col(c) for c in cols]).isNotNull()))
    cal = bounded_side(calendar.select("t", "date"))
    return out.join(cal, "t").select("ticker", "date", "t", *cols)


def wide_to_long(wide: DataFrame, id_cols: list[str], value_cols: dict[str, str]) -> DataFrame:
    """Unpivot value columns into ``(metric, value)`` rows, skipping NULLs."""
    pairs = [F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
             for col, name in value_cols.items()]
    return (wide.select(*id_cols, F.explode(F.array(*pairs)).alias("kv"))
            .select(*id_cols, "kv.metric", "kv.value")
            .where(F.col("value").isNotNull()))
