"""Prices as they were known on the evening of a session.

Corrections arrive up to weeks after a session. A backtest that reads the final
bars uses them too early; these returns use only what had been delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import nan_to_null, safe_pct_change


def closes_by_day(raw: DataFrame) -> DataFrame:
    """Per stock and date: ``versions``, the latest close at the end of each day
    (UTC) on which some were delivered, in order, and the ``final`` close.

    A ticker's rows lie in one partition, so steps by ticker need no further shuffle.
    """
    seen = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(86_400_000_000)).cast("int"))
    stocks = raw.where((F.col("asset_type") == "Stocks") & F.col("date").isNotNull())
    rows = stocks.select("ticker", "date", "published_at", seen.alias("seen"), nan_to_null("close").alias("close"))
    days = rows.groupBy("ticker", "date", "seen").agg(F.max_by("close", "published_at").alias("close"))
    dates = days.groupBy("ticker", "date").agg(F.sort_array(F.collect_list(F.struct("seen", "close"))).alias("versions"), F.max_by("close", "seen").alias("final"))
    # After the versions are collected: a task then holds either these or the sorted rows of its tickers, not both.
    return dates.repartition("ticker")


def _as_of(versions: str, day: str) -> Column:
    """The close that was known at the end of ``day``, NULL if none was."""
    return F.try_element_at(F.filter(versions, lambda v: v["seen"] <= F.col(day)), F.lit(-1))["close"]


def point_in_time_returns(raw: DataFrame) -> DataFrame:
    """Daily close returns as known that evening (``known_return``), and the return
    between the same two dates in the final data (``final_return``).

    The previous date is the latest earlier one whose close was known that evening.
    Nearly always that is the date before: it is, if its close was known on its own
    evening and never withdrawn. Such a settled date also ends the search for all
    later ones, so each of the few other dates meets only those since the last
    settled one. Only what this search needs is shuffled for it.
    """
    days = closes_by_day(raw)
    settled = _as_of("versions", "date").isNotNull() & F.forall("versions", lambda v: (v["seen"] <= F.col("date")) | v["close"].isNotNull())
    by_date = Window.partitionBy("ticker").orderBy("date")
    days = days.withColumn("settled", settled.cast("int")).select(
        "*", F.coalesce(F.sum("settled").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("stretch"),
        *[F.lag(c).over(by_date).alias(f"before_{c}") for c in ("date", "versions", "final", "settled")],
        F.lead(F.coalesce("settled", F.lit(0))).over(by_date).alias("next_settled"))

    today = days.withColumn("known", _as_of("versions", "date")).where(F.col("known").isNotNull())
    at_once = F.coalesce(F.col("before_settled") == 1, F.col("before_date").isNull())
    beside = today.where(at_once).select("ticker", "date", "known", "final", F.col("before_date").alias("previous_date"),
                                         _as_of("before_versions", "date").alias("_known"), F.col("before_final").alias("_final"))

    earlier = days.where((F.col("settled") == 0) | (F.col("next_settled") == 0)).select(
        F.col("ticker").alias("_ticker"), (F.col("stretch") + F.col("settled")).alias("_stretch"), F.col("date").alias("previous_date"), F.col("versions").alias("_versions"), F.col("final").alias("_final"))
    # Null-safe, so that Spark drops no rows without a ticker on this side alone: both sides then share one shuffle of the closes.
    may_precede = F.col("ticker").eqNullSafe(F.col("_ticker")) & (F.col("stretch") == F.col("_stretch")) & (F.col("previous_date") < F.col("date")) & _as_of("_versions", "date").isNotNull()
    searched = today.where(~at_once).select("ticker", "date", "stretch", "known", "final").join(earlier, may_precede, "left").groupBy("ticker", "date").agg(
        F.first("known").alias("known"), F.first("final").alias("final"), F.max_by(F.struct("previous_date", _as_of("_versions", "date").alias("_known"), "_final"), "previous_date").alias("p")) \
        .select("ticker", "date", "known", "final", "p.previous_date", "p._known", "p._final")

    # Rows without a ticker are of no one stock, so none precedes another.
    previous = {c: F.when(F.col("ticker").isNotNull(), F.col(c)) for c in ("previous_date", "_known", "_final")}
    return beside.unionByName(searched).withColumns(previous).select(
        "ticker", "date", "previous_date", safe_pct_change("known", "_known").alias("known_return"), safe_pct_change("final", "_final").alias("final_return"))
