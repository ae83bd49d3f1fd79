"""Current bars, the trading calendar, index bars and the next-day target.

The raw feed delivers several versions of a bar (intraday snapshots of the
index, late corrections of stocks, exact repeats). The current bar of a
``(ticker, date)`` is the version with the greatest ``published_at``. The
reduction is a grouped ``max_by``, which Spark pre-aggregates on the map side,
so a ticker that floods the feed with snapshots is collapsed before the shuffle
and no key grows beyond one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import direction_label, nan_to_null, weekday_monday0

PRICE_COLS = ["open", "high", "low", "close", "volume"]
METRIC_OF = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}
DEFAULT_INDEX = "^CMPX"


def nan_as_null(raw: DataFrame) -> DataFrame:
    """Replace NaN with NULL in the five value columns."""
    return raw.select(
        "ticker", "asset_type", "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLS],
        "published_at",
    )


def current_bars(raw: DataFrame, asset_types: list[str] | None = None) -> DataFrame:
    """One row per ``(ticker, date)``: the latest delivery, NaN read as NULL.

    Each value is a ``max_by(value, published_at)`` over fixed-width buffers,
    so Spark plans a hash aggregate with a partial (map-side) step. Exact
    repeats collapse because they share ``published_at`` and values. A ticker
    belongs to one asset type, so grouping by it as well changes nothing.
    """
    df = raw
    if asset_types is not None:
        df = df.where(F.col("asset_type").isin(asset_types))
    df = nan_as_null(df)
    latest = [F.max_by(c, "published_at").alias(c) for c in PRICE_COLS]
    return (df.groupBy("ticker", "asset_type", "date")
            .agg(*latest, F.max("published_at").alias("published_at"))
            .select("ticker", "asset_type", "date", *PRICE_COLS, "published_at"))


def any_value(prefix: str = "") -> F.Column:
    return F.coalesce(*[F.col(prefix + c) for c in PRICE_COLS]).isNotNull()


def trading_calendar(raw: DataFrame) -> DataFrame:
    """Dates on which at least one stock's current bar has a non-NULL value,
    numbered ``t = 0, 1, ...`` in order, with the weekday (Monday 0).

    Reads the raw deliveries. Versions of a bar that share the greatest
    ``published_at`` are copies, so "the current bar has a value" is the
    flag of the latest version: a ``max_by`` over one boolean per row, which
    shuffles far less than the full current bars. The calendar has one row
    per session, so it stays small however many tickers the feed carries;
    numbering it in a single partition is cheap.
    """
    flags = nan_as_null(raw.where(F.col("asset_type") == "Stocks")).select(
        "ticker", "date", "published_at", any_value().alias("_has"))
    latest = flags.groupBy("ticker", "date").agg(F.max_by("_has", "published_at").alias("_has"))
    dates = latest.where(F.col("_has")).select("date").distinct()
    return (dates
            .withColumn("t", (F.row_number().over(Window.orderBy("date")) - 1).cast("long"))
            .withColumn("day_of_week", weekday_monday0("date")))


def index_bars(bars: DataFrame, calendar: DataFrame, index_ticker: str = DEFAULT_INDEX) -> DataFrame:
    """The index's current bars on trading dates, with the calendar position ``t``."""
    from panelcast.operators.joins import bounded_side

    idx = bars.where(F.col("ticker") == index_ticker)
    return idx.join(bounded_side(calendar.select("date", "t")), "date")


def next_day_target(index: DataFrame) -> DataFrame:
    """For each index bar, the open-to-close return of the next index bar.

    ``target`` is NULL on the last bar, when a value is NULL, or on a zero
    open; ``label`` is 1 for a return of at least 0 (zero counts as up).
    """
    w = Window.partitionBy("ticker").orderBy("t")
    day_ret = F.try_divide(F.col("close") - F.col("open"), F.col("open"))
    return (index.select("date", "t", F.lead(day_ret).over(w).alias("target"))
            .withColumn("label", direction_label("target")))
