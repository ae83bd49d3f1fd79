"""The cleaning job: raw deliveries to a clean panel of stock and index series.

``PanelInputs`` wires the readers to the operators for one table folder, so a
query asks for ``bars``, ``calendar`` or ``series`` and gets a lazily planned
DataFrame. Only one scalar, the number of trading dates, is computed eagerly;
it is needed as a literal by the gap rule.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import direction_label, weekday_monday0
from panelcast.operators.bars import (
    DEFAULT_INDEX,
    METRIC_OF,
    PRICE_COLS,
    current_bars,
    index_bars,
    next_day_target,
    trading_calendar,
)
from panelcast.operators.cleaning import clean_stock_wide, dropped_series, wide_to_long
from panelcast.operators.joins import BROADCAST_MAX_ROWS, bounded_side
from panelcast.session import materialize
from panelcast.sources.tables import read_daily_bars, read_sector_lookup

PANEL_ASSET_TYPES = ["Stocks", "Index"]
PANEL_COLS = ["date", "asset_type", "ticker", "metric", "value"]
PANEL_SCHEMA = "date date, asset_type string, ticker string, metric string, value double"


def sector_map(lookup: DataFrame) -> DataFrame:
    """Ticker to sector with the text ``N/A`` read as unknown (NULL)."""
    return lookup.select(
        "ticker",
        F.when(F.col("sector") != "N/A", F.col("sector")).alias("sector"),
        "market_cap",
    )


class PanelInputs:
    """Lazily built panel frames for one folder of tables."""

    def __init__(self, spark: SparkSession, base_dir: str, index_ticker: str = DEFAULT_INDEX,
                 reuse: bool = False):
        """``reuse``: materialise the calendar, the clean panel and the target
        once, for jobs that read them many times (feature searches, model
        runs); single-pass queries leave everything lazy."""
        self.spark = spark
        self.base_dir = base_dir
        self.index_ticker = index_ticker
        self.reuse = reuse

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse else df

    @cached_property
    def raw(self) -> DataFrame:
        return read_daily_bars(self.spark, self.base_dir)

    @cached_property
    def bars(self) -> DataFrame:
        """Current bars of stocks and the index."""
        return current_bars(self.raw, PANEL_ASSET_TYPES)

    @cached_property
    def calendar(self) -> DataFrame:
        # One row per session: small whatever the number of tickers, and read
        # by every later step, so it is always materialised.
        return materialize(trading_calendar(self.raw))

    @cached_property
    def n_dates(self) -> int:
        return self.calendar.count()

    def date_side(self, df: DataFrame) -> DataFrame:
        """Mark a frame with at most one row per trading date and asset type
        (the index, the target, per-date flags) for broadcast; its size is
        bounded by the calendar's, which is known."""
        return F.broadcast(df) if len(PANEL_ASSET_TYPES) * self.n_dates <= BROADCAST_MAX_ROWS else df

    @cached_property
    def sectors(self) -> DataFrame:
        return sector_map(read_sector_lookup(self.spark, self.base_dir))

    @cached_property
    def index(self) -> DataFrame:
        """Index bars on trading dates, with calendar position ``t``."""
        return self._keep(index_bars(self.bars, self.calendar, self.index_ticker))

    @cached_property
    def target(self) -> DataFrame:
        """``(date, t, target, label)`` for each trading date with an index bar."""
        return self._keep(next_day_target(self.index))

    @cached_property
    def stocks(self) -> DataFrame:
        """Clean stock panel, wide: ``ticker, date, t`` and the five values."""
        return self._keep(clean_stock_wide(self.bars, self.calendar, self.n_dates))

    @property
    def closes(self) -> DataFrame:
        """Kept Close series of stocks: ``ticker, date, t, close``. Where the whole panel
        is not stored anyway, other values are neither shuffled nor cleaned for it."""
        if self.reuse:
            return self.stocks.where(F.col("close").isNotNull()).select("ticker", "date", "t", "close")
        return clean_stock_wide(self.bars, self.calendar, self.n_dates, ["close"])

    @cached_property
    def series(self) -> DataFrame:
        """Clean stocks plus the index, wide, with ``asset_type``.

        The index is never filled: it is laid on every trading date with NULL
        values where it has no bar, so that every ticker's rows are exactly
        the trading dates of its kept series and row offsets equal calendar
        offsets.
        """
        stocks = self.stocks.withColumn("asset_type", F.lit("Stocks"))
        cal = self.calendar.select("date", "t")
        idx = (cal.join(self.date_side(self.index.select("date", *PRICE_COLS)), "date", "left")
               .withColumn("ticker", F.lit(self.index_ticker))
               .withColumn("asset_type", F.lit("Index")))
        cols = ["asset_type", "ticker", "date", "t", *PRICE_COLS]
        # Both parts are stored where they are read again, so their union is not.
        return stocks.select(*cols).unionByName(idx.select(*cols))


class StoredPanel(PanelInputs):
    """The panel frames as :func:`write_prepared_panel` left them in a folder.

    Jobs that get these inputs read the stored panel and not the raw feed, so
    they see only the stocks that it holds.
    """

    def __init__(self, spark: SparkSession, base_dir: str, panel_dir: str,
                 index_ticker: str = DEFAULT_INDEX, reuse: bool = False):
        """``base_dir`` holds the sector lookup, ``panel_dir`` the panel."""
        super().__init__(spark, base_dir, index_ticker, reuse)
        self.panel = spark.read.schema(PANEL_SCHEMA).parquet(f"{panel_dir}/panel")

    def _wide(self, asset_type: str) -> DataFrame:
        """A row per ticker and date with the five values, NULL where the panel has none."""
        rows = self.panel.where((F.col("asset_type") == asset_type) & F.col("metric").isin(*METRIC_OF.values()))
        values = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(c) for c, m in METRIC_OF.items()]
        wide = rows.groupBy("ticker", "date").agg(*values)
        return wide.join(self.date_side(self.calendar.select("date", "t")), "date")

    @cached_property
    def calendar(self) -> DataFrame:
        days = self.panel.where((F.col("asset_type") == "Calendar") & (F.col("metric") == "Day of Week"))
        return materialize(days.select(
            "date", (F.row_number().over(Window.orderBy("date")) - 1).cast("long").alias("t"),
            F.col("value").cast("int").alias("day_of_week")))

    @cached_property
    def index(self) -> DataFrame:
        return self._keep(self._wide("Index").where(F.col("ticker") == self.index_ticker))

    @cached_property
    def target(self) -> DataFrame:
        rows = self.panel.where((F.col("asset_type") == "Index") & (F.col("metric") == "Target"))
        return self._keep(rows.join(self.date_side(self.calendar.select("date", "t")), "date").select(
            "date", "t", F.col("value").alias("target"), direction_label("value").alias("label")))

    @property
    def closes(self) -> DataFrame:
        return self.stocks.where(F.col("close").isNotNull()).select("ticker", "date", "t", "close")

    @cached_property
    def stocks(self) -> DataFrame:
        return self._keep(self._wide("Stocks").select("ticker", "date", "t", *PRICE_COLS))


def clean_stock_panel(inputs: PanelInputs) -> DataFrame:
    """Kept stock series as ``(date, ticker, metric, value)`` rows."""
    return wide_to_long(inputs.stocks, ["date", "ticker"], METRIC_OF)


def panel_series(inputs: PanelInputs) -> DataFrame:
    """Long rows of the kept stock series, their ``<M> PC`` returns for the four
    prices, NULL on the first date, and the index series where non-NULL."""
    from panelcast.operators.features import PRICE_METRICS, pct_change_long

    stocks = wide_to_long(inputs.stocks, ["date", "ticker"], METRIC_OF) \
        .withColumn("asset_type", F.lit("Stocks"))
    returns = pct_change_long(inputs.stocks).withColumn("asset_type", F.lit("Stocks"))
    first_date = inputs.calendar.agg(F.min("date").alias("date"))
    first = wide_to_long(inputs.stocks.join(F.broadcast(first_date), "date"), ["date", "ticker"],
                         {c: f"{m} PC" for c, m in PRICE_METRICS.items()}) \
        .withColumns({"value": F.lit(None).cast("double"), "asset_type": F.lit("Stocks")})
    idx = wide_to_long(inputs.index, ["date", "ticker"], METRIC_OF) \
        .withColumn("asset_type", F.lit("Index"))
    return (stocks.select(*PANEL_COLS).unionByName(returns.select(*PANEL_COLS))
            .unionByName(first.select(*PANEL_COLS)).unionByName(idx.select(*PANEL_COLS)))


def prepare_panel(inputs: PanelInputs) -> DataFrame:
    """The whole cleaning job as one long panel.

    Rows: those of :func:`panel_series`; ``Day of Week`` under asset type
    ``Calendar``; and the index's next-day ``Target``.
    """
    cal = inputs.calendar.select(
        "date", F.lit("Calendar").alias("asset_type"), F.lit("").alias("ticker"),
        F.lit("Day of Week").alias("metric"), weekday_monday0("date").cast("double").alias("value"))
    tgt = inputs.target.where(F.col("target").isNotNull()).select(
        "date", F.lit("Index").alias("asset_type"), F.lit(inputs.index_ticker).alias("ticker"),
        F.lit("Target").alias("metric"), F.col("target").alias("value"))
    return panel_series(inputs).unionByName(cal).unionByName(tgt)


def write_prepared_panel(inputs: PanelInputs, out_dir: str, mode: str = "errorifexists",
                         leaving: DataFrame | None = None) -> None:
    """Write the clean panel (partitioned by asset type) and the dropped-series
    list to ``panel`` and ``dropped_series`` in ``out_dir``.

    Stocks in ``leaving`` (column ``ticker``) stay out of the panel with all of
    their series; the table itself is written to ``dropped_stocks``.
    """
    panel = prepare_panel(inputs)
    if leaving is not None:
        leaving = materialize(leaving)
        leaving.write.mode(mode).parquet(f"{out_dir}/dropped_stocks")
        # One row per stock at most: sent to the panel's tasks, so that the panel itself is not shuffled.
        panel = panel.join(bounded_side(leaving.select("ticker")), "ticker", "left_anti").select(*PANEL_COLS)
    # Spark sorts rows by their partition column before it writes them. Stocks have nearly all rows of the
    # panel, so their part is written apart, straight from the tasks that make it.
    of_stocks = F.col("asset_type") == "Stocks"
    panel.where(~of_stocks).write.mode(mode).partitionBy("asset_type").parquet(f"{out_dir}/panel")
    panel.where(of_stocks).drop("asset_type").write.mode(mode).parquet(f"{out_dir}/panel/asset_type=Stocks")
    dropped_series(inputs.bars, inputs.calendar, inputs.n_dates).write.mode(mode) \
        .parquet(f"{out_dir}/dropped_series")


__all__ = ["PanelInputs", "StoredPanel", "sector_map", "clean_stock_panel", "panel_series", "prepare_panel",
           "write_prepared_panel", "bounded_side"]
