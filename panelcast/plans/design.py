"""Feature jobs and the design matrix.

``build_features`` is the full feature job for one setting: lagged returns,
lookback features, tomorrow's open, the day of week, alignment with the
target on complete dates, optional sector averaging and optional pruning of
correlated series within each metric. ``build_feature_family`` is the lighter
job that builds exactly one family (lags, or lookback features with VWAP).

Both return long rows ``(date, t, entity, metric, value)`` where a design
column is one ``(metric, entity)``; ``t`` numbers the usable dates from 0.
``feature_matrix`` packs a date's values into one vector in column order.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import weekday_monday0
from panelcast.operators import correlation as corr
from panelcast.operators import features as feat
from panelcast.operators.bars import PRICE_COLS
from panelcast.operators.joins import bounded_side
from panelcast.plans.panel import PANEL_COLS, PanelInputs, panel_series
from panelcast.session import materialize

ID = ("date", "t", "ticker", "asset_type")


@dataclass
class FeatureSetting:
    """One point of the feature search."""

    lags: list[int] = field(default_factory=lambda: [0])
    lookback: int = 0
    sector: bool = False
    corr_threshold: float = 0.95
    corr_level: int = 0
    config_id: int | None = None

    def __post_init__(self):
        self.lags = feat.normalize_lags(self.lags)
        feat.check_lookback(self.lookback)
        if self.corr_level not in (0, 1, 2, 3):
            raise ValueError("corr_level must be 0, 1, 2 or 3")

    @property
    def prunes_features(self) -> bool:
        return self.corr_level in (2, 3)

    @property
    def lag_text(self) -> str:
        return str(self.lags[0]) if len(self.lags) == 1 else "[" + ", ".join(map(str, self.lags)) + "]"


def settings_from_grid(grid: DataFrame) -> list[FeatureSetting]:
    """The search grid's rows as settings (the grid is a small fixed table)."""
    rows = grid.orderBy("config_id").collect()
    return [FeatureSetting(list(r["lag_period"]), int(r["lookback_period"]), bool(r["sector"]),
                           float(r["corr_threshold"]), int(r["corr_level"]), int(r["config_id"]))
            for r in rows]


def _day_of_week(inputs: PanelInputs) -> DataFrame:
    return inputs.calendar.select(
        "date", "t", F.lit("").alias("ticker"), F.lit("Calendar").alias("asset_type"),
        F.lit("Day of Week").alias("metric"), weekday_monday0("date").cast("double").alias("value"))


def _raw_cells(cols: list[str]) -> dict:
    names = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}
    return {names[c]: feat.present(F.col(c).isNotNull(), F.col(c)) for c in cols}


def _pc_cells(prices: list[str]) -> dict:
    return {f"{feat.PRICE_METRICS[c]} PC": feat.present(F.col(f"_hp_{c}"), F.col(f"_pc_{c}"))
            for c in prices}


def _plain_cells(setting: FeatureSetting, family: str | None) -> dict:
    """Cells of a setting that need no lookback window."""
    if family is None:
        return (_raw_cells(["volume"]) | _pc_cells(["close", "high", "low"])
                | feat.lag_return_cells(setting.lags) | feat.forward_open_cells())
    if family == "lags":
        lags = feat.lag_return_cells(setting.lags) if setting.lags != [0] else {}
        return _raw_cells(PRICE_COLS) | _pc_cells(["close", "high", "low", "open"]) | lags
    if family == "lookback":
        return _raw_cells(["volume"]) | _pc_cells(["close", "high", "low", "open"])
    raise ValueError("family must be None, 'lags' or 'lookback'")


def _lookback_cells(setting: FeatureSetting, family: str | None) -> dict:
    """Cells of a setting's lookback window; they need the columns of ``with_lookback``."""
    if not setting.lookback or family == "lags":
        return {}
    vwap = feat.vwap_cell(setting.lookback) if family == "lookback" else {}
    return feat.lookback_cells(setting.lookback, feat.EMA_COLS) | vwap


def series_cells(inputs: PanelInputs, setting: FeatureSetting, family: str | None = None) -> tuple[DataFrame, dict]:
    """The series panel with the columns that a setting's cells need, and the cells."""
    lookback = _lookback_cells(setting, family)
    df = feat.with_lookback(inputs.series, setting.lookback) if lookback else inputs.series
    return feat.with_returns(df), _plain_cells(setting, family) | lookback


def series_feature_rows(inputs: PanelInputs, setting: FeatureSetting, family: str | None = None) -> DataFrame:
    """Per-ticker feature rows before alignment: ``date, t, ticker, asset_type,
    metric, value``. ``family`` is None for the full job, or ``lags`` /
    ``lookback`` for the one-family job."""
    return feat.to_long(*series_cells(inputs, setting, family), id_cols=ID).unionByName(_day_of_week(inputs))


def sector_sums(inputs: PanelInputs, df: DataFrame, cells: dict) -> DataFrame:
    """Feature cells summed per date, metric and sector: ``total`` of the ``n_values``
    that are there, and ``n_rows`` series. Other series and stocks without a sector
    have a NULL one; they count when dates are aligned.

    All cells of a row are added up side by side, and only the sums become a row for
    each metric. The result grows with sectors and dates but not with stocks, so it is
    what gets stored and read again, not the rows of all stocks.
    """
    known = inputs.sectors.where(F.col("sector").isNotNull()).select("ticker", "sector")
    sector = F.when(F.col("asset_type") == "Stocks", F.col("sector")).alias("sector")
    wide = df.select(*ID, *[cell.alias(f"_cell{i}") for i, cell in enumerate(cells.values())])
    sums = [f(F.col(c)).alias(f"{name}{i}") for i in range(len(cells)) for f, name, c in
            ((F.sum, "_total", f"_cell{i}.v"), (F.count, "_values", f"_cell{i}.v"), (F.count, "_rows", f"_cell{i}"))]
    by_sector = wide.join(bounded_side(known), "ticker", "left").groupBy("date", "t", "asset_type", sector).agg(*sums)
    metrics = [F.struct(F.lit(m).alias("metric"), F.col(f"_total{i}").alias("total"), F.col(f"_values{i}").alias("n_values"),
                        F.col(f"_rows{i}").alias("n_rows")) for i, m in enumerate(cells)]
    return (by_sector.select("date", "t", "asset_type", "sector", F.explode(F.array(*metrics)).alias("m"))
            .select("date", "t", "asset_type", "m.metric", "sector", "m.total", "m.n_values", "m.n_rows").where("n_rows > 0"))


def _day_sums(inputs: PanelInputs) -> DataFrame:
    """The day of week as :func:`sector_sums` has other features."""
    one = F.lit(1).cast("long")
    return _day_of_week(inputs).select("date", "t", "asset_type", "metric", F.lit(None).cast("string").alias("sector"),
                                       F.col("value").alias("total"), one.alias("n_values"), one.alias("n_rows"))


class SharedSums:
    """The :func:`sector_sums` of all settings of a search, made when first needed.

    Features that settings have in common are computed once, and each lookback
    once; a setting then only picks its metrics.
    """

    def __init__(self, inputs: PanelInputs, settings: list[FeatureSetting], family: str | None = None):
        self._inputs, self._settings, self._family = inputs, settings, family
        self._lock, self._sums = threading.Lock(), None

    def of(self, setting: FeatureSetting) -> DataFrame:
        with self._lock:
            if self._sums is None:
                self._sums = materialize(self._all())
        names = [*_plain_cells(setting, self._family), *_lookback_cells(setting, self._family), "Day of Week"]
        return self._sums.where(F.col("metric").isin(names))

    def _all(self) -> DataFrame:
        plain, series = {}, self._inputs.series
        for s in self._settings:
            plain |= _plain_cells(s, self._family)
        sums = sector_sums(self._inputs, feat.with_returns(series), plain).unionByName(_day_sums(self._inputs))
        by_lookback = {s.lookback: _lookback_cells(s, self._family) for s in self._settings}
        for lookback, cells in by_lookback.items():
            if cells:
                sums = sums.unionByName(sector_sums(self._inputs, feat.with_lookback(series, lookback), cells))
        return sums


def sector_means(inputs: PanelInputs, sums: DataFrame) -> DataFrame:
    """Stock features averaged per sector, on the dates on which every series and
    the target have a value, renumbered ``t = 0, 1, ...``.

    Series have no gaps once they have begun, so the most rows that a group has on
    any date is the number of its series.
    """
    groups = sums.groupBy("asset_type", "metric", "sector").agg(F.max("n_rows").alias("n"))
    n_series = groups.agg(F.sum("n")).first()[0] or 0
    full = sums.groupBy("date").agg(F.sum("n_values").alias("k")).where(F.col("k") == n_series).select("date")
    means = sums.where(F.col("sector").isNotNull()).select(
        "date", F.col("sector").alias("ticker"), F.lit("Sector").alias("asset_type"), "metric", (F.col("total") / F.col("n_values")).alias("value"))
    return means.join(bounded_side(_numbered_dates(inputs, full)), "date")


def raw_features(inputs: PanelInputs, contains: str = "") -> DataFrame:
    """Rows of the clean panel whose metric contains a text, on dates on which the
    target and every series, selected or not, have a value.

    Kept stock series have no gaps and their returns lack the first date alone, so
    the index and the target decide about the others. A return that is NULL for a
    zero divisor costs no date.
    """
    prices = [c for c in PRICE_COLS if c != "volume"]
    has_returns = not inputs.stocks.where(F.coalesce(*prices).isNotNull()).isEmpty()
    whole = inputs.index.where(F.forall(F.array(*PRICE_COLS), lambda v: v.isNotNull()) & (F.col("t") >= int(has_returns)))
    dates = whole.select("date").join(inputs.target.where(F.col("target").isNotNull()).select("date", "target"), "date")
    rows = panel_series(inputs).where(F.col("metric").contains(contains))
    return rows.join(inputs.date_side(dates), "date").select(*PANEL_COLS, "target")


def aligned_rows(inputs: PanelInputs, rows: DataFrame) -> DataFrame:
    """Keep dates on which every series and the target have a value, and
    renumber them ``t = 0, 1, ...`` (the design-matrix rows)."""
    n_series = rows.select("ticker", "metric").distinct().count()
    full = (rows.where(F.col("value").isNotNull()).groupBy("date")
            .agg(F.count("*").alias("k")).where(F.col("k") == n_series).select("date"))
    return rows.drop("t").join(bounded_side(_numbered_dates(inputs, full)), "date")


def _numbered_dates(inputs: PanelInputs, dates: DataFrame) -> DataFrame:
    """Those of ``dates`` that have a target, with their place ``t``."""
    known = dates.join(inputs.target.where(F.col("target").isNotNull()).select("date"), "date")
    return materialize(known.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("long").alias("t")))


def _prune(rows: DataFrame, threshold: float) -> DataFrame:
    """Drop series that correlate beyond ``threshold`` with an earlier series
    of the same metric: by asset type, so the index comes before stocks, then by
    ticker."""
    rows = rows.withColumn("series", F.concat_ws("\t", "asset_type", "ticker"))
    pairs = corr.pairwise_correlation(rows, ["metric"], "series", threshold=threshold, earliest=True)
    dropped = pairs.select("metric", F.col("key_b").alias("series")).distinct()
    return rows.join(dropped, ["metric", "series"], "left_anti").drop("series")


def build_features(inputs: PanelInputs, setting: FeatureSetting, family: str | None = None,
                   shared: SharedSums | None = None) -> DataFrame:
    """Long design rows ``date, t, asset_type, entity, metric, value`` for one
    setting, materialised (they feed several fits). A search passes the sums that
    its settings share."""
    adds_features = family is None or (family == "lags" and setting.lags != [0]) or \
        (family == "lookback" and setting.lookback != 0)
    if setting.sector and adds_features:
        sums = shared.of(setting) if shared else materialize(sector_sums(inputs, *series_cells(inputs, setting, family)).unionByName(_day_sums(inputs)))
        rows = sector_means(inputs, sums)
    else:
        rows = aligned_rows(inputs, materialize(series_feature_rows(inputs, setting, family)))
    if setting.prunes_features and adds_features:
        rows = materialize(rows)
        rows = _prune(rows, setting.corr_threshold)
    out = rows.select("date", "t", "asset_type", F.col("ticker").alias("entity"), "metric", "value")
    return materialize(out)


def feature_index(design: DataFrame) -> DataFrame:
    """Design columns in name order: ``pos, metric, asset_type, entity, name``."""
    cols = design.select("metric", "asset_type", "entity").distinct()
    name = F.when(F.col("entity") == "", F.col("metric")).otherwise(
        F.concat_ws(" | ", "metric", "entity"))
    w = Window.orderBy("metric", "asset_type", "entity")
    return cols.select((F.row_number().over(w) - 1).cast("int").alias("pos"), "metric", "asset_type",
                       "entity", name.alias("name"))


def packed_rows(cells: DataFrame) -> DataFrame:
    """``date``, ``t`` and ``features``, the date's values as a vector by ``pos``."""
    from pyspark.ml.functions import array_to_vector

    return (cells.groupBy("date", "t")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_cells"))
            .select("date", "t", array_to_vector(F.col("_cells.value")).alias("features")))


def feature_matrix(inputs: PanelInputs, design: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(matrix, index)``: one row per usable date with ``features`` as a
    dense vector in column order and the 0/1 ``label``; and the column index."""
    idx = materialize(feature_index(design))
    cells = design.join(bounded_side(idx.select("pos", "metric", "asset_type", "entity")),
                        ["metric", "asset_type", "entity"])
    packed = packed_rows(cells)
    label = inputs.target.select("date", "target", "label")
    matrix = packed.join(label, "date").select("date", "t", "features", "target",
                                               F.col("label").cast("double").alias("label"))
    # The matrix has one row per session, so it stays small (sessions x
    # columns); few partitions keep each iteration of a small fit cheap.
    n_rows = design.select("date").distinct().count()
    n_cols = idx.count()
    parts = matrix_partitions(n_rows, n_cols)
    return materialize(matrix.repartition(parts, "t")), idx


# Target bytes of design-matrix data per partition.
MATRIX_PARTITION_BYTES = 32 * 1024 * 1024


def matrix_partitions(n_rows: int, n_cols: int) -> int:
    return (n_rows * n_cols * 8) // MATRIX_PARTITION_BYTES + 1
