"""One function per named query, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the tables as ``<name>.parquet``. Every job
reads whole tables and returns a lazily planned DataFrame; the caller decides
whether to collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import quality as qual
from panelcast.operators import validation as val
from panelcast.operators import summaries as summ
from panelcast.operators import vintages as vint
from panelcast.operators.bars import current_bars
from panelcast.operators.cleaning import dropped_series as _dropped, stock_missing_counts as _missing
from panelcast.plans import clustering as clus
from panelcast.plans import design
from panelcast.plans import evaluation as ev
from panelcast.plans import forecast
from panelcast.plans import runs
from panelcast.plans import reduction as red
from panelcast.plans.panel import PANEL_COLS, PANEL_SCHEMA, PanelInputs, StoredPanel
from panelcast.plans.panel import clean_stock_panel as _clean_long, write_prepared_panel
from panelcast.session import materialize
from panelcast.sources.sinks import (
    BAR_COLS,
    append_new_rows,
    append_run_records,
    merge_current_bars,
    next_run_id,
    scratch_table,
)
from panelcast.sources.tables import (
    RUN_LOG_SCHEMA,
    read_daily_bars,
    read_market_episodes,
    read_predictions,
    read_run_log,
    read_search_grid,
)

LONG_COLS = ["date", "ticker", "metric", "value"]


def _panel(spark: SparkSession, base_dir: str, reuse: bool = False, panel_dir: str | None = None) -> PanelInputs:
    """Panel frames from the raw feed, or from a panel that ``prepare_panel`` or
    ``reduce_panel`` wrote to ``panel_dir``."""
    if panel_dir:
        return StoredPanel(spark, base_dir, panel_dir, reuse=reuse)
    return PanelInputs(spark, base_dir, reuse=reuse)


# ---------------------------------------------------------------- ingestion


def ingest_daily_bars(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the current bars table at ``table`` (a new one if
    None) and read it: the latest delivery per ticker and date, of every asset type."""
    table = table or scratch_table(spark, "current-bars")
    merge_current_bars(spark, table, read_daily_bars(spark, base_dir))
    return spark.read.parquet(table).select(*BAR_COLS)


def trading_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading dates with their 0-based position and weekday."""
    return _panel(spark, base_dir).calendar.select("date", "t", "day_of_week")


def sector_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker-to-sector lookup with ``N/A`` read as unknown."""
    return _panel(spark, base_dir).sectors


def stock_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    return _missing(p.bars, p.calendar, p.n_dates)


def dropped_series(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    return _dropped(p.bars, p.calendar, p.n_dates)


def clean_stock_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_long(_panel(spark, base_dir)).select(*LONG_COLS)


def next_day_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return _panel(spark, base_dir).target.select("date", "target", "label")


def prepare_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean panel and the list of dropped series to ``out_dir`` (a new
    folder if None) and read the panel."""
    out_dir = out_dir or scratch_table(spark, "prepared")
    write_prepared_panel(_panel(spark, base_dir), out_dir)
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{out_dir}/panel").select(*PANEL_COLS)


def reduce_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: float = 0.95,
                 clusters: int | None = None) -> DataFrame:
    """Write the clean panel without stocks that move like an earlier one, and the
    list of those, to ``out_dir`` (a new folder if None), and read its series.

    With ``clusters``, each cluster's representative stays instead. Feature jobs
    take the folder as ``panel_dir`` and then know only the stocks that stayed.
    """
    out_dir = out_dir or scratch_table(spark, "reduced")
    p = _panel(spark, base_dir, reuse=True)
    leaving = clus.not_representative(p, clusters) if clusters else red.prune_correlated_tickers(p, threshold).where("NOT kept").select("ticker", "by")
    write_prepared_panel(p, out_dir, leaving=leaving)
    series = F.col("asset_type").isin("Stocks", "Index") & (F.col("metric") != "Target")
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{out_dir}/panel").where(series).select(*PANEL_COLS)


# ---------------------------------------------------------------- features


def _series_long(spark, base_dir, cells_of, length=None) -> DataFrame:
    p = _panel(spark, base_dir)
    return feat.series_features(p.series, cells_of, length).select(*LONG_COLS)


def stock_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.pct_change_long(_panel(spark, base_dir).stocks).select(*LONG_COLS)


def lag_returns(spark: SparkSession, base_dir: str, lags=(2,)) -> DataFrame:
    ks = feat.normalize_lags(list(lags))
    return _series_long(spark, base_dir, lambda: feat.lag_return_cells(ks))


def forward_open(spark: SparkSession, base_dir: str) -> DataFrame:
    return _series_long(spark, base_dir, feat.forward_open_cells)


def rolling_std(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    feat.check_lookback(length)
    return _series_long(spark, base_dir, lambda: feat.std_cells(length), length)


def ema(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    return _series_long(spark, base_dir, lambda: feat.ema_cells(length, feat.EMA_COLS), length)


def scaled_volatility(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    feat.check_lookback(length)
    return _series_long(spark, base_dir, lambda: {
        k: v for k, v in feat.lookback_cells(length, feat.EMA_COLS).items() if " VOL " in k}, length)


def ema_zscore(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    feat.check_lookback(length)
    return _series_long(spark, base_dir, lambda: {
        k: v for k, v in feat.lookback_cells(length, feat.EMA_COLS).items() if "Z-Score" in k}, length)


def channel_position(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    feat.check_lookback(length)
    return _series_long(spark, base_dir, lambda: {
        k: v for k, v in feat.lookback_cells(length, feat.EMA_COLS).items()
        if k.startswith("Channel Position")}, length)


def rolling_vwap(spark: SparkSession, base_dir: str, length: int = 18) -> DataFrame:
    feat.check_lookback(length)
    return _series_long(spark, base_dir, lambda: feat.vwap_cell(length))


# ---------------------------------------------------------------- index summaries


def last_index_bars(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return summ.last_index_bars(_panel(spark, base_dir).index, n)


def recent_index_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.recent_index_level(_panel(spark, base_dir).index, 100)


def recent_index_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.recent_index_returns(_panel(spark, base_dir).index, 101)


def index_history_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.index_history_episodes(_panel(spark, base_dir).index,
                                       read_market_episodes(spark, base_dir))


def episode_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.episode_returns(_panel(spark, base_dir).index, read_market_episodes(spark, base_dir))


def return_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.return_summary(_panel(spark, base_dir).target)


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.return_histogram(_panel(spark, base_dir).target, 500)


def normal_fit_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.normal_fit_curve(_panel(spark, base_dir).target, 250)


def direction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.direction_counts(_panel(spark, base_dir).target)


# ---------------------------------------------------------------- feed quality


def bar_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return qual.bar_quality_report(read_daily_bars(spark, base_dir))


def late_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return qual.late_corrections(read_daily_bars(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return qual.approx_return_quantiles(current_bars(read_daily_bars(spark, base_dir), ["Stocks"]))


def approx_active_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return qual.approx_active_tickers(read_daily_bars(spark, base_dir))


def point_in_time_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return vint.point_in_time_returns(read_daily_bars(spark, base_dir))


# ---------------------------------------------------------------- market views


# ---------------------------------------------------------------- splits


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    return val.chronological_split(p.calendar, p.n_dates, 0.2)


def expanding_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    p = _panel(spark, base_dir)
    n = max(p.n_dates - 1, 0)
    return val.expanding_folds(spark, n - val.test_rows(n), k)


def rolling_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    return val.rolling_windows(p.calendar, p.n_dates, 200, 40)


# ---------------------------------------------------------------- predictions and run log


def direction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.direction_accuracy(read_predictions(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.confusion_matrix(read_predictions(spark, base_dir))


def holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.holdout_report(read_predictions(spark, base_dir))


def cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.cv_summary(read_predictions(spark, base_dir))


def balanced_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.balanced_accuracy(read_predictions(spark, base_dir))


def balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.balanced_weights(read_predictions(spark, base_dir))


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.backtest_summary(read_predictions(spark, base_dir))


def utility_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.utility_score(read_run_log(spark, base_dir))


def best_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.best_config(read_run_log(spark, base_dir))


def score_curve(spark: SparkSession, base_dir: str, stage: str = "lookback_period") -> DataFrame:
    return val.score_curve(read_run_log(spark, base_dir), read_search_grid(spark, base_dir), stage)


def run_log_current(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the run records that the log at ``log_path`` (a new one if None)
    lacks, and read it: one row per run."""
    path = log_path or scratch_table(spark, "run-log")
    append_run_records(spark, path, val.run_log_current(read_run_log(spark, base_dir)))
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def pending_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.pending_configs(read_run_log(spark, base_dir), read_search_grid(spark, base_dir))


def feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.feature_names(read_search_grid(spark, base_dir))


# ---------------------------------------------------------------- SQL statements


def sql_statements() -> dict[str, str]:
    """DuckDB statements, over the tables registered as views by name, that
    state what a query returns. Files in this folder named ``<query>.sql``;
    a file starting with ``-- uses: panel_base`` gets the shared definitions
    of the clean panel prepended as a ``WITH`` clause."""
    from pathlib import Path

    here = Path(__file__).parent
    base = (here / "panel_base.sql").read_text()
    base_body = "\n".join(l for l in base.splitlines() if not l.startswith("--"))
    out = {}
    for f in sorted(here.glob("*.sql")):
        if f.stem == "panel_base":
            continue
        lines = f.read_text().splitlines()
        head = lines[0].strip() if lines else ""
        if head.startswith("-- uses: panel_base"):
            keyword = "WITH RECURSIVE" if head.endswith("recursive") else "WITH"
            rest = "\n".join(lines[1:]).strip()
            sep = "\n" if rest.upper().startswith("SELECT") else ",\n"
            out[f.stem] = f"{keyword} {base_body}{sep}{rest}"
        else:
            out[f.stem] = "\n".join(lines)
    return out


# ---------------------------------------------------------------- correlation


def correlated_stock_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    return red.correlated_stock_pairs(_panel(spark, base_dir), threshold)


def prune_correlated_tickers(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    return red.prune_correlated_tickers(_panel(spark, base_dir), threshold)


def sector_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return red.sector_correlation(_panel(spark, base_dir))


def intra_sector_correlation(spark: SparkSession, base_dir: str, sector: str = "Technology") -> DataFrame:
    return red.intra_sector_correlation(_panel(spark, base_dir), sector)


def prune_correlated_sector_features(spark: SparkSession, base_dir: str,
                                     threshold: float = 0.9) -> DataFrame:
    return red.prune_correlated_sector_features(_panel(spark, base_dir), threshold)


# ---------------------------------------------------------------- design matrix and models


def _setting(spark: SparkSession, base_dir: str, config_id: int):
    grid = read_search_grid(spark, base_dir).where(F.col("config_id") == config_id)
    found = design.settings_from_grid(grid)
    if not found:
        raise ValueError(f"no search setting {config_id}")
    return found[0]


def select_raw_features(spark: SparkSession, base_dir: str, contains: str = "Close", panel_dir: str | None = None) -> DataFrame:
    """The untransformed panel on usable dates, with the target: metrics whose name
    contains a text, upper and lower case apart."""
    return design.raw_features(_panel(spark, base_dir, panel_dir=panel_dir), contains)


def build_features(spark: SparkSession, base_dir: str, config_id: int = 29, panel_dir: str | None = None) -> DataFrame:
    """Long design rows of one search setting (full feature job)."""
    p = _panel(spark, base_dir, reuse=True, panel_dir=panel_dir)
    return design.build_features(p, _setting(spark, base_dir, config_id))


def build_feature_family(spark: SparkSession, base_dir: str, config_id: int = 14, panel_dir: str | None = None) -> DataFrame:
    """Long design rows of one family: lags for a lag-round setting, lookback
    features with VWAP otherwise."""
    p = _panel(spark, base_dir, reuse=True, panel_dir=panel_dir)
    s = _setting(spark, base_dir, config_id)
    stage = read_search_grid(spark, base_dir).where(F.col("config_id") == config_id).first()["stage"]
    return design.build_features(p, s, "lags" if stage == "lag_period" else "lookback")


def feature_matrix(spark: SparkSession, base_dir: str, config_id: int = 29, panel_dir: str | None = None) -> DataFrame:
    """One row per usable date: the features of a setting in name order, and the label."""
    from pyspark.ml.functions import vector_to_array

    p = _panel(spark, base_dir, reuse=True, panel_dir=panel_dir)
    matrix, _ = design.feature_matrix(p, design.build_features(p, _setting(spark, base_dir, config_id)))
    return matrix.select("date", "t", vector_to_array("features").alias("features"), "label")


def forecast_next_session(spark: SparkSession, base_dir: str, table: str | None = None, panel_dir: str | None = None) -> DataFrame:
    """Forecast the next session at its open, and add the forecast to ``table`` (a
    new one if None) unless that has one for the session."""
    made = materialize(forecast.forecast_next_session(_panel(spark, base_dir, reuse=True, panel_dir=panel_dir)))
    append_new_rows(spark, table or scratch_table(spark, "forecasts"), made, ["session"])
    return made


def logistic_cv_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.logistic_cv_path(runs.Design(_panel(spark, base_dir, reuse=True), runs.LOGISTIC_SETTING))


def _logged(spark: SparkSession, run, base_dir: str, log_path: str | None) -> DataFrame:
    """Run a model under the next free id of the run log at ``log_path`` (a new
    log if None), append its record there and return it with its scores."""
    path = log_path or scratch_table(spark, "run-log")
    record = materialize(run(_panel(spark, base_dir, reuse=True), next_run_id(spark, path)))
    append_run_records(spark, path, record)
    return record


def run_logistic(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    return _logged(spark, runs.run_logistic, base_dir, log_path)


def run_forest(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    return _logged(spark, runs.run_forest, base_dir, log_path)


def run_svm(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    return _logged(spark, runs.run_svm, base_dir, log_path)


def lasso_select(spark: SparkSession, base_dir: str) -> DataFrame:
    d = runs.Design(_panel(spark, base_dir, reuse=True), runs.FOREST_SETTING)
    return runs.lasso_select(d, C=0.01)


def feature_search(spark: SparkSession, base_dir: str, log_path: str | None = None, model=None) -> DataFrame:
    """Score every search setting with ``model`` (a recipe or any MLlib estimator).
    With a run log, settings are logged as they finish and never run twice."""
    return runs.feature_search(_panel(spark, base_dir, reuse=True), read_search_grid(spark, base_dir), model, log_path)


def staged_search(spark: SparkSession, base_dir: str, log_path: str | None = None, model=None) -> DataFrame:
    """Search lags, then lookback, then threshold; otherwise like ``feature_search``."""
    return runs.staged_search(_panel(spark, base_dir, reuse=True), read_search_grid(spark, base_dir), model, log_path)


def cluster_tickers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    out, _ = clus.cluster_tickers(_panel(spark, base_dir, reuse=True), k)
    return out


def cluster_representatives(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    out, _ = clus.cluster_tickers(_panel(spark, base_dir, reuse=True), k)
    return clus.cluster_representatives(out)


# ---------------------------------------------------------------- streaming


def stream_current_bars(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the deliveries that ``out_dir`` has not seen into its current bars
    table (a new one if None) and read it back."""
    from panelcast.streaming import bars as sb

    table, ckpt = sb.job_folders(spark, "stream_current_bars", out_dir)
    sb.run_current_bars(spark, base_dir, table, ckpt)
    return spark.read.parquet(table).select("ticker", "date", "close", "published_at")


def stream_late_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the deliveries that ``out_dir`` has not seen (all of them if None),
    keep the distinct late ones, count them per month."""
    from panelcast.streaming import bars as sb

    table, ckpt = sb.job_folders(spark, "stream_late_rows", out_dir)
    sb.run_late_rows(spark, base_dir, table, ckpt)
    return sb.late_row_counts(spark.read.schema(sb.LATE_SCHEMA).parquet(table))


def stepwise_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best feature subset of each size from floating forward selection on
    three expanding folds of the training rows, and the best size overall."""
    from panelcast.plans import selection

    d = runs.Design(_panel(spark, base_dir, reuse=True), runs.LOGISTIC_SETTING)
    names = {r["pos"]: r["name"] for r in d.index.select("pos", "name").collect()}
    found = selection.stepwise_select(d.train(), d.n_train, d.n_cols, folds=3)
    top = max(found, key=lambda r: (r[2], -r[0]))[0] if found else None
    rows = [(k, [names[c] for c in cols], float(s), k == top) for k, cols, s in found]
    return spark.createDataFrame(rows, "size int, features array<string>, score double, best boolean")
