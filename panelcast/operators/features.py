"""Per-series features computed with window functions.

All windows partition by ticker and order by the calendar position ``t``. The
series panel holds one row per ticker and trading date (stocks are complete
after cleaning, the index is laid on the calendar), so a frame of ``L`` rows is
exactly ``L`` trading dates. Every feature of a setting is computed in one
projection over the same window specification, so Catalyst plans a single
shuffle by ticker and a single sort, whatever the number of features.

The partition of a window is one ticker: its size is bounded by the number of
trading dates, not by the number of tickers, which is what grows with the data.

Wide results are turned into ``(date, ticker, metric, value)`` rows by
``to_long``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expr import safe_pct_change

PRICE_METRICS = {"open": "Open", "high": "High", "low": "Low", "close": "Close"}


def _w() -> Window:
    return Window.partitionBy("ticker").orderBy("t")


def _wl(length: int) -> Window:
    return _w().rowsBetween(-(length - 1), 0)


def check_lookback(length: int) -> None:
    """A lookback is 0 (none) or at least 5 sessions."""
    if length != 0 and length < 5:
        raise ValueError(f"lookback must be 0 or at least 5, got {length}")


def normalize_lags(lags) -> list[int]:
    """Lags as a list of distinct non-negative ints, first occurrence order."""
    if isinstance(lags, int):
        lags = [lags]
    out: list[int] = []
    for k in lags:
        k = int(k)
        if k < 0:
            raise ValueError(f"lags must be >= 0, got {k}")
        if k not in out:
            out.append(k)
    if not out:
        raise ValueError("at least one lag is needed")
    return out


def stock_only(x: Column) -> Column:
    return F.when(F.col("asset_type") == "Stocks", x)


def pct_change(col: str) -> Column:
    """``x / previous x - 1``; NULL on the first row or a zero divisor."""
    return safe_pct_change(F.col(col), F.lag(col).over(_w()))


def full_window(length: int, *cols: str) -> Column:
    """True when every column has ``length`` non-NULL values in the frame."""
    conds = [F.count(c).over(_wl(length)) == length for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def rolling_std(col: str, length: int) -> Column:
    """Sample standard deviation over the last ``length`` rows, once full."""
    return F.when(full_window(length, col), F.stddev_samp(col).over(_wl(length)))


def ema_block_size(length: int) -> int:
    """Rows after which an older value's weight in the average is below 1e-16."""
    r = 1.0 - 2.0 / (length + 1.0)
    return max(1, int(math.ceil(math.log(1e-16) / math.log(r))))


def _in_blocks() -> Window:
    return Window.partitionBy("ticker").orderBy("_blk", "t")


def _with_blocks(df: DataFrame, length: int) -> DataFrame:
    """Add ``_blk``, which numbers the blocks of :func:`with_ema` along ``t``."""
    return df.withColumn("_blk", F.floor(F.col("t") / F.lit(ema_block_size(length))))


def with_ema(df: DataFrame, cols: dict[str, str], length: int) -> DataFrame:
    """Add exponential moving averages ``e[0] = x[0]``,
    ``e[t] = a x[t] + (1 - a) e[t-1]``, ``a = 2 / (length + 1)``.

    ``cols`` maps an input column to the output column. The recursion is
    evaluated with window sums: rows are cut into blocks of ``B`` rows, after
    which older weights fall under 1e-16. Within a block the average is a
    running sum with weights ``r^-j`` (``j`` the offset in the block, so the
    weights stay finite), and the previous block's last value carries the
    history with weight ``r^(j+1)``. A series with any NULL value gets NULL
    everywhere, since the recursion is undefined across a gap.
    """
    return _block_ema(_with_blocks(df, length), cols, length).drop("_blk")


def _block_ema(df: DataFrame, cols: dict[str, str], length: int) -> DataFrame:
    """:func:`with_ema` for rows with ``_blk``.

    All windows order a ticker's rows by block and date, which is the order of their
    dates. Spark then sorts the rows once, and a task holds them in one sort buffer.
    """
    a = 2.0 / (length + 1.0)
    r = 1.0 - a
    b = ema_block_size(length)
    w_all = _in_blocks().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Per-series facts in one pass: the first position, and whether a column
    # has no NULL at all.
    df = df.select(
        "*", F.min("t").over(w_all).alias("_first_t"),
        *[(F.count(src).over(w_all) == F.count(F.lit(1)).over(w_all)).alias(f"_full_{dst}")
          for src, dst in cols.items()])
    df = df.withColumn("_j", (F.col("t") % F.lit(b)).cast("double"))
    w_blk = Window.partitionBy("ticker", "_blk").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    w_prev = _in_blocks().rowsBetween(Window.unboundedPreceding, -1)
    coef = F.when(F.col("t") == F.col("_first_t"), F.lit(1.0)).otherwise(F.lit(a))
    for src, dst in cols.items():
        local = F.pow(F.lit(r), F.col("_j")) * F.sum(
            coef * F.col(src) * F.pow(F.lit(r), -F.col("_j"))).over(w_blk)
        df = df.withColumn(f"_loc_{dst}", local)
    for src, dst in cols.items():
        prev_end = F.last(F.when(F.col("_j") == b - 1, F.col(f"_loc_{dst}")), ignorenulls=True) \
            .over(w_prev)
        ema = F.col(f"_loc_{dst}") + F.pow(F.lit(r), F.col("_j") + 1) * F.coalesce(prev_end, F.lit(0.0))
        df = df.withColumn(dst, F.when(F.col(f"_full_{dst}"), ema))
    return df.drop("_first_t", "_j", *[f"_loc_{d}" for d in cols.values()],
                   *[f"_full_{d}" for d in cols.values()])


def with_lookback(df: DataFrame, length: int) -> DataFrame:
    """Add what :func:`lookback_cells`, :func:`std_cells` and :func:`ema_cells` need:
    the averages of :func:`with_ema`, ``_std_<c>`` (:func:`rolling_std`) of close and
    open, whether their window is full (``_whole_<c>``), and the ``_top`` and ``_bottom`` of the channel, NULL until its window is full.

    Several cells share a value of a window. Spark evaluates a window function
    anew wherever an expression repeats it, so each gets a column here. A window is
    full if it has ``length`` rows and starts after the last NULL: both are known
    without counting the values of every window.
    """
    w = _in_blocks().rowsBetween(-(length - 1), 0)
    so_far = _in_blocks().rowsBetween(Window.unboundedPreceding, 0)
    df = _block_ema(_with_blocks(df, length), EMA_COLS, length).select(
        "*", F.lag("t", length - 1).over(_in_blocks()).alias("_from"),
        *[F.last(F.when(F.col(c).isNull(), F.col("t")), ignorenulls=True).over(so_far).alias(f"_gap_{c}") for c in PRICE_METRICS],
        *[F.stddev_samp(c).over(w).alias(f"_sd_{c}") for c in EMA_COLS],
        F.max("high").over(w).alias("_high"), F.min("low").over(w).alias("_low"))
    full = {c: F.col("_from").isNotNull() & (F.col(f"_gap_{c}").isNull() | (F.col(f"_gap_{c}") < F.col("_from"))) for c in PRICE_METRICS}
    channel = full["high"] & full["low"]
    return df.withColumns({f"_std_{c}": F.when(full[c], F.col(f"_sd_{c}")) for c in EMA_COLS} | {
        f"_whole_{c}": full[c] for c in EMA_COLS} | {"_top": F.when(channel, F.col("_high")), "_bottom": F.when(channel, F.col("_low"))}).drop("_blk")


def to_long(df: DataFrame, metrics: dict[str, Column], keep_null: bool = False,
            id_cols: tuple[str, ...] = ("date", "ticker")) -> DataFrame:
    """Unpivot named expressions into ``(date, ticker, metric, value)`` rows.

    An expression yields no row where it is NULL, unless ``keep_null``; to
    emit a NULL value on purpose, wrap it as ``F.struct(value)`` via
    :func:`present`.
    """
    names = list(metrics)
    cols = [metrics[n].alias(f"_cell{i}") for i, n in enumerate(names)]
    wide = df.select(*id_cols, *cols)
    items = [F.struct(F.lit(n).alias("metric"), F.col(f"_cell{i}").alias("cell"))
             for i, n in enumerate(names)]
    out = (wide.select(*id_cols, F.explode(F.array(*items)).alias("kv"))
           .select(*id_cols, "kv.metric", F.col("kv.cell").alias("cell")))
    if not keep_null:
        out = out.where(F.col("cell").isNotNull())
    if dict(out.dtypes)["cell"].startswith("struct"):
        return out.select(*id_cols, "metric", F.col("cell.v").alias("value"))
    return out.withColumnRenamed("cell", "value")


def present(cond: Column, value: Column) -> Column:
    """A cell that exists where ``cond`` holds and carries ``value`` (maybe NULL)."""
    return F.when(cond, F.struct(value.cast("double").alias("v")))


def with_returns(df: DataFrame) -> DataFrame:
    """Add ``_pc_<c>`` (daily return) and ``_hp_<c>`` (the return exists) for
    the four prices of stock rows. The return is NULL on a zero divisor, but
    it still exists as a row."""
    is_stock = F.col("asset_type") == "Stocks" if "asset_type" in df.columns else F.lit(True)
    # All previous values in one window pass; the flags and returns are then
    # plain projections, so no further window operator is stacked per price.
    df = df.select("*", *[F.lag(c).over(_w()).alias(f"_prev_{c}") for c in PRICE_METRICS])
    out = []
    for c in PRICE_METRICS:
        prev = F.col(f"_prev_{c}")
        has = is_stock & F.col(c).isNotNull() & prev.isNotNull()
        out += [has.alias(f"_hp_{c}"), F.when(has, safe_pct_change(F.col(c), prev)).alias(f"_pc_{c}")]
    return df.select("*", *out).drop(*[f"_prev_{c}" for c in PRICE_METRICS])


def pct_change_long(stocks: DataFrame) -> DataFrame:
    """``<M> PC`` rows for each kept stock price series, after its first date."""
    df = with_returns(stocks)
    cells = {f"{m} PC": present(F.col(f"_hp_{c}"), F.col(f"_pc_{c}"))
             for c, m in PRICE_METRICS.items()}
    return to_long(df, cells)


def lag_return_cells(lags: list[int]) -> dict[str, Column]:
    """``Close PC Lag k`` and ``Open PC Lag k`` cells of stocks; needs
    :func:`with_returns`. Lag 0 is the return itself."""
    cells = {}
    for c in ("close", "open"):
        m = PRICE_METRICS[c]
        for k in lags:
            if k == 0:
                exists, r = F.col(f"_hp_{c}"), F.col(f"_pc_{c}")
            else:
                exists = F.coalesce(F.lag(f"_hp_{c}", k).over(_w()), F.lit(False))
                r = F.lag(f"_pc_{c}", k).over(_w())
            cells[f"{m} PC Lag {k}"] = present(exists & F.col(c).isNotNull(), r)
    return cells


def forward_open_cells() -> dict[str, Column]:
    """Tomorrow's open and open return, known at the next open.

    ``Open Forward Lag`` for stocks and the index, ``Open PC Forward Lag`` for
    stocks; both exist on every date that has a next date.
    """
    nxt = F.lead("open").over(_w())
    is_stock = F.col("asset_type") == "Stocks"
    # A stock without an open has no kept series; the index may lack single ones.
    has_next = (F.col("open").isNotNull() | ~is_stock) & F.lead("t").over(_w()).isNotNull()
    fwd_pc = F.try_divide(nxt, F.col("open")) - F.lit(1.0)
    index_has_open = F.count("open").over(Window.partitionBy("ticker")) > 0
    return {
        "Open Forward Lag": present(has_next & (is_stock | index_has_open), nxt),
        "Open PC Forward Lag": present(has_next & is_stock & nxt.isNotNull(), fwd_pc),
    }


def lookback_cells(length: int, ema_cols: dict[str, str]) -> dict[str, Column]:
    """Volatility, EMA z-score and channel position for Close and Open.

    ``ema_cols`` names the columns holding each price's EMA. Needs :func:`with_lookback`.
    """
    cells = {}
    hi, lo = F.col("_top"), F.col("_bottom")
    for c in ("close", "open"):
        m = PRICE_METRICS[c]
        std = F.col(f"_std_{c}")
        ema = F.col(ema_cols[c])
        cells[f"{m} VOL {length}"] = present(std.isNotNull() & ema.isNotNull(), F.try_divide(std, ema))
        z = F.when(std > 0, (F.col(c) - ema) / std).otherwise(F.lit(0.0))
        cells[f"{m} Z-Score {length}"] = present(F.col(c).isNotNull() & ema.isNotNull(), z)
        pos = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))
        cells[f"Channel Position {m} {length}"] = present(
            hi.isNotNull() & F.col(f"_whole_{c}"), pos)
    return cells


def vwap_cell(length: int) -> dict[str, Column]:
    """``Rolling VWAP L``: ``sum(tp * v) / sum(v)`` with ``tp = (h + l + c) / 3``."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    num = F.sum(tp * F.col("volume")).over(_wl(length))
    den = F.sum("volume").over(_wl(length))
    full = full_window(length, "high", "low", "close", "volume")
    return {f"Rolling VWAP {length}": present(full, F.try_divide(num, den))}


def std_cells(length: int) -> dict[str, Column]:
    out = {}
    for c in ("close", "open"):
        std = F.col(f"_std_{c}")
        out[f"{PRICE_METRICS[c]} STD {length}"] = present(std.isNotNull(), std)
    return out


def ema_cells(length: int, ema_cols: dict[str, str]) -> dict[str, Column]:
    return {f"{PRICE_METRICS[c]} EMA {length}": present(F.col(col).isNotNull() & F.col(c).isNotNull(),
                                                       F.col(col))
            for c, col in ema_cols.items()}


EMA_COLS = {"close": "_ema_close", "open": "_ema_open"}


def series_features(series: DataFrame, cells_of, length: int | None = None) -> DataFrame:
    """Long feature rows from the wide series panel.

    ``cells_of`` builds the named cells; when ``length`` is given, the columns of
    :func:`with_lookback` are added first.
    """
    df = with_lookback(series, length) if length else series
    return to_long(with_returns(df), cells_of())
