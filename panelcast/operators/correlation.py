"""Pairwise Pearson correlation of many series, and pruning by correlation.

A series is ``(group..., key)`` with values at integer positions (calendar
``t``). Correlating every pair is quadratic, so the work is cut into blocks:

1. Each series becomes one row holding its positions and values (bounded by
   the number of trading dates, which does not grow with the universe).
2. Series are hashed into ``nb`` blocks of about ``block_size`` series each.
3. Every series row is sent to each block pair it belongs to, ``(b, p)`` with
   ``b <= p``; one task per block pair multiplies two dense
   ``block_size x dates`` matrices with NumPy (Arrow-batched ``applyInPandas``)
   and emits only the pairs it is asked for (above a threshold, or all).

Correlation is pairwise-complete: only positions where both series have a
value count. It is NULL with fewer than two shared positions or zero variance
on them. Every block pair holds about ``2 * block_size`` series, so no task
grows with the number of series, and no single group or date is a hot key.

With a threshold, few block pairs are compared so. Each series is first rounded to
a byte for each value, which takes a sixteenth of the space, and the rounded ones are
compared in large blocks. The size of a series' rounding error bounds how far off
any of its correlations can be, so no pair is lost. Whole series are then sent only to
blocks with a possible partner, and what they have in common is computed from all
digits.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import materialize

DEFAULT_BLOCK = 128
#: Series in a block of rounded ones, and how many of them are compared with the other block at a time.
ROUNDED_BLOCK, STRIPE = 4096, 256

# The per-block function runs in Python workers; shipping this module by value
# means executors need only NumPy and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dense(frame: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(frame), width))
    m = np.zeros((len(frame), width))
    for i, (ts, vs) in enumerate(zip(frame["_ts"], frame["_vs"])):
        ts = np.asarray(ts, dtype=np.int64)
        vs = np.asarray(vs, dtype=np.float64)
        if len(ts):
            mu = vs.mean()
            x[i, ts] = vs - mu
            m[i, ts] = 1.0
    return x, m


def _pair_stats(xa, ma, xb, mb):
    n = ma @ mb.T
    sa = xa @ mb.T
    sb = ma @ xb.T
    saa = (xa * xa) @ mb.T
    sbb = ma @ (xb * xb).T
    sab = xa @ xb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        tol = 1e-12
        ok = (n >= 2) & (va > tol * np.maximum(saa, 1e-300)) & (vb > tol * np.maximum(sbb, 1e-300))
        corr = np.where(ok, cov / np.sqrt(np.where(ok, va * vb, 1.0)), np.nan)
    return np.clip(corr, -1.0, 1.0), n


def _block_pair_fn(group_cols: list[str], threshold: float | None, diagonal: bool, earliest: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = [*group_cols, "key_a", "key_b", "corr", "n"]
        if pdf.empty:
            return pd.DataFrame(columns=cols)
        lo_blk, hi_blk = pdf["_lo"].iloc[0], pdf["_hi"].iloc[0]
        width = 1 + max((int(max(ts)) for ts in pdf["_ts"] if len(ts)), default=0)
        a = pdf[pdf["_blk"] == lo_blk].sort_values("_key").reset_index(drop=True)
        b = a if lo_blk == hi_blk else pdf[pdf["_blk"] == hi_blk].sort_values("_key").reset_index(drop=True)
        xa, ma = _dense(a, width)
        xb, mb = (xa, ma) if lo_blk == hi_blk else _dense(b, width)
        corr, n = _pair_stats(xa, ma, xb, mb)
        ka = a["_key"].to_numpy(dtype=object)
        kb = b["_key"].to_numpy(dtype=object)
        ka_grid = np.repeat(ka[:, None], len(kb), axis=1)
        kb_grid = np.repeat(kb[None, :], len(ka), axis=0)
        # Each unordered pair once, as (smaller key, larger key).
        want = ka_grid < kb_grid if lo_blk == hi_blk else np.ones(corr.shape, dtype=bool)
        if diagonal and lo_blk == hi_blk:
            want = want | (ka_grid == kb_grid)
        if threshold is not None:
            want = want & (np.abs(np.nan_to_num(corr, nan=0.0)) > threshold)
        ii, jj = np.nonzero(want)
        first = np.where(ka[ii] <= kb[jj], ka[ii], kb[jj])
        second = np.where(ka[ii] <= kb[jj], kb[jj], ka[ii])
        c = corr[ii, jj]
        out = pd.DataFrame({"key_a": first, "key_b": second,
                            "corr": np.where(np.isnan(c), None, c).astype(object),
                            "n": n[ii, jj].astype(np.int64)})
        if earliest:
            out = out.sort_values("key_a").drop_duplicates("key_b")
        for g in group_cols:
            out.insert(0, g, pdf[g].iloc[0])
        return out[cols]
    return run


def _unit(values: np.ndarray) -> np.ndarray | None:
    """Deviations from the mean with length 1; None for a constant series."""
    x = values - values.mean()
    length = np.linalg.norm(x)
    return x / length if length > 1e-9 * max(np.abs(values).max(), 1e-300) * math.sqrt(len(x)) else None


def _rounded(series: DataFrame, group_cols: list[str]) -> DataFrame:
    """Deviations from the mean with length 1, as ``_steps`` of size ``_step`` in one byte
    each, and the length ``_off`` of the rounding error.

    ``_steps`` is NULL for a series with gaps or next to no variance. A constant one
    has no row, as it correlates with none.
    """
    def steps(vs: pd.Series, whole: pd.Series) -> pd.DataFrame:
        out = []
        for v, w in zip(vs, whole):
            x = _unit(np.asarray(v, float)) if w else None
            if x is None:
                out.append((None, None, None))
                continue
            step = np.abs(x).max() / 127
            near = np.rint(x / step)
            out.append((near.astype(np.int8).tobytes(), step, np.linalg.norm(x - near * step)))
        return pd.DataFrame(out, columns=["_steps", "_step", "_off"])

    first, last = F.element_at("_ts", 1), F.element_at("_ts", -1)
    span = series.groupBy(*group_cols).agg((F.max(last) - F.min(first) + 1).alias("_span"))
    rounding = F.pandas_udf(steps, "_steps binary, _step double, _off double")("_vs", F.size("_ts") == F.col("_span"))
    varied = series.where(F.array_min("_vs") < F.array_max("_vs"))
    return varied.join(span, group_cols).select(*group_cols, "_key", rounding.alias("_r")).select(*group_cols, "_key", "_r.*")


def _earlier_partners_fn(group_cols: list[str], threshold: float, earliest: bool):
    """For each series of two blocks, the earlier ones (key order) with which it may
    correlate beyond the threshold. With ``earliest``, none after the first that surely does."""
    def values(frame: pd.DataFrame) -> np.ndarray:
        steps = np.frombuffer(b"".join(frame["_steps"]), np.int8).reshape(len(frame), -1)
        return steps.astype(np.float32) * frame["_step"].to_numpy(np.float32)[:, None]

    def partners(a: tuple, b: tuple) -> list[np.ndarray]:
        (ka, xa, ea), (kb, xb, eb) = a, b
        place, n_before, found = np.arange(len(kb)), np.searchsorted(kb, ka), []
        single = xa.shape[1] * np.finfo(np.float32).eps
        for i in range(0, len(ka), STRIPE):
            part = slice(i, i + STRIPE)
            about = np.abs(xa[part] @ xb.T)
            off = ea[part, None] + eb + ea[part, None] * eb + single
            before = place < n_before[part, None]
            may = before & (about + off > threshold)
            if earliest:
                sure = before & (about - off > threshold)
                may &= place <= np.where(sure.any(axis=1), sure.argmax(axis=1), len(kb))[:, None]
            found += [kb[m] for m in may]
        return found

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key")
        ends = [pdf["_lo"].iloc[0], pdf["_hi"].iloc[0]]
        sides = [(f["_key"].to_numpy(dtype=object), values(f), f["_off"].to_numpy()) for f in (pdf[pdf["_blk"] == e] for e in sorted(set(ends)))]
        out = [pd.DataFrame({"_key": a[0], "_earlier": partners(a, b)}) for a, b in ([sides * 2] if len(sides) == 1 else [sides, sides[::-1]])]
        out = pd.concat(out)
        out = out[out["_earlier"].map(len) > 0]
        for g in group_cols:
            out.insert(0, g, pdf[g].iloc[0])
        return out[[*group_cols, "_key", "_earlier"]]
    return run


def _all_block_pairs(series: DataFrame, n_blocks: int) -> DataFrame:
    """``series`` in blocks by hash (``_blk``), once for each pair of blocks (``_lo``, ``_hi``) with its own."""
    series = series.withColumn("_blk", F.pmod(F.xxhash64("_key"), F.lit(n_blocks)).cast("int"))
    return series.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_p")).select(
        "*", F.least("_blk", "_p").alias("_lo"), F.greatest("_blk", "_p").alias("_hi")).drop("_p")


def _near_blocks(series: DataFrame, group_cols: list[str], threshold: float, block_size: int, largest: int, earliest: bool) -> DataFrame:
    """``series`` in blocks (``_blk``), once for each pair of blocks (``_lo``,
    ``_hi``) that may hold two series correlated beyond the threshold. The largest
    group has ``largest`` series."""
    rounded = materialize(_rounded(series, group_cols))
    key = series.schema["_key"].dataType
    schema = T.StructType([*[series.schema[g] for g in group_cols], T.StructField("_key", key), T.StructField("_earlier", T.ArrayType(key))])
    spread = _all_block_pairs(rounded.where(F.col("_steps").isNotNull()), math.ceil(largest / ROUNDED_BLOCK))
    links = materialize(spread.groupBy(*group_cols, "_lo", "_hi").applyInPandas(_earlier_partners_fn(group_cols, threshold, earliest), schema))
    links = links.select(*group_cols, "_key", F.explode("_earlier").alias("_other"))

    # Series with the same earliest partner share a block, or several if they are many.
    n = math.ceil(largest / block_size)
    leads = links.select(*group_cols, F.explode(F.array("_key", "_other")).alias("_key"), F.col("_other").alias("_lead")).groupBy(*group_cols, "_key").agg(F.min("_lead").alias("_lead"))
    parts = leads.groupBy(*group_cols, "_lead").agg(F.ceil(F.count("*") / block_size).alias("_parts"))
    part = F.pmod(F.xxhash64("_key"), F.col("_parts"))
    block = F.when(F.col("_parts") > 1, F.xxhash64("_lead", part)).otherwise(F.pmod(F.xxhash64("_lead"), F.lit(n)))
    blocks = materialize(leads.join(parts, [*group_cols, "_lead"]).select(*group_cols, "_key", block.alias("_blk")))
    ends = links.join(blocks, [*group_cols, "_key"]).withColumnRenamed("_blk", "_a").drop("_key").join(
        blocks.withColumnsRenamed({"_key": "_other", "_blk": "_b"}), [*group_cols, "_other"])

    # Series with gaps meet all others: rounding bounds nothing on the dates that two of them share.
    gaps = rounded.where(F.col("_steps").isNull()).groupBy(*group_cols).count().agg(F.max("count")).first()[0]
    if gaps:
        own = F.when(F.col("_steps").isNull(), -1 - F.pmod(F.xxhash64("_key"), F.lit(math.ceil(gaps / block_size)))).otherwise(n + F.pmod(F.xxhash64("_key"), F.lit(n)))
        blocks = materialize(rounded.join(blocks, [*group_cols, "_key"], "left").select(*group_cols, "_key", F.coalesce("_blk", own).alias("_blk"), F.col("_steps").isNull().alias("_gaps")))
        every = blocks.groupBy(*group_cols, "_blk").agg(F.max("_gaps").alias("_gaps"))
        some = every.where("_gaps").select(*group_cols, F.col("_blk").alias("_a"))
        ends = ends.select(*group_cols, "_a", "_b").unionByName(some.join(every.select(*group_cols, F.col("_blk").alias("_b")), group_cols))
    pairs = ends.select(*group_cols, F.least("_a", "_b").alias("_lo"), F.greatest("_a", "_b").alias("_hi")).distinct()
    needed = pairs.select("*", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_blk"))
    return series.join(blocks.select(*group_cols, "_key", "_blk"), [*group_cols, "_key"]).join(needed, [*group_cols, "_blk"])


def stored_series(values: DataFrame, group_cols: list[str], key: str, pos: str = "t", value: str = "value") -> DataFrame:
    """A materialised row for each series: its key as ``_key``, its positions ``_ts``
    and its values ``_vs``. Both are empty for a series without any value."""
    point = F.struct(F.col(pos).cast("int").alias("_t"), F.col(value).cast("double").alias("_v"))
    series = values.groupBy(*group_cols, F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), point))).alias("_p"))
    return materialize(series.select(*group_cols, "_key", F.col("_p._t").alias("_ts"), F.col("_p._v").alias("_vs")))


def pairwise_correlation(values: DataFrame, group_cols: list[str], key: str, pos: str = "t",
                         value: str = "value", threshold: float | None = None,
                         diagonal: bool = False, earliest: bool = False, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Correlation of every pair of series within each group.

    Returns ``group..., key_a, key_b, corr, n`` with ``key_a < key_b``
    (byte order), only pairs with ``abs(corr) > threshold`` when a threshold
    is given, and the diagonal when ``diagonal`` is set. ``earliest`` is for pruning:
    for each ``key_b``, a pair of blocks then returns the smallest ``key_a`` alone.
    """
    series = stored_series(values.where(F.col(value).isNotNull()), group_cols, key, pos, value)
    return correlated_series(series, group_cols, threshold, diagonal, earliest, block_size)


def correlated_series(series: DataFrame, group_cols: list[str], threshold: float | None = None,
                      diagonal: bool = False, earliest: bool = False, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """:func:`pairwise_correlation` of :func:`stored_series`; those without values have none."""
    series = series.where(F.size("_ts") > 0)
    # Number of blocks from the largest group's series count (one scalar).
    largest = series.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    nb = max(1, int(math.ceil(largest / block_size)))
    if threshold is not None and nb > 1:
        spread = _near_blocks(series, group_cols, threshold, block_size, largest, earliest)
    else:
        spread = _all_block_pairs(series, nb)
    key = series.schema["_key"].dataType
    schema = T.StructType(
        [series.schema[g] for g in group_cols]
        + [T.StructField("key_a", key), T.StructField("key_b", key),
           T.StructField("corr", T.DoubleType()), T.StructField("n", T.LongType())])
    fn = _block_pair_fn(group_cols, threshold, diagonal, earliest)
    return spread.groupBy(*group_cols, "_lo", "_hi").applyInPandas(fn, schema)


def full_matrix(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Both triangles from the upper triangle plus diagonal."""
    mirror = pairs.where(F.col("key_a") != F.col("key_b")).select(
        *group_cols, F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"), "corr", "n")
    return pairs.unionByName(mirror)


def prune_by_correlation(keys: DataFrame, pairs: DataFrame, group_cols: list[str], key: str) -> DataFrame:
    """A series is dropped if it correlates beyond the threshold with any
    earlier series (key order), whether that one is dropped or not. ``pairs``
    holds only pairs beyond the threshold, the earliest ones at least. Returns ``kept`` and ``by``,
    the earliest such earlier key."""
    first_by = pairs.groupBy(*group_cols, F.col("key_b").alias(key)).agg(F.min("key_a").alias("by"))
    return (keys.join(first_by, [*group_cols, key], "left")
            .select(*group_cols, key, F.col("by").isNull().alias("kept"), "by"))
