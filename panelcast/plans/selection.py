"""Floating forward feature selection scored on expanding folds.

Each round scores many candidate subsets at once: the training rows of the
design matrix are replicated once per candidate, each copy sliced in Spark to
that candidate's columns (so a copy carries at most ``max_size`` values per
row), and one ``applyInPandas`` task per candidate fits a small logistic model
on each expanding fold and returns its mean validation accuracy. Only one row
per candidate returns to the driver, which keeps the subset bookkeeping.

Forward step: add the feature whose subset scores best. Floating step: while
dropping one feature (other than the one just added) gives a better score than
the best seen for the smaller size, drop it. The search stops at
``min(floor(sqrt(rows)), columns)`` features and returns the best subset of
every size.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.validation import fold_bounds

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-3, iters: int = 30) -> np.ndarray:
    """Newton steps for an L2-penalised logistic model with intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    reg = np.full(xb.shape[1], l2)
    reg[0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-np.clip(xb @ w, -30, 30)))
        g = xb.T @ (p - y) / len(y) + reg * w
        h = (xb * (p * (1 - p))[:, None]).T @ xb / len(y) + np.diag(reg + 1e-9)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _cv_accuracy(x: np.ndarray, y: np.ndarray, folds: list[tuple[int, int, int]]) -> float:
    scores = []
    for tr, vf, vl in folds:
        xt, yt = x[:tr], y[:tr]
        mu, sd = xt.mean(axis=0), xt.std(axis=0)
        sd[sd == 0] = 1.0
        w = _fit_logistic((xt - mu) / sd, yt)
        xv = (x[vf:vl + 1] - mu) / sd
        pred = (np.hstack([np.ones((len(xv), 1)), xv]) @ w > 0).astype(float)
        scores.append(float((pred == y[vf:vl + 1]).mean()))
    return float(np.mean(scores))


def _score_fn(folds):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        x = np.vstack(pdf["x"].to_numpy())
        y = pdf["label"].to_numpy(dtype=float)
        return pd.DataFrame({"cand": [int(pdf["cand"].iloc[0])], "score": [_cv_accuracy(x, y, folds)]})
    return run


def _score_subsets(train: DataFrame, subsets: list[list[int]], folds) -> list[float]:
    spark = train.sparkSession
    cands = spark.createDataFrame([(i, s) for i, s in enumerate(subsets)], "cand int, cols array<int>")
    rows = train.select("t", "label", vector_to_array("features").alias("f"))
    copies = rows.join(F.broadcast(cands)) if len(subsets) <= 100_000 else rows.join(cands)
    sliced = copies.select("cand", "t", "label",
                           F.transform("cols", lambda i: F.element_at("f", i + 1)).alias("x"))
    scored = sliced.groupBy("cand").applyInPandas(_score_fn(folds), "cand int, score double")
    got = {r["cand"]: r["score"] for r in scored.collect()}
    return [got[i] for i in range(len(subsets))]


def stepwise_select(train: DataFrame, n_rows: int, n_cols: int, folds: int = 3,
                    max_size: int | None = None) -> list[tuple[int, list[int], float]]:
    """``[(size, columns, score), ...]``: the best subset found for each size."""
    limit = min(int(math.floor(math.sqrt(n_rows))), n_cols)
    if max_size is not None:
        limit = min(limit, max_size)
    bounds = fold_bounds(n_rows, folds)
    best: dict[int, tuple[list[int], float]] = {}
    current: list[int] = []
    while len(current) < limit:
        rest = [c for c in range(n_cols) if c not in current]
        subsets = [sorted(current + [c]) for c in rest]
        scores = _score_subsets(train, subsets, bounds)
        i = int(np.argmax(scores))
        added = rest[i]
        current = subsets[i]
        size = len(current)
        if size not in best or scores[i] > best[size][1]:
            best[size] = (current, scores[i])
        while len(current) > 2:
            drops = [[c for c in current if c != d] for d in current if d != added]
            if not drops:
                break
            d_scores = _score_subsets(train, drops, bounds)
            j = int(np.argmax(d_scores))
            k = len(current) - 1
            if d_scores[j] > best.get(k, ([], -1.0))[1]:
                current = drops[j]
                best[k] = (current, d_scores[j])
            else:
                break
    return [(k, cols, s) for k, (cols, s) in sorted(best.items())]
