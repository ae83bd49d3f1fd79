"""Quality rules for documents: decision lists learned from labelled statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import _BYTES, _IS_GAP, _LINE_BYTES, Powers, mix, shingle_hashes, span_hashes, texts, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: Labelled documents that a decision list is learned from, at most.
LABELLED_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits", "n_lines", "n_distinct")
#: Shares of counts, which rules test beside the number of words.
RATIOS = {"word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"), "dup_line_share": ("n_dup_lines", "n_lines"),
          "repeat_share": ("n_repeat_words", "n_words"), "capital_share": ("n_capitals", "word_chars"), "mark_share": ("n_marks", "n_words"),
          "digit_share": ("n_digits", "word_chars"), "distinct_share": ("n_distinct", "n_words")}

_CLASSES = {"n_symbols": SYMBOLS, "n_capitals": bytes(range(65, 91)), "n_marks": b"!?", "n_digits": b"0123456789"}


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its row has an equal one before it, and any equal one."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return later, any_


def _count(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> np.ndarray:
    """The COUNTS of some texts, one row each."""
    n = len(offsets) - 1
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    words, first = word_hashes(data, offsets, powers)
    of_word = np.repeat(np.arange(n), np.diff(first))
    out = {"n_words": np.diff(first), "word_chars": per_row(~_IS_GAP[data] & (data & 0xC0 != 0x80))}
    for name, characters in _CLASSES.items():
        inside = np.zeros(256, bool)
        inside[list(characters)] = True
        out[name] = per_row(inside[data])

    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[offsets] = True
    lines = np.flatnonzero(begins[:-1])
    of_line = np.searchsorted(offsets, lines, "right") - 1
    if len(lines):
        hashes = span_hashes(_LINE_BYTES[data], lines, powers)
        with_word = np.add.reduceat(~_IS_GAP[data], lines, dtype=np.int64) > 0
        later, _ = _repeats(hashes[with_word], of_line[with_word])
        out["n_dup_lines"], out["n_lines"] = (np.bincount(x, minlength=n) for x in (of_line[with_word][later], of_line[with_word]))
    else:
        out["n_dup_lines"] = out["n_lines"] = np.zeros(n, np.int64)

    later, _ = _repeats(words, of_word)
    out["n_distinct"] = np.bincount(of_word[~later], minlength=n)
    # Words that a window covers which its text has twice.
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= first[1:][of_word]) if len(words) else np.zeros(0, np.int64)
    windows = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        windows = mix(windows * np.uint64(0x9E3779B97F4A7C15) + words[at + k])
    _, twice = _repeats(windows, of_word[at])
    edges = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + WINDOW, -1)
    covered = np.cumsum(edges)[: len(words)] > 0
    out["n_repeat_words"] = np.bincount(of_word[covered], minlength=n)
    return np.stack([out[name] for name in COUNTS], axis=1).astype(np.int64)


def text_counts(column: pa.Array) -> pa.Array:
    """The COUNTS of whole texts as a struct; a null text has none of anything."""
    powers = Powers()
    counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(_count(data, offsets, powers) for _, _, data, offsets in texts(column))])
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in counts.T], list(COUNTS))


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``_counts``."""
    return docs.withColumn("_counts", F.arrow_udf(text_counts, ", ".join(f"{c} long" for c in COUNTS))(F.col(text_column)))


def feature(name: str) -> Column:
    """A count, or a share of two counts (0 of nothing), of ``_counts``."""
    if name not in RATIOS:
        return F.col(f"_counts.{name}").cast("double")
    part, whole = (F.col(f"_counts.{c}") for c in RATIOS[name])
    return F.when(whole > 0, part / whole).otherwise(0.0)


FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True)
class Rule:
    """Documents that meet every test (feature, is at least, threshold) are rejected."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, x: np.ndarray) -> np.ndarray:
        met = np.ones(len(x), bool)
        for name, above, threshold in self.tests:
            value = x[:, FEATURES.index(name)]
            met &= value >= threshold if above else value < threshold
        return met

    def condition(self) -> Column:
        met = F.lit(True)
        for name, above, threshold in self.tests:
            met = met & (feature(name) >= threshold if above else feature(name) < threshold)
        return met


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the test with the highest information gain until no good document is covered."""
    rule, inside = Rule(()), np.ones(len(x), bool)
    while len(rule.tests) < 4 and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best = (0.0, None)
        for j, name in enumerate(FEATURES):
            order = np.argsort(x[inside, j], kind="stable")
            value, hit = x[inside, j][order], bad[inside][order]
            cuts = np.flatnonzero(value[1:] > value[:-1]) + 1
            below = np.concatenate([[0], np.cumsum(hit)])[cuts]
            for above, p1, all1 in ((False, below, cuts), (True, p - below, len(value) - cuts)):
                gain = p1 * (np.log2(np.maximum(p1, 1e-9) / all1) - np.log2(p / (p + n)))
                if len(gain) and gain.max() > best[0]:
                    cut = cuts[gain.argmax()]
                    best = (float(gain.max()), (name, above, float(value[cut - 1] + value[cut]) / 2))
        if best[1] is None:
            break
        rule = Rule((*rule.tests, best[1]))
        inside = rule.covers(x)
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    met = rule.covers(x)
    return (bad[met].sum() - (~bad[met]).sum()) / max(met.sum(), 1)


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.95, seed: int = 7) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune its last
    tests on the rest, drop what it covers and go on while rules stay precise.

    ``x`` has the FEATURES in order. Without rejected examples there are no rules.
    """
    rules, turn = [], np.random.default_rng(seed)
    while bad.any() and len(rules) < 16:
        grow = turn.random(len(x)) < 2 / 3
        if not bad[grow].any():
            break
        rule = _grow(x[grow], bad[grow])
        rule = max((Rule(rule.tests[:k]) for k in range(len(rule.tests), 0, -1)), key=lambda r: _worth(r, x[~grow], bad[~grow]), default=rule)
        met = rule.covers(x)
        if not rule.tests or bad[met].sum() < max(3, precision * met.sum()):
            break
        rules.append(rule)
        x, bad = x[~met], bad[~met]
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, id_column: str = "doc_id",
                      text_column: str = "text", label_column: str = "quality") -> list[Rule]:
    """Learn rules from documents labelled 1 (good) or 0, ``rows`` of them at
    most, chosen by a hash of their id. Null labels and ids do not count."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("_id"), (F.col(label_column) == 0).alias("_bad"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_bad").limit(rows)
    labelled = with_counts(docs.select(id_column, text_column).join(F.broadcast(chosen), F.col(id_column) == F.col("_id")), text_column)
    sample = labelled.select("_id", "_bad", *[feature(f).alias(f) for f in FEATURES]).toPandas().sort_values(["_id", "_bad"])
    return learn_rules(sample[list(FEATURES)].to_numpy(float), sample["_bad"].to_numpy(bool))


def verdict(rules: list[Rule], default: bool = True) -> Column:
    """The decision list as one conditional expression over ``_counts``: the
    first rule that covers a document rejects it; the others are kept."""
    if not rules:
        return F.lit(default)
    chain = F.when(rules[0].condition(), F.lit(False))
    for rule in rules[1:]:
        chain = chain.when(rule.condition(), F.lit(False))
    return chain.otherwise(F.lit(default))


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("_counts.n_words") < 20) | (100 * F.col("_counts.n_repeat_words") > 30 * F.col("_counts.n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``_counts``, ``base_failed`` and ``kept``.

    Texts that fail the base rules go; the rules learned from ``labels`` decide
    on the rest. Null and empty texts fail. Without labels, base rules decide alone.
    """
    rules = rules_from_labels(docs, labels, id_column=id_column, text_column=text_column)
    return with_counts(docs, text_column).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns
    as they were, whatever these are called. An empty table stays empty."""
    rules = rules_from_labels(docs, labels, id_column=id_column, text_column=text_column)
    return with_counts(docs, text_column).where(~base_failed() & verdict(rules)).select(*[F.col(f"`{c}`") for c in docs.columns])
