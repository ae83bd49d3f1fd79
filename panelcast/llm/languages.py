"""Language identification by known words, and by parts of words that are not known."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.terms import TERMS_HELD, term_counts, terms_of

#: Most characters of a part of a word.
LONGEST_PART = 4
#: Words and parts in a model, all languages together: some 100 MB in each Python worker.
ENTRIES = 500_000
#: The answer for a text without letters.
UNKNOWN = "und"

#: Scores of words that a task remembers.
_CELLS = 8_000_000


@dataclass
class LanguageModel:
    """Log frequencies of words and of their parts.

    ``found[item]`` holds pairs of a language's number and the item's log
    frequency there, above that of an item that the language was not seen to
    have. The latter is the same for all languages, so that one with few texts
    gains nothing by it. Parts are text and words are bytes, so they don't mix.
    """
    languages: list[str]
    prior: np.ndarray
    found: dict[bytes | str, list[tuple[int, float]]]

    def scores_of(self, item: bytes | str) -> tuple[float, ...]:
        """The log frequencies of a known word or part in all languages."""
        scores = [0.0] * len(self.languages)
        for language, above in self.found[item]:
            scores[language] = above
        return tuple(scores)


def _parts(word: str) -> Iterator[list[str]]:
    """Parts of a word, the longest ones first; a blank marks its ends."""
    word = f" {word} "
    for size in range(LONGEST_PART, 1, -1):
        yield [word[i : i + size] for i in range(len(word) - size + 1)]
    yield list(word[1:-1])


class _WordScores(dict):
    """Words to rows of ``scores``; new ones are scored when first asked for."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model, self.scores, self.parts = model, np.zeros((1024, len(model.languages))), {}

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self._score(word)
        return row

    def _score(self, word: bytes) -> tuple[float, ...] | list[float] | float:
        """Scores of a known word, or else the mean of its longest known parts."""
        found, seen = self.model.found, self.parts
        if word in found:
            return self.model.scores_of(word)
        for parts in _parts(word.decode(errors="replace")):
            known = [seen.get(p) or seen.setdefault(p, self.model.scores_of(p)) for p in parts if p in found]
            if known:
                return [sum(scores) / len(known) for scores in zip(*known)]
        return 0.0

    def total(self, words: list[bytes]) -> np.ndarray:
        if len(self) > min(TERMS_HELD, _CELLS // len(self.model.languages)):
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.scores[rows].sum(axis=0)


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", entries: int = ENTRIES) -> LanguageModel:
    """A model of the languages that ``docs`` name; rows without one teach nothing.

    Words are counted over all texts, and parts once for each distinct word. Each
    language keeps its most frequent words and parts of each size, an equal share
    of ``entries``, so the model's size is bounded however large ``docs`` is.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), 0
        for batch in batches:
            for lang, word in zip(*(c.to_pylist() for c in batch.columns)):
                for size, found in zip(range(LONGEST_PART, 0, -1), _parts(word.decode(errors="replace"))):
                    held -= len(counts[lang, size])
                    counts[lang, size].update(set(found))
                    held += len(counts[lang, size])
                if held > TERMS_HELD:
                    yield from counted(counts)
                    counts, held = defaultdict(Counter), 0
        yield from counted(counts)

    def counted(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, size), found in counts.items():
            n = len(found)
            yield pa.record_batch([pa.array([lang] * n, pa.string()), pa.array([size] * n, pa.int32()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                  ["lang", "size", "item", "count"])

    known = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).alias("lang"), F.lit("").alias("source"), F.lower(text_column).alias("text"))
    words = stored(term_counts(known), "words")
    pieces = words.select("lang", F.col("term").cast("binary")).mapInArrow(parts, "lang string, size int, item string, count long")
    items = stored(words.select("lang", F.lit(0).alias("size"), F.col("term").alias("item"), "count")
                   .union(pieces.groupBy("lang", "size", "item").agg(F.sum("count").alias("count")).select("lang", "size", "item", "count")), "items")

    rows = known.groupBy("lang").count().orderBy("lang").collect()
    languages, each = [r.lang for r in rows], entries // (max(len(rows), 1) * (LONGEST_PART + 1))
    number = {lang: i for i, lang in enumerate(languages)}
    totals = {(r["size"], r.lang): r.total for r in items.groupBy("lang", "size").agg(F.sum("count").alias("total")).collect()}
    most = {size: max(n for (s, _), n in totals.items() if s == size) for size, _ in totals}
    # How often an item must occur to be among a language's first ones, from how many occur how often.
    first = Window.partitionBy("lang", "size").orderBy(F.desc("count"))
    least = (items.groupBy("lang", "size", "count").agg(F.count("*").alias("n")).withColumn("so_far", F.sum("n").over(first))
             .where(F.col("so_far") <= each).groupBy("lang", "size").agg(F.min("count").alias("least")))
    found = defaultdict(list)
    for r in items.join(F.broadcast(least), ["lang", "size"]).where("count >= least").select("lang", "size", "item", "count").toLocalIterator():
        above = math.log(2 * r["count"] * most[r["size"]] / totals[r["size"], r.lang])
        found[r["item"] if r["size"] else r["item"].encode()].append((number[r.lang], above))
    counts = np.array([r["count"] for r in rows], float)
    return LanguageModel(languages, np.log(counts / max(counts.sum(), 1)), dict(found))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text, as a struct.

    Every word counts: its log frequency in each language if the model knows it,
    else that of its longest known parts. ``score`` is the probability of the
    language that fits best, between 0 and 1; of equal ones the first by name is
    taken. A text that is null or has no letter is :data:`UNKNOWN`, with score 0;
    so is every text if the model has no language.
    """
    shared = spark.sparkContext.broadcast(model)

    def detect(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        words = _WordScores(model)
        for column in columns:
            names, scores = [], []
            for text in column:
                text = text.as_py()
                known = bool(model.languages and text and any(map(str.isalpha, text)))
                total = model.prior + sum(words.total(part) for part in terms_of(text.encode())) if known else None
                names.append(model.languages[total.argmax()] if known else UNKNOWN)
                scores.append(float(1 / np.exp(total - total.max()).sum()) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(detect, "lang_pred string, score double")(F.lower(text))
