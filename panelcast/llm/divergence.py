"""How the sources of a corpus differ in the terms that they use.

Within a language, each source's term frequencies are held against those of the
language and of every other source. Equal pairs of counts give equal results, so
results are worked out once for each pair of counts (a cell) and not per term.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.terms import term_counts

#: Sources whose counts of a term are compared at once.
BLOCK = 256

_PAIRS_AT_ONCE = 1 << 20
_GROUP = ["lang", "source"]


def _share(count: str | Column, total: str, kept: str = "n_kept") -> Column:
    """Smoothed share of a count in billionths, rounded down, plus one."""
    count = F.lit(count) if isinstance(count, int) else F.col(count)
    parts = (count + 2).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = F.greatest(F.col(total) + 2 * F.col(kept), F.lit(1)).cast("decimal(28,0)")
    return F.call_function("div", parts, whole).cast("long") + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference_of(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _leading_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each group uses more than its language, with ``value``.

    Cells are ranked first, each standing for as many terms as it has. Only cells
    that reach into the top are looked up among the terms.
    """
    cell = [*_GROUP, "count", "lang_count"]
    cells = terms.groupBy(cell).agg(F.count("*").alias("n")).join(groups, _GROUP)
    cells = cells.withColumns({"p": _share("count", "total"), "q": _share("lang_count", "lang_total")}).where("p > q")
    cells = stored(cells.select(*cell, "n", _difference(F.col("p"), F.col("q")).alias("value")), "cells")
    by_value = Window.partitionBy(_GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*_GROUP, "value").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top)
    leading = cells.join(values.select(*_GROUP, "value"), [*_GROUP, "value"]).select(*cell, "value")
    rank = F.row_number().over(Window.partitionBy(_GROUP).orderBy(F.desc("value"), "term"))
    return terms.join(leading, cell).withColumn("rank", rank).where(F.col("rank") <= top).select(*_GROUP, F.col("term").alias("item"), "value", "rank")


def _shared_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """What terms that two sources both use add to the pair's value beyond
    :func:`_source_pairs`' sums for terms that one of them lacks.

    Counts of a term lie in arrays of at most ``BLOCK`` sources. A task compares
    arrays and keeps sums for pairs of sources, not rows for pairs.
    """
    use = F.struct((F.col("number") % BLOCK).alias("slot"), _share("count", "total").alias("p"), F.col("p_none").alias("none"))
    blocks = (terms.join(groups, _GROUP).groupBy("lang", "term", F.floor(F.col("number") / BLOCK).alias("block")).agg(F.collect_list(use).alias("uses")))
    other = blocks.select("lang", "term", F.col("block").alias("other_block"), F.col("uses").alias("other_uses"))
    both = blocks.join(other, ["lang", "term"]).select("lang", "block", "other_block", "uses", "other_uses")

    def lists(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
        values = column.flatten()
        return np.diff(column.offsets.to_numpy()), [values.field(i).to_numpy() for i in range(3)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            at = 0
            while at < len(keys):
                end = at + 1
                most = max(1, _PAIRS_AT_ONCE // BLOCK**2)
                while end < len(keys) and keys[end] == keys[at] and end - at < most:
                    end += 1
                (n, mine), (m, theirs) = lists(batch.column(3).slice(at, end - at)), lists(batch.column(4).slice(at, end - at))
                # Every use in a row of the first list meets every one of the same row's second list.
                repeats = np.repeat(m, n)
                first = np.repeat(np.cumsum(m) - m, n)
                left = np.repeat(np.arange(len(repeats)), repeats)
                right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first, repeats)
                slot, p, p_none = (x[left] for x in mine)
                other, q, q_none = (x[right] for x in theirs)
                value = _difference_of(p, q) - _difference_of(p, q_none) - _difference_of(p_none, q) + _difference_of(p_none, q_none)
                total = sums.setdefault(keys[at], np.zeros(BLOCK * BLOCK, np.int64))
                np.add.at(total, slot * BLOCK + other, value)
                at = end
            if len(sums) > 100:
                yield from _sums(sums)
                sums = {}
        yield from _sums(sums)

    sums = both.mapInArrow(compare, "lang string, number long, other_number long, value long")
    names = groups.select("lang", "source", "number")
    return (sums.groupBy("lang", "number", "other_number").agg(F.sum("value").alias("value")).join(names, ["lang", "number"])
            .join(names.select("lang", F.col("source").alias("item"), F.col("number").alias("other_number")), ["lang", "other_number"])
            .select(*_GROUP, "item", "value"))


def _sums(sums: dict) -> Iterator[pa.RecordBatch]:
    for (lang, block, other), total in sums.items():
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(block * BLOCK + found // BLOCK),
                               pa.array(other * BLOCK + found % BLOCK), pa.array(total[found])], ["lang", "number", "other_number", "value"])


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group and other source of its language (``item``) the ``value``
    summed over all kept terms."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"), F.col("n_terms").alias("other_terms"))
    absent = groups.join(others, "lang").select(
        *_GROUP, "item", ((F.col("n_kept") - F.col("n_terms") - F.col("other_terms")) * _difference(F.col("p_none"), F.col("q_none"))).alias("value"))
    cells = terms.groupBy(*_GROUP, "count").agg(F.count("*").alias("n")).join(groups, _GROUP).select(*_GROUP, "n", _share("count", "total").alias("p"))
    one = cells.join(others, "lang").groupBy(*_GROUP, "item").agg(F.sum(F.col("n") * _difference(F.col("p"), F.col("q_none"))).alias("value"))
    one = stored(one, "one-sided")
    parts = absent.union(one).union(one.select("lang", "item", "source", "value")).union(_shared_terms(terms, groups))
    return parts.where("source != item").groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
                      least_documents: int = 10, top: int = 10) -> DataFrame:
    """How each group of documents, a language and source, differs from others.

    Terms are runs of letters and characters beyond ASCII; only A-Z are
    lower-cased. A language keeps those that at least ``least_documents`` of its
    documents hold. For kept terms, a group's or language's smoothed share is
    ``p = 1 + floor(10**9 * (count + 2) / (all counts + 2 * kept terms))``, and
    two shares differ by ``floor((p - q)**2 / (p + q))``.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source of the language, with the differences
      summed over all kept terms
    * part ``term``: the ``top`` terms that the group uses more than its language
      does, with their difference

    Higher values come first, then items in UTF-8 order. Null texts, languages
    and sources are empty ones. Groups without terms have pairs too; an empty
    table gives no rows. Repeated rows are documents of their own.
    """
    counts = stored(term_counts(docs, lang_column, source_column, text_column), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    kept = stored(kept.drop("docs"), "kept-terms")
    terms = stored(counts.drop("docs").join(kept, ["lang", "term"]), "group-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_kept"), F.sum("lang_count").alias("lang_total"))
    sizes = terms.groupBy(_GROUP).agg(F.count("*").alias("n_terms"), F.sum("count").alias("total"))
    groups = docs.select(F.coalesce(lang_column, F.lit("")).alias("lang"), F.coalesce(source_column, F.lit("")).alias("source")).distinct()
    groups = groups.join(langs, "lang", "left").join(sizes, _GROUP, "left").fillna(0)
    groups = groups.withColumns({"number": F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1, "p_none": _share(0, "total")})
    groups = stored(groups, "groups")

    rank = F.row_number().over(Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item"))
    pairs = _source_pairs(terms, groups).withColumn("rank", rank)
    columns = [*_GROUP, "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .union(_leading_terms(terms, groups, top).withColumn("part", F.lit("term")).select(columns)))
