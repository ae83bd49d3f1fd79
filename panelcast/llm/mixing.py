"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.text import word_counts


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source with ``source_size`` and its ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, take the ``weights`` in turn and divide ``share`` of all sizes among
    them. No target passes ``most`` times its source's size; what is cut off
    goes to the others by weight. A source of size 0 has target 0.
    """
    # Ordered by how soon they fill up, sources are cut off from the front: one
    # is full if the level at which it fills is no higher than what the rest
    # could reach together.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target")))


def copies_of(rate: Column, key: Column) -> Column:
    """``rate`` rounded down, plus one with the probability of its fraction;
    the draw depends on ``key`` alone."""
    draw = F.shiftrightunsigned(key, 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _with_copies(rows: DataFrame, targets: DataFrame, seed: int, most: float) -> DataFrame:
    """``rows`` (``_id``, ``_source``, ``_size`` and more) with their source's
    ``_source_size`` and ``_target``, and ``_copies``."""
    targets = targets.select(F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    rate = F.when(F.col("_source_size") > 0, F.least(F.col("_target") / F.col("_source_size"), F.lit(float(most)))).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), "_id", "_source", "_size")
    return rows.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).withColumn("_copies", copies_of(rate, key))


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    count = F.arrow_udf(word_counts, "long")
    return docs.withColumns({"_id": F.col(id_column), "_source": F.col(source_column), "_size": count(F.col(text_column))})


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Per row: id, ``source``, ``size`` in words, ``source_size``, ``target``
    and ``copies``, the times that the mix takes it.

    Targets are those of :func:`source_targets`. Rows are drawn by a hash of
    seed, id, source and size, so reruns agree and repeated rows share their
    draw. Null and empty texts have size 0; an empty table gives an empty plan.
    """
    rows = stored(_sized(docs, id_column, text_column, source_column).select("_id", "_source", "_size"), "sizes")
    targets = source_targets(rows.select(F.col("_source").alias("source"), F.col("_size").alias("size")), weights, share, most)
    return _with_copies(rows, targets, seed, most).select(
        F.col("_id").alias(id_column), F.col("_source").alias("source"), F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), F.col("_copies").alias("copies"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The rows of the mix, each as often as :func:`mix_plan` takes it, with the
    columns of ``docs``.

    The table of targets has a row per source and is written first, so Spark
    knows its size and moves no texts to join it while it is small.
    """
    rows = _sized(docs, id_column, text_column, source_column)
    sizes = rows.select(F.col("_source").alias("source"), F.col("_size").alias("size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    return (_with_copies(rows, targets, seed, most)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
