"""Dealing documents to shards of equal bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.text import word_counts

GROUPS_PER_TASK = 200_000
#: A group with more than this part of a shard is placed before all others ...
LARGE = 0.02
#: ... and one with more than this part is split.
SPLIT = 0.25
#: How much bytes, tokens and rows count when a shard is chosen.
WEIGHTS = np.array([1, 0.001, 0.001])


def place(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Vector bin packing: the shard of each item, largest first, where the dot
    product of the item and the room left is highest. ``room`` is used up.

    Bytes count most, so that shards differ least in them."""
    shards = np.zeros(len(items), np.int32)
    for at in np.argsort(-items @ WEIGHTS, kind="stable"):
        shards[at] = to = (room @ (items[at] * WEIGHTS)).argmax()
        room[to] -= items[at]
    return shards


def shard_documents(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, ``size`` in bytes (UTF-8 and 8 more), ``text_crc32``, ``tokens``
    (words), ``shard`` from 0 and ``slot``, its place there, from 0 without gaps.

    Rows with equal texts stay together unless they would fill a quarter of a
    shard; null and empty texts are equal. The few groups that are large beside
    a shard are placed first, at most 150 for each shard. Tasks then deal the
    others, each in proportion to the room that is left.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.arrow_udf(word_counts, "long")(F.col(text_column)).alias("tokens"),
                              F.xxhash64(text).alias("group")), "sizes")
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    a_shard = np.maximum(np.array([x or 0 for x in total], float), 1) / shards
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "groups")
    part = F.greatest(*[F.col(c) / F.lit(float(x)) for c, x in zip(("size", "tokens", "rows"), a_shard)])

    large = groups.where(part > LARGE).orderBy("group").collect()
    room = np.ones((shards, 3))
    parts = [(g.group, np.array([g.size, g.tokens, g.rows]) / a_shard) for g in large]
    # No part is without rows, and each one counts with the rows that it will get.
    counts = [(g.rows, min(g.rows, max(1, int(np.ceil(x.max() / SPLIT))))) for g, (_, x) in zip(large, parts)]
    parts = [(group, x * (rows // n + (k < rows % n)) / rows) for (group, x), (rows, n) in zip(parts, counts) for k in range(n)]
    placed: dict[int, list[int]] = {}
    for (group, _), shard in zip(parts, place(np.array([x for _, x in parts]).reshape(-1, 3), room)):
        placed.setdefault(group, []).append(int(shard))
    of_large = docs.sparkSession.createDataFrame([(g.group, placed[g.group], g.rows) for g in large], "group long, shards array<int>, rows long")

    room = np.maximum(room, 0)
    room /= np.maximum(room.sum(axis=0), 1e-12)

    def deal(batches):
        table = pa.Table.from_batches(list(batches), pa.schema([("group", pa.int64()), *((c, pa.int64()) for c in ("size", "tokens", "rows"))])).sort_by("group")
        if table.num_rows:
            items = np.stack([table[c].to_numpy() for c in ("size", "tokens", "rows")], axis=1) / a_shard
            yield pa.record_batch([table["group"].combine_chunks(), pa.array(place(items, room * items.sum(axis=0)))], ["group", "shard"])

    tasks = -(-groups.count() // GROUPS_PER_TASK) or 1
    small = groups.where(part <= LARGE).repartition(tasks, "group").mapInArrow(deal, "group long, shard int")
    # ``of_large`` is bounded by the number of shards, not by the corpus.
    marked = rows.join(F.broadcast(of_large), "group", "left")
    # Rows of a split group take its shards in turn; those of a large one are dealt in hands of about 200.
    hand = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("rows") / 200))
    number = F.row_number().over(Window.partitionBy("group", "hand").orderBy("id")) - 1 + F.col("hand")
    several = marked.where("shards IS NOT NULL").withColumn("hand", hand).withColumn(
        "shard", F.element_at("shards", (number % F.size("shards") + 1).cast("int"))).drop("hand")
    both = several.drop("shards", "rows").unionByName(marked.where("shards IS NULL").drop("shards", "rows").join(small, "group"))

    # Slots: places within deals of a shard, after the rows of earlier deals.
    deals = -(-int(total[2]) // (shards * GROUPS_PER_TASK)) or 1
    both = stored(both.withColumn("deal", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(deals))), "shards")
    before = Window.partitionBy("shard").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("shard", "deal").count().select("shard", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place_in_deal = F.row_number().over(Window.partitionBy("shard", "deal").orderBy("id")) - 1
    return both.withColumn("slot", place_in_deal).join(starts, ["shard", "deal"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "tokens", "shard", (F.col("slot") + F.col("start")).alias("slot"))
