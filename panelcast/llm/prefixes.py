"""The prefix trie of a set of conversations, rolled up in bands of depth.

Every distinct way in which conversations begin is a node. What a training run
saves by computing a shared beginning once is a sum over the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import stored
from panelcast.llm.text import word_counts

#: Depths in a band: no node is copied to more ancestors than that at once.
BAND = 16

_AMOUNTS = ("n_leaves", "saved_tokens")


def numbered(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``, from 1 within each ``group`` in the given order.

    ``group`` is a long column without nulls. Rows are dealt by range, so many
    tasks share a group that holds most of them; ``part`` tells which.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, n = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy()
            first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            lengths = np.diff(np.append(first, len(groups)))
            place = np.arange(1, len(groups) + 1) - np.repeat(first, lengths)
            if groups[0] == last:
                place[: lengths[0]] += n
            last, n = groups[-1], place[-1]
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(groups), part), pa.int32()), pa.array(place, pa.int64())],
                                  [*batch.schema.names, "part", "place"])

    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType())])
    by = [F.col(group), *order]
    parts = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(count, schema), "numbered")
    return _carried(parts, group, {"place": F.lit(1)}, F.sum, lambda a, b: a + b)


def _carried(rows: DataFrame, group: str, amounts: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """Add to running figures what the ``group`` had in earlier parts.

    Only a part that begins inside a group gets a row to join, so there are
    fewer of them than parts and they can be broadcast.
    """
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(*[total(x).alias(c) for c, x in amounts.items()])
    before = parts.select(group, "part", *[total(c).over(earlier).alias(f"_{c}") for c in amounts]).where(F.col(f"_{next(iter(amounts))}").isNotNull())
    found = rows.join(F.broadcast(before), [group, "part"], "left")
    return found.select(*[add(F.col(c), F.coalesce(f"_{c}", F.lit(0))).alias(c) if c in amounts else c for c in rows.columns])


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation (``conv``) and depth: the key (``a``, ``b``)
    of its beginning of that many turns, the key without the last one
    (``up_a``, ``up_b``) and the last one's ``words``.

    Keys are 128 bits: hashes of the turns and their places, combined by
    exclusive or, so that parts of a conversation can be hashed apart.
    """
    turns = numbered(turns, "conv", F.asc_nulls_first("turn"), F.col("role"), F.col("a"), F.col("b"))
    turns = turns.withColumns({"own_a": F.xxhash64("place", "a"), "own_b": F.xxhash64("place", "b")})
    so_far = Window.partitionBy("conv", "part").orderBy("place")
    turns = turns.withColumns({"a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far)})
    turns = _carried(turns, "conv", {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    below = turns.select("conv", F.col("place").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                         F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "words")
    known = turns.select("conv") if conversations is None else turns.select("conv").union(conversations)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return below.union(known.distinct().select("conv", zero, zero, zero, none, none, zero))


def _subtree_totals(nodes: DataFrame, steps: DataFrame, deepest: int, band: int) -> DataFrame:
    """``nodes`` (``conv``, ``depth``, ``a``, ``b`` and amounts) with the amounts
    summed over their subtrees.

    A node's smallest member passes through all of its ancestors, so that
    conversation's steps tell their keys. Amounts first go to ancestors in the
    same band. The tops of the bands are a trie as well, lower by the factor
    ``band``, and are summed alike; then each complete top adds its total to its
    ancestors in the band above.
    """
    sums = [F.min("conv").alias("conv"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in _AMOUNTS]]
    in_band = F.floor(F.col("depth") / band)
    path = steps.select("conv", in_band.alias("band"), F.col("depth").alias("at"), "a", "b")
    own = nodes.select("conv", in_band.alias("band"), F.col("depth").alias("of"), *_AMOUNTS)
    here = own.join(path, ["conv", "band"]).where("at <= of").withColumnRenamed("at", "depth").groupBy("a", "b").agg(*sums)
    if deepest < band:
        return here
    here = stored(here, "band-totals")

    def tops(df: DataFrame) -> DataFrame:
        return df.where(F.col("depth") % band == 0).withColumn("depth", in_band)

    complete = _subtree_totals(tops(here), tops(steps), deepest // band, band)
    above = complete.where("depth > 0").select("conv", (F.col("depth") - 1).alias("band"), *_AMOUNTS)
    passed = above.join(path, ["conv", "band"]).select("a", "b", "conv", F.col("at").alias("depth"), *_AMOUNTS)
    return here.select(passed.columns).union(passed).groupBy("a", "b").agg(*sums)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (``conv``) of each key, in order and joined by commas.

    Tasks join ids to pieces first; then one task reads the few pieces of a key
    in turn, however many ids it has.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (batch.column(c).to_numpy() for c in ("a", "b", "conv"))
            if not len(a):
                continue
            first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            ids = [",".join(map(str, part.tolist())) for part in np.split(conv, first[1:])]
            yield pa.record_batch([pa.array(a[first]), pa.array(b[first]), pa.array(conv[first]), pa.array(ids, pa.string())], ["a", "b", "conv", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield _digest_batch(done)
        if key:
            yield _digest_batch([(*key, state.hexdigest())])

    joined = ends.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInArrow(pieces, "a long, b long, conv long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(digests, "a long, b long, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text", band: int = BAND) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has a row for each turn; ``conversations`` may name further
    conversations (``id_column``), which have none. Turns follow their number,
    null first; those with one number are ordered by role and a hash of the
    text. A null role or text is empty. Repeated rows are turns of their own.
    Turns without a conversation id belong to none and are left out. Without any
    conversation there are no rows.

    * ``conv_id``: the smallest of the ``n_convs`` conversations that begin so;
      together with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: that of the node with one turn less, null for the root
    * ``n_children``: distinct next turns
    * ``n_leaves``: nodes without children in the subtree, the node included
    * ``saved_tokens``: words that need no second pass when each node of the
      subtree is computed once: its last turn's words for each further conversation
    * ``ends_sha256``: SHA-256 of the ids of conversations that end here, in
      order and joined by commas
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_column, text_column))
    count = F.arrow_udf(word_counts, "long")
    known = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"), role.alias("role"),
        F.xxhash64(F.lit("a"), role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"), count(F.col(text_column)).alias("words"))
    if conversations is not None:
        conversations = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"))
    steps = stored(_steps(known, conversations), "steps")

    nodes = steps.groupBy("a", "b").agg(F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
                                        F.max("words").alias("words"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select("conv", "depth", "a", "b", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = _subtree_totals(own, steps, nodes.agg(F.max("depth")).first()[0] or 0, band)
    ends = steps.groupBy("conv").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(totals.select("a", "b", *_AMOUNTS), ["a", "b"]).join(_id_digests(ends), ["a", "b"], "left")
            .join(parents, ["up_a", "up_b"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *_AMOUNTS,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
