"""Near duplicates: MinHash bands find candidates, odd sketches and then the
full shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.tables import stored
from panelcast.llm.text import Powers, mix, shingle_hashes, texts, word_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts with a similarity of 0.8 share none of 35 bands of 5 samples with a
#: probability of 1 in a million; more similar ones less often.
BANDS, BAND_ROWS = 35, 5
#: Samples and bits of the odd sketch.
SAMPLES, BITS = BANDS * BAND_ROWS, 512
#: Over 4 standard deviations of the similarity that a sketch estimates.
MARGIN = 0.2
#: Shingles of a block of texts that a task compares with another block: 1 MB of hashes.
BLOCK_SHINGLES = 1 << 17

_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>"


def shingle_sets(column: pa.Array, width: int, powers: Powers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: their distinct shingles, row after row and in
    order, and the rows' firsts. A-Z count as a-z."""
    for _, _, data, offsets in texts(column):
        shingles, first = shingle_hashes(*word_hashes(data, offsets, powers, lower=True), width)
        sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _samples(sets: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash samples of each set; no set is empty."""
    samples = np.empty((len(first), n), np.uint64)
    for k, multiplier in enumerate(mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)):
        samples[:, k] = np.minimum.reduceat(sets * multiplier, first)
    return samples


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS))
    for k in range(BAND_ROWS):
        keys = mix(keys * _STEP + samples[:, k::BAND_ROWS])
    return keys.view(np.int64)


def _odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap for each row of samples. Each sample flips one bit, so that
    samples which two texts have in common leave no difference."""
    rows, n = samples.shape
    bit = mix(samples + np.arange(n, dtype=np.uint64)) % np.uint64(bits) + np.arange(rows, dtype=np.uint64)[:, None] * np.uint64(bits)
    odd = np.bincount(bit.ravel().astype(np.int64), minlength=rows * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray, full: np.ndarray) -> pa.Array:
    """Lists of the rows of ``values`` for the texts that have one, else empty ones."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(full)]) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def sketch(docs: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Per text: size and two hashes of its shingle set, band keys and odd sketch
    (both empty for a text without words)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            row = 0
            for sets, first in shingle_sets(batch.column(1), width, powers):
                sizes = np.diff(first)
                full = sizes > 0
                hashes = np.zeros((2, len(sizes)), np.uint64)
                samples = np.zeros((0, SAMPLES), np.uint64)
                if full.any():
                    samples = _samples(sets, first[:-1][full], SAMPLES)
                    hashes[:, full] = [np.add.reduceat(x, first[:-1][full]) for x in (mix(sets), mix(sets ^ np.uint64(0x5851F42D4C957F2D)))]
                yield pa.record_batch([batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()), *map(pa.array, hashes.view(np.int64)),
                                       _lists(_band_keys(samples), full), _lists(_odd_sketches(samples, BITS), full)], ["id", "n_shingles", "set_a", "set_b", "bands", "odd"])
                row += len(sizes)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(task, _SKETCH)


def bits_apart(similarity: float) -> int:
    """Bits in which the odd sketches of two such texts differ on average."""
    return math.ceil(BITS * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / BITS)) / 2)


def _alike(least: float) -> Column:
    """Whether the sketches ``odd_a`` and ``odd_b`` speak for such a similarity."""
    apart = F.zip_with("odd_a", "odd_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda x, y: x + y) <= bits_apart(least)


def _confirmed(pairs: DataFrame, candidates: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are as similar as asked."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            kept, sides = [], [[s[a:b] for s, f in shingle_sets(batch.column(c), width, powers) for a, b in zip(f[:-1], f[1:])] for c in (2, 3)]
            for x, y in zip(*sides):
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    side = lambda name: candidates.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(task, "a long, b long")


def _links_in_blocks(blocks: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join components, within each block of texts.

    Each text with ``asks`` is compared with all others of its block: first the
    odd sketches, then the full shingle sets. Of the links found, a block returns
    only those that join components which it has not joined before.
    """
    powers, most = Powers(), bits_apart(threshold - MARGIN)

    def task(block: pa.Table) -> pa.Table:
        block = block.sort_by("asks")
        ids, component, asks = (block[c].to_numpy().copy() for c in ("id", "component", "asks"))
        odd = block["odd"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        parts = list(shingle_sets(block["text"].combine_chunks(), width, powers))
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        ends = np.cumsum(sizes)
        known, shingles = np.unique(np.concatenate([sets for sets, _ in parts]), return_inverse=True)
        others = int((~asks).sum())
        starts, theirs = (ends - sizes)[:others], shingles[: ends[others - 1] if others else 0]
        mine, links = np.zeros(len(known), bool), []
        for x in range(others, len(ids)):
            alike = np.bitwise_count(odd[x] ^ odd[:others]).sum(axis=1) <= most
            if not (alike & (component[:others] != component[x])).any():
                continue
            own = shingles[ends[x] - sizes[x] : ends[x]]
            mine[own] = True
            both = np.add.reduceat(mine[theirs], starts, dtype=np.int64)
            mine[own] = False
            linked = np.flatnonzero(alike & (both >= threshold * (sizes[x] + sizes[:others] - both) - 1e-9))
            for y in linked:
                if component[y] != component[x]:
                    links.append((ids[x], ids[y]))
                    component[component == component[y]] = component[x]
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return blocks.groupBy("hub", "ask_block", "block").applyInArrow(task, "a long, b long")


def _blocks(around: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deal the texts around each hub to blocks, so that every text outside of
    the hub's component (they ask) meets all texts around the hub.

    ``around`` has ``hub``, ``id``, ``component``, ``asks`` and ``n_shingles``.
    """
    blocks_of = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK_SHINGLES)).cast("int")
    counts = around.groupBy("hub").agg(
        blocks_of(F.sum(F.when(F.col("asks"), F.col("n_shingles")))).alias("ask_blocks"), blocks_of(F.sum("n_shingles")).alias("blocks"),
        F.count("*").alias("n"), F.max("asks").alias("open")).where("open and n > 1").drop("n", "open")
    dealt = around.join(counts, "hub")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["hub", "id", "component"]
    asking = dealt.where("asks").select(*columns, F.lit(True).alias("asks"), own("ask_blocks").alias("ask_block"), each("blocks").alias("block"))
    others = dealt.select(*columns, F.lit(False).alias("asks"), each("ask_blocks").alias("ask_block"), own("blocks").alias("block"))
    return asking.union(others).join(candidates, "id")


def near_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``width``-word shingles have at least
    ``threshold`` of their union in common; ``component_id`` is the smallest id
    that links reach. A text of fewer words is one shingle. Texts without words,
    null ones and rows without an id are linked with nothing, and kept.

    Texts with equal sets take part once. In each bucket of a band, all are
    compared with its hub, the text that meets most others. Texts that are then
    outside of their hub's component are compared with all texts around the hub,
    block by block. So a large group costs a few pairs for each member.
    """
    sketches = stored(sketch(docs, width, id_column, text_column), "sketches")
    sets = sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"))
    firsts = sketches.join(sets.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    keys = firsts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key"), "buckets")
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "id").groupBy("key").agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("hub"))
    odd = stored(firsts.join(met, "id", "left_semi").select("id", "odd", "n_shingles"), "odd")
    candidates = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                        .join(odd, "id").dropDuplicates(["id"]).select("id", "text", "odd"), "candidates")

    spokes = stored(members.join(hubs.select("key", (-F.col("hub.id")).alias("hub")), "key").where("id != hub").select("hub", "id").distinct(), "spokes")
    pairs = (spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
             .join(odd.select(F.col("id").alias("a"), F.col("odd").alias("odd_a")), "a")
             .join(odd.select(F.col("id").alias("b"), F.col("odd").alias("odd_b")), "b")
             .where(_alike(threshold - MARGIN)).select("a", "b"))
    links = stored(_confirmed(pairs, candidates, width, threshold), "confirmed")
    groups = stored(components(links), "components")

    # What the hubs left open: texts that share a bucket, but not a component.
    own = F.coalesce("component", "id")
    around = (spokes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("hub", "id", own.alias("component"))
              .join(groups.select(F.col("node").alias("hub"), F.col("component").alias("of_hub")), "hub", "left")
              .withColumn("asks", F.col("component") != F.coalesce("of_hub", "hub")).join(odd.select("id", "n_shingles"), "id"))
    more = _links_in_blocks(_blocks(stored(around, "around"), candidates), width, threshold)
    groups = components(links.union(more))

    of_set = (sets.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component")))
    rows = sketches.select("id", "n_shingles", *[F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col(c)).alias(c) for c in ("set_a", "set_b")])
    component = F.coalesce("component", "id")
    return rows.join(of_set, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, threshold: float = 0.8, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_groups` keeps: the one with the
    smallest id of each group."""
    dropped = near_groups(docs, width, threshold, id_column, text_column).where("not kept").select(F.col(id_column).alias("_dropped"))
    return docs.join(dropped, F.col(id_column) == F.col("_dropped"), "left_anti")
