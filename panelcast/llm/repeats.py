"""Removing repeated passages: prefix-free parsing into phrases that equal
passages share, wherever they stand."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.text import _BYTES, Powers, mix, texts, window_minima

#: Bytes of a passage, and of the trigger strings that begin phrases.
PASSAGE, TRIGGER = 100, 32
#: Passages of a phrase begin up to 68 bytes before its trigger. They are compared
#: in four parts of such distances; those of a part have 83 bytes in common.
_PARTS = [(0, 17), (18, 34), (35, 51), (52, PASSAGE - TRIGGER)]
_PLACES, _REPEATED, _OPEN = 0, 1, 2
#: Low bits of a phrase's key that are part of its content's hash; the others are its trigger's.
_CONTENT_BITS = 24

_PHRASES = "key long, phrase long, id long, at long"
_RUNS = "id long, start long, n int, kind int"


class Hashes:
    """Hashes of any byte ranges of a text."""

    def __init__(self, data: np.ndarray, powers: Powers) -> None:
        powers.reach(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers.up[: len(data)], dtype=np.uint64)])
        self.down = powers.down

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def phrases(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Split some texts into phrases: row, first passage, number of passages,
    bytes from there to the trigger, hashes of the trigger and of the content, and
    for each part of the passages a hash of 12 bits of what they have in common.

    Each passage belongs to the trigger string in it with the lowest hash. A run
    of passages with one trigger is a phrase, so phrases overlap by a passage and
    depend on nothing but their content. The hash of a part without passages is 0.
    """
    if len(data) < PASSAGE:
        return tuple(np.zeros(0, np.int64) for _ in range(10))
    hashes = Hashes(data, powers)
    at = np.arange(len(data) - TRIGGER + 1)
    grams = hashes.of(at, at + TRIGGER)
    places = np.uint64((1 << len(data).bit_length()) - 1)
    trigger = (window_minima(grams & ~places | at.astype(np.uint64), PASSAGE - TRIGGER + 1) & places).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(trigger)]
    whole = np.arange(len(trigger)) + PASSAGE <= offsets[row + 1]
    passages = np.flatnonzero(whole)
    if not len(passages):
        return tuple(np.zeros(0, np.int64) for _ in range(10))
    new = np.ones(len(passages), bool)
    new[1:] = (np.diff(trigger[passages]) != 0) | (np.diff(row[passages]) != 0)
    first = np.flatnonzero(new)
    start, n = passages[first], np.diff(np.append(first, len(passages)))
    trigger, row = trigger[start], row[start]
    content = mix(hashes.of(start, start + n + PASSAGE - 1) + n.astype(np.uint64))

    ahead, common = trigger - start, []
    for near, far in _PARTS:
        there = (ahead >= near) & (ahead - n + 1 <= far)
        low, high = trigger - near, trigger - far + PASSAGE
        hashed = hashes.of(np.where(there, low, 0), np.where(there, high, 0)) % np.uint64(4095) + np.uint64(1)
        common.append(np.where(there, hashed, 0).astype(np.int64))
    return row, start - offsets[row], n, ahead, grams[trigger], content, *common


def _earlier(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether one before it has equal keys, and whether any other has."""
    key = np.zeros(len(keys[0]), np.uint64)
    for k in keys:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + k.view(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = shared[order[1:]] = same
    shared[order[:-1]] |= same
    return earlier, shared


def _pack(start: np.ndarray, n: np.ndarray, ahead: np.ndarray, trigger: np.ndarray, content: np.ndarray,
          common: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three numbers: the key, 40 bits of the trigger's hash and 24 of the
    content's; 33 more bits of that one, ``ahead`` and two parts; start, ``n``, two
    parts and two bits for the kind."""
    low = np.uint64(_CONTENT_BITS)
    return ((trigger >> low << low | content >> np.uint64(7) & np.uint64((1 << _CONTENT_BITS) - 1)).view(np.int64),
            (content >> np.uint64(31) << np.uint64(31)).view(np.int64) | ahead << 24 | common[0] << 12 | common[1],
            start << 33 | n.astype(np.int64) << 26 | common[2] << 14 | common[3] << 2)


def _common(phrase: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    return [phrase >> 12 & 4095, phrase & 4095, at >> 14 & 4095, at >> 2 & 4095]


def _judge(key: np.ndarray, phrase: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[tuple, tuple, tuple]:
    """Of phrases, those that repeat an earlier one; those that share a part with
    another one, with these parts alone; and those with a part that is new."""
    order = np.lexsort((at >> 33, ids))
    key, phrase, ids, at = key[order], phrase[order], ids[order], at[order]
    repeated, _ = _earlier(key, phrase >> 24)
    twin, _ = _earlier(key, phrase >> 24, ids, at >> 33)  # a repeated row of the table
    rows = tuple(c[~repeated] for c in (key, phrase, ids, at))
    shared, new = [], np.zeros(len(rows[0]), bool)
    for part in _common(rows[1], rows[3]):
        earlier, others = _earlier(rows[0] >> _CONTENT_BITS, part)
        shared.append(np.where(others, part, 0))
        new |= ~earlier & (part > 0)
    some = np.any(np.array(shared) > 0, axis=0)
    parts = (rows[0], rows[1] >> 24 << 24 | shared[0] << 12 | shared[1], rows[2], rows[3] >> 26 << 26 | shared[2] << 14 | shared[3] << 2)
    repeated &= ~twin
    return tuple(c[repeated] for c in (key, phrase, ids, at)), tuple(c[some] for c in parts), tuple(c[new] for c in rows)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases by trigger. What a task can tell by itself goes under keys of its
    own, so of a passage in very many texts each task sends on a few phrases."""
    powers = Powers()
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first_row, _, data, offsets in texts(batch.column(1)):
            row, start, n, ahead, key, content, *common = phrases(data, offsets, powers)
            if not len(row):
                continue
            key, phrase, at = _pack(start, n, ahead, key, content, common)
            repeated, open_, new = _judge(key, phrase, ids[first_row + row], at)
            out = [new]
            for kind, (_, phrase, own, at) in ((_REPEATED, repeated), (_OPEN, open_)):
                spread = mix(phrase.view(np.uint64) + own.view(np.uint64) + at.view(np.uint64)).view(np.int64)
                out.append((spread, phrase, own, at | kind))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["key", "phrase", "id", "at"])


def _runs(repeated: list[tuple], open_: list[tuple]) -> pa.RecordBatch:
    """Runs of passages: of whole phrases that are repeated, of parts that are open."""
    out = [(ids, at >> 33, at >> 26 & 127, np.full(len(at), _REPEATED)) for _, _, ids, at in repeated]
    for _, phrase, ids, at in open_:
        ahead, n = phrase >> 24 & 127, at >> 26 & 127
        for (near, far), part in zip(_PARTS, _common(phrase, at)):
            first, last = np.minimum(ahead, far), np.maximum(ahead - n + 1, near)
            m = part > 0
            out.append((ids[m], ((at >> 33) + ahead - first)[m], (first - last + 1)[m], np.full(m.sum(), _OPEN)))
    ids, start, n, kind = (np.concatenate(c) for c in zip(*out))
    return pa.record_batch([pa.array(ids), pa.array(start), pa.array(n.astype(np.int32)), pa.array(kind.astype(np.int32))], ["id", "start", "n", "kind"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that are repetitions, or open; phrases come sorted by trigger."""
    def judged(rows: list[np.ndarray]) -> pa.RecordBatch:
        of = lambda kind: tuple(c[(rows[3] & 3) == kind] for c in rows)
        repeated, open_, _ = _judge(*of(_PLACES))
        return _runs([of(_REPEATED), repeated], [of(_OPEN), open_])

    left = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        rows = [np.concatenate([a, b.to_numpy()]) for a, b in zip(left, batch.columns)]
        if len(rows[0]):
            end = np.searchsorted(rows[0], rows[0][-1] >> _CONTENT_BITS << _CONTENT_BITS)
            left = [c[end:] for c in rows]
            yield judged([c[:end] for c in rows])
    if len(left[0]):
        yield judged(left)


def _open_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of each passage of open phrases. Those that a
    batch has before are known to be repeated, and go under hashes of their own."""
    powers = Powers()
    for batch in batches:
        out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for i, text, runs in zip(batch.column("id"), batch.column("text"), batch.column("runs")):
            start, n, kind = (r.to_numpy().astype(np.int64) for r in runs.values.flatten())
            start, n = start[kind == _OPEN], n[kind == _OPEN]
            at = np.unique(np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum()))
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            at = at[at + PASSAGE <= len(data)]
            if len(at):
                out.append((Hashes(data, powers).of(at, at + PASSAGE), np.full(len(at), i.as_py()), at))
        passage, ids, at = (np.concatenate(c) for c in zip(*out))
        order = np.lexsort((at, ids))
        passage, ids, at = passage[order], ids[order], at[order]
        known, _ = _earlier(passage)
        passage = np.where(known, mix(passage + mix(ids.view(np.uint64)) + at.view(np.uint64)), passage)
        yield pa.record_batch([pa.array(passage.view(np.int64)), pa.array(ids), pa.array(at), pa.array(known)], ["passage", "id", "start", "known"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of texts without the repeated passages."""
    for batch in batches:
        rows = []
        for i, text, runs, places in zip(*(batch.column(c) for c in ("id", "text", "runs", "places"))):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            start, n, kind = (r.to_numpy().astype(np.int64) for r in runs.values.flatten())
            single = np.zeros(0, np.int64) if places.as_py() is None else places.values.to_numpy()
            start, n = np.append(start[kind == _REPEATED], single), np.append(n[kind == _REPEATED], np.ones(len(single), np.int64))
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, np.minimum(start, len(data)), 1)
            np.add.at(edges, np.minimum(start + n + PASSAGE - 1, len(data)), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((i.as_py(), int(gone.sum()), int((np.diff(np.concatenate([[0], gone])) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
        schema = pa.schema([("id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows as ``id``, ``text`` and ``given``, the id they came with. ``id`` is a
    number for each distinct pair of given id and text, in the order of documents."""
    rows = docs.select(F.col(id_column).cast("long").alias("given"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    if rows.groupBy("given").count().where("given IS NULL OR count > 1").isEmpty():
        return rows.select(F.col("given").alias("id"), "text", "given")
    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    numbers = stored(rows.select(F.col("given").alias("of"), F.col("digest").alias("of_digest")).distinct()
                     .orderBy(F.col("of").asc_nulls_last(), "of_digest").withColumn("id", F.monotonically_increasing_id()), "numbers")
    same = F.col("given").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest"))
    return stored(rows.join(numbers, same).select("id", "text", "given"), "documents")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_bytes: bool = True) -> DataFrame:
    """Per row: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and
    ``kept``, the text's UTF-8 bytes without repeated passages.

    A byte goes if a passage of 100 bytes over it also begins earlier: in a text
    with a smaller id, or further up in the same one. Passages do not cross texts.
    A null text is empty. Rows that repeat both id and text count once. Different
    texts with one id are documents of their own, in the order of their SHA-256;
    so are texts without an id, which come last.
    """
    documents = _documents(docs, id_column, text_column)
    rows = documents.select("id", "text")
    runs = stored(rows.mapInArrow(_parse, _PHRASES).repartition(F.shiftright("key", _CONTENT_BITS)).sortWithinPartitions("key").mapInArrow(_compare, _RUNS), "runs")
    by_document = runs.groupBy("id").agg(F.collect_list(F.struct("start", "n", "kind")).alias("runs"))
    touched = stored(rows.join(by_document, "id").dropDuplicates(["id"]), "touched")

    passages = touched.mapInArrow(_open_passages, "passage long, id long, start long, known boolean")
    turn = F.row_number().over(Window.partitionBy("passage").orderBy("id", "start"))
    places = (passages.withColumn("turn", turn).where("known OR turn > 1")
              .groupBy("id").agg(F.collect_list("start").alias("places")))
    cut = touched.join(places, "id", "left").select("id", "text", "runs", "places").mapInArrow(
        _cut, "id long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    if not keep_bytes:
        cut = cut.drop("kept")
    whole = documents.select("id", "given", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"),
                        *([F.col("text").cast("binary").alias("whole")] if keep_bytes else []))
    return whole.join(cut, "id", "left").select(
        F.col("given").alias(id_column), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        *([F.coalesce("kept", "whole").alias("kept")] if keep_bytes else []))
