"""Training order: fixed-length sequences of token ids in shuffled binary shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import mix
from panelcast.llm.tokens import encoder

SHARD_BYTES = 256 << 20
#: After the ids, a record has three 64-bit numbers: slot, id of the document in
#: which it starts, and the ids of that document before it.
TRAILER = np.dtype([("slot", "<i8"), ("id", "<i8"), ("start", "<i8")])


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size`` - 1: four Feistel rounds over an even
    number of bits, repeated for values that fall outside (cycle-walking)."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) & low)
        out[outside] = left << half | right
        outside = out >= np.uint64(size)
    return out.astype(np.int64)


def _sequences_before(rows: DataFrame, tokenizer_file: str, length: int) -> np.ndarray:
    """The number of sequences before those of each task, and of all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode_to_numpy
        ids = sum(len(encode(text.as_py() or "", allowed_special="all")) + 1 for batch in batches for text in batch.column(1))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([-(-ids // length)], pa.int64())], ["task", "n"])

    counts = dict(rows.mapInArrow(count, "task int, n long").collect())
    return np.cumsum([0] + [counts.get(task, 0) for task in range(max(counts, default=-1) + 1)])


def write_in_training_order(docs: DataFrame, path: str, tokenizer_file: str, length: int = 2048, key: int = 11,
                            shards: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of whole texts, each followed by a 0, as sequences of
    ``length`` in shuffled order.

    Texts are strung together in each task of the input; the last sequence of a
    task is filled with 0. A first pass counts the sequences, so that a keyed
    permutation of their numbers gives each a slot from 0 on without gaps. Each
    shard ``shard=<n>`` but the last holds equally many slots in order, as records
    of ``length`` unsigned 16-bit ids and a TRAILER: a slot's shard and place
    follow from its number, and a reader can resume at any of them.

    The order depends on ``key`` and on how the input splits into tasks. Both
    passes must see the same rows in each task, as they do when ``docs`` is read
    from files; otherwise the job fails. A null id is written as -1, and an empty
    table has no shards.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    before = _sequences_before(rows, tokenizer_file, length)
    size = int(before[-1])
    if shards is None:
        shards = max(8, -(-size * (2 * length + TRAILER.itemsize) // SHARD_BYTES))
    shard_slots = max(1, -(-size // shards))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_file).encode_to_numpy, TaskContext.get().partitionId()
        number, end = before[[task, task + 1]].tolist() if task + 1 < len(before) else (size, size)
        ids, starts = np.zeros(0, "<u2"), []  # starts: (place in ids, document, its ids before that)

        def records(ids, starts, number):
            n = len(ids) // length
            if number + n > end:
                raise ValueError("a task has other rows than when they were counted: write the table to files first")
            slots = permute(np.arange(number, number + n), size, key)
            places = np.array([s[0] for s in starts])
            first = np.searchsorted(places, np.arange(n) * length, "right") - 1
            trailer = np.zeros(n, TRAILER)
            trailer["slot"] = slots
            trailer["id"] = [starts[f][1] for f in first]
            trailer["start"] = [k * length - starts[f][0] + starts[f][2] for k, f in enumerate(first)]
            rows = [ids[k * length : (k + 1) * length].tobytes() + trailer[k].tobytes()[:-1] for k in range(n)]
            return pa.record_batch([pa.array((slots // shard_slots).astype(np.int32)), pa.array(slots), pa.array(rows, pa.binary())],
                                   ["shard", "slot", "record"])

        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                starts.append((len(ids), -1 if row.as_py() is None else row.as_py(), 0))
                more = encode(text.as_py() or "", allowed_special="all")
                if len(more) and more.max() > 65_535:
                    raise ValueError("the vocabulary has ids of more than 16 bits")
                ids = np.concatenate([ids, more.astype("<u2"), np.zeros(1, "<u2")])
                if len(ids) >= 64 * length:
                    n = len(ids) // length
                    yield records(ids, starts, number)
                    number, ids = number + n, ids[n * length :]
                    kept = [(p - n * length, i, b) for p, i, b in starts]
                    current = max((k for k, s in enumerate(kept) if s[0] <= 0), default=0)
                    starts = kept[current:]
        number += -(-len(ids) // length)
        if number != end:
            raise ValueError("a task has other rows than when they were counted: write the table to files first")
        if len(ids):
            rest = np.concatenate([ids, np.zeros(-len(ids) % length, "<u2")])
            yield records(rest, starts, number - len(rest) // length)

    # A record's last byte, the highest of a small number, is 0: the writer adds
    # it as the end of a line.
    (rows.mapInArrow(sequences, "shard int, slot long, record binary")
     .repartitionById(shards, "shard").sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string"))
     .write.partitionBy("shard").option("lineSep", "\0").text(path))


def _shards_from(spark: SparkSession, path: str, first_slot: int, record_bytes: int) -> list[str]:
    """Folders of the shards that hold ``first_slot`` and later ones. All shards but
    the last are as long as the first one, so its size tells where a slot lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = sorted(int(f.getPath().getName().removeprefix("shard=")) for f in files.listStatus(folder) if f.isDirectory())
    if not numbers:
        return []
    slots = files.getContentSummary(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/shard=0")).getLength() // record_bytes
    return [f"{path}/shard={n}" for n in numbers if n >= first_slot // slots]


def read_in_training_order(spark: SparkSession, path: str, length: int = 2048, first_slot: int = 0) -> DataFrame:
    """The records of written shards: ``slot``, ``doc_id``, ``start`` and ``ids``
    (little-endian unsigned 16-bit).

    A run that was stopped goes on at ``first_slot``: shards before it are not opened.
    """
    def fields(record: bytes) -> tuple:
        slot, row, start = np.frombuffer(record, TRAILER, 1, 2 * length)[0].tolist()
        return slot, None if row == -1 else row, start, bytearray(record[: 2 * length])

    columns, record_bytes = "slot long, doc_id long, start long, ids binary", 2 * length + TRAILER.itemsize
    shards = _shards_from(spark, path, first_slot, record_bytes) if first_slot else [f"{path}/shard=*"]
    if not shards:
        return spark.createDataFrame([], columns)
    records = spark.createDataFrame(spark.sparkContext.binaryRecords(",".join(shards), record_bytes).map(fields), columns)
    return records.where(F.col("slot") >= first_slot) if first_slot else records
