"""Best-fit packing of token pieces into sequences, certified by lower bounds."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.tokens import token_pieces

PIECES_PER_TASK = 500_000


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    Dual feasible functions shrink or grow lengths so that whatever fits into a
    bin still does; the sum of the changed lengths then bounds the bins.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    best = -(-int(count @ x) // capacity)
    # Lengths below a threshold count as none, those that leave less than it as full.
    whole, total = np.cumsum(count[::-1])[::-1], np.concatenate([[0], np.cumsum(count * x)])
    small = np.arange(1, capacity // 2 + 1)
    full = np.append(whole, 0)[capacity - small + 1]
    best = max(best, int(np.max(full + -(-(total[capacity - small + 1] - total[small]) // capacity), initial=0)))
    # Lengths round down to multiples of 1/k, but multiples of 1/(k+1) stay.
    for k in range(1, 33):
        parts = np.where((k + 1) * x % capacity == 0, (k + 1) * x * k, (k + 1) * x // capacity * capacity * (k + 1))
        best = max(best, -(-int(count @ parts) // (capacity * k * (k + 1))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put lengths, longest first, where they leave the least room. Returns each
    one's bin and offset, and the room left in each bin."""
    bins, offsets, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: a bin has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if fits := rooms >> length:
            left = length + (fits & -fits).bit_length() - 1
            to = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, to = capacity, len(room)
            room.append(0)
        bins[at], offsets[at], room[to] = to, capacity - left, left - length
        with_room[left - length].append(to)
        rooms |= 1 << (left - length)
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int, key: str, length: str = "length",
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place pieces into sequences: ``key``, ``sequence_id`` and ``offset``.

    Each task packs its pieces and compares the bins with the lower bound. A
    task that reaches it is done. The others give back the pieces of bins with
    gaps, which are dealt anew among fewer tasks, until that saves no sequence.
    ``key`` is a long, unique and not null; ``length`` is from 0 to ``capacity``.
    """
    def task(turn: int):
        def place(batches):
            table = pa.Table.from_batches(list(batches), pa.schema([("key", pa.int64()), ("length", pa.int64())])).sort_by("key")
            lengths = table["length"].to_numpy()
            if not len(lengths):
                return
            if lengths.max() > capacity:
                raise ValueError(f"a piece of {lengths.max()} is longer than a sequence of {capacity}")
            bins, offsets, room = best_fit_decreasing(lengths, capacity)
            gaps = (room > 0) if len(room) > fewest_bins(lengths, capacity) else np.zeros(len(room), bool)
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            yield pa.record_batch([table["key"].combine_chunks(), table["length"].combine_chunks(), pa.array(bins + first),
                                   pa.array(offsets), pa.array(gaps[bins])], ["key", "length", "sequence_id", "offset", "gap"])
        return place

    left, done, turn, before = pieces.select(F.col(key).alias("key"), F.col(length).cast("long").alias("length")), [], 0, None
    rows = left.count()
    while True:
        tasks = -(-rows // pieces_per_task) or 1
        placed = stored(left.repartition(tasks, F.xxhash64(F.lit(turn), "key"))
                        .mapInArrow(task(turn), "key long, length long, sequence_id long, offset long, gap boolean"), "packed")
        total, rows, gaps = placed.agg(
            F.count_if(F.col("offset") == 0), F.count_if("gap"), F.count_if(F.col("gap") & (F.col("offset") == 0))).first()
        if tasks == 1 or not rows or before is not None and total >= before:
            done.append(placed)
            break
        done.append(placed.where("not gap"))
        left, before, turn = placed.where("gap").select("key", "length"), gaps, turn + 1
    return reduce(DataFrame.union, done).select(F.col("key").alias(key), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and pack their pieces into as few sequences as possible.

    Returns the rows of :func:`token_pieces` with ``ids_crc32``, ``sequence_id``
    and ``offset``; the pieces of a sequence, in order of offset, fill it without
    a gap. ``keep_ids=False`` leaves out the token ids themselves. Repeated rows
    are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, id_column, text_column).withColumn("ids_crc32", F.crc32("ids"))
    pieces = stored((pieces if keep_ids else pieces.drop("ids")).withColumn("_key", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces, capacity, "_key"), "_key").drop("_key")
