"""Token ids of texts, by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUT_BYTES = 8 << 20
#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(path: str):
    """The encoder of a ``tokenizer.json`` file with byte-level BPE; each
    Python process builds it once."""
    import tiktoken
    from tiktoken import registry

    if path not in registry.ENCODINGS:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Vocabulary entries name bytes by printable characters: those that
        # are printable stand for themselves, the others follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        registry.ENCODINGS[path] = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return registry.ENCODINGS[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 0) -> DataFrame:
    """Token ids of each whole text and ``end_id``, in pieces of at most ``most``.

    One row per piece: id, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Only the first piece
    may be shorter than ``most``. A null or empty text has ``end_id`` alone.
    """
    def pieces(row, text, encode) -> Iterator[tuple]:
        ids = np.append(encode(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
        ends = range((len(ids) - 1) % most + 1, len(ids) + 1, most)
        for piece, end in enumerate(ends):
            start = max(0, end - most)
            yield row, piece, start, end - start, ids[start:end].tobytes()

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode_to_numpy
        schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for row, text in zip(batch.column(0), batch.column(1)):
                for out in pieces(row.as_py(), text.as_py(), encode):
                    rows.append(out)
                    size += len(out[-1]) + 50
                if size > _OUT_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(encode_all, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column))
