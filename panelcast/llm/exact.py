"""Exact duplicates of texts, white space aside, found with radix tries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import GAPS

TRIE_BYTES = 64 << 20
_OUT_BYTES = 8 << 20

_COPIES = "length long, digest binary, content binary, chars long, id long, copies long"


class RadixTrie:
    """Byte strings in a compressed trie. A node is [label, children by first
    byte, entry]; the entry of a terminal node is (chars, id, copies) of the
    string's best row: most characters, then smallest id."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.bytes = 0

    def add(self, content: bytes, entry: tuple) -> None:
        node, at = self.root, 0
        while at < len(content):
            child = node[1].get(content[at])
            if child is None:
                node[1][content[at]] = [content[at:], {}, entry]
                self.bytes += len(content) - at + 200
                return
            label = child[0]
            if not content.startswith(label, at):
                shared = _shared(label, content, at)
                child[0] = label[shared:]
                child = node[1][content[at]] = [label[:shared], {label[shared]: child}, None]
                self.bytes += 200
                label = child[0]
            node, at = child, at + len(label)
        node[2] = entry if node[2] is None else better(node[2], entry)

    def pop_largest(self) -> Iterator[tuple[bytes, tuple]]:
        """Remove the root's largest subtree and return its strings."""
        sizes = {k: _size(child) for k, child in self.root[1].items()}
        key = max(sizes, key=sizes.get)
        self.bytes -= sizes[key]
        return _strings(self.root[1].pop(key))

    def pop_all(self) -> Iterator[tuple[bytes, tuple]]:
        root, self.root, self.bytes = self.root, [b"", {}, None], 0
        return _strings(root)


def better(a: tuple, b: tuple) -> tuple:
    """The better row of two copies, with the copies of both; a null id comes last."""
    rank = lambda x: (-x[0], x[1] is None, x[1] or 0)
    return (*min(a, b, key=rank)[:2], a[2] + b[2])


def _shared(label: bytes, content: bytes, at: int) -> int:
    low, high = 1, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if content.startswith(label[:middle], at):
            low = middle
        else:
            high = middle
    return low


def _size(top: list) -> int:
    total, nodes = 0, [top]
    while nodes:
        node = nodes.pop()
        total += len(node[0]) + 200
        nodes.extend(node[1].values())
    return total


def _strings(top: list) -> Iterator[tuple[bytes, tuple]]:
    nodes = [(b"", top)]
    while nodes:
        before, node = nodes.pop()
        content = before + node[0]
        if node[2] is not None:
            yield content, node[2]
        nodes.extend((content, child) for child in node[1].values())


def _batches(strings: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("length", pa.int64()), ("digest", pa.binary()), ("content", pa.binary()),
                        ("chars", pa.int64()), ("id", pa.int64()), ("copies", pa.int64())])
    rows, size = [], 0
    for content, entry in strings:
        rows.append((len(content), hashlib.sha256(content).digest(), content, *entry))
        size += len(content) + 100
        if size > _OUT_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _collapse(rows: Iterator[tuple[bytes, tuple]], trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Put strings into a trie and return each once; a subtree leaves early
    when the trie outgrows its memory, so a string may come back in parts."""
    trie = RadixTrie()
    for content, entry in rows:
        trie.add(content, entry)
        while trie.bytes > trie_bytes:
            yield from _batches(trie.pop_largest())
    yield from _batches(trie.pop_all())


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for row, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            yield row.as_py(), len(text), text.encode().translate(None, GAPS)


def distinct_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of the text without white
    space), ``keep_id``, ``chars`` of the row that stays and ``group_size``.

    Of equal texts the row with the most characters stays, then the one with
    the smallest id. A null text is empty; a null id comes last. Tries in the
    input's partitions merge local copies first, so a text repeated in a third
    of all rows reaches its owner as one row per task. Owners are chosen by
    length and content hash and compare whole byte strings.
    """
    def local(batches):
        return _collapse(((content, (chars, i, 1)) for i, chars, content in _normalised(batches)), trie_bytes)

    def owner(batches):
        return _collapse(((c.as_py(), (n.as_py(), i.as_py(), k.as_py())) for b in batches
                          for c, n, i, k in zip(*(b.column(x) for x in ("content", "chars", "id", "copies")))), trie_bytes)

    copies = (docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(local, _COPIES)
              .repartition("length", "digest").mapInArrow(owner, _COPIES))
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unknown"), "id"))
    return (copies.groupBy("digest").agg(best.alias("best"), F.sum("copies").alias("group_size"))
            .select("digest", F.col("best.id").alias("keep_id"), (-F.col("best.chars")).alias("chars"), "group_size"))


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id with ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of its group of equal texts (see :func:`distinct_texts`).

    Rows that repeat the id of the row that stays are marked as kept too; an
    empty table gives an empty result.
    """
    def digests(batches):
        for batch in batches:
            rows = [(i, hashlib.sha256(content).digest()) for i, _, content in _normalised([batch])]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                  names=["id", "digest"])

    members = docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(digests, "id long, digest binary")
    return members.join(distinct_texts(docs, id_column, text_column), "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, with all columns.

    Rows without an id are kept only if no copy has one. Different texts stay
    also if they share an id or have none.
    """
    def digests(column: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256((text.as_py() or "").encode().translate(None, GAPS)).digest() for text in column], pa.binary())

    keep = distinct_texts(docs, id_column, text_column).select(F.col("digest").alias("_keep_digest"), F.col("keep_id").alias("_keep_id"),
                                                               F.col("chars").alias("_keep_chars"))
    marked = docs.withColumn("_digest", F.arrow_udf(digests, "binary")(F.col(text_column)))
    same = ((F.col("_digest") == F.col("_keep_digest")) & F.col(id_column).eqNullSafe(F.col("_keep_id"))
            & (F.coalesce(F.char_length(text_column), F.lit(0)) == F.col("_keep_chars")))
    return marked.join(keep, same, "left_semi").dropDuplicates(["_digest"]).drop("_digest")
