"""Terms of texts: runs of ASCII letters and of characters beyond ASCII."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that a task counts before it passes them on.
TERMS_HELD = 500_000

_PIECE_BYTES = 1 << 20

# A-Z count as a-z; other ASCII characters end a term.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, about a megabyte of it at a time."""
    text, at = text.translate(_LOWER), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_counts(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` there and the number of
    ``docs`` that hold it. Tasks count their documents' terms before any is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group, seen = (lang.as_py(), source.as_py()), set()
                held -= len(counts[group])
                for terms in terms_of(text.as_py()):
                    counts[group].update(terms)
                    seen.update(terms)
                docs[group].update(seen)
                held += len(counts[group])
                if held > TERMS_HELD:
                    yield from _counted(counts, docs)
                    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from _counted(counts, docs)

    rows = docs.select(*[F.coalesce(c, F.lit("")) for c in (lang_column, source_column)], F.coalesce(text_column, F.lit("")).cast("binary"))
    return (rows.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _counted(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in counts.items():
        n = len(terms)
        yield pa.record_batch([pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(terms), pa.binary()),
                               pa.array(list(terms.values()), pa.int64()), pa.array([docs[lang, source][t] for t in terms], pa.int64())],
                              ["lang", "source", "term", "count", "docs"])
