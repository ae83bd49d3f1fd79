"""License notices in texts, found by MinHash over windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import _LOWER_BYTES, Powers, mix, shingle_hashes, span_hashes, texts, window_minima, word_starts

#: Notices by licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Standard file headers and passages of the licences themselves, cut so that
#: those of related licences stay below 80 %.
STANDARD = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Apache License Version 2.0, January 2004"],
    "GPL-3.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-4.0": ["conditions of this Creative Commons Attribution 4.0 International Public License"],
}
ALL_NOTICES = {name: [notice, *STANDARD.get(name, [])] for name, notice in NOTICES.items()}
WIDTH = 5
#: A window that contains 80 % of a notice of its own length has a similarity of
#: 2/3 or more with it. With one sample a band, 20 bands all miss it with a
#: probability of 3 in 10 billion.
BANDS = 20


_INNER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def bare_words(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words without punctuation at their edges, A-Z as a-z, the number
    of each row's first word, and where words begin. Mere punctuation is no word."""
    begins, inner = word_starts(data, offsets), np.flatnonzero(_INNER[data])
    low, high = np.searchsorted(inner, begins), np.searchsorted(inner, np.append(begins[1:], len(data))[: len(begins)])
    some = high > low
    start, last = inner[low[some]], inner[high[some] - 1]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[last + 1] -= 1
    values = np.where(np.cumsum(edges[:-1]) > 0, _LOWER_BYTES[data], np.uint64(0))
    return span_hashes(values, start, powers), np.searchsorted(start, offsets), begins[some]


class Notices:
    """Shingle sets of notices, and their MinHash samples by number of shingles."""

    def __init__(self, notices: dict[str, str | list[str]]) -> None:
        self.powers = Powers()
        self.sets: list[tuple[str, np.ndarray]] = []
        for name, notice in [(k, n) for k, v in notices.items() for n in ([v] if isinstance(v, str) else v)]:
            if len(notice.split()) < WIDTH:
                raise ValueError(f"the notice for {name} has fewer than {WIDTH} words")
            for _, _, data, offsets in texts(pa.array([notice])):
                self.sets.append((name, np.unique(shingle_hashes(*bare_words(data, offsets, self.powers)[:2], WIDTH)[0])))
        self.multipliers = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        self.by_length: dict[int, list[int]] = {}
        for k, (_, s) in enumerate(self.sets):
            self.by_length.setdefault(len(s), []).append(k)

    def windows(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Notice and the starts of the windows that share a band with it."""
        for length, notices in self.by_length.items():
            hits: dict[int, list] = {k: [] for k in notices}
            for m in self.multipliers if length > 1 else self.multipliers[:1]:
                minima = window_minima(shingles * m, length)
                for k in notices:
                    hits[k].append(np.flatnonzero(minima == (self.sets[k][1] * m).min()))
            for k, found in hits.items():
                yield k, np.unique(np.concatenate(found))


def license_notices(docs: DataFrame, notices: dict[str, str | list[str]] = ALL_NOTICES, containment: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per notice found: id, ``license``, ``word`` (the first one's number
    in the text), ``contained`` and ``notice``, the words themselves.

    A window of the text matches if it contains ``containment`` of a notice's
    shingles of five words; A-Z count as a-z, punctuation around words does not count. Overlapping windows of a notice
    give the best one, the first of equals. Null and short texts have no notices.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in batches:
            found = []
            for row, _, data, offsets in texts(batch.column(1)):
                words, first, starts = bare_words(data, offsets, known.powers)
                starts = np.append(starts, len(data))
                shingles = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
                for k in range(WIDTH):
                    shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15 | 1) + words[k : k + len(shingles)])
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                shingles[text_of[: len(shingles)] != text_of[WIDTH - 1 :]] = 0
                for k, at in known.windows(shingles):
                    name, full = known.sets[k]
                    shares = [len(np.intersect1d(shingles[a : min(a + len(full), first[text_of[a] + 1])], full)) / len(full) for a in at]
                    best: list[tuple] = []
                    for share, a in sorted(((-s, int(a)) for s, a in zip(shares, at) if s >= containment)):
                        text = int(text_of[a])
                        end = min(a + len(full) + WIDTH - 1, int(first[text + 1]))
                        if all(abs(a - b) >= len(full) + WIDTH - 1 for _, b in best):
                            best.append((share, a))
                            words_found = data[starts[a] : min(starts[end], offsets[text + 1])].tobytes().decode(errors="replace").strip()
                            found.append((batch.column(0)[row + text].as_py(), name, a - int(first[text]), -share, words_found))
            schema = pa.schema([("id", pa.int64()), ("license", pa.string()), ("word", pa.int64()), ("contained", pa.float64()), ("notice", pa.string())])
            if found:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(scan, "id long, license string, word long, contained double, notice string").withColumnRenamed("id", id_column))
