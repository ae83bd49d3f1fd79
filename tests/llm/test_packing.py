import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm import packing
from panelcast.llm.jobs import tokenizer_file


def test_pieces_hold_the_ids_of_the_tokenizer_and_fill_sequences(odd_documents):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file())
    rows = odd_documents.collect()
    packed = packing.pack_documents(odd_documents, tokenizer_file(), capacity=256).collect()
    expected = sorted((str(r.doc_id), np.array([*reference.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p.ids) == 4 * p.length <= 4 * 256 and zlib.crc32(p.ids) == p.ids_crc32
        assert p.piece == 0 or p.length == 256
        pieces[str(p.doc_id)].append((p.start, p.piece, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    found = defaultdict(int)
    for i, ids in expected:
        found[i] += len(ids)
    assert {i: sum(len(x[2]) for x in p) for i, p in pieces.items()} == found
    once = {i: ids for i, ids in expected if sum(j == i for j, _ in expected) == 1}
    assert {i: b"".join(x[2] for x in sorted(pieces[i])) for i in once} == once
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(odd_documents.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_bound_is_never_above_a_packing(seed):
    turn = random.Random(seed)
    lengths = np.array([turn.randrange(1, 101) for _ in range(turn.randrange(1, 60))])
    bins, offsets, room = packing.best_fit_decreasing(lengths, 100)
    assert packing.fewest_bins(lengths, 100) <= len(room)
    assert (np.bincount(bins, lengths) + room == 100).all()
    # Pairs that fill a bin each, and lengths of which no two fit together.
    assert packing.fewest_bins(np.array([51] * 7 + [50] * 3), 100) == 9
    assert packing.fewest_bins(np.array([34] * 9), 100) == 5


def test_tasks_exchange_pieces_until_little_room_is_left(spark):
    turn = random.Random(4)
    lengths = [turn.choice((300, 450, 700, 1100)) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    placed = packing.pack(pieces, 2048, "key", pieces_per_task=500)
    alone = len(packing.best_fit_decreasing(np.array(lengths), 2048)[2])
    assert placed.count() == 3000 and placed.select("sequence_id").distinct().count() <= 1.02 * alone
    assert os.environ["TOKENIZER_DIR"]
