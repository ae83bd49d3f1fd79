import numpy as np
import pytest

from panelcast.llm import ordering
from panelcast.llm.jobs import tokenizer_file
from panelcast.llm.tokens import encoder


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000, 4097])
def test_permutation(size):
    found = ordering.permute(np.arange(size), size, 3)
    assert sorted(found) == list(range(size))
    assert size < 64 or (found != np.arange(size)).mean() > 0.9 and (found != ordering.permute(np.arange(size), size, 4)).any()


def test_shards_hold_every_id_in_slot_order(odd_documents, tmp_path, spark):
    docs = odd_documents.coalesce(2)
    ordering.write_in_training_order(docs, f"{tmp_path}/out", tokenizer_file(), length=32, shards=4)
    rows = ordering.read_in_training_order(spark, f"{tmp_path}/out", 32).collect()
    slots = [r.slot for r in rows]
    assert sorted(slots) == list(range(len(slots)))
    encode = encoder(tokenizer_file()).encode_to_numpy
    tasks = docs.rdd.glom().collect()
    streams = [np.concatenate([np.append(encode(r.text or "", allowed_special="all"), 0) for r in t]) for t in tasks]
    expected = sorted(np.pad(s, (0, -len(s) % 32)).astype("<u2")[k : k + 32].tobytes() for s in streams for k in range(0, len(s), 32))
    assert sorted(bytes(r.ids) for r in rows) == expected
    once = {r.doc_id: r.text for t in tasks for r in t if r.doc_id is not None and r.doc_id != 2}
    for r in rows:
        if r.doc_id in once:
            ids = np.append(encode(once[r.doc_id] or "", allowed_special="all"), 0)[r.start : r.start + 32].astype("<u2")
            assert bytes(r.ids).startswith(ids.tobytes())
    for folder in sorted((tmp_path / "out").glob("shard=*")):
        (file,) = folder.glob("part-*")
        records = np.frombuffer(file.read_bytes(), np.uint8).reshape(-1, 64 + 24)
        first = int(folder.name.removeprefix("shard=")) * -(-len(slots) // 4)
        assert np.frombuffer(records[:, 64:72].tobytes(), "<i8").tolist() == list(range(first, min(first + -(-len(slots) // 4), len(slots))))


def test_empty_table(odd_documents, tmp_path):
    ordering.write_in_training_order(odd_documents.limit(0), f"{tmp_path}/none", tokenizer_file())
    assert not list(tmp_path.glob("none/shard=*"))


def test_a_read_goes_on_at_any_slot(odd_documents, tmp_path, spark):
    ordering.write_in_training_order(odd_documents.coalesce(2), f"{tmp_path}/out", tokenizer_file(), length=2048, shards=4)
    rows = ordering.read_in_training_order(spark, f"{tmp_path}/out").orderBy("slot").collect()
    a_shard = -(-len(rows) // 4)
    for first in (1, a_shard - 1, a_shard, 2 * a_shard + 1, len(rows) - 1, len(rows) + 5 * a_shard):
        assert ordering.read_in_training_order(spark, f"{tmp_path}/out", first_slot=first).orderBy("slot").collect() == rows[first:]
        opened = ordering._shards_from(spark, f"{tmp_path}/out", first, 2 * 2048 + ordering.TRAILER.itemsize)
        assert opened == [f"{tmp_path}/out/shard={k}" for k in range(first // a_shard, 4)]
