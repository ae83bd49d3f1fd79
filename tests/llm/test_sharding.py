import zlib
from collections import Counter, defaultdict

from panelcast.llm import sharding


def check(docs, shards, near):
    rows, texts = sharding.shard_documents(docs, shards).collect(), defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append((r.text or "").encode())
    assert len(rows) == docs.count()
    slots, sizes, of_text = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        assert (r.size - 8, r.text_crc32) in {(len(t), zlib.crc32(t)) for t in texts[r.doc_id]} and 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        of_text[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if near:
        mean = sum(sizes.values()) / shards
        assert all(abs(sizes[s] - mean) < near * mean for s in range(shards))
    return of_text


def test_shards_are_even_and_equal_texts_stay_together(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat(concat('w', id % 4000, ' '), cast(1 + id * id % 97 AS int)) AS text")
    assert all(len(s) == 1 for s in check(docs, 8, 0.01).values())


def test_a_text_of_a_third_of_all_rows_is_split(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) AS text")
    assert max(map(len, check(docs, 8, 0.05).values())) > 2


def test_odd_rows(odd_documents):
    check(odd_documents, 3, None)
    assert sharding.shard_documents(odd_documents.limit(0)).count() == 0


def test_few_documents_of_very_different_length_are_even(spark):
    # The longest text nearly fills a shard, so it should have one almost to itself.
    docs = spark.range(160).selectExpr("id AS doc_id", "repeat(concat(id, ' '), cast(if(id = 7, 3000, if(id = 8, 1500, 10 + id * id % 397)) AS int)) AS text")
    check(docs, 20, 0.05)


def test_copies_of_a_long_text_take_turns(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "if(id < 7, repeat('long ', 5000), concat('short ', id)) AS text")
    rows = sharding.shard_documents(docs, 7).where("doc_id < 7").collect()
    assert sorted(r.shard for r in rows) == list(range(7))
