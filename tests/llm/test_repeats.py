import hashlib
import os

from panelcast.llm import repeats


def brute_force(rows):
    """Removed bytes by remembering every string of 100 bytes; by id and size."""
    seen, out = set(), {}
    rows = {(i, (text or "").encode()) for i, text in rows}
    for i, data in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, hashlib.sha256(r[1]).hexdigest())):
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - 99):
            passage = data[at : at + 100]
            if passage in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(passage)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (i, len(data)) not in out
        out[i, len(data)] = (len(data), sum(gone), bytes(gone).count(b"\0\1") + gone[0], hashlib.sha256(kept).hexdigest(), kept)
    return out


def test_odd_rows_match_brute_force(odd_documents):
    found = repeats.remove_repeats(odd_documents).collect()
    expected = brute_force([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert {(r.doc_id, r.n_bytes): tuple(r)[1:] for r in found} == expected and len(found) == odd_documents.count()
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0


def test_different_texts_with_one_id_or_none_are_kept_apart(spark):
    passage = "".join(map(str, range(60)))
    rows = [(None, passage + "a"), (None, passage + "bc"), (None, "other"), (4, "xyz" + passage), (4, passage + "wxyz"), (4, "short"), (9, passage)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.n_bytes): tuple(r)[1:] for r in found} == brute_force(rows) and len(found) == len(rows)


def test_synthetic_corpus_matches_brute_force(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = repeats.remove_repeats(docs.repartition(5), keep_bytes=False).collect()
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert {(r.doc_id, r.n_bytes): tuple(r)[1:] for r in found} == {i: x[:4] for i, x in expected.items()}


def test_runs_of_one_character(spark):
    rows = [(1, "a" * 99), (2, "a" * 100), (3, "b" * 250), (4, "x" + "a" * 100 + "y"), (5, "ab" * 200)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_bytes): tuple(r)[1:] for r in found} == brute_force(rows)


def test_texts_that_share_only_a_trigger_stay(spark):
    # Made-up texts of 100 letters that have 32 in a row in common and agree in 33 bits of their hash.
    rows = [(1, "gmjjhtg enqcwbj icq pdqxpsyq htwrbq  ol bzt xgnuohmm fv qltt fxlnml d qwxjuue r iqi  z  neo  ht lzpr"),
            (2, "krkc uz sadfm  r   avddjnymjduie  q  ol bzt xgnuohmm fv qltt fxlnm xglqzufhocggv vdin gnsz   lyxk mn")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs).collect()] == [0, 0]
    assert repeats.remove_repeats(docs.repartition(1)).agg({"n_removed": "sum"}).first()[0] == 0
