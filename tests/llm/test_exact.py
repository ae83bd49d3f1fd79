import hashlib
import random
from collections import defaultdict

from panelcast.llm import exact


def groups(rows):
    """Equal texts by brute force: (chars, id) of every row by normalised text."""
    out = defaultdict(list)
    for r in rows:
        text = r.text or ""
        out[text.encode().translate(None, b" \t\n\x0b\x0c\r")].append((-len(text), r.doc_id is None, r.doc_id or 0))
    return out


def test_groups_match_brute_force(odd_documents):
    rows = odd_documents.collect()
    expected = []
    for content, copies in groups(rows).items():
        best = min(copies)
        keep = None if best[1] else best[2]
        for _, unknown, i in copies:
            i = None if unknown else i
            expected.append((i, keep, len(copies), i == keep, hashlib.sha256(content).hexdigest()))
    found = [tuple(r) for r in exact.exact_groups(odd_documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_small_tries_that_give_up_subtrees_find_the_same(odd_documents):
    whole = exact.distinct_texts(odd_documents).collect()
    parts = exact.distinct_texts(odd_documents, trie_bytes=300).collect()
    assert sorted(map(str, whole)) == sorted(map(str, parts))


def test_one_row_per_text_stays_with_its_columns(odd_documents):
    kept = exact.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.collect()
    assert len(rows) == len(groups(odd_documents.collect())) == len(groups(rows))
    assert exact.exact_groups(odd_documents.limit(0)).count() == exact.drop_exact_copies(odd_documents.limit(0)).count() == 0


def test_different_texts_with_one_id_or_none_all_stay(spark):
    rows = [(None, "one"), (None, "two"), (None, "t w o"), (None, "three"), (None, None), (7, "four"), (7, "five"), (7, "f ive"), (8, "three"), (9, "four")]
    kept = exact.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "one"), (None, "t w o"), (None, None), (7, "four"), (7, "f ive"), (8, "three")], key=str)


def test_trie_holds_each_string_once():
    turn = random.Random(1)
    strings = ["".join(turn.choice("ab") for _ in range(turn.randrange(12))).encode() for _ in range(2000)]
    trie = exact.RadixTrie()
    for i, s in enumerate(strings):
        trie.add(s, (len(s), i, 1))
    found = dict(trie.pop_all())
    assert found == {s: (len(s), strings.index(s), strings.count(s)) for s in set(strings)}
