import random

import pytest

from panelcast.llm import near
from panelcast.llm.components import components


def brute_force(rows, width, percent=80):
    """Components over all pairs of shingle sets."""
    sets, parent = {}, {}
    for r in rows:
        words = "".join(c.lower() if c.isascii() else c for c in r.text or "").encode().split()
        sets[r.doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        parent[r.doc_id] = r.doc_id

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    low, high = sorted((top(a), top(b)))
                    parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(odd_documents, width):
    found = near.near_groups(odd_documents, width).collect()
    expected = brute_force([r for r in odd_documents.collect() if r.doc_id is not None], width)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == odd_documents.count()


def test_synthetic_corpus_matches_brute_force(spark):
    import os

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_groups(docs, 2).collect()}
    assert found == brute_force(docs.collect(), 2)


def test_links_away_from_hubs_are_found(spark, monkeypatch):
    """Texts that drift step by step: each is like its neighbours, few are like a hub."""
    turn = random.Random(5)
    rows = []
    for walk in range(4):
        words = [f"w{turn.randrange(10**6)}" for _ in range(120)]
        for step in range(60):
            for _ in range(turn.choice((4, 5, 6, 7))):
                words[turn.randrange(len(words))] = f"w{turn.randrange(10**6)}"
            rows.append((1000 * (step % 7) + 100 * walk + step, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(docs.collect(), 2)
    for size in (near.BLOCK_SHINGLES, 500):  # in one block a hub, and in many
        monkeypatch.setattr(near, "BLOCK_SHINGLES", size)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_groups(docs, 2).collect()} == expected


def test_one_of_each_group_stays(odd_documents):
    kept = near.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    expected = brute_force([r for r in odd_documents.collect() if r.doc_id is not None], 5)
    assert {i for i in ids if i is not None} == {i for i, (_, c) in expected.items() if i == c} and ids.count(None) == 2
    assert near.drop_near_copies(odd_documents.limit(0)).count() == 0


def test_components_of_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, 100 + i) for i in range(300)] + [(5000, 5000), (7001, 7000), (7000, 7001)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 400), 1000]} | {7000: 7000, 7001: 7000}
