import random
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm import divergence, terms
from panelcast.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least, top):
    """Every term of every group by itself."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for la, s in counts if la == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(uses):
            total = sum(uses[t] for t in kept)
            return {t: 1 + 10**9 * (uses[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(part, values, most=None):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            found.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(order, 1))

        own, every = shares(counts[lang, source]), shares(whole)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        ranked("pair", {s: sum(apart(own[t], q) for t, q in shares(counts[lang, s]).items()) for s in sources if s != source})
        ranked("term", {t: apart(own[t], every[t]) for t in kept if counts[lang, source][t] and own[t] > every[t]}, top)
    return found


def made_up(n=400):
    turn = random.Random(8)
    words = [f"{a}{b}" for a in ("la", "Öl", "tar", "É", "zu") for b in ("", "n", "ß", "mo", "mö", "日")]
    rows = [(turn.choice(["de", "fr"]), f"s{turn.randrange(7)}", turn.choice([" ", "7", "_"]).join(turn.choices(words[turn.randrange(9):], k=turn.randrange(1, 30)))) for _ in range(n)]
    return rows + [("de", "empty", None), ("de", "s1", ""), (None, None, "la la"), ("few", "s1", "one two"), ("few", "s2", "one"), rows[0], rows[0]]


@pytest.mark.parametrize(("block", "held"), [(256, 500_000), (2, 20)])
def test_matches_brute_force(spark, monkeypatch, block, held):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(terms, "TERMS_HELD", held)
    monkeypatch.setattr(terms, "_PIECE_BYTES", 50)
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, term string").repartition(4)
    found = source_divergence(docs, least_documents=4, top=5).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, 4, 5)


def test_empty_and_very_long(spark):
    rows = [("en", "a", "Word " * 300_000), ("en", "b", "word other"), ("en", "c", "x" * 2_000_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert set(map(tuple, source_divergence(docs, least_documents=1).collect())) == brute_force(rows, 1, 10)
    assert source_divergence(docs.limit(0)).count() == 0
