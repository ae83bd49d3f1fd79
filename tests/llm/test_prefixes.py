import hashlib
import random
from collections import defaultdict

import pytest

from panelcast.llm.prefixes import prefix_trie


def brute_force(conversations):
    """The trie's rows from every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = {}
    for start, ids in members.items():
        under = [s for s in members if s[: len(start)] == start]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in under if s)
        leaves = [s for s in under if not any(len(t) > len(s) and t[: len(s)] == s for t in under)]
        rows[ids[0], len(start)] = (members[start[:-1]][0] if start else None, len(ids), sum(len(s) == len(start) + 1 for s in under), len(leaves), saved,
                                    hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest())
    return rows


def found(trie):
    rows = trie.collect()
    result = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_matches_brute_force(spark, band):
    # Made-up turns; a few conversations are long enough for bands of bands.
    turn = random.Random(5)
    conversations = {c: [("user" if i % 2 else "", " ".join(turn.choices("ab", k=turn.choice([0, 1, 1, 2])))) for i in range(turn.choice([0, 1, 2, 3, 5, 9]))] for c in range(60)}
    long = [("user", f"turn {i}") for i in range(40)]
    conversations |= {70: long, 71: long[:30], 72: long[:30] + [("user", "else")], 73: long, 1000: long[:1], 9: []}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turn.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(turns, ids, band=band)) == brute_force(conversations)


def test_one_conversation_may_hold_most_turns(spark):
    turns = spark.range(3000).selectExpr("if(id < 2500, 7, id) AS conv_id", "id AS turn", "'user' AS role", "concat('word ', id) AS text").repartition(4)
    rows = found(prefix_trie(turns))
    assert len(rows) == 1 + 2500 + 500
    assert rows[7, 0][1:4] == (501, 501, 501) and rows[7, 2500][:4] == (7, 1, 0, 1)
    assert all(rows[7, d][2:4] == (1, 1) for d in range(1, 2500))


def test_odd_turns(spark):
    # Made-up rows: nulls in every column, repeated rows, and columns named like the trie's own.
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, None, "user", "first"), (2, 3, "", ""), (None, 1, "user", "lost"), (3, 1, "user", "first " * 50_000)]
    turns = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "conv_id long, turn int, role string, text string, depth int, a int, part string")
    start = ("user", "first")
    assert found(prefix_trie(turns)) == brute_force({1: [start, ("", ""), ("", "")], 2: [start, ("", "")], 3: [("user", "first " * 50_000)]})
    assert prefix_trie(turns.limit(0)).count() == 0
