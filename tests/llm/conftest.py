import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven small cats watch from an old wooden fence near our house".split()


def sentence(turn, n):
    return " ".join(turn.choice(WORDS) + (str(turn.randrange(40)) if turn.random() < 0.5 else "") for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and very long texts, ties,
    repeated rows, near copies and columns whose names operators use too."""
    import random

    turn = random.Random(3)
    base = [sentence(turn, n) for n in (5, 40, 120, 300, 900, 20_000)]
    rows = [(i, t, "src" + str(i % 3)) for i, t in enumerate(base)]
    rows += [(10 + i, t.replace(" ", "\n", 3) + " ", "src0") for i, t in enumerate(base)]
    for i in range(30):
        words = base[3].split()
        for _ in range(turn.randrange(1, 12)):
            words[turn.randrange(len(words))] = "word" + str(turn.randrange(1000))
        rows.append((100 + i, " ".join(words), "src1"))
    rows += [(200, None, None), (201, "", "src2"), (202, " \n\t", "src2"), (203, "One", "ü"), (204, "one", "ü"), (None, base[1], "src0"),
             (None, None, "src1"), (205, "<|endoftext|> ciónmente  Straße!!  ñ", "src2"), (2, base[2], "src2"), (206, "a\n\na\nb\na", "src0")]
    rows = [(i, t, s, i, "x", 1, "y") for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, key string, length int, digest string").repartition(3).cache()
