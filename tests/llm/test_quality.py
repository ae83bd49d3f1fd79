import re

import numpy as np

from panelcast.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 2000 else set()
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n ", "a b\na b\n\n a b\na b", "é ñ*** $$ x", "one two three four five six seven eight " * 3 + "end", "x" * 5000,
             "a b c d e f g h i a b c d e f g h j", "q\r\nq\r\nq", "日本語   text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality.with_counts(docs).select("text", *[f"_counts.{c}" for c in quality.COUNTS[:5]]).collect()
    assert [tuple(r)[1:] for r in found] == [plain_counts(r.text) for r in found]


def test_learned_list_predicts_held_out_labels(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "kept").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1


def test_rules_recover_a_planted_conjunction_and_expressions_agree(spark):
    turn = np.random.default_rng(1)
    x = turn.random((4000, len(quality.FEATURES)))
    bad = (x[:, 1] > 0.7) & (x[:, 2] < 0.5)
    rules = quality.learn_rules(x, bad)
    met = np.any([r.covers(x) for r in rules], axis=0)
    assert (met == bad).mean() > 0.98
    assert quality.learn_rules(x, np.zeros(4000, bool)) == [] == quality.learn_rules(x[:0], bad[:0])


def test_odd_rows_get_a_verdict(odd_documents, spark):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None), (77, 0)], "doc_id long, quality int")
    judged = quality.judge_quality(odd_documents, labels)
    assert judged.count() == odd_documents.count() and judged.where("kept is null").count() == 0
    assert judged.where("text is null and kept").count() == 0
    assert quality.judge_quality(odd_documents.limit(0), labels.limit(0)).count() == 0
