import pytest

from panelcast.llm import mixing


def filled(sizes, weights, share, most):
    """Targets by handing on, again and again, what is above a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else {s: weight[s] * level for s in free}
        free = free - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 500, None: 40, "é": 7, "z": 0}, {"a": 5}, {"a": 0, "b": 0}])
def test_targets_match_resharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(filled(sizes, (5, 2, 1), 1.5, 2.0))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + id % 50 AS int)) AS text", "concat('s', cast(sqrt(id / 100) AS int)) AS source")
    plan = mixing.mix_plan(docs)
    rows = plan.collect()
    assert sorted(rows) == sorted(plan.collect()) and all(r.size == 1 + r.doc_id % 50 for r in rows)
    taken = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    for r in rows:
        assert abs(taken[r.source] - r.target) < 0.2 * r.target + 200


def test_mix_repeats_rows_as_planned(odd_documents):
    plan, mix = mixing.mix_plan(odd_documents), mixing.mix_sources(odd_documents)
    assert mix.columns == odd_documents.columns
    assert mix.count() == plan.agg({"copies": "sum"}).first()[0]
    assert plan.count() == odd_documents.count()
    assert mixing.mix_sources(odd_documents.limit(0)).count() == mixing.mix_plan(odd_documents.limit(0)).count() == 0
