import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_each_decision_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] and counts[4] != counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == counts[4]


def test_run_on_an_empty_table(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_named_like_those_of_operators_stay_as_they_are(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["kept", "base_failed", "target", "source_size", "copies", "size", "digest", "keep_id", "chars", "group_size", "component_id", "hub", "id", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.count() == docs.where(" AND ".join(f"`{n}` = concat('{n}', doc_id)" for n in names)).count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()
