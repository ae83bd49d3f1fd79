import os
import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.languages import language_of, learn_languages

# Made-up texts in three languages that share some words.
SENTENCES = {
    "de": "der alte Mann geht über die schmale Straße und kauft zwölf frische Brötchen für das späte Frühstück im Garten",
    "en": "the old man walks over the narrow street and buys twelve fresh rolls for a late breakfast in the garden",
    "日本": "猫は 庭で 静かに 眠り 鳥は 空を 高く 飛ぶ",
}


def languages_of(spark, model, texts):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "id long, text string, score double").repartition(3)
    rows = docs.select("id", language_of(spark, model, F.col("text")).alias("found")).orderBy("id").collect()
    assert all(0 <= r.found.score <= 1 for r in rows)
    return [r.found.lang_pred for r in rows]


@pytest.fixture(scope="module")
def model(spark):
    turn = random.Random(4)
    rows = [(lang, " ".join(turn.choices(s.split(), k=12))) for lang, s in SENTENCES.items() for _ in range(40)] + [(None, "zzz"), ("en", None), ("de", "")]
    return learn_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_known_words_decide(spark, model):
    assert languages_of(spark, model, list(SENTENCES.values())) == list(SENTENCES)
    assert languages_of(spark, model, ["STRASSE für 12 Brötchen!", "the, the: der", "庭で"]) == ["de", "en", "日本"]


def test_parts_of_unseen_words_decide(spark, model):
    assert languages_of(spark, model, ["Mannstraße", "streetwalks", "静かな"]) == ["de", "en", "日本"]


def test_texts_without_letters_and_long_ones(spark, model):
    assert languages_of(spark, model, [None, "", " 12 — %%", "…", "x"])[:4] == ["und"] * 4
    assert languages_of(spark, model, [SENTENCES["de"] * 20_000, "straßen" * 100_000]) == ["de", "de"]


def test_size_is_bounded_and_may_be_zero(spark, model):
    rows = spark.range(3000).selectExpr("if(id % 2 = 0, 'a', 'b') AS lang", "concat('w', translate(cast(id % 700 AS string), '0123456789', 'abcdefghij')) AS text")
    assert 0 < len(learn_languages(rows, entries=200).found) <= 200
    assert languages_of(spark, learn_languages(rows.limit(0)), ["word", None]) == ["und", "und"]


def test_held_out_documents_are_recognised(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
