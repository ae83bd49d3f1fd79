"""Jobs over a folder of tables, ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import divergence, exact, languages, licenses, mixing, near, ordering, packing, private, quality, repeats, sharding
from panelcast.sources.sinks import scratch_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    return exact.exact_groups(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(), keep_ids=False)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    plan = mixing.mix_plan(_table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    judged = quality.judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", *[f"_counts.{c}" for c in quality.COUNTS], "base_failed", "kept")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's component of texts that share 80 % of their word pairs."""
    return near.near_groups(_table(spark, base_dir, "documents"), width=2)


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard of 24 with near equal bytes, and its slot there."""
    placed = sharding.shard_documents(_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in the documents."""
    return licenses.license_notices(_table(spark, base_dir, "documents"))


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards and list the records read back."""
    path = scratch_table(spark, "training-order")
    ordering.write_in_training_order(_table(spark, base_dir, "documents"), path, tokenizer_file())
    return ordering.read_in_training_order(spark, path).select("slot", "doc_id", "start", F.crc32("ids").alias("ids_crc32"))


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when passages that occur before are removed."""
    return repeats.remove_repeats(_table(spark, base_dir, "documents"), keep_bytes=False)


def without_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return private.replace_private(_table(spark, base_dir, "documents"), key="corpus")


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and their leading terms."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language by a model of three quarters of the documents."""
    docs = _table(spark, base_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = languages.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
