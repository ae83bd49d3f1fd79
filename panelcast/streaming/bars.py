"""Structured Streaming versions of the ingestion jobs.

Both jobs read price deliveries as a file stream with the declared schema and
process them in micro-batches with ``foreachBatch``:

* ``stream_current_bars`` upserts each batch into the current bars table
  (month partitions rewritten with the latest delivery per ticker and date).
* ``stream_late_rows`` keeps the distinct late deliveries in a table
  partitioned by month, merged the same way; the per-ticker monthly counts
  are an aggregate over that table.

The merges are idempotent and keyed, so the result depends neither on
arrival order nor on batch boundaries, and a restart from the checkpoint that
replays a batch changes nothing. No event-time watermark drops rows: a
correction may arrive weeks after its session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.expr import nan_to_null
from panelcast.operators.bars import PRICE_COLS
from panelcast.sources.sinks import _cut, _read_or_none, merge_current_bars
from panelcast.sources.tables import DAILY_BARS_SCHEMA, table_path

LATE_AFTER_HOURS = 24.0


def delivery_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a file stream. A table stored as a folder of files is
    watched as that folder; a single-file table is watched in its parent
    folder, filtered to its file name."""
    reader = spark.readStream.schema(DAILY_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, "daily_bars")
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_current_bars(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str) -> None:
    """Process every available delivery into ``out_dir`` and stop."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_current_bars(spark, out_dir, batch)

    q = (delivery_stream(spark, base_dir).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def late_rows(rows: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Distinct deliveries published more than ``hours`` after the midnight
    (UTC) that starts their session date, with the delay in hours."""
    midnight_us = F.unix_date("date").cast("long") * F.lit(86_400_000_000)
    delay = (F.unix_micros("published_at") - midnight_us).cast("double") / F.lit(3.6e9)
    clean = rows.select("ticker", "asset_type", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLS],
                        "published_at")
    return (clean.withColumn("delay_hours", delay).where(F.col("delay_hours") > hours)
            .withColumn("month", F.trunc("date", "month")).dropDuplicates())


LATE_SCHEMA = ("ticker string, asset_type string, date date, open double, high double, low double, close double, "
               "volume double, published_at timestamp, delay_hours double, month date")


def run_late_rows(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str) -> None:
    def merge(batch: DataFrame, batch_id: int) -> None:
        late = late_rows(batch)
        existing = _read_or_none(spark, out_dir)
        if existing is not None:
            months = late.select("month").distinct()
            late = existing.join(F.broadcast(months), "month", "left_semi") \
                .unionByName(late).dropDuplicates()
        (_cut(late).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(out_dir))

    q = (delivery_stream(spark, base_dir).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def late_row_counts(late: DataFrame) -> DataFrame:
    return late.groupBy("ticker", "month").agg(
        F.count("*").cast("long").alias("late_rows"), F.max("delay_hours").alias("max_delay_hours"))


def job_folders(spark: SparkSession, name: str, out_dir: str | None = None) -> tuple[str, str]:
    """Where a job keeps its table and its progress. With ``out_dir`` a later
    run goes on where the last one stopped; without, each run starts afresh."""
    from panelcast.sources.sinks import scratch_table

    root = out_dir or scratch_table(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
