"""Writers for the tables the jobs maintain.

* The current bars table holds one row per ticker and date. New deliveries
  are merged by rewriting only the month partitions they touch (dynamic
  partition overwrite), keeping the latest ``published_at`` per key. A merge is
  idempotent: replaying a batch after a stop leaves the table unchanged, so a
  restarted job never duplicates rows.
* The run log is appended with a fixed schema, skipping runs already present.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.operators.bars import PRICE_COLS, current_bars
from panelcast.session import checkpoint_dir_of

BAR_COLS = ["ticker", "asset_type", "date", *PRICE_COLS, "published_at"]


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def _cut(df: DataFrame) -> DataFrame:
    """Cut the plan from the files it read, so the same files can be
    overwritten: the rows are written to the checkpoint folder first, so a
    lost executor never sends Spark back to files that have changed."""
    _shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def merge_current_bars(spark: SparkSession, table_path: str, deliveries: DataFrame) -> None:
    """Merge raw deliveries into the current bars table at ``table_path``.

    The table is partitioned by ``month`` (first day of the session's month).
    Only months present in ``deliveries`` are read back and rewritten.
    """
    latest = current_bars(deliveries).withColumn("month", F.trunc("date", "month"))
    existing = _read_or_none(spark, table_path)
    if existing is not None:
        months = latest.select("month").distinct()
        touched = existing.join(months, "month", "left_semi")
        both = touched.select("month", *BAR_COLS).unionByName(latest.select("month", *BAR_COLS))
        latest = current_bars(both).withColumn("month", F.trunc("date", "month"))
    merged = latest.select(*BAR_COLS, "month")
    if existing is not None:
        merged = _cut(merged)
    # A month's rows come together, so it gets a few files and not one from every task.
    merged = merged.hint("rebalance", "month")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table_path))


def append_new_rows(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet; a
    key that repeats in ``rows`` counts once. The table keeps the columns of ``rows``."""
    new = rows.dropDuplicates(key)
    existing = _read_or_none(spark, path, rows.schema)
    if existing is not None:
        new = new.join(existing.select(*key), key, "left_anti").select(*rows.columns)
    _cut(new).write.mode("append").parquet(path)


def append_run_records(spark: SparkSession, log_path: str, records: DataFrame) -> None:
    """Append run records whose ``run_id`` is not in the log yet, with the
    log's fixed column order and types."""
    from panelcast.sources.tables import RUN_LOG_SCHEMA

    append_new_rows(spark, log_path, records.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA.fields]), ["run_id"])


def read_run_records(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The run log at ``log_path``; None if there is none yet."""
    from panelcast.sources.tables import RUN_LOG_SCHEMA

    return _read_or_none(spark, log_path, RUN_LOG_SCHEMA)


def next_run_id(spark: SparkSession, log_path: str) -> int:
    """One more than the highest run id in the log; 1 for a log without runs."""
    log = read_run_records(spark, log_path)
    return 1 if log is None else (log.agg(F.max("run_id")).first()[0] or 0) + 1


def _shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a single-machine session may lack one."""
    base = checkpoint_dir_of(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a shared folder) for jobs that write tables")
        import tempfile

        # A single-machine session without a configured folder: use a fresh
        # private folder on this machine, which is where all executors run.
        base = tempfile.mkdtemp(prefix="panelcast-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_table(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own table under the shared checkpoint folder."""
    return os.path.join(_shared_folder(spark), "panelcast-tables", f"{name}-{uuid.uuid4().hex}")
