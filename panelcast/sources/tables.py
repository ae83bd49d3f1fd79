"""Readers for the market tables, each with a declared schema.

Declaring the schema keeps a job's plan stable when a delivery adds or reorders
columns, and lets Parquet prune to the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

SECTOR_LOOKUP_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("market_cap", T.DoubleType()),
])

MARKET_EPISODES_SCHEMA = T.StructType([
    T.StructField("episode_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SEARCH_GRID_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("lag_period", T.ArrayType(T.IntegerType())),
    T.StructField("lookback_period", T.IntegerType()),
    T.StructField("sector", T.BooleanType()),
    T.StructField("corr_threshold", T.DoubleType()),
    T.StructField("corr_level", T.IntegerType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("time_ran", T.TimestampNTZType()),
    T.StructField("train_avg_accuracy", T.DoubleType()),
    T.StructField("train_std_accuracy", T.DoubleType()),
    T.StructField("validation_avg_accuracy", T.DoubleType()),
    T.StructField("validation_std_accuracy", T.DoubleType()),
    T.StructField("validation_avg_precision", T.DoubleType()),
    T.StructField("validation_avg_recall", T.DoubleType()),
    T.StructField("test_true_down", T.LongType()),
    T.StructField("test_true_up", T.LongType()),
    T.StructField("test_negative_down", T.LongType()),
    T.StructField("test_negative_up", T.LongType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("train_cols", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("test_cols", T.LongType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("parameters", T.StringType()),
    T.StructField("mwfv_train_avg_accuracy", T.DoubleType()),
    T.StructField("mwfv_train_std_accuracy", T.DoubleType()),
    T.StructField("mwfv_test_avg_accuracy", T.DoubleType()),
    T.StructField("mwfv_test_std_accuracy", T.DoubleType()),
    T.StructField("lag_period", T.StringType()),
    T.StructField("lookback_period", T.LongType()),
    T.StructField("sector", T.BooleanType()),
    T.StructField("corr_threshold", T.DoubleType()),
    T.StructField("corr_level", T.LongType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("t", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
])

SCHEMAS = {
    "daily_bars": DAILY_BARS_SCHEMA,
    "sector_lookup": SECTOR_LOOKUP_SCHEMA,
    "market_episodes": MARKET_EPISODES_SCHEMA,
    "search_grid": SEARCH_GRID_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def read_sector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sector_lookup")


def read_market_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_episodes")


def read_search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_grid")


def read_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_log")


def read_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions")
