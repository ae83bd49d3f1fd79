"""Tables that operators write between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.sources.sinks import scratch_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before. The files go when the session ends.
    """
    spark = df.sparkSession
    path = scratch_table(spark, name)
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
