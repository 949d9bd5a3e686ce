"""Writing tables into the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there.

    Spark's file committer only publishes a complete output, so a failed or
    retried job never leaves a half-written table behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
