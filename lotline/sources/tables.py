"""Read the workload's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables are read with their declared schema,
    so a file with a missing or retyped column fails at planning time instead of mid-job."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


# Frames estimated below this size are spread over all cores before per-row work.
SMALL_FRAME_BYTES = 256 * 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A small table stored as one file scans as one or two tasks, and adaptive
    execution merges small shuffle outputs into one partition; text and JSON work
    on such a frame would use one core. A batch frame estimated below ``SMALL_FRAME_BYTES`` is
    repartitioned round robin (repeatable on retry), which is cheap at that size.
    Large inputs already have enough partitions and pass through untouched."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    estimate = size if isinstance(size, int) else int(size.toString())
    if estimate < SMALL_FRAME_BYTES:
        return df.repartition(target)
    return df
