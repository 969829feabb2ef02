"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotline.session import shared_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder; Spark deletes it when the application ends."""
    path = f"{shared_dir(spark)}/work/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet to the shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before. Unlike a cached table it survives any executor.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
