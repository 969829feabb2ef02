"""Tables that a stream writes one micro-batch at a time, each batch exactly once.

A stream can repeat its last micro-batch after a restart. Here a batch is written to a
folder of its own that readers don't see, and then renamed to its number: from then on
it is part of the table, and a repeat of it changes nothing. Any batch work fits
between reading and writing, such as joins and aggregations that streams don't allow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Add ``rows`` to the table as batch number ``batch``, unless the table has that batch."""
    spark = rows.sparkSession
    place, fs = _file_system(spark, f"{table}/{BATCH}={batch}")
    if fs.exists(place):
        return
    attempt = f"{table}/_attempt-{uuid.uuid4().hex}"  # readers skip names with an underscore
    rows.write.parquet(attempt)
    if not fs.rename(_file_system(spark, attempt)[0], place):
        raise OSError(f"could not add batch {batch} to {table}")


def start_batches(stream: DataFrame, work: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                  name: str, once: bool = True) -> StreamingQuery:
    """Apply ``work`` to each micro-batch of ``stream`` and add the result to the table."""
    folder, fs = _file_system(stream.sparkSession, table)
    fs.mkdirs(folder)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).queryName(name)
              .foreachBatch(lambda rows, batch: write_batch(work(rows), table, batch)))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows that the stream has added so far."""
    return spark.read.schema(schema).parquet(table)
