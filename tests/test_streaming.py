import os

import pytest
from pyspark.sql import functions as F
from lotline.functions.text import WordTables
from lotline.plans import score as sc
from lotline.streaming.batch_tables import read_batches, write_batch


def _parts(df, folder, n):
    """Split a table into ``n`` Parquet parts under ``folder`` (one write per part)."""
    marked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"part-{i}")
        marked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_files(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(dst, name))


def test_a_repeated_batch_is_written_once(spark, tmp_path):
    table = str(tmp_path / "table")
    os.makedirs(table)
    assert read_batches(spark, table, "id long").count() == 0
    for batch, n in [(0, 3), (1, 2), (1, 2)]:
        write_batch(spark.range(n), table, batch)
    assert read_batches(spark, table, "id long").count() == 5
