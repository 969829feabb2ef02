"""Listing tables as CSV files with a header, and Parquet as the scalable alternative.

Reading binds columns by header name (any order), casts each by name with
``try_cast`` (a value that does not parse becomes null), and turns the usual
missing markers into null. Quoted fields may hold commas, doubled quotes and line
breaks; leading and trailing spaces are kept. Multi-line CSV files cannot be split
between tasks, so large inputs should be many files, or Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.schema import LISTINGS

# Field texts read as missing values.
MISSING_MARKERS = ["", "NA", "N/A", "NaN", "null", "None"]

_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false", "mode": "PERMISSIVE",
}
_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType = LISTINGS) -> DataFrame:
    """Typed rows from CSV files with a header; columns of ``schema`` missing from
    the header come back null, extra header columns are ignored."""
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            text = F.col(f"`{f.name}`")
            value = F.when(text.isin(MISSING_MARKERS) | text.isNull(), F.lit(None)).otherwise(text)
            if isinstance(f.dataType, T.StringType):
                cols.append(value.cast("string").alias(f.name))
            else:
                cols.append(value.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_listings(spark: SparkSession, path: str, schema: T.StructType = LISTINGS) -> DataFrame:
    """Listings from Parquet (splittable, preferred at scale) or CSV, by file suffix."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``df`` as a new CSV folder with a header and no index column (an
    existing folder is an error). Null is an empty field, an empty string is a
    quoted empty field, NaN is written as NaN."""
    out = df.coalesce(files) if files else df
    out.write.options(**_WRITE_OPTIONS).csv(path)
    return path
