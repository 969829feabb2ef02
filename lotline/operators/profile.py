"""Profiles of the listings table: shape, missing values, label balance and geography."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.schema import KEY, LABEL


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot_one_row(row: DataFrame, entries) -> DataFrame:
    """Turn a one-row aggregate into one row per entry (a list of struct columns)."""
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, type, present values, rows and columns.

    All counts come from a single aggregation pass."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~_missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(names)])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"),
                        F.col("_rows").alias("row_count"),
                        F.lit(len(names)).cast("int").alias("column_count"),
                        F.lit(i).alias("_pos"))
               for i, c in enumerate(names)]
    return _unpivot_one_row(counts, entries).orderBy("_pos").drop("_pos")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column, and their total."""
    names = df.columns
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)])
    total = sum((F.col(f"_m{i}") for i in range(len(names))), F.lit(0).cast("bigint"))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
               for i, c in enumerate(names)]
    entries.append(F.struct(F.lit("(total)").alias("column_name"), total.alias("null_count")))
    return _unpivot_one_row(counts, entries)


def missing_total(df: DataFrame) -> int:
    """Total missing values over all columns (one aggregation)."""
    row = null_counts(df).where(F.col("column_name") == "(total)").first()
    return int(row.null_count)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, ascending (a distributed top-n)."""
    return df.orderBy(KEY).limit(n)


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per non-null label with their percentage, largest first.

    The share is taken over the aggregated counts (one row per label), so the
    window runs on a handful of rows, not on the table."""
    counts = (df.where(F.col(label).isNotNull())
              .groupBy(F.col(label).alias("price_range"))
              .agg(F.count(F.lit(1)).alias("listings")))
    total = F.sum("listings").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.col("listings") * 100.0 / total)
            .orderBy(F.desc("listings"), "price_range"))


def geo_class_grid(df: DataFrame, cells_per_degree: int = 16, label: str = LABEL) -> DataFrame:
    """Listings per map cell (1/16 degree by default) and label."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = (lat.isNotNull() & ~F.isnan(lat) & lon.isNotNull() & ~F.isnan(lon)
          & F.col(label).isNotNull())
    return (df.where(ok)
            .groupBy(F.floor(lon * cells_per_degree).cast("bigint").alias("lon_cell"),
                     F.floor(lat * cells_per_degree).cast("bigint").alias("lat_cell"),
                     F.col(label).alias("price_range"))
            .agg(F.count(F.lit(1)).alias("listings")))
