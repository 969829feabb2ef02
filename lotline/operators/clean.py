"""Cleaning: fill values, median and mode imputation, derived numbers, the spa flag.

Fill values are fitted once (a handful of scalars) and applied as literals, so
applying them is a narrow projection with no join or shuffle. Fitting is separate
from applying so a caller can fit on training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions.stats import nan_to_null
from lotline.operators.quantiles import exact_medians
from lotline.schema import DERIVED_COLUMNS, MEDIAN_COLUMNS, MODE_COLUMNS, REFERENCE_YEAR


@dataclass(frozen=True)
class FillValues:
    """Median of each numeric column and mode of each categorical one (None if no value)."""

    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)


def column_modes(df: DataFrame, columns) -> dict:
    """Most frequent non-null value of each column; a tie goes to the smallest value.

    Values are counted with a distributed group-by per column (partial aggregation
    first, so a dominant value costs nothing extra) and only the winner reaches the
    driver."""
    parts = []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(
            F.count(F.lit(1)).alias("n"))
        best = counts.agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("v"))
        is_text = isinstance(dtype, T.StringType)
        parts.append(best.select(
            F.lit(i).alias("i"),
            (F.col("v") if is_text else F.lit(None).cast("string")).alias("text"),
            (F.lit(None).cast("double") if is_text else F.col("v").cast("double")).alias("num")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = {c: None for c in columns}
    for r in union.collect():
        c = columns[r.i]
        if isinstance(df.schema[c].dataType, T.StringType):
            out[c] = r.text
        elif r.num is not None:
            out[c] = int(r.num) if not isinstance(df.schema[c].dataType,
                                                   (T.DoubleType, T.FloatType)) else r.num
    return out


def fit_fill_values(df: DataFrame, median_columns=MEDIAN_COLUMNS,
                    mode_columns=MODE_COLUMNS) -> FillValues:
    """Exact medians and modes over all rows of ``df`` (absent columns are skipped)."""
    med = [c for c in median_columns if c in df.columns]
    mod = [c for c in mode_columns if c in df.columns]
    return FillValues(medians=exact_medians(df, med) if med else {},
                      modes=column_modes(df, mod) if mod else {})


def fill_values_table(spark: SparkSession, fv: FillValues) -> DataFrame:
    """``column_name``, ``fill_number``, ``fill_text``: medians, then modes."""
    rows = [(c, None if v is None else float(v), None) for c, v in fv.medians.items()]
    for c, v in fv.modes.items():
        if isinstance(v, str):
            rows.append((c, None, v))
        else:
            rows.append((c, None if v is None else float(v), None))
    return spark.createDataFrame(rows, "column_name string, fill_number double, fill_text string")


def impute_median(df: DataFrame, fv: FillValues) -> DataFrame:
    """Null and NaN in each median column become its median; those columns become double."""
    cols = []
    for c in df.columns:
        if c in fv.medians:
            x = nan_to_null(F.col(c).cast("double"))
            fill = fv.medians[c]
            cols.append((F.coalesce(x, F.lit(fill)) if fill is not None else x).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def impute_mode(df: DataFrame, fv: FillValues) -> DataFrame:
    """Null in each mode column becomes its mode; types are unchanged."""
    cols = []
    for c in df.columns:
        if c in fv.modes and fv.modes[c] is not None:
            cols.append(F.coalesce(F.col(c), F.lit(fv.modes[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def spa_flag(c: Column) -> Column:
    """Boolean or numeric spa value as an integer 0/1 flag."""
    return c.cast("int")


def property_age(year_built: Column, reference_year: int = REFERENCE_YEAR) -> Column:
    return F.lit(reference_year) - year_built


def derived_columns(reference_year: int = REFERENCE_YEAR) -> dict[str, Column]:
    """The four engineered numbers; null or NaN inputs and zero denominators give null."""
    def num(name: str) -> Column:
        return nan_to_null(F.col(name).cast("double"))

    total = num("numOfBathrooms") + num("numOfBedrooms")
    return {
        "property_age": property_age(num("yearBuilt"), reference_year),
        "total_rooms": total,
        "bath_bed_ratio": F.try_divide(num("numOfBathrooms"), num("numOfBedrooms") + F.lit(1.0)),
        "lot_per_room": F.try_divide(num("lotSizeSqFt"), total + F.lit(1.0)),
    }


def add_derived(df: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    return df.withColumns(derived_columns(reference_year))


def derived_features(df: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """``uid`` and the four engineered numbers from values as stored (no imputation)."""
    d = derived_columns(reference_year)
    return df.select("uid", *[d[c].alias(c) for c in DERIVED_COLUMNS])


def clean_and_engineer(df: DataFrame, fv: FillValues | None = None,
                       reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """Impute medians and modes (fitted on ``df`` unless given), derive four numbers,
    and keep the spa flag as an integer."""
    fv = fv if fv is not None else fit_fill_values(df)
    filled = impute_mode(impute_median(df, fv), fv)
    if "hasSpa" in filled.columns:
        filled = filled.withColumn("hasSpa", spa_flag(F.col("hasSpa")))
    return add_derived(filled, reference_year)
