"""Model inputs: projection, label codes, population scaling, one-hot blocks, assembly.

Fitted state (means and scales, category lists, class lists) is a small set of
literals computed by one aggregation; applying it is a narrow projection. Categories
too many for that are numbered in a table instead and joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.clean import clean_and_engineer
from lotline.schema import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES, PRICE_BANDS

# Category lists up to this size are inlined into plans; longer ones are joined.
MAX_CATEGORIES = 100_000


def feature_projection(listings: DataFrame, classes=PRICE_BANDS) -> DataFrame:
    """Cleaned, labelled rows: ``uid``, the 15 numeric features as double, the two
    categorical features and ``label``. Fill values come from all listing rows."""
    cleaned = clean_and_engineer(listings)
    return (cleaned.where(F.col(LABEL).isin(list(classes)))
            .select(KEY, *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                    *CATEGORICAL_FEATURES, F.col(LABEL).alias("label")))


def present_classes(df: DataFrame, label: str = LABEL, classes=PRICE_BANDS) -> list[str]:
    """The listed classes that occur, sorted ascending (bounded by the class list)."""
    rows = df.where(F.col(label).isin(list(classes))).select(label).distinct().collect()
    return sorted(r[0] for r in rows)


def label_index(label: Column, classes: list[str]) -> Column:
    """0-based position of the label among ``classes``; null for any other value."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), label)
    return F.when(pos > 0, pos - 1).cast("int")


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population standard deviation per feature; scale is 1 where std is 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(1.0 if (s is None or s == 0.0) else s for s in self.stds)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, self.means, self.stds, self.scales))
        return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def fit_scaler(df: DataFrame, features=NUMERIC_FEATURES) -> ScalerStats:
    """One aggregation over ``df``; nulls are skipped."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    return ScalerStats(tuple(features), tuple(row[f"m{i}"] for i in range(len(features))),
                       tuple(row[f"s{i}"] for i in range(len(features))))


def scaled_columns(stats: ScalerStats) -> dict[str, Column]:
    out = {}
    for c, m, s in zip(stats.features, stats.means, stats.scales):
        out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if m is not None else F.lit(None).cast("double")
    return out


def standard_scale(df: DataFrame, stats: ScalerStats) -> DataFrame:
    cols = scaled_columns(stats)
    return df.select(KEY, *[cols[c].alias(c) for c in stats.features])


@dataclass(frozen=True)
class CategoryTable:
    """Numbered categories as a table (value, slot), for columns with very many of them."""

    table: DataFrame
    size: int

    def names(self, prefix: str) -> Column:
        """All slot names in order, as one array."""
        named = F.transform(F.sort_array(F.collect_list(F.struct("slot", "value"))), lambda s: F.concat(F.lit(prefix), s["value"]))
        return self.table.agg(named).scalar()


def number_categories(df: DataFrame, column: str) -> CategoryTable:
    """Distinct non-null values with their 0-based place in code point order, however many.

    The values are sorted across the cluster; only the size of each partition reaches the driver."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    ranged = values.repartitionByRange("value").sortWithinPartitions("value").select(
        "value", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")).checkpoint()
    total, offsets = 0, {}
    for part, n in sorted(tuple(r) for r in ranged.groupBy("part").count().collect()):
        offsets[part], total = total, total + n
    before = F.create_map(*[F.lit(x) for item in offsets.items() for x in item]) if offsets else F.create_map().cast("map<int,int>")
    return CategoryTable(ranged.select("value", (F.col("at") + before[F.col("part")]).cast("int").alias("slot")), total)


def fit_categories(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list[str] | CategoryTable:
    """Distinct non-null values, sorted by code point: a list of up to ``limit``, else a table."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().limit(limit + 1).collect()
    return number_categories(df, column) if len(rows) > limit else sorted(r[0] for r in rows)


def with_slot(df: DataFrame, column: str, categories: CategoryTable, slot: str) -> DataFrame:
    """``df`` with the number of each row's category; the number of categories if it is null or unseen."""
    table = categories.table.select(F.col("value").alias(column), F.col("slot").alias(slot))
    return df.join(table, column, "left").withColumn(slot, F.coalesce(slot, F.lit(categories.size)))


def sparse_features(df: DataFrame, stats: ScalerStats, city: CategoryTable, home: CategoryTable) -> DataFrame:
    """``uid`` and ``features``: the slots of ``assemble_features`` as an MLlib vector.

    A row takes as much room as it has values other than 0, so the number of categories
    doesn't matter. A null number becomes 0, the mean."""
    slots = with_slot(with_slot(df, "city", city, "city_slot"), "homeType", home, "home_slot")
    scaled = {f"scaled_{c}": F.coalesce(v, F.lit(0.0)) for c, v in scaled_columns(stats).items()}
    rows = slots.select(KEY, *[v.alias(c) for c, v in scaled.items()], *[
        F.col(c).cast("double").alias(c, metadata={"ml_attr": {"type": "nominal", "num_vals": t.size}})
        for c, t in (("city_slot", city), ("home_slot", home))])
    encoder = OneHotEncoder(inputCols=["city_slot", "home_slot"], outputCols=["city_vector", "home_vector"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*scaled, "city_vector", "home_vector"], outputCol="features")
    return assembler.transform(encoder.fit(rows).transform(rows)).select(KEY, "features")


def one_hot(value: Column, categories: list[str]) -> Column:
    """0.0/1.0 per category; a null or unseen value gives all zeros."""
    cats = F.array(*[F.lit(c) for c in categories]) if categories else F.array().cast("array<string>")
    return F.transform(cats, lambda c: F.when(c == value, F.lit(1.0)).otherwise(F.lit(0.0)))


def _indicators(df: DataFrame, column: str, categories: list[str] | CategoryTable) -> tuple[DataFrame, Column]:
    """``df``, joined with the category table if there is one, and the indicator array of ``column``."""
    if isinstance(categories, list):
        return df, one_hot(F.col(column), categories)
    slot = f"_{column}_slot"
    block = F.transform(F.sequence(F.lit(0), F.lit(categories.size - 1)), lambda i: (i == F.col(slot)).cast("double"))
    return with_slot(df, column, categories, slot), block


def one_hot_frame(df: DataFrame, city: list[str] | CategoryTable, home: list[str] | CategoryTable) -> DataFrame:
    df, cities = _indicators(df, "city", city)
    df, homes = _indicators(df, "homeType", home)
    return df.select(KEY, cities.alias("city_onehot"), homes.alias("home_type_onehot"))


def _slot_names(prefix: str, categories: list[str] | CategoryTable) -> Column:
    if isinstance(categories, list):
        return F.array(*[F.lit(prefix + c) for c in categories]).cast("array<string>")
    return categories.names(prefix)


def assemble_features(df: DataFrame, stats: ScalerStats, city: list[str] | CategoryTable,
                      home: list[str] | CategoryTable) -> DataFrame:
    """``uid``, the feature array (scaled numerics, then the indicator blocks) and its slot names."""
    scaled = scaled_columns(stats)
    df, cities = _indicators(df, "city", city)
    df, homes = _indicators(df, "homeType", home)
    vector = F.concat(F.array(*[scaled[c] for c in stats.features]), cities, homes)
    names = F.concat(F.array(*[F.lit(c) for c in stats.features]), _slot_names("city_", city), _slot_names("homeType_", home))
    return df.select(KEY, vector.alias("features"), names.alias("feature_names"))
