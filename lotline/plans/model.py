"""The price-band model: preprocessing and a random forest in one MLlib pipeline.

Stages: derived features (SQL), population scaling fitted per training set (a
small estimator that emits a SQL stage holding its constants), string indexing and
one-hot encoding of city and homeType (an unseen or null value gives an all-zero
block), vector assembly, the forest, and a decoder from class index to band. The
saved model is a plain ``PipelineModel`` of built-in stages, so loading it needs
neither this package's estimator code nor training data.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.schema import NUMERIC_FEATURES, PRICE_BANDS, REFERENCE_YEAR

LABEL_INDEX = "label_index"
RAW_NUMERIC = NUMERIC_FEATURES[:11]

# Largest tree depth MLlib accepts; stands in for "unlimited".
MAX_DEPTH_LIMIT = 30


@dataclass(frozen=True)
class ForestSetting:
    """One forest configuration, in the search grid's terms.

    ``max_depth`` None means unlimited. MLlib has no minimum-samples-to-split, so
    it is approximated by requiring each child to keep half of it
    (``minInstancesPerNode = max(leaf, ceil(split / 2))``), which is stricter."""

    n_estimators: int = 100
    max_depth: int | None = 10
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    bootstrap: bool = True

    def mllib_params(self) -> dict:
        return {
            "numTrees": self.n_estimators,
            "maxDepth": MAX_DEPTH_LIMIT if self.max_depth is None else min(self.max_depth, MAX_DEPTH_LIMIT),
            "minInstancesPerNode": max(self.min_samples_leaf, math.ceil(self.min_samples_split / 2)),
            "bootstrap": self.bootstrap,
        }

    def mllib_key(self) -> tuple:
        p = self.mllib_params()
        return (p["numTrees"], p["maxDepth"], p["minInstancesPerNode"], p["bootstrap"])

    def text(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in asdict(self).items())


def _scaled(name: str) -> str:
    return f"scaled_{name}"


def derive_statement(reference_year: int = REFERENCE_YEAR, more=()) -> str:
    """Raw features (and ``more`` numeric columns) as double plus the four derived numbers, as Spark SQL."""
    def num(c: str) -> str:
        return f"nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE))"

    cols = [f"{num(c)} AS num_{c}" for c in [*RAW_NUMERIC, *more]]
    cols += [
        f"{reference_year} - {num('yearBuilt')} AS num_property_age",
        f"{num('numOfBathrooms')} + {num('numOfBedrooms')} AS num_total_rooms",
        f"try_divide({num('numOfBathrooms')}, {num('numOfBedrooms')} + 1.0) AS num_bath_bed_ratio",
        f"try_divide({num('lotSizeSqFt')}, {num('numOfBathrooms')} + {num('numOfBedrooms')} + 1.0)"
        " AS num_lot_per_room",
    ]
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


class PopulationScaler(Estimator):
    """Centres and divides by the population std (1 for a constant column).

    Fitting runs one aggregation; the fitted stage is a SQLTransformer with the
    constants inlined. Values without a defined scaled value (null inputs, such as
    a ratio over a zero denominator) are set to 0, the training mean."""

    def __init__(self, features=NUMERIC_FEATURES):
        super().__init__()
        self.features = list(features)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = [f"num_{c}" for c in self.features]
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        parts = []
        for i, (name, c) in enumerate(zip(self.features, cols)):
            mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
            std = row[f"s{i}"]
            scale = 1.0 if (std is None or std == 0.0) else std
            parts.append(f"coalesce(({c} - {mean!r}) / {scale!r}, 0.0) AS {_scaled(name)}")
        return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def build_forest(setting: ForestSetting, seed: int = 42, cache_node_ids: bool = True) -> RandomForestClassifier:
    """Unfitted forest over assembled features.

    Node ids are cached per row so that each growing iteration does not ship the whole
    forest-so-far to the executors; deep trees would otherwise make every iteration
    slower than the last."""
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL_INDEX, seed=seed,
                                  featureSubsetStrategy="sqrt", impurity="gini",
                                  cacheNodeIds=cache_node_ids, checkpointInterval=10,
                                  **setting.mllib_params())


# MLlib looks for thresholds of numeric slots in a sample of 10,000 rows. An indicator that is 1
# in as many as one row in 500 is all but certain to show there.
SAMPLED_ROWS, FREQUENT = 10_000, 1 / 500
# Categories that a slot needs to have before MLlib counts it by value instead of by split.
COUNTED_BY_VALUE = 6


def count_indicators_as_numbers(dataset: DataFrame, name: str = "features") -> DataFrame:
    """``dataset`` with the 0/1 indicators of a vector column declared so that MLlib counts them quickly.

    As two categories each, they take most of the time of a forest fit. A threshold of one half
    parts the rows in the same way. Rare indicators, whose threshold could be missed, are declared
    as having more categories than occur, so every slot can still be split on."""
    kinds = dataset.schema[name].metadata.get("ml_attr", {})
    slots = kinds.get("attrs", {})
    found = dataset.agg(F.count("*").alias("n"), Summarizer.numNonZeros(F.col(name)).alias("ones")).first()
    if not found.n or "binary" not in slots:
        return dataset
    least = FREQUENT * found.n if found.n > SAMPLED_ROWS else 0
    frequent = [s for s in slots["binary"] if found.ones[s["idx"]] >= least]
    rare = [{**s, "num_vals": COUNTED_BY_VALUE} for s in slots["binary"] if found.ones[s["idx"]] < least]
    slots = {"numeric": slots.get("numeric", []) + frequent, "nominal": slots.get("nominal", []) + rare}
    kinds = kinds | {"attrs": {kind: some for kind, some in slots.items() if some}}
    return dataset.withColumn(name, F.col(name).alias(name, metadata={"ml_attr": kinds}))


class IndicatorForest(Estimator):
    """Fits ``forest`` with indicators counted as numbers. The fitted stage is the forest's own model."""

    def __init__(self, forest: RandomForestClassifier):
        super().__init__()
        self.forest = forest

    def _fit(self, dataset: DataFrame):
        return self.forest.fit(count_indicators_as_numbers(dataset, self.forest.getFeaturesCol()))


def build_pipeline(setting: ForestSetting, classes=PRICE_BANDS, seed: int = 42,
                   cache_node_ids: bool = True, more=()) -> Pipeline:
    """Unfitted pipeline over raw listing columns (and ``more`` numeric ones) plus an integer ``label_index``."""
    indexer = StringIndexer(inputCols=["city", "homeType"], outputCols=["city_index", "home_type_index"],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=["city_index", "home_type_index"],
                            outputCols=["city_vector", "home_type_vector"], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[_scaled(c) for c in [*NUMERIC_FEATURES, *more]] + ["city_vector", "home_type_vector"],
        outputCol="features")
    forest = IndicatorForest(build_forest(setting, seed, cache_node_ids))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(classes))
    return Pipeline(stages=[SQLTransformer(statement=derive_statement(more=more)), PopulationScaler([*NUMERIC_FEATURES, *more]),
                            indexer, encoder, assembler, forest, decoder])


def forest_of(model: PipelineModel):
    return model.stages[-2]


def classes_of(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def probability_map(model: PipelineModel) -> Column:
    """Class probabilities of a transformed row, keyed by band."""
    labels = F.array(*[F.lit(c) for c in classes_of(model)])
    return F.map_from_arrays(labels, vector_to_array(F.col("probability")))


def max_probability() -> Column:
    return F.array_max(vector_to_array(F.col("probability")))


def slot_names(model: PipelineModel) -> list[str]:
    """Names of the assembled slots: numerics, then city_ and homeType_ indicators."""
    indexer = model.stages[2]
    city, home = indexer.labelsArray
    return list(NUMERIC_FEATURES) + [f"city_{c}" for c in city] + [f"homeType_{h}" for h in home]
