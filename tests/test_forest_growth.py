"""What growing a forest costs: partitions that send statistics, and how indicators are counted."""

import re

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from lotline.plans.model import LABEL_INDEX, ForestSetting, IndicatorForest, build_forest
from lotline.plans.train import training_partitions


def test_partitions_grow_more_slowly_than_rows():
    assert [training_partitions(n) for n in (0, 4_999, 50_000)] == [1, 1, 11]
    assert training_partitions(4_800_000) == 24
    assert training_partitions(30_000_000) == 60


def indicators(spark, n):
    """``n`` rows with a number and a city, of which one is rare and has a band of its own."""
    rows = spark.range(0, n, 1, 2).select(
        (F.col("id") % 97).cast("double").alias("size"), F.when(F.col("id") % 3000 == 7, 3).otherwise(F.col("id") % 3).cast("double").alias("city"))
    rows = rows.withColumn(LABEL_INDEX, F.when(F.col("city") == 3, 2.0).otherwise((F.col("size") + 40 * F.col("city") > 60).cast("double")))
    coded = OneHotEncoder(inputCol="city", outputCol="city_vector", dropLast=False).fit(rows).transform(rows)
    return VectorAssembler(inputCols=["size", "city_vector"], outputCol="features").transform(coded).cache()


def test_indicators_are_counted_as_numbers_and_give_the_same_trees(spark):
    forest = build_forest(ForestSetting(n_estimators=5, max_depth=4), cache_node_ids=False)
    rows = indicators(spark, 6000)
    before, after = forest.fit(rows).toDebugString, IndicatorForest(forest).fit(rows).toDebugString
    assert "in {" in before and "in {" not in after
    as_numbers = re.sub(r"not in \{0.0\}", "> 0.5", before).replace("in {0.0}", "<= 0.5")
    assert as_numbers.split("\n", 1)[1] == after.split("\n", 1)[1]


def test_rare_indicators_can_still_be_split_on(spark):
    forest = build_forest(ForestSetting(n_estimators=5, max_depth=6), cache_node_ids=False)
    rows = indicators(spark, 60_000)
    model = IndicatorForest(forest).fit(rows)
    assert model.featureImportances[4] > 0
    assert model.transform(rows).where(f"city = 3 and prediction = {LABEL_INDEX}").count() == 20
