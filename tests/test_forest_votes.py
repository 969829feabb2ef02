"""Forests that judge rows: exact counts, the best splits, and what they cost."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.plans import forest_votes as fv
from lotline.plans import train as tr
from lotline.plans.model import LABEL_INDEX, ForestSetting


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers and a category with a rare value that has a class of its own."""
    rows = spark.range(0, 6000, 1, 3).select("id", (F.col("id") % 97).cast("double").alias("size"), (F.col("id") % 2).cast("double").alias("spa"),
                                             F.when(F.col("id") % 300 == 7, 3.0).otherwise(F.col("id") % 3).cast("double").alias("city"))
    label = F.when(F.col("city") == 3, 2.0).otherwise((F.col("size") + 40 * F.col("city") > 60).cast("double"))
    return rows.withColumn(LABEL_INDEX, label).cache()


def grow(rows, **setting):
    return fv.grow_forest(rows, ["size", "spa"], {"city": 4}, 3, ForestSetting(**setting))


def test_first_split_is_the_best_of_the_drawn_features(rows):
    forest, held = grow(rows, n_estimators=6, max_depth=1, bootstrap=False), rows.toPandas()
    label = held[LABEL_INDEX].to_numpy(int)

    def purity(right):
        sides = [np.bincount(label[side], minlength=3) for side in (right, ~right)]
        return sum((n**2).sum() / n.sum() for n in sides if n.sum())

    values = forest.coding.encode([held[c] for c in forest.coding.columns])
    for tree in range(6):
        slots = fv.draw_candidates([42, tree, 0], 1, forest.coding).slots[0]
        options = [values[s] > cut for s in slots if s < 2 for cut in range(32)] + [held.city == s - 2 for s in slots if s >= 2]
        right = forest.reach(values, np.arange(len(held)), tree) == forest.child[tree] + 1
        assert purity(right) == pytest.approx(max(purity(np.asarray(o)) for o in options))
        assert forest.votes[forest.child[tree] + 1] == pytest.approx(np.bincount(label[right], minlength=3) / right.sum())


def test_forest_learns_rare_values_and_is_repeatable(rows):
    forest = grow(rows, n_estimators=20, max_depth=8)
    judged = rows.withColumn("p", forest.probabilities())
    hit = F.array_position("p", F.array_max("p")) - 1 == F.col(LABEL_INDEX)
    assert judged.where(hit).count() > 5900 and judged.where(hit & (F.col("city") == 3)).count() == 20
    assert np.array_equal(forest.votes, grow(rows, n_estimators=20, max_depth=8).votes)
    unknown = rows.limit(1).withColumn("city", F.lit(4.0)).withColumn("p", forest.probabilities()).first().p
    assert sum(unknown) == pytest.approx(1)


def test_parts_share_one_ordering_of_the_rows(spark, tiny, monkeypatch):
    calls, order = [], tr.stable_order
    monkeypatch.setattr(tr, "stable_order", lambda rows: calls.append(rows) or order(rows))
    assert tr.doubtful_labels(q._listings(spark, tiny), setting=ForestSetting(3, 3)).count() > 400
    assert len(calls) == 1
