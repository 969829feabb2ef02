"""Training job: clean, split, tune by random search, evaluate, save.

Preprocessing is fitted once per fold and its output cached, so each of the
search's forest fits reads ready feature vectors. Settings that differ only in the
number or depth of trees share them. Fits for different groups of settings and folds are independent Spark jobs, submitted concurrently from a small driver
thread pool; the driver only ever holds statistics, settings and models.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import evaluate as ev
from lotline.operators import profile as pr
from lotline.operators import sampling as sm
from lotline.operators.clean import clean_and_engineer, fit_fill_values
from lotline.plans.forest_votes import grow_forest
from lotline.plans.model import (LABEL_INDEX, RAW_NUMERIC, ForestSetting, build_forest, build_pipeline, count_indicators_as_numbers,
                                 forest_of, slot_names)
from lotline.schema import KEY, LABEL, PRICE_BANDS
from lotline.session import shared_dir

# The search space: trees, depth (None is unlimited), minimum samples per leaf,
# minimum samples to split, and bootstrap.
SEARCH_GRID = {
    "n_estimators": [100, 200, 300, 400],
    "max_depth": [10, 20, 30, None],
    "min_samples_leaf": [1, 2, 4],
    "min_samples_split": [2, 5, 10],
    "bootstrap": [True, False],
}
SEARCH_ITERATIONS = 25
SEARCH_FOLDS = 3
SCORE_FOLDS = 5
SEED = 42
DEFAULT_SETTING = ForestSetting()


def grid_settings(grid=SEARCH_GRID) -> list[ForestSetting]:
    keys = ["n_estimators", "max_depth", "min_samples_leaf", "min_samples_split", "bootstrap"]
    return [ForestSetting(**dict(zip(keys, values))) for values in itertools.product(*[grid[k] for k in keys])]


def draw_settings(n: int = SEARCH_ITERATIONS, seed: int = SEED, grid=SEARCH_GRID) -> list[ForestSetting]:
    """``n`` distinct grid settings drawn with ``seed``."""
    settings = grid_settings(grid)
    return random.Random(seed).sample(settings, min(n, len(settings)))


def _preprocessing(setting: ForestSetting) -> Pipeline:
    stages = build_pipeline(setting).getStages()
    return Pipeline(stages=stages[:5])


def _accuracy_of_votes(scored: DataFrame, votes: dict[int, Column]) -> dict[int, float]:
    """Accuracy of the class with the most votes (ties: the first), for each number of trees."""
    def hit(v: Column) -> Column:
        return (F.array_position(v, F.array_max(v)) - 1 == F.col(LABEL_INDEX)).cast("double")

    row = scored.agg(*[F.avg(hit(v)).alias(str(n)) for n, v in votes.items()]).first()
    return {n: row[str(n)] or 0.0 for n in votes}


@dataclass
class FoldData:
    fit_rows: DataFrame
    held_out: DataFrame

    def release(self):
        self.fit_rows.unpersist()
        self.held_out.unpersist()


def _fold_frames(rows: DataFrame, k: int) -> list[FoldData]:
    """Per fold: preprocessing fitted on all rows of the other folds, both sides transformed and cached."""
    out = []
    for f in range(k):
        fit_part = rows.where(F.col("fold") != f)
        held = rows.where(F.col("fold") == f)
        prep = _preprocessing(DEFAULT_SETTING).fit(fit_part)
        cols = ["features", LABEL_INDEX]
        ready = prep.transform(stable_order(fit_part)).select(*cols).cache()
        out.append(FoldData(ready, prep.transform(held).select(*cols).cache()))
    return out


def _share_trees(settings) -> list[list[ForestSetting]]:
    """Settings that differ only in the number of trees and their depth limit, largest groups first."""
    groups: dict[tuple, list[ForestSetting]] = {}
    for s in settings:
        p = s.mllib_params()
        groups.setdefault((p["minInstancesPerNode"], p["bootstrap"]), []).append(s)
    return sorted(groups.values(), key=lambda g: -max(s.n_estimators for s in g))


def _score_group(fold: FoldData, group: list[ForestSetting]) -> dict[ForestSetting, float]:
    """Accuracy on one fold of settings that can share trees.

    A forest's trees are independent, so a smaller forest is part of a larger one: blocks
    of trees are grown once and their votes added up. A depth limit that no tree reaches
    changes nothing, so only settings with a lower limit than the trees' depth get their own."""
    depth_of = {s: s.mllib_params()["maxDepth"] for s in group}
    deepest = max(group, key=depth_of.get)
    fit_rows = count_indicators_as_numbers(fold.fit_rows)
    scored, votes, total, grown, reached = fold.held_out, {}, None, 0, 0
    for n in sorted({s.n_estimators for s in group}):
        block = replace(deepest, n_estimators=n - grown)
        forest = build_forest(block, seed=SEED + grown)
        model = forest.setRawPredictionCol(f"votes_{n}").setProbabilityCol("").setPredictionCol("").fit(fit_rows)
        if min(depth_of.values()) < depth_of[deepest]:
            reached = max(reached, max(tree.depth() for tree in model._java_obj.trees()))
        scored, more = model.transform(scored), vector_to_array(F.col(f"votes_{n}"))
        total = more if total is None else F.zip_with(total, more, lambda a, b: a + b)
        votes[n], grown = total, n
    accuracy = _accuracy_of_votes(scored, votes)
    cut = [s for s in group if depth_of[s] < min(reached, depth_of[deepest])]
    out = {s: accuracy[s.n_estimators] for s in group if s not in cut}
    return out | (_score_group(fold, cut) if cut else {})


def cross_validate(rows: DataFrame, settings, k: int, parallelism: int | None = None) -> dict[ForestSetting, list[float]]:
    """Accuracy of each setting on each of ``k`` folds of ``rows`` (which carry ``fold``), learnt from all others.

    Groups of settings run concurrently (``parallelism`` defaults to the session's)."""
    folds = _fold_frames(rows, k)
    if parallelism is None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
    try:
        jobs = [(fold, group) for group in _share_trees(settings) for fold in folds]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = list(pool.map(lambda job: _score_group(*job), jobs))
    finally:
        for fd in folds:
            fd.release()
    out: dict[ForestSetting, list[float]] = {s: [] for s in settings}
    for accuracies in scores:
        for s, accuracy in accuracies.items():
            out[s].append(accuracy)
    return out


def _mean_std(values: list[float]) -> tuple[float, float]:
    m = sum(values) / len(values)
    return m, (sum((v - m) ** 2 for v in values) / len(values)) ** 0.5


def search_trials(scores: dict[ForestSetting, list[float]], settings) -> list[dict]:
    """One record per trial in draw order, with mean, population std and rank."""
    trials = []
    for i, s in enumerate(settings):
        m, sd = _mean_std(scores[s])
        trials.append({"trial": i + 1, "setting": s, "mean_accuracy": m, "std_accuracy": sd})
    for t in trials:
        t["rank"] = 1 + sum(1 for o in trials if o["mean_accuracy"] > t["mean_accuracy"])
    return trials


def best_setting(trials) -> ForestSetting:
    return min(trials, key=lambda t: (t["rank"], t["trial"]))["setting"]


ORDER_HASH = "_order_hash"


# A growing forest sends the statistics of all its open nodes from every partition at every
# level, however few rows that has. So more than MANY_PARTITIONS must each hold many rows.
ROWS_PER_PARTITION, MANY_PARTITIONS, MANY_ROWS = 5_000, 24, 500_000


def training_partitions(n_rows: int) -> int:
    """In how many partitions a forest learns from ``n_rows`` rows."""
    return min(n_rows // ROWS_PER_PARTITION + 1, max(MANY_PARTITIONS, n_rows // MANY_ROWS))


def stable_order(rows: DataFrame) -> DataFrame:
    """Rows in a fixed partitioning and order: hashed on the key into a number of
    partitions set by the row count, sorted
    within each by key and a hash of the whole row.

    A seeded forest samples rows by their position in each partition, so without
    this the same data in another order would grow other trees. Identical rows
    sort next to each other, so their order does not matter."""
    n = training_partitions(rows.count())
    if ORDER_HASH not in rows.columns:
        rows = rows.withColumn(ORDER_HASH, F.xxhash64(*[F.col(c) for c in rows.columns]))
    return rows.repartition(n, KEY).sortWithinPartitions(KEY, ORDER_HASH)


def fit_model(train_rows: DataFrame, setting: ForestSetting, cache_node_ids: bool = True, more=()) -> PipelineModel:
    """Fit the pipeline; the same rows give the same model whatever their order."""
    return build_pipeline(setting, cache_node_ids=cache_node_ids, more=more).fit(stable_order(train_rows))


def feature_gain(listings: DataFrame, more, setting: ForestSetting = DEFAULT_SETTING) -> DataFrame:
    """What the numeric columns ``more`` add to the model: two forests, fitted with and without
    them on the same training rows and judged on the same test rows.

    Two rows: (feature_set, n_train, n_test, accuracy, weighted_f1)."""
    split = prepare_training_rows(listings, more=more)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    n_train, out = train.count(), []
    for name, extra in (("listing", ()), ("listing_and_text", more)):
        held = holdout_predictions(fit_model(train, setting, more=extra), test).checkpoint()
        weighted = ev.report_averages(ev.class_report(held)).where("average = 'weighted'")
        out.append(weighted.select(F.lit(name).alias("feature_set"), F.lit(n_train).cast("long").alias("n_train"),
                                   F.col("support").alias("n_test"), F.col("recall").alias("accuracy"), F.col("f1").alias("weighted_f1")))
    return out[0].unionByName(out[1])


def holdout_predictions(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """``uid``, ``actual``, ``predicted``, ``probabilities``, ``confidence``, ``correct``."""
    from lotline.plans.model import max_probability, probability_map

    scored = model.transform(test_rows)
    return scored.select(KEY, F.col(LABEL).alias("actual"), "predicted",
                         probability_map(model).alias("probabilities"),
                         max_probability().alias("confidence"),
                         ev.correct(F.col(LABEL), F.col("predicted")).alias("correct"))


def judge(learnt: DataFrame, judged: DataFrame, setting: ForestSetting, n_classes: int) -> DataFrame:
    """``judged`` with the ``probabilities`` of all classes, by a forest fitted with its preprocessing on ``learnt``."""
    prep = Pipeline(stages=build_pipeline(setting).getStages()[:3]).fit(learnt)
    indexer = prep.stages[2]
    ready = prep.transform(learnt)
    numeric = [c for c in ready.columns if c.startswith("scaled_")]
    categories = dict(zip(indexer.getOutputCols(), map(len, indexer.labelsArray)))
    forest = grow_forest(ready, numeric, categories, n_classes, setting, SEED)
    return prep.transform(judged).withColumn("probabilities", forest.probabilities())


def doubtful_labels(listings: DataFrame, parts: int = SCORE_FOLDS, setting: ForestSetting = DEFAULT_SETTING,
                    classes=PRICE_BANDS) -> DataFrame:
    """How much a model that never saw a listing doubts its price band: (uid, price_range, prediction, doubt).

    Rows are dealt to ``parts`` by a hash of their key, and each part is judged by a forest
    fitted on all others. ``doubt`` is by how much the likeliest band's probability exceeds
    that of the row's own band; 0 where they agree."""
    rows = prepare_training_rows(listings, classes).withColumn("part", F.pmod(F.xxhash64(KEY), F.lit(parts)))
    found = {r.part for r in rows.select("part").distinct().collect()}
    if not found:
        return rows.select(KEY, F.col(LABEL).alias("price_range"), F.col(LABEL).alias("prediction"), F.lit(0.0).alias("doubt"))
    if len(found) == 1:
        raise ValueError("all listings are in one part: none is left to learn from")
    ordered = stable_order(rows).persist()
    try:
        with ThreadPoolExecutor(max_workers=parts) as pool:
            scored = list(pool.map(lambda part: judge(ordered.where(F.col("part") != part), rows.where(F.col("part") == part),
                                                      setting, len(classes)), sorted(found)))
    finally:
        ordered.unpersist()
    likeliest = F.array_max("probabilities")
    band = F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position("probabilities", likeliest).cast("int"))
    own = F.element_at("probabilities", F.col(LABEL_INDEX).cast("int") + 1)
    return reduce(DataFrame.unionByName, [s.select(KEY, LABEL, LABEL_INDEX, "probabilities") for s in scored]).select(
        KEY, F.col(LABEL).alias("price_range"), band.alias("prediction"), (likeliest - own).alias("doubt"))


@dataclass
class TrainingResult:
    model: PipelineModel
    summary: dict
    trials: list[dict]
    cv_accuracies: list[float]
    holdout: DataFrame
    importances: list[tuple[str, float]] = field(default_factory=list)


def prepare_training_rows(listings: DataFrame, classes=PRICE_BANDS, more=()) -> DataFrame:
    """Cleaned labelled rows with the stratified split and a class index, written to
    the checkpoint folder. Only the key, the model's inputs (with the ``more`` columns
    that it gets besides the usual ones) and the label are read.

    The index counts all classes, present or not, so it always means the same band."""
    listings = listings.select(KEY, *RAW_NUMERIC, "city", "homeType", *more, LABEL)
    cleaned = clean_and_engineer(listings, fit_fill_values(listings))
    split = sm.stratified_split(cleaned, LABEL, classes=classes).checkpoint()
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(LABEL)) - 1
    kinds = {"ml_attr": {"type": "nominal", "vals": list(classes), "name": LABEL_INDEX}}
    return split.withColumn(LABEL_INDEX, index.cast("double").alias(LABEL_INDEX, metadata=kinds))


def train_price_model(spark: SparkSession, listings: DataFrame, settings=None,
                      search_folds: int = SEARCH_FOLDS, score_folds: int = SCORE_FOLDS,
                      parallelism: int | None = None) -> TrainingResult:
    """The whole training job; returns the model, its reports and a one-row summary."""
    shared_dir(spark)  # checkpoints go to the shared folder
    profile, nulls = pr.table_profile(listings).toPandas(), pr.null_counts(listings).toPandas()
    n_rows = listings.count()
    missing_before = pr.missing_total(listings)
    split = prepare_training_rows(listings)
    missing_after = pr.missing_total(split.drop("split", "_class_rank", "_test_quota", LABEL_INDEX))
    test = split.where(F.col("split") == "test")
    n_labelled, n_test = split.count(), test.count()

    settings = settings if settings is not None else draw_settings()
    search_scores = cross_validate(sm.training_folds(split, search_folds), settings, search_folds, parallelism)
    trials = search_trials(search_scores, settings)
    best = best_setting(trials)

    model = fit_model(split.where(F.col("split") == "train"), best)
    holdout = holdout_predictions(model, test).cache()
    report = ev.class_report(holdout)
    weighted = {r.average: r for r in ev.report_averages(report).collect()}["weighted"]
    hold = holdout.agg(F.avg(F.col("correct").cast("double")).alias("acc"),
                       F.avg("confidence").alias("conf")).first()

    cv = cross_validate(sm.training_folds(split, score_folds), [best], score_folds, parallelism)[best]
    cv_mean, cv_std = _mean_std(cv)

    names = slot_names(model)
    imp = forest_of(model).featureImportances.toArray()
    importances = sorted(zip(names, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))
    summary = {
        "n_rows_read": n_rows, "n_labelled": n_labelled, "n_train": n_labelled - n_test, "n_test": n_test,
        "best_params": best.text(), "cv_mean": cv_mean, "cv_std": cv_std,
        "test_accuracy": float(hold.acc), "weighted_precision": float(weighted.precision),
        "weighted_recall": float(weighted.recall), "weighted_f1": float(weighted.f1),
        "mean_confidence": float(hold.conf), "missing_before_cleaning": missing_before,
        "missing_after_cleaning": missing_after,
        "classes": PRICE_BANDS,
        "profile": profile.to_dict("records"), "null_counts": nulls.to_dict("records"),
    }
    return TrainingResult(model, summary, trials, cv, holdout, importances)
