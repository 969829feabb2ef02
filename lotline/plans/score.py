"""Scoring with the saved model: listing rows, JSON requests, backtests, round trips.

Every row gets a result. Validation errors, unusable inputs and a missing model
are reported per row in ``error``; the model transforms rows in one narrow plan
(its preprocessing maps nulls and unseen categories to defined values), and the
outputs of rows with an error are set to null.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators import evaluate as ev
from lotline.operators import validate as va
from lotline.operators.sampling import sample_n
from lotline.plans.model import derive_statement, max_probability, probability_map
from lotline.schema import KEY, LABEL, NUMERIC_FEATURES, PRICE_BANDS
from lotline.sources import requests as rq
from lotline.sources.tables import spread

RAW_NUMERIC = NUMERIC_FEATURES[:11]


def _apply(model: PipelineModel | None, rows: DataFrame, error: Column, keep) -> DataFrame:
    """Score ``rows`` and attach the result columns; ``keep`` are the columns carried.

    Without a model every row fails with the not-loaded error, which takes
    precedence over validation."""
    if model is None:
        return rows.select(*keep, F.lit(False).alias("success"),
                             F.lit(va.MODEL_NOT_LOADED).alias("error"),
                             F.lit(None).cast("string").alias("prediction"),
                             F.lit(None).cast("map<string,double>").alias("probabilities"),
                             F.lit(None).cast("double").alias("confidence"))
    scored = model.transform(spread(rows).withColumn("_error", error))
    ok = F.col("_error").isNull()
    return scored.select(*keep, ok.alias("success"), F.col("_error").alias("error"),
                         F.when(ok, F.col("predicted")).alias("prediction"),
                         F.when(ok, probability_map(model)).alias("probabilities"),
                         F.when(ok, max_probability()).alias("confidence"))


def score_listings(model: PipelineModel | None, listings: DataFrame) -> DataFrame:
    """One result per listing row: validation, then unusable inputs, then the prediction."""
    error = F.coalesce(va.listing_error(listings), va.listing_prediction_error())
    return _apply(model, listings, error, [KEY])


def publish_scores(scored: DataFrame, path: str) -> DataFrame:
    """Write scored rows to the new folder ``path`` and return the written table.

    Successes get the time of scoring (``scored_at``); failed rows keep their error."""
    scored.withColumn("scored_at", F.when(F.col("success"), F.current_timestamp())).write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def score_labelled(model: PipelineModel | None, listings: DataFrame, classes=PRICE_BANDS) -> DataFrame:
    """Score the distinct listings of a known price band; ``priceRange`` stays next to the result."""
    return score_with_label(model, listings.where(F.col(LABEL).isin(list(classes))).distinct())


def compare_runs(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Correct predictions per price band of two runs over the same listings.

    ``current`` has (uid, priceRange, success, prediction), ``earlier`` (uid, predicted);
    equal earlier rows count once. Every pair with the same uid is one comparison, but for
    listings that failed now."""
    pairs = current.where(F.col("success")).join(earlier.select(KEY, "predicted").distinct(), KEY)
    return pairs.groupBy(F.col(LABEL).alias("price_range")).agg(
        F.count("*").alias("comparisons"), F.count_if(F.col("predicted") == F.col(LABEL)).alias("earlier_correct"),
        F.count_if(F.col("prediction") == F.col(LABEL)).alias("current_correct"),
        F.count_if(F.col("prediction") != F.col("predicted")).alias("changed"))


def accuracy_by_band(scored: DataFrame) -> DataFrame:
    """Rows, correct rows and accuracy of each ``priceRange`` among successfully scored listings."""
    rows = scored.where(F.col("success") & F.col(LABEL).isNotNull())
    return ev.accuracy_by_actual(rows.select(F.col(LABEL).alias("actual"), (F.col(LABEL) == F.col("prediction")).alias("correct")))


# Single improvements of a home: one more of a counted feature, or a spa where there is none.
ONE_MORE = ["numOfBathrooms", "numOfBedrooms", "garageSpaces", "numOfPatioAndPorchFeatures"]


def improvement_gain(model: PipelineModel | None, listings: DataFrame, classes=PRICE_BANDS) -> DataFrame:
    """How often one improvement moves a home to another predicted price band.

    Every listing that can be scored is scored as it is and once more with each improvement
    on its own. One row for each that applies to any listing: (improvement, listings, raised, lowered)."""
    inputs = [c.name for c in listings.schema if c.name in {*RAW_NUMERIC, "city", "homeType"}]
    error = F.coalesce(va.listing_error(listings), va.listing_prediction_error())
    rows = listings.where(error.isNull()).select(F.struct(*inputs).alias("home"))
    changes = {c: F.col("home").withField(c, F.col(f"home.{c}") + 1) for c in ONE_MORE}
    changes["hasSpa"] = F.when(F.col("home.hasSpa") == 0, F.col("home").withField("hasSpa", F.lit(1).cast(listings.schema["hasSpa"].dataType)))
    variants = F.array(*[F.when(v.isNotNull(), F.struct(F.lit(c).alias("improvement"), v.alias("changed"))) for c, v in changes.items()])

    def band(frame: DataFrame, name: str) -> DataFrame:
        """``frame`` with the order of the band predicted for the home in the columns of its inputs."""
        if model is None:
            return frame.withColumn(name, F.lit(None).cast("int"))
        place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("predicted"))
        kept = [F.col(c) for c in frame.columns if c not in inputs]
        return model.transform(frame).select(*kept, place.alias(name))

    before = band(spread(rows).select("home", "home.*"), "before")
    changed = before.select("before", F.inline(F.array_compact(variants)))
    after = band(changed.select("before", "improvement", "changed.*"), "after").where("before is not null and after is not null")
    return after.groupBy("improvement").agg(F.count("*").alias("listings"), F.count_if(F.col("after") > F.col("before")).alias("raised"),
                                            F.count_if(F.col("after") < F.col("before")).alias("lowered"))


def scorable_listings(listings: DataFrame) -> DataFrame:
    """Rows without a null or NaN numeric feature, given or derived (categories may be null or unseen)."""
    names = [f"num_{c}" for c in NUMERIC_FEATURES]
    return SQLTransformer(statement=derive_statement()).transform(listings).dropna(subset=names).drop(*names)


def predict(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """``uid``, ``prediction``, ``probabilities`` for scorable rows, without validation."""
    scored = model.transform(spread(scorable_listings(listings)))
    return scored.select(KEY, F.col("predicted").alias("prediction"),
                         probability_map(model).alias("probabilities"))


def request_features(parsed: DataFrame) -> DataFrame:
    """Typed model inputs from parsed JSON bodies (non-numbers become null)."""
    cols = {"city": rq.text("city"), "homeType": rq.text("homeType"), "hasSpa": rq.spa_value("hasSpa")}
    for c in RAW_NUMERIC:
        if c != "hasSpa":
            cols[c] = rq.number(c)
    return parsed.withColumns(cols)


def score_requests(model: PipelineModel | None, requests: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One result per distinct request id, errors isolated per request."""
    parsed = rq.parse_bodies(va.distinct_requests(requests) if deduplicate else requests)
    parsed = parsed.withColumn("missing", rq.missing_keys())
    rule_error = va.request_error(F.col("missing"))
    error = F.coalesce(rule_error, va.request_prediction_error(rule_error))
    typed = request_features(parsed).withColumn("property_index", F.col("position"))
    return _apply(model, typed, error, ["request_id", "batch_id", "property_index"])


def backtest(model: PipelineModel | None, listings: DataFrame, n: int = 200):
    """Sample, score without imputation, and report.

    Returns (detail, failures, by_actual, summary): successful rows with a correct
    flag, failed rows with their error, accuracy per actual band, and one summary row."""
    sampled = sample_n(listings, n).cache()
    scored = score_with_label(model, sampled)
    failures = scored.where(~F.col("success")).select(KEY, "error")
    ok = scored.where(F.col("success"))
    detail = ok.select(KEY, F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"),
                       ev.correct(F.col(LABEL), F.col("prediction")).alias("correct"),
                       "confidence", "probabilities")
    by_actual = ev.accuracy_by_actual(detail.select("actual", "predicted", "confidence", "correct")
                                      .where(F.col("actual").isNotNull()))
    summary = detail.agg(F.count(F.lit(1)).alias("total_predictions"),
                         F.count_if(F.col("correct")).alias("correct_predictions"),
                         F.avg("confidence").alias("average_confidence"))
    summary = summary.crossJoin(sampled.agg(F.count(F.lit(1)).alias("sampled"))).select(
        "sampled", "total_predictions", "correct_predictions",
        F.try_divide(F.col("correct_predictions").cast("double"), F.col("total_predictions")).alias("accuracy"),
        "average_confidence")
    return detail, failures, by_actual, summary


def score_with_label(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Scores ``rows`` keeping the label next to each result (no join needed)."""
    error = F.coalesce(va.listing_error(rows), va.listing_prediction_error())
    return _apply(model, rows, error, [KEY, LABEL])


def round_trip(model: PipelineModel, reloaded: PipelineModel, listings: DataFrame) -> DataFrame:
    """Compare two models row by row on the listing rows that score successfully."""
    error = F.coalesce(va.listing_error(listings), va.listing_prediction_error())
    usable = spread(listings.where(error.isNull()))
    first = model.transform(usable).select(*listings.columns, F.col("predicted").alias("_pred_a"),
                                           F.col("probability").alias("_prob_a"))
    second = reloaded.transform(first)
    diff = F.array_max(F.zip_with(vector_to_array(F.col("_prob_a")), vector_to_array(F.col("probability")),
                                  lambda x, y: F.abs(x - y)))
    return second.select(KEY, (F.col("_pred_a") == F.col("predicted")).alias("same_prediction"),
                         diff.alias("max_probability_change"))



def model_info(spark, model: PipelineModel | None, path: str, error: str | None = None) -> DataFrame:
    """One row describing a model folder: name, type, classes, load state, path,
    required request features and the load error (null when loaded)."""
    from lotline.plans.model import classes_of, forest_of
    from lotline.schema import REQUIRED_FEATURES

    loaded = model is not None
    row = [("Random Forest", type(forest_of(model)).__name__ if loaded else None,
            classes_of(model) if loaded else None, loaded, path, list(REQUIRED_FEATURES),
            None if loaded else (error or va.MODEL_NOT_LOADED))]
    return spark.createDataFrame(row, "model_name string, model_type string, price_classes array<string>, "
                                      "model_loaded boolean, model_path string, "
                                      "required_features array<string>, error string")
