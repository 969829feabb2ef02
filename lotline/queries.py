"""Named jobs over one data folder.

Each callable takes ``(spark, data_dir)``, reads the Parquet tables it needs from
that folder with their declared schemas, and returns the result DataFrame without
running an action (jobs that must persist state, such as saving a model, say so).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions.text import load_resources
from lotline.operators import clean as cl
from lotline.operators import encode as en
from lotline.operators import evaluate as ev
from lotline.operators import model_replies as mr
from lotline.operators import profile as pr
from lotline.operators import sampling as sm
from lotline.operators import text_features as tf
from lotline.operators import validate as va
from lotline.operators.nearest import nearest
from lotline.operators.quantiles import approx_medians
from lotline.operators.text_features import price_numeric
from lotline.plans import model_store as ms
from lotline.plans import score as sc
from lotline.plans import text_analysis as ta
from lotline.plans import train as tr
from lotline.schema import LABEL, MEDIAN_COLUMNS, PRICE_BANDS
from lotline.session import shared_dir
from lotline.sources.tables import read_table, table_path


LOG = logging.getLogger("lotline")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def word_resources(spark: SparkSession, data_dir: str, lexicon: bool = True):
    """The word tables, inlined when small (the usual case) or kept as tables."""
    return load_resources(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "word_forms"),
        read_table(spark, data_dir, "sentiment_lexicon") if lexicon else None,
    )


# Description text -------------------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each description."""
    return tf.token_lists(_listings(spark, data_dir))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words and without tokens of two characters or fewer."""
    res = load_resources(read_table(spark, data_dir, "stop_words"))
    return tf.filtered_tokens(_listings(spark, data_dir), res)


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered tokens reduced to base forms by dictionary lookup."""
    return tf.lemma_lists(_listings(spark, data_dir), word_resources(spark, data_dir, lexicon=False))


def _feature(name: str, lexicon: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        res = word_resources(spark, data_dir, lexicon=lexicon)
        return tf.single_feature(_listings(spark, data_dir), res, name)
    job.__name__ = name
    job.__doc__ = f"``uid`` and {name.replace('_', ' ')} of each listing row."
    return job


description_sentiment = _feature("sentiment", lexicon=True)
description_sentiment.__name__ = "description_sentiment"
luxury_keyword_count = _feature("luxury_keyword_count")
condition_keyword_count = _feature("condition_keyword_count")
amenity_keyword_count = _feature("amenity_keyword_count")
description_length = _feature("description_length")
unique_word_count = _feature("unique_word_count")
exclamation_count = _feature("exclamation_count")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven description features, one row per listing row."""
    return tf.text_features(_listings(spark, data_dir), word_resources(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing columns, their seven description features and the ordinal price band."""
    return tf.attach_features(_listings(spark, data_dir), word_resources(spark, data_dir))


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each description feature per price band."""
    return tf.class_feature_means(attach_features(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each description feature with the ordinal price band."""
    return tf.correlations(attach_features(spark, data_dir))


def word_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word of the descriptions, how its presence goes with the price band."""
    return tf.word_correlations(_listings(spark, data_dir), word_resources(spark, data_dir, lexicon=False))


def wording_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wording differs by price band: keyword, length, word and '!' means per band."""
    return tf.wording_by_price_range(_listings(spark, data_dir),
                                     word_resources(spark, data_dir, lexicon=False))


# Profiles ---------------------------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each column's name, type and present values."""
    return pr.table_profile(_listings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five listing rows in uid order."""
    return pr.preview(_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per listing column, and their total."""
    return pr.null_counts(_listings(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per price band with their percentage, largest first."""
    return pr.class_distribution(_listings(spark, data_dir))


def geo_class_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per 1/16-degree map cell and price band."""
    return pr.geo_class_grid(_listings(spark, data_dir))


# Cleaning ---------------------------------------------------------------------

def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of ten numeric columns and modes of city, homeType and hasSpa."""
    return cl.fill_values_table(spark, cl.fit_fill_values(_listings(spark, data_dir)))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate medians of the ten numeric listing columns."""
    return approx_medians(_listings(spark, data_dir), MEDIAN_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with null and NaN numerics filled by exact column medians."""
    df = _listings(spark, data_dir)
    return cl.impute_median(df, cl.FillValues(medians=cl.fit_fill_values(df, MEDIAN_COLUMNS, []).medians))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with null city, homeType and hasSpa filled by column modes."""
    df = _listings(spark, data_dir)
    return cl.impute_mode(df, cl.fit_fill_values(df, [], cl.MODE_COLUMNS))


def clean_and_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed listings with the four engineered numbers; the missing-value total
    left after cleaning is written to a run folder (``missing_values``) and logged."""
    cleaned = cl.clean_and_engineer(_listings(spark, data_dir))
    total, folder = pr.missing_total(cleaned), _run_folder(spark, "cleaning")
    spark.createDataFrame([(total,)], "missing_values long").coalesce(1).write.parquet(f"{folder}/missing_values")
    LOG.info("missing values after cleaning: %d", total)
    return cleaned


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four engineered numbers from values as stored, as scoring derives them."""
    return cl.derived_features(_listings(spark, data_dir))


def property_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years against the fixed reference year."""
    df = _listings(spark, data_dir)
    return df.select("uid", cl.property_age(F.col("yearBuilt")).alias("property_age"))


# Model quality over stored predictions ----------------------------------------


def _scored(spark: SparkSession, data_dir: str, keep_null_actual: bool = False) -> DataFrame:
    return ev.scored_rows(read_table(spark, data_dir, "price_predictions"), keep_null_actual)


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored listing's largest class probability."""
    return ev.prediction_confidence(read_table(spark, data_dir, "price_predictions"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored listings predicted correctly."""
    return ev.accuracy(_scored(spark, data_dir))


def confidence_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per tenth of confidence, and from each tenth on."""
    return ev.confidence_cutoffs(_scored(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per band."""
    return ev.class_report(_scored(spark, data_dir))


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and support-weighted averages of the class report."""
    return ev.report_averages(ev.class_report(_scored(spark, data_dir)))


def mean_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean largest class probability of scored listings."""
    return ev.mean_confidence(_scored(spark, data_dir))


def confidence_by_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence per predicted band."""
    return ev.confidence_by_predicted(_scored(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored listings per (actual, predicted) band pair."""
    return ev.predicted_vs_actual(_scored(spark, data_dir))


def accuracy_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy to four places per actual band."""
    return ev.accuracy_by_actual(_scored(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, correct, accuracy and mean confidence over stored predictions."""
    return ev.backtest_summary(_scored(spark, data_dir, keep_null_actual=True))


# Scoring requests -------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and required key: sent or not, JSON type, value text, body validity."""
    return va.request_parse(_requests(spark, data_dir))


def request_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests send each required key, and as which JSON type."""
    return va.request_field_types(_requests(spark, data_dir))


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The required keys each request leaves out, in declared order."""
    return va.required_fields(_requests(spark, data_dir))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's validity and first error; valid and rejected requests are also
    written as two tables to a run folder."""
    folder = _run_folder(spark, "validation")
    for name, part in zip(("valid", "rejected"), va.split_valid(_requests(spark, data_dir)), strict=True):
        part.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/valid", f"{folder}/rejected")


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests as a typed table; it and the rejected requests are written to a run folder."""
    folder = _run_folder(spark, "request-intake")
    valid, rejected = va.request_intake(_requests(spark, data_dir))
    valid.write.parquet(f"{folder}/valid")
    rejected.write.parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/valid")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far valid requests have moved from the listings the model learns from, feature by feature."""
    shared_dir(spark)
    return va.request_drift(_requests(spark, data_dir), en.fit_scaler(feature_projection(spark, data_dir)))


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per validation outcome."""
    return va.validation_error_counts(_requests(spark, data_dir))


def spa_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spa value of each request as an integer flag, accepting booleans."""
    return va.spa_flag(_requests(spark, data_dir))


def scoring_requests_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: requests, valid requests, position range and timing."""
    return va.requests_by_batch(_requests(spark, data_dir))


# Model inputs and sampling ----------------------------------------------------


def label_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price band as its order 1..5."""
    df = _listings(spark, data_dir)
    return df.select("uid", LABEL, price_numeric(F.col(LABEL)).alias("price_numeric"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's band as a 0-based index among the bands present."""
    df = _listings(spark, data_dir)
    classes = en.present_classes(df)
    return df.select("uid", LABEL, en.label_index(F.col(LABEL), classes).alias("label_index"))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled rows: key, 15 numeric and 2 categorical features, label."""
    return en.feature_projection(_listings(spark, data_dir))


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of the 15 numeric model features."""
    return en.fit_scaler(feature_projection(spark, data_dir)).to_frame(spark)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 numeric features standardised with their fitted statistics."""
    fp = feature_projection(spark, data_dir)
    return en.standard_scale(fp, en.fit_scaler(fp))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """city and homeType as indicator arrays over the categories seen."""
    fp = feature_projection(spark, data_dir)
    return en.one_hot_frame(fp, en.fit_categories(fp, "city"), en.fit_categories(fp, "homeType"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's model input array with named slots."""
    fp = feature_projection(spark, data_dir)
    return en.assemble_features(fp, en.fit_scaler(fp), en.fit_categories(fp, "city"),
                                en.fit_categories(fp, "homeType"))


def sample_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Exactly min(n, rows) listing rows, seeded and repeatable."""
    return sm.sample_n(_listings(spark, data_dir), n)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled listings split 80/20 with each band's exact test quota."""
    rows = sm.hashed_rows(_listings(spark, data_dir), ["uid", LABEL])
    return sm.stratified_split(rows).select("uid", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Labelled listings in k class-balanced folds."""
    return sm.folds(sm.hashed_rows(_listings(spark, data_dir), ["uid", LABEL]), k).select("uid", LABEL, "fold")


# Price model ------------------------------------------------------------------


def _scoring_model(spark: SparkSession, data_dir: str):
    """The saved model and its folder; None for a model that can't be loaded, which every scored row then reports."""
    return ms.trained_model(spark, data_dir, lambda: _listings(spark, data_dir))


def _model(spark: SparkSession, data_dir: str):
    """The saved model and its folder, for jobs that are nothing without it."""
    model, home = _scoring_model(spark, data_dir)
    if model is None:
        raise RuntimeError(f"the model saved in {home} could not be loaded")
    return model, home


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and a default forest (100 trees, depth 10) on the training
    split and score the test rows."""
    shared_dir(spark)
    split = tr.prepare_training_rows(_listings(spark, data_dir))
    model = tr.fit_model(split.where(F.col("split") == "train"), tr.DEFAULT_SETTING)
    held = tr.holdout_predictions(model, split.where(F.col("split") == "test"))
    return held.select("uid", "actual", "predicted", "probabilities")


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job (run once per data folder; the model is saved)."""
    _, home = _model(spark, data_dir)
    s = ms.read_summary(spark, home)
    row = [(s["n_rows_read"], s["n_labelled"], s["n_train"], s["n_test"], s["best_params"], s["cv_mean"],
            s["cv_std"], s["test_accuracy"], s["weighted_precision"], s["weighted_recall"], s["weighted_f1"],
            s["mean_confidence"])]
    return spark.createDataFrame(row, "n_rows_read bigint, n_labelled bigint, n_train bigint, n_test bigint, "
                                      "best_params string, cv_mean double, cv_std double, test_accuracy double, "
                                      "weighted_precision double, weighted_recall double, weighted_f1 double, "
                                      "mean_confidence double")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 search trials with their 3-fold accuracy and rank."""
    _, home = _model(spark, data_dir)
    return ms.read_report(spark, home, "trials")


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold accuracy of the chosen setting on the training rows."""
    _, home = _model(spark, data_dir)
    cv = ms.read_report(spark, home, "cv")
    everything = Window.partitionBy()
    return cv.select("fold", "accuracy", F.avg("accuracy").over(everything).alias("mean"),
                     F.stddev_pop("accuracy").over(everything).alias("std")) \
        .withColumn("spread", F.col("std") * 2)


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The most important named model inputs."""
    _, home = _model(spark, data_dir)
    return ms.read_report(spark, home, "importances").orderBy(F.desc("importance"), "feature").limit(top)


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band precision, recall, F1 and support of the tuned model on the test rows."""
    _, home = _model(spark, data_dir)
    held = ms.read_report(spark, home, "holdout")
    return ev.class_report(held.select("actual", "predicted", "confidence", "correct"))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable band for each scorable listing row."""
    model, _ = _model(spark, data_dir)
    return sc.predict(model, _listings(spark, data_dir)).select("uid", "prediction")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every band's probability for each scorable listing row."""
    model, _ = _model(spark, data_dir)
    return sc.predict(model, _listings(spark, data_dir)).select("uid", "probabilities")


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """A description of the saved model: type, classes, load state, path, inputs.

    Where none is saved, that is reported; no model is trained."""
    home = ms.model_home(spark, data_dir)
    path = f"{ms.published_attempt(spark, home) or home}/model"
    model, error = ms.load_model(path)
    return sc.model_info(spark, model, path, error)


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score every listing row, errors isolated per row. The results are
    written to a run folder (``scores``), successes with their scoring time."""
    model, _ = _scoring_model(spark, data_dir)
    scored = sc.score_listings(model, _listings(spark, data_dir))
    return sc.publish_scores(scored, f"{_run_folder(spark, 'scores')}/scores").drop("scored_at")


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score again the listings that an earlier run scored, and count correct predictions
    of both per price band. The new scores are written to a run folder with their time."""
    model, _ = _scoring_model(spark, data_dir)
    scored = sc.score_labelled(model, _listings(spark, data_dir))
    current = sc.publish_scores(scored, f"{_run_folder(spark, 'model-comparison')}/scores")
    return sc.compare_runs(current, read_table(spark, data_dir, "price_predictions"))


def backtest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row that can't be scored, with its error."""
    return va.listing_failures(_listings(spark, data_dir))


def backtest_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per actual price band over all listing rows, without imputation."""
    model, _ = _model(spark, data_dir)
    return sc.accuracy_by_band(sc.score_with_label(model, _listings(spark, data_dir)))


def improvement_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which single improvement most often lifts a home into a higher predicted price band."""
    model, _ = _model(spark, data_dir)
    return sc.improvement_gain(model, _listings(spark, data_dir))


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price band a model that never saw them doubts."""
    shared_dir(spark)
    return tr.doubtful_labels(_listings(spark, data_dir))


def nearby_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest listings of a known price band for each valid request."""
    shared_dir(spark)
    valid, _ = va.request_intake(_requests(spark, data_dir))
    known = _listings(spark, data_dir).where(F.col(LABEL).isin(PRICE_BANDS)).withColumnRenamed(LABEL, "price_range")
    return nearest(valid, known, 5, "request_id", "uid", "price_range")


def text_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether description features improve the price model, judged on the same test rows."""
    shared_dir(spark)
    enriched = tf.add_text_features(_listings(spark, data_dir), word_resources(spark, data_dir))
    return tr.feature_gain(enriched, tf.FEATURES)


def score_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings against a model folder that does not exist."""
    missing = f"{shared_dir(spark)}/lotline/no-model-{uuid.uuid4().hex}"
    model, _ = ms.load_model(missing)
    return sc.score_listings(model, _listings(spark, data_dir))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged JSON requests in bulk, one result per request id."""
    model, _ = _scoring_model(spark, data_dir)
    return sc.score_requests(model, _requests(spark, data_dir))


def _backtest(spark: SparkSession, data_dir: str):
    """Run the backtest and write its reports (failed rows with their error, accuracy
    per actual band, scored detail) to a run folder."""
    model, _ = _model(spark, data_dir)
    detail, failures, by_actual, summary = sc.backtest(model, _listings(spark, data_dir))
    folder = _run_folder(spark, "backtest")
    failures.write.parquet(f"{folder}/failures")
    by_actual.write.parquet(f"{folder}/accuracy_by_actual")
    detail.write.parquet(f"{folder}/detail")
    return spark.read.parquet(f"{folder}/detail"), summary


def backtest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 200-row sample scored without imputation; failures left out."""
    detail, _ = _backtest(spark, data_dir)
    return detail


def backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's summary row."""
    _, summary = _backtest(spark, data_dir)
    return summary


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, load it again, and compare predictions on every scorable row."""
    model, _ = _model(spark, data_dir)
    folder = _run_folder(spark, "round-trip")
    ms.save_model(model, folder)
    # Saving again replaces the folder this run has just made.
    path = ms.save_model(model, folder, overwrite=True)
    reloaded, error = ms.load_model(path)
    if reloaded is None:
        raise RuntimeError(f"reloading the saved model failed: {error}")
    return sc.round_trip(model, reloaded, _listings(spark, data_dir))


# Whole text job, CSV export and language-model ratings --------------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/lotline/runs/{name}-{uuid.uuid4().hex}"


def text_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for every listing, their correlation with the band (returned), band
    means and a CSV export (written to a run folder)."""
    folder = _run_folder(spark, "text-analysis")
    result = ta.analyse_text(_listings(spark, data_dir), word_resources(spark, data_dir),
                             export_path=f"{folder}/listings_with_text_features")
    result.band_means.write.parquet(f"{folder}/band_means")
    return result.correlations


def export_analysis_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-analysis table written as CSV and read back."""
    return ta.export_round_trip(_listings(spark, data_dir), word_resources(spark, data_dir),
                                _run_folder(spark, "analysis-csv"))


def llm_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating prompt per described listing row."""
    return mr.prompts(_listings(spark, data_dir))


def llm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three scores of each stored reply."""
    return mr.parse_replies(read_table(spark, data_dir, "listing_replies"))


def llm_enrich_missing(spark: SparkSession, data_dir: str, scorer: mr.Scorer, store: str | None = None) -> DataFrame:
    """Ask ``scorer``, a language model the caller supplies, about each description text that has
    no usable scores yet, and return those texts with the number of their listings.

    Each run adds its replies, and why others failed, to the folder ``store`` (by default
    one in the shared folder) as a table of its own. Texts that got scores aren't asked again."""
    store = store or f"{shared_dir(spark)}/lotline/reply-store"
    texts = mr.texts_without_scores(_listings(spark, data_dir), read_table(spark, data_dir, "listing_replies")).checkpoint()
    folder, fs = ms._fs(spark, store)
    runs = [r.getPath().toString() for r in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [r for r in runs if fs.exists(ms._fs(spark, f"{r}/_SUCCESS")[0])]
    mr.ask_about(texts, scorer, spark.read.parquet(*done) if done else None).write.parquet(f"{store}/run-{uuid.uuid4().hex}")
    return texts


def reply_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored replies that gave no scores, each with the reason."""
    return mr.reply_failures(read_table(spark, data_dir, "listing_replies"))


def llm_enrich(spark: SparkSession, data_dir: str, scorer: mr.Scorer) -> DataFrame:
    """Score every description with ``scorer``, a language model the caller supplies,
    persist the replies, and return them parsed."""
    return mr.enrich(_listings(spark, data_dir), scorer, _run_folder(spark, "replies"))


def llm_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation with the band of the stored model scores and the seven text features."""
    attached = attach_features(spark, data_dir)
    scores = llm_parse(spark, data_dir)
    joined = attached.join(scores, "uid", "left")
    feats = tf.FEATURES + list(mr.OUTPUT_COLUMNS.values())
    return tf.correlations(joined, feats, with_pairs=True)


# Streams ----------------------------------------------------------------------
