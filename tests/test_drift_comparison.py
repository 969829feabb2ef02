"""Requests against listings, model runs against each other, and reports of failures."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.operators import encode as en
from lotline.operators import evaluate_sql
from lotline.operators import model_replies as mr
from lotline.operators import text_features as tf
from lotline.operators import text_features_sql as sql
from lotline.operators import validate as va
from lotline.plans import score as sc
from lotline.plans import train as tr
from lotline.plans.model import ForestSetting
from lotline.schema import PRICE_BANDS
from lotline.sources.tables import read_table
from tests.helpers import assert_same_rows, duck

SMALL = ForestSetting(n_estimators=15, max_depth=6)


@pytest.fixture(scope="module")
def model(spark, tiny):
    split = tr.prepare_training_rows(q._listings(spark, tiny))
    return tr.fit_model(split.where("split = 'train'"), SMALL)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_word_correlations_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = q.word_price_correlation(spark, folder).collect()
    assert rows and all(-1 <= r.correlation <= 1 for r in rows)
    assert_same_rows(rows, duck(sql.WORD_PRICE_CORRELATION_SQL, folder))


def test_words_of_all_rows_and_single_bands_have_no_correlation(spark, tiny):
    resources = q.word_resources(spark, tiny, lexicon=False)
    rows = [(PRICE_BANDS[0], "sunny sunny garage"), (PRICE_BANDS[4], "garage"), (PRICE_BANDS[4], "Garage cellar"), ("other", "attic")]
    df = spark.createDataFrame(rows, "priceRange string, description string")
    got = {r.word: (r.listings, r.mean_price, r.correlation) for r in tf.word_correlations(df, resources).collect()}
    assert got == {"sunny": (1, 1.0, -1.0), "cellar": (1, 5.0, 0.5)}
    assert tf.word_correlations(df.where(F.col("priceRange") == PRICE_BANDS[4]), resources).count() == 0
    assert tf.word_correlations(df.limit(0), resources).count() == 0


def test_drift_matches_plain_means(spark, odd):
    listings = en.fit_scaler(q.feature_projection(spark, odd))
    requests = read_table(spark, odd, "score_requests")
    got = {r.feature: r for r in va.request_drift(requests.union(requests.limit(50)), listings).collect()}
    valid = q.request_intake(spark, odd).toPandas()
    assert list(got) == list(listings.features) and len(got) == 15
    for name, mean, scale in zip(listings.features, listings.means, listings.scales):
        values = [float(x) for x in valid[name] if x is not None and not math.isnan(x)]
        assert got[name].requests == len(values)
        assert got[name].shift == pytest.approx((sum(values) / len(values) - mean) / scale, abs=1e-9)
    assert got["property_age"].shift == pytest.approx(-got["yearBuilt"].shift)
    none = va.request_drift(requests.limit(0), listings).collect()
    assert len(none) == 15 and all((r.requests, r.request_mean, r.shift) == (0, None, None) for r in none)


def test_validation_writes_both_outputs(spark, odd):
    valid, rejected = va.split_valid(read_table(spark, odd, "score_requests"))
    assert valid.where("error is not null").count() == 0 and rejected.where("error is null").count() == 0
    rows = q.validate_rules(spark, odd)
    assert Counter(r.valid for r in rows.collect()) == {True: valid.count(), False: rejected.count()}


def test_text_after_an_object_is_rejected(spark):
    bodies = ['{"sentiment": 1}', '{"sentiment": 1},true] junk', '{"sentiment": 1}]', '{"sentiment": 1} {}', "[]", ' {"sentiment": null}\n',
              " \n", None]  # replies made up for the test
    df = spark.createDataFrame(list(enumerate([*bodies, bodies[1]])), "uid long, reply string")
    assert {r.uid: (r.reason, r.reply) for r in mr.reply_failures(df).collect()} == {
        **{i: ("not a JSON object", bodies[i]) for i in (1, 2, 3, 4)}, 5: ("score is not a number", bodies[5]),
        6: ("no reply", bodies[6]), 7: ("no reply", None), 8: ("not a JSON object", bodies[1])}
    requests = df.select(F.col("uid").alias("request_id"), F.col("reply").alias("body"))
    ok = {r.request_id for r in va.request_parse(requests).where("body_ok").collect()}
    assert ok == {0, 5}


def test_runs_are_compared_by_listing(spark, odd, model, tmp_path):
    listings, earlier = q._listings(spark, odd), read_table(spark, odd, "price_predictions")
    current = sc.publish_scores(sc.score_labelled(model, listings.union(listings.limit(40))), str(tmp_path / "scores"))
    assert current.where("success <> (scored_at is not null) or success = (error is not null)").count() == 0
    scored = [r for r in current.collect() if r.success]
    before = {(r.uid, r.predicted) for r in earlier.collect()}
    want = {}
    for r in scored:
        for _, old in (x for x in before if x[0] == r.uid):
            row = want.setdefault(r.priceRange, [0, 0, 0, 0])
            for i, hit in enumerate((True, old == r.priceRange, r.prediction == r.priceRange, r.prediction != old)):
                row[i] += hit
    got = {r.price_range: list(r)[1:] for r in sc.compare_runs(current, earlier).collect()}
    assert got == want and set(got) <= set(PRICE_BANDS)


def test_failures_and_bands_cover_all_listings(spark, odd, model):
    listings = q._listings(spark, odd)
    scored = sc.score_with_label(model, listings)
    failures = q.backtest_failures(spark, odd)
    assert_same_rows(failures.collect(), sc.score_listings(model, listings).where("not success").select("uid", "error").collect())
    bands = {r.actual: r for r in sc.accuracy_by_band(scored).collect()}
    assert sum(r.rows for r in bands.values()) + failures.count() == listings.count() - scored.where("success and priceRange is null").count()
    assert all(r.correct == 0 for band, r in bands.items() if band not in PRICE_BANDS)


def test_a_broken_model_is_reported_by_every_row(spark, tiny, monkeypatch):
    monkeypatch.setattr(q.ms, "trained_model", lambda *_: (None, "somewhere"))
    rows = q.score_listings(spark, tiny)
    assert {(r.success, r.error) for r in rows.select("success", "error").distinct().collect()} == {(False, va.MODEL_NOT_LOADED)}
    with pytest.raises(RuntimeError):
        q.predict_label(spark, tiny)


def test_text_gain_judges_both_models_on_the_same_rows(spark, tiny):
    enriched = tf.add_text_features(q._listings(spark, tiny), q.word_resources(spark, tiny))
    a, b = tr.feature_gain(enriched, tf.FEATURES, SMALL).collect()
    assert (a.feature_set, b.feature_set) == ("listing", "listing_and_text")
    labelled = enriched.where(F.col("priceRange").isin(PRICE_BANDS)).count()
    assert (a.n_train, a.n_test) == (b.n_train, b.n_test) == (labelled - math.ceil(labelled / 5), math.ceil(labelled / 5))
    assert all(0 < x <= 1 for r in (a, b) for x in (r.accuracy, r.weighted_f1))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_confidence_cutoffs_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(q.confidence_cutoffs(spark, folder).collect(), duck(evaluate_sql.CONFIDENCE_CUTOFFS_SQL, folder))


def test_only_texts_without_scores_are_asked(spark, odd, tmp_path):
    listings = {(r.uid, r.description[:1000]) for r in q._listings(spark, odd).collect() if r.description}
    scored = {r.uid for r in q.llm_parse(spark, odd).collect() if r.llm_appeal is not None}
    answered = {text for uid, text in listings if uid in scored}
    want = Counter(text for _, text in listings if text not in answered)
    refused = sorted(want)[0]

    def scorer(prompts):
        """Fails on one text, and answers others in prose or with scores; made up for the test."""
        if any(refused in p for p in prompts):
            raise RuntimeError("refused")
        return prompts.map(lambda p: "Lovely!" if len(p) % 2 else '{"appeal": 3}')

    store = str(tmp_path / "store")
    for _ in range(2):
        assert {r.text: r.listings for r in q.llm_enrich_missing(spark, odd, scorer, store).collect()} == want
    asked = spark.read.parquet(f"{store}/*").collect()
    times = Counter(r.text for r in asked)
    assert set(times) == set(want)
    assert all(times[r.text] == (2 if r.failure else 1) for r in asked)
    assert {r.failure for r in asked if r.text == refused} == {"RuntimeError: refused"}
    assert {r.failure for r in asked if r.reply == "Lovely!"} == {"not a JSON object"}
