import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.operators import sampling as sm
from lotline.operators import validate as va
from lotline.plans import model_store as ms
from lotline.plans import score as sc
from lotline.plans import train as tr
from lotline.plans.model import ForestSetting, build_pipeline, slot_names, forest_of
from lotline.schema import PRICE_BANDS

SMALL = ForestSetting(n_estimators=20, max_depth=6)


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    split = tr.prepare_training_rows(q._listings(spark, sf001))
    split = split.cache()
    return split


@pytest.fixture(scope="module")
def model(prepared):
    split = prepared
    return tr.fit_model(split.where(F.col("split") == "train"), SMALL)


def test_probabilities_and_argmax(spark, sf001, model):
    out = sc.predict(model, q._listings(spark, sf001)).collect()
    assert out
    for r in out[:500]:
        total = sum(r.probabilities.values())
        assert abs(total - 1.0) < 1e-9
        assert set(r.probabilities) == set(PRICE_BANDS)
        assert r.prediction == max(r.probabilities, key=r.probabilities.get)


def test_holdout_beats_majority(prepared, model):
    split = prepared
    test = split.where(F.col("split") == "test")
    held = tr.holdout_predictions(model, test)
    acc = held.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    majority = test.groupBy("priceRange").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority


def test_importances_named(model):
    names = slot_names(model)
    imp = forest_of(model).featureImportances.toArray()
    assert len(names) == len(imp)
    assert abs(sum(imp) - 1.0) < 1e-6
    assert names[:15][0] == "latitude" and any(n.startswith("city_") for n in names)


def test_round_trip(spark, sf001, model, tmp_path):
    path = ms.save_model(model, str(tmp_path / "model"))
    with pytest.raises(Exception):
        ms.save_model(model, path)  # an existing folder is not replaced by default
    ms.save_model(model, path, overwrite=True)
    reloaded, error = ms.load_model(path)
    assert error is None
    rows = sc.round_trip(model, reloaded, q._listings(spark, sf001)).collect()
    assert rows and all(r.same_prediction and r.max_probability_change == 0.0 for r in rows)


def test_missing_model_is_reported(spark, tmp_path):
    m, error = ms.load_model(str(tmp_path / "absent"))
    assert m is None and error
    df = spark.createDataFrame([(1, 95.0)], "uid long, latitude double")
    row = sc.score_listings(None, df).first()
    assert (row.success, row.error, row.prediction) == (False, va.MODEL_NOT_LOADED, None)


def test_score_listings_isolates_errors(spark, odd, model):
    listings = q._listings(spark, odd)
    out = sc.score_listings(model, listings)
    assert out.count() == listings.count()
    bad = out.where(~F.col("success"))
    assert bad.where(F.col("prediction").isNotNull() | F.col("confidence").isNotNull()).count() == 0
    assert bad.where(F.col("error").isNull()).count() == 0
    good = out.where(F.col("success")).collect()
    assert good and all(abs(r.confidence - max(r.probabilities.values())) < 1e-12 for r in good)
    errors = {r.error for r in bad.select("error").distinct().collect()}
    assert any(e.startswith("Invalid latitude") for e in errors)
    assert any(e.startswith("Prediction error: ") for e in errors)


def test_unseen_city_scores(spark, model):
    from datetime import datetime

    # A request made up for the test, with a city and home type the model never saw.
    body = ('{"homeType": "Lighthouse", "city": "nowhere at all", "hasSpa": true, "numOfBedrooms": 1, '
            '"numOfBathrooms": 1.5, "garageSpaces": 0, "numOfPatioAndPorchFeatures": 3, "yearBuilt": 1894, '
            '"lotSizeSqFt": 812.0, "latitude": 44.8, "longitude": -66.95, "avgSchoolRating": 6.75, '
            '"MedianStudentsPerTeacher": 11}')
    no_spa = body.replace('"hasSpa": true', '"hasSpa": null')
    rows = [(i, 7, i, datetime(2026, 3, 2), datetime(2026, 3, 2), b) for i, b in enumerate([body, no_spa, body])]
    df = spark.createDataFrame(rows, "request_id long, batch_id long, position int, sent_at timestamp, "
                                     "received_at timestamp, body string")
    got = {r.request_id: r for r in sc.score_requests(model, df).collect()}
    assert got[0].success and got[0].prediction in PRICE_BANDS and got[0].property_index == 0
    assert not got[1].success and got[1].error.startswith("Prediction error: ")


def test_search_machinery(prepared):
    split = prepared
    settings = [ForestSetting(5, 3), ForestSetting(8, 4, 2, 5, False)]
    rows = tr.cross_validate(sm.training_folds(split, 3), settings, 3, parallelism=2)
    trials = tr.search_trials(rows, settings)
    assert [t["trial"] for t in trials] == [1, 2]
    assert all(0.0 <= a <= 1.0 for s in settings for a in rows[s])
    best = tr.best_setting(trials)
    assert max(t["mean_accuracy"] for t in trials) == [t for t in trials if t["setting"] == best][0]["mean_accuracy"]


def test_every_training_row_is_scored_in_its_fold(spark, tiny, monkeypatch):
    scored, accuracy = [], tr._accuracy_of_votes
    learnt, score, fit = [], tr._score_group, tr.fit_model
    monkeypatch.setattr(tr, "_score_group", lambda fold, group: learnt.append(fold.fit_rows.count() + fold.held_out.count()) or score(fold, group))
    monkeypatch.setattr(tr, "fit_model", lambda rows, *setting, **more: learnt.append(rows.count()) or fit(rows, *setting, **more))
    monkeypatch.setattr(tr, "_accuracy_of_votes", lambda rows, votes: scored.append(rows.count()) or accuracy(rows, votes))
    result = tr.train_price_model(spark, q._listings(spark, tiny), [ForestSetting(2, 2)], search_folds=2, score_folds=3)
    n = result.summary["n_train"]
    assert learnt == [n] * 6  # each fold with all others, and the final fit
    assert n > 400 and sum(scored[:2]) == n and sum(scored[2:]) == n and len(scored) == 5


def test_drawn_settings_distinct_and_in_grid():
    drawn = tr.draw_settings()
    grid = set(tr.grid_settings())
    assert len(drawn) == 25 and len(set(drawn)) == 25 and set(drawn) <= grid
    assert any(s.max_depth is None for s in drawn) and any(s.max_depth == 30 for s in drawn)
    assert drawn == tr.draw_settings()


def test_model_info(spark, model, tmp_path):
    info = sc.model_info(spark, model, "somewhere").first()
    assert info.model_loaded and info.price_classes == PRICE_BANDS and len(info.required_features) == 13
    missing, error = ms.load_model(str(tmp_path / "absent"))
    gone = sc.model_info(spark, missing, "absent", error).first()
    assert not gone.model_loaded and gone.error


def test_fit_is_repeatable_whatever_the_order(spark, prepared):
    split = prepared
    train = split.where(F.col("split") == "train")
    shuffled = train.repartition(5).orderBy(F.rand(3))
    a = tr.fit_model(train, SMALL)
    b = tr.fit_model(shuffled, SMALL)
    test = split.where(F.col("split") == "test")
    pa = {r.uid: r.probability.toArray().tolist() for r in a.transform(test).select("uid", "probability").collect()}
    pb = {r.uid: r.probability.toArray().tolist() for r in b.transform(test).select("uid", "probability").collect()}
    assert pa == pb


def test_settings_that_share_trees_score_like_forests_of_their_own(prepared):
    rows = sm.training_folds(prepared, 2)
    small, large, shallow = ForestSetting(4, None), ForestSetting(9, 30), ForestSetting(4, 2)
    shared = tr.cross_validate(rows, [small, large, shallow], 2, parallelism=2)
    assert shared[small] == tr.cross_validate(rows, [small], 2)[small]
    assert shared[shallow] == tr.cross_validate(rows, [shallow], 2)[shallow]
    assert len(shared[large]) == 2


def test_improvements_match_scoring_changed_listings(spark, sf001, model):
    listings = q._listings(spark, sf001).limit(400).withColumn("uid", F.monotonically_increasing_id()).checkpoint()

    def bands(rows):
        return {r.uid: PRICE_BANDS.index(r.prediction) for r in sc.score_listings(model, rows).where("success").collect()}

    before, want = bands(listings), {}
    for c in sc.ONE_MORE + ["hasSpa"]:
        rows = listings.where("hasSpa = 0") if c == "hasSpa" else listings
        after = {i: b for i, b in bands(rows.withColumn(c, (F.col(c) + 1).cast(rows.schema[c].dataType))).items() if i in before}
        want[c] = (len(after), sum(b > before[i] for i, b in after.items()), sum(b < before[i] for i, b in after.items()))
    # Validation also rejects changed homes beyond its limits; none of these is close to them.
    got = {r.improvement: (r.listings, r.raised, r.lowered) for r in sc.improvement_gain(model, listings).collect()}
    assert got == want
    assert sc.improvement_gain(None, listings).count() == 0


def test_doubtful_labels(spark, sf001):
    listings = q._listings(spark, sf001)
    wrong = listings.where("priceRange = '650000+'").limit(10).withColumns({"priceRange": F.lit("0-250000"), "uid": -1 - F.col("uid")})
    rows = tr.doubtful_labels(listings.unionByName(wrong), parts=3, setting=SMALL).collect()
    assert len(rows) == sm.labelled(listings).count() + wrong.count()
    assert all(0 <= r.doubt <= 1 and (r.doubt == 0) >= (r.prediction == r.price_range) for r in rows)
    sizes = [sum(r.price_range == b for r in rows) for b in PRICE_BANDS]
    assert sum(r.prediction == r.price_range for r in rows) > max(sizes)
    planted = [r.doubt for r in rows if r.uid < 0]  # made-up labels, several bands off
    assert sum(planted) / len(planted) > 2 * sum(r.doubt for r in rows) / len(rows)
    assert tr.doubtful_labels(listings.limit(0), parts=3, setting=SMALL).count() == 0
