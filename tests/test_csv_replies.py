import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.operators import model_replies as mr
from lotline.sources.csv_io import read_csv, read_listings, write_csv
from lotline.schema import LISTINGS


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            v = None
        if v == "":
            v = None
        out.append(v)
    return tuple(out)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Listing rows made up for the test.
    text = '  Comma, "quoted" text\nnext line  '
    rows = [(1, " city ", text, "Condo", 30.1, -97.7, 2, 1, 2010, 2, float("nan"), 8.5, 15, 3.5, 4, "650000+"),
            (2, None, "", None, None, None, None, None, None, None, None, None, None, None, None, None),
            (3, "NA", "N/A", "None", 1.0, 2.0, 1, 0, 1999, 0, 5.0, 1.0, 10, 1.0, 1, "null")]
    df = spark.createDataFrame(rows, LISTINGS)
    path = write_csv(df.select(*reversed(df.columns)), str(tmp_path / "csv"))
    back = {r.uid: r for r in read_csv(spark, path).collect()}
    assert back[1].description == text and back[1].city == " city "
    assert back[1].lotSizeSqFt is None and back[1].yearBuilt == 2010
    assert back[2].description is None and back[2].city is None
    assert back[3].city is None and back[3].description is None and back[3].priceRange is None
    again = read_csv(spark, write_csv(read_csv(spark, path), str(tmp_path / "csv2")))
    assert sorted(map(_norm, again.collect()), key=repr) == sorted(map(_norm, back.values()), key=repr)


def test_unparseable_values_become_null(spark, tmp_path):
    p = tmp_path / "bad.csv"
    p.write_text("yearBuilt,uid,latitude\nabc,7,x\n2001,8,1.5\n")
    got = {r.uid: r for r in read_csv(spark, str(p)).collect()}
    assert got[7].yearBuilt is None and got[7].latitude is None and got[7].city is None
    assert got[8].yearBuilt == 2001 and got[8].latitude == 1.5


def test_parquet_is_accepted(spark, tiny):
    assert read_listings(spark, f"{tiny}/listings.parquet").count() == q._listings(spark, tiny).count()


def test_export_round_trip(spark, odd):
    back = q.export_analysis_csv(spark, odd)
    attached = q.attach_features(spark, odd)
    assert back.columns == attached.columns
    a = sorted(map(_norm, attached.collect()), key=repr)
    b = sorted(map(_norm, back.collect()), key=repr)
    assert len(a) == len(b)
    assert [x for x, y in zip(a, b) if x != y] == []


def test_reply_parsing(spark):
    # Replies made up for the test.
    replies = [(1, '{"sentiment": 0.8, "luxury_score": 7, "appeal": 9}'), (2, '{"sentiment": 0.5}'),
               (3, '{"sentiment": 5}'), (4, '{"appeal": null}'), (5, "not json"), (6, None),
               (7, "```json\n{\"sentiment\": 1}\n```"), (8, "{'sentiment': 0.2}"), (9, '[{"sentiment": 1}]'),
               (10, '  {"sentiment": -0.1, "luxury_score": 3, "appeal": 4, "note": "x"} '),
               (11, '{"sentiment": "0.3"}'), (1, '{"sentiment": 0.8, "luxury_score": 7, "appeal": 9}')]
    df = spark.createDataFrame(replies, "uid long, reply string")
    got = {r.uid: (r.llm_sentiment, r.llm_luxury_score, r.llm_appeal) for r in mr.parse_replies(df).collect()}
    assert len(got) == 11
    assert got[1] == (0.8, 7.0, 9.0) and got[2] == (0.5, 0.0, 0.0) and got[3] == (5.0, 0.0, 0.0)
    for uid in (4, 5, 6, 7, 8, 9, 11):
        assert got[uid] == (None, None, None), uid
    assert got[10] == (-0.1, 3.0, 4.0)


def test_prompt_uses_first_thousand_characters(spark):
    long_text = "é" * 1500
    df = spark.createDataFrame([(1, long_text), (2, None), (3, "short")], "uid long, description string")
    got = {r.uid: r.prompt for r in mr.prompts(df).collect()}
    assert set(got) == {1, 3}
    assert "é" * 1000 in got[1] and "é" * 1001 not in got[1]
    for key in ("sentiment", "luxury_score", "appeal"):
        assert key in got[3]


def test_enrich_isolates_failures_and_persists(spark, tmp_path):
    calls = []

    def scorer(prompts: pd.Series) -> pd.Series:
        calls.append(len(prompts))
        if any("boom" in p for p in prompts):
            if len(prompts) > 1:
                raise RuntimeError("batch failed")
            raise RuntimeError("row failed")
        return prompts.map(lambda p: '{"sentiment": 0.5, "luxury_score": 2, "appeal": 3}')

    df = spark.createDataFrame([(1, "nice"), (2, "boom"), (3, "fine")], "uid long, description string")
    out = {r.uid: r for r in mr.enrich(df.coalesce(1), scorer, str(tmp_path / "replies")).collect()}
    assert out[1].llm_appeal == 3.0 and out[3].llm_sentiment == 0.5
    assert out[2].llm_sentiment is None
    stored = spark.read.parquet(str(tmp_path / "replies"))
    assert stored.count() == 3


def test_score_correlation_matches_pandas(spark, odd):
    """Brute force: join rows and parsed replies in pandas and correlate there."""
    attached = q.attach_features(spark, odd).toPandas()
    scores = q.llm_parse(spark, odd).toPandas()
    joined = attached.merge(scores, on="uid", how="left")
    got = {r.feature: (r.correlation, r.pairs) for r in q.llm_score_correlation(spark, odd).collect()}
    features = ["description_length", "sentiment", "luxury_keyword_count", "condition_keyword_count",
                "amenity_keyword_count", "unique_word_count", "exclamation_count",
                "llm_sentiment", "llm_luxury_score", "llm_appeal"]
    for f in features:
        both = joined[[f, "price_numeric"]].astype(float).dropna()
        r = both[f].corr(both["price_numeric"]) if both[f].nunique() > 1 else float("nan")
        if math.isnan(r):
            assert f not in got
        else:
            assert got[f][0] == pytest.approx(r, abs=1e-9) and got[f][1] == len(both)
