import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.functions.text import WordResources
from lotline.operators import text_features as tf
from lotline.operators import text_features_sql as S
from tests.helpers import assert_same_rows, duck

CASES = [
    ("wording_by_price_range", S.WORDING_BY_PRICE_RANGE_SQL),
    ("text_features", S.TEXT_FEATURES_SQL),
    ("class_feature_means", S.CLASS_FEATURE_MEANS_SQL),
    ("feature_correlation", S.FEATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(q, name)(spark, data_dir).collect(), duck(sql, data_dir))


def _resources(spark):
    stops = spark.createDataFrame([("the",), ("and",), ("with",), ("is",), ("it",), ("not",)], "word string")
    forms = spark.createDataFrame([("pools", "pool"), ("gardens", "garden"), ("views", "view")],
                                  "form string, lemma string")
    lex = spark.createDataFrame(
        [("good", 0.7, None), ("new", 0.14, None), ("very", None, 1.3), ("bad", -0.7, None)],
        "word string, polarity double, intensity double")
    return WordResources.from_tables(stops, forms, lex)


def test_small_descriptions(spark):
    res = _resources(spark)
    # Descriptions made up for the test.
    rows = [
        (1, None), (2, ""), (3, "Stunning, stunning POOL!!"), (4, "High-end gourmet kitchen"),
        (5, "Pools and gardens with views"), (6, "Good news: it is not new"),
        (7, "Café près du jardin"), (8, "a_b 3br 2 ba"),
    ]
    df = spark.createDataFrame(rows, "uid long, description string")
    out = {r.uid: r for r in tf.add_text_features(df, res).collect()}
    lem = {r.uid: r.lemmas for r in tf.lemma_lists(df, res).collect()}
    assert lem[1] == [] and lem[2] == []
    assert lem[3] == ["stunning", "stunning", "pool"]
    assert lem[4] == ["high", "end", "gourmet", "kitchen"]
    assert lem[5] == ["pool", "garden", "view"]
    assert lem[6] == ["good", "news", "new"]
    assert lem[7] == ["café", "près", "jardin"]
    assert lem[8] == ["a_b", "3br"]
    expect = {  # length, luxury, condition, amenity, unique, exclamations
        1: (0, 0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0, 0), 3: (25, 1, 0, 1, 2, 2),
        4: (24, 1, 0, 0, 4, 0), 5: (28, 0, 0, 3, 3, 0), 6: (24, 0, 1, 0, 3, 0),
        7: (19, 0, 0, 0, 3, 0), 8: (12, 0, 0, 0, 2, 0),
    }
    for uid, e in expect.items():
        r = out[uid]
        got = (r.description_length, r.luxury_keyword_count, r.condition_keyword_count,
               r.amenity_keyword_count, r.unique_word_count, r.exclamation_count)
        assert got == e, (uid, got, e)
    assert out[1].sentiment == 0.0 and out[2].sentiment == 0.0


def test_sentiment_rules(spark):
    res = _resources(spark)
    df = spark.createDataFrame(
        [(1, "good"), (2, "very good"), (3, "not good"), (4, "not very good"), (5, "GOOD bad"),
         (6, "never, ever good"), (7, "no words here")], "uid long, description string")
    got = {r.uid: r.sentiment for r in tf.add_text_features(df, res, names=["sentiment"]).collect()}
    assert got[1] == pytest.approx(0.7)
    assert got[2] == pytest.approx(0.91)
    assert got[3] == pytest.approx(-0.35)
    assert got[4] == pytest.approx(0.7 * 1.3 * -0.5)
    assert got[5] == pytest.approx(0.0)
    assert got[6] == pytest.approx(-0.35)
    assert got[7] == 0.0


def test_high_end_never_counts(spark):
    res = _resources(spark)
    df = spark.createDataFrame([(1, "high-end HIGH-END high end")], "uid long, description string")
    assert tf.add_text_features(df, res).first().luxury_keyword_count == 0


def test_tokens_match_python_regex(spark):
    import regex

    texts = ["Café près du jardin", "½ bath, 2² lot", "ÀÉÎ õü_x 東京 ТЕСТ", "tab\tand\nnewline", "--!!--"]
    df = spark.createDataFrame(list(enumerate(texts)), "uid long, description string")
    got = {r.uid: r.tokens for r in tf.token_lists(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == regex.findall(r"[\p{L}\p{N}_]+", t.lower())


def test_text_features_plan_has_no_python_or_keyed_shuffle(spark, tiny):
    """Features are one projection; the only exchange allowed is the round-robin
    spread of a small input over the cores."""
    plan = q.text_features(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges), exchanges
    assert "Python" not in plan and "ArrowEval" not in plan


def test_joined_word_tables_match_inlined(spark, odd):
    """Large dictionaries are joined instead of inlined; both give the same features."""
    from lotline.functions.text import WordTables, load_resources
    from lotline.sources.tables import read_table

    stops, forms, lex = (read_table(spark, odd, n) for n in ("stop_words", "word_forms", "sentiment_lexicon"))
    tables = load_resources(stops, forms, lex, limit=1)
    assert isinstance(tables, WordTables)
    listings = q._listings(spark, odd)
    inline = q.word_resources(spark, odd)
    assert_same_rows(tf.text_features(listings, tables).collect(), tf.text_features(listings, inline).collect())
    assert_same_rows(tf.lemma_lists(listings, tables).collect(), tf.lemma_lists(listings, inline).collect())
    assert_same_rows(tf.filtered_tokens(listings, tables).collect(),
                     tf.filtered_tokens(listings, inline).collect())
