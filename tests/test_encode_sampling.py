import math

import pytest
from pyspark.sql import functions as F

from lotline import queries as q
from lotline.operators import encode as en
from lotline.operators import encode_sql as E
from lotline.operators import quantiles as qn
from lotline.operators import sampling as sm
from tests.helpers import assert_same_rows, duck

NAMES = ["label_ordinal", "label_index", "feature_projection", "scaling_statistics", "standard_scale",
         "one_hot", "assemble_features"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(q, name)(spark, data_dir).collect(), duck(getattr(E, name.upper() + "_SQL"), data_dir))


def test_scaler_small_cases(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "uid long, a double, b double")
    stats = en.fit_scaler(df, ["a", "b"])
    got = {r.uid: (r.a, r.b) for r in en.standard_scale(df, stats).collect()}
    assert got[1][0] == pytest.approx(-1.224745, abs=1e-6) and got[2][0] == 0.0
    assert got[3][0] == pytest.approx(1.224745, abs=1e-6)
    assert {v[1] for v in got.values()} == {0.0}


def test_one_hot_unseen_and_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "uid long, city string")
    out = {r.uid: r.v for r in df.select("uid", en.one_hot(F.col("city"), ["a", "b"]).alias("v")).collect()}
    assert out == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_quotas_by_largest_remainder():
    assert sm.test_quotas({"a": 50, "b": 30, "c": 20}) == {"a": 10, "b": 6, "c": 4}
    q7 = sm.test_quotas({"x": 3, "y": 3, "z": 1})  # t = ceil(1.4) = 2; ties go to the smaller class
    assert sum(q7.values()) == 2 and q7 == {"x": 1, "y": 1, "z": 0}


def test_split_exact_and_repeatable(spark, sf001):
    df = q._listings(spark, sf001)
    labelled = sm.labelled(df)
    counts = sm.class_counts(labelled)
    quotas = sm.test_quotas(counts)
    split = sm.stratified_split(df).select("uid", "priceRange", "split")
    got = {(r.priceRange, r.split): r["count"] for r in split.groupBy("priceRange", "split").count().collect()}
    for c, n in counts.items():
        assert got.get((c, "test"), 0) == quotas[c]
        assert got.get((c, "test"), 0) + got.get((c, "train"), 0) == n
    assert sum(quotas.values()) == math.ceil(0.2 * sum(counts.values()))
    again = sm.stratified_split(df.repartition(11)).select("uid", "priceRange", "split")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_ranks_with_a_hot_copy_group(spark, tiny):
    df = q._listings(spark, tiny)
    one = sm.labelled(df).limit(1)
    hot = df.unionByName(spark.range(300).crossJoin(one).drop("id"))
    ranks = sm.class_ranks(sm.labelled(hot), chunk_rows=7)
    for r in ranks.groupBy("priceRange").agg(F.count(F.lit(1)).alias("n"),
                                              F.countDistinct("_class_rank").alias("d"),
                                              F.min("_class_rank").alias("lo"),
                                              F.max("_class_rank").alias("hi")).collect():
        assert r.n == r.d and r.lo == 0 and r.hi == r.n - 1


@pytest.mark.parametrize("k", [3, 5])
def test_folds_balanced(spark, sf001, k):
    f = q.stratified_folds(spark, sf001, k)
    sizes = {}
    for r in f.groupBy("priceRange", "fold").count().collect():
        sizes.setdefault(r.priceRange, []).append(r["count"])
    for band, s in sizes.items():
        assert len(s) == k and max(s) - min(s) <= 1


def test_training_folds_balanced(spark, sf001):
    split = sm.stratified_split(q._listings(spark, sf001))
    tf = sm.training_folds(split, 3)
    sizes = {}
    for r in tf.groupBy("priceRange", "fold").count().collect():
        sizes.setdefault(r.priceRange, []).append(r["count"])
    assert all(max(s) - min(s) <= 1 for s in sizes.values())


def test_sample_n(spark, sf001):
    df = q._listings(spark, sf001)
    a = sm.sample_n(df, 200)
    b = sm.sample_n(df.repartition(9).orderBy(F.rand(1)), 200)
    rows_a, rows_b = a.collect(), b.collect()
    assert len(rows_a) == 200
    assert sorted(map(repr, rows_a)) == sorted(map(repr, rows_b))
    assert sm.sample_n(df.limit(50), 200).count() == 50


def test_split_shuffles_no_descriptions(spark, tiny):
    for df in (q.stratified_split(spark, tiny), q.stratified_folds(spark, tiny)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "description" not in plan.split("Aggregate")[0] and "xxhash64" in plan
    whole = sm.stratified_split(q._listings(spark, tiny)).select("uid", "priceRange", "split")
    assert sorted(map(tuple, q.stratified_split(spark, tiny).collect())) == sorted(map(tuple, whole.collect()))


def test_medians_read_the_table_once_for_all_brackets(spark, tiny):
    targets = [qn._Target(c, 0, 0.0, 1e9) for c in ("latitude", "yearBuilt", "lotSizeSqFt")] * 2
    rows = qn._inside(qn._present_values(q._listings(spark, tiny), ["latitude", "yearBuilt", "lotSizeSqFt"]), targets)
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_joined_categories_give_the_same_arrays(spark, tiny):
    fp = q.feature_projection(spark, tiny)
    lists = [en.fit_categories(fp, c) for c in ("city", "homeType")]
    tables = [en.fit_categories(fp, c, limit=1) for c in ("city", "homeType")]
    assert [t.size for t in tables] == [len(x) for x in lists]
    assert_same_rows(en.one_hot_frame(fp, *tables).collect(), en.one_hot_frame(fp, *lists).collect())
    stats = en.fit_scaler(fp)
    dense = en.assemble_features(fp, stats, *lists)
    assert_same_rows(en.assemble_features(fp, stats, *tables).collect(), dense.collect())
    filled = dense.select("uid", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))).alias("features"))
    assert_same_rows(en.sparse_features(fp, stats, *tables).collect(), filled.collect())


def test_very_many_categories(spark):
    n = 200_000
    df = spark.range(n).select(F.col("id").alias("uid"), F.format_string("city %06d", "id").alias("city"),
                               F.lit("HOUSE").alias("homeType"), F.col("id").cast("double").alias("size"))
    city, home = en.fit_categories(df, "city"), en.number_categories(df, "homeType")
    assert city.size == n
    rows = en.sparse_features(df.unionByName(df.limit(1).withColumn("city", F.lit("unseen")).withColumn("uid", F.lit(-1).cast("long"))),
                              en.fit_scaler(df, ["size"]), city, home)
    got = {r.uid: r.features for r in rows.where(F.col("uid").isin(-1, 0, 7, n - 1)).collect()}
    assert {len(v) for v in got.values()} == {n + 2}
    assert {i: sorted(v.indices[1:]) for i, v in got.items()} == {-1: [n + 1], 0: [1, n + 1], 7: [8, n + 1], n - 1: [n, n + 1]}
