import pytest

from lotline import queries as q
from lotline.operators import clean as cl
from lotline.operators import clean_sql as C
from lotline.operators import evaluate as ev
from lotline.operators import evaluate_sql as E
from lotline.operators import profile_sql as P
from lotline.operators.quantiles import exact_medians
from tests.helpers import assert_same_rows, duck

CASES = [
    ("null_counts", P.NULL_COUNTS_SQL), ("preview", P.PREVIEW_SQL),
    ("class_distribution", P.CLASS_DISTRIBUTION_SQL), ("geo_class_grid", P.GEO_CLASS_GRID_SQL),
    ("table_profile", P.TABLE_PROFILE_SQL), ("fill_values", C.FILL_VALUES_SQL),
    ("impute_median", C.IMPUTE_MEDIAN_SQL), ("impute_mode", C.IMPUTE_MODE_SQL),
    ("clean_and_engineer", C.CLEAN_AND_ENGINEER_SQL), ("derived_features", C.DERIVED_FEATURES_SQL),
    ("property_age", C.PROPERTY_AGE_SQL),
] + [(n, getattr(E, n.upper() + "_SQL")) for n in [
    "accuracy", "mean_confidence", "confidence_by_predicted", "predicted_vs_actual",
    "accuracy_by_actual", "class_report", "report_averages", "backtest_summary", "prediction_confidence"]]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(q, name)(spark, data_dir).collect(), duck(sql, data_dir))


def test_small_fills(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None),
                                (float("nan"), None)], "x double, s string")
    fv = cl.fit_fill_values(df, ["x"], ["s"])
    assert fv.medians["x"] == 2.5 and fv.modes["s"] == "a"
    out = [r.x for r in cl.impute_median(df, fv).collect()]
    assert out == [1.0, 2.0, 3.0, 4.0, 2.5, 2.5]


def test_exact_median_through_histogram_passes(spark):
    """A tiny collect limit forces the histogram refinement path."""
    import random

    rnd = random.Random(7)
    values = [rnd.choice([rnd.random() * 1e6, 5.0, -3.0]) for _ in range(4001)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    present = sorted(v for v in values if v is not None)
    got = exact_medians(df, ["x"], accuracy=50, collect_limit=3)["x"]
    assert got == present[len(present) // 2]
    even = present[:-1]
    df2 = spark.createDataFrame([(v,) for v in even], "x double")
    assert exact_medians(df2, ["x"], collect_limit=2)["x"] == (even[1999] + even[2000]) / 2


def test_derived_guards(spark):
    df = spark.createDataFrame([(1, 2010, 3.5, 4, 10000.0), (2, None, 1.0, -1, float("nan")),
                                (3, 2030, -1.0, 0, 5.0)],
                               "uid long, yearBuilt int, numOfBathrooms double, numOfBedrooms int, lotSizeSqFt double")
    got = {r.uid: r for r in cl.derived_features(df).collect()}
    assert (got[1].property_age, got[1].total_rooms, got[1].bath_bed_ratio) == (14.0, 7.5, 0.7)
    assert got[1].lot_per_room == pytest.approx(1176.470588, abs=1e-6)
    assert got[2].property_age is None and got[2].bath_bed_ratio is None and got[2].lot_per_room is None
    assert got[3].property_age == -6.0 and got[3].lot_per_room is None


def test_metric_cases(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "a"), ("c", "b")]
    rows = spark.createDataFrame([(a, p, 0.5, a == p) for a, p in pairs],
                                 "actual string, predicted string, confidence double, correct boolean")
    assert ev.accuracy(rows).first().accuracy == 0.5
    w = {r.average: r for r in ev.report_averages(ev.class_report(rows)).collect()}["weighted"]
    assert (round(w.precision, 6), round(w.recall, 6), round(w.f1, 6)) == (0.444444, 0.5, 0.466667)
    one_of_32 = spark.createDataFrame([("a", "a" if i == 0 else "b", 0.5, i == 0) for i in range(32)],
                                      "actual string, predicted string, confidence double, correct boolean")
    assert ev.accuracy_by_actual(one_of_32).first().accuracy == 0.0312
    empty = rows.limit(0)
    s = ev.backtest_summary(empty).first()
    assert (s.total_predictions, s.correct_predictions, s.accuracy, s.average_confidence) == (0, 0, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_medians_rank_within_one_percent(spark, request, folder):
    import math

    data_dir = request.getfixturevalue(folder)
    got = {r.column_name: r.approx_median for r in q.approx_feature_medians(spark, data_dir).collect()}
    listings = q._listings(spark, data_dir).toPandas()
    for column, value in got.items():
        present = [v for v in listings[column].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v))]
        n = len(present)
        assert value in present
        below = sum(1 for v in present if v < value)
        at_most = sum(1 for v in present if v <= value)
        # Some rank of an equal value lies within 0.01 * n of n / 2.
        assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n, (column, value)
