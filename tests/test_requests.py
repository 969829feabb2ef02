import pytest

from lotline import queries as q
from lotline.operators import validate as va
from lotline.operators import validate_sql as V
from lotline.schema import REQUIRED_FEATURES
from tests.helpers import assert_same_rows, duck

CASES = ["required_fields", "validate_rules", "validation_error_counts", "scoring_requests_by_batch",
         "request_field_types", "spa_flag"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(V, name.upper() + "_SQL")
    assert_same_rows(getattr(q, name)(spark, data_dir).collect(), duck(sql, data_dir))


# A scoring request made up for the test.
EXAMPLE = ('{"numOfBedrooms": 2, "numOfBathrooms": 1.0, "yearBuilt": 1937, "lotSizeSqFt": 4356.5, '
           '"homeType": "Townhouse", "city": "port sorrel", "latitude": 41.03, "longitude": -71.9, "hasSpa": 0, '
           '"garageSpaces": 1, "numOfPatioAndPorchFeatures": 0, "MedianStudentsPerTeacher": 19, '
           '"avgSchoolRating": 5.25}')


def _with(**changes):
    import json

    body = json.loads(EXAMPLE)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body, allow_nan=True)


_DROP = object()


def _requests(spark, bodies):
    from datetime import datetime

    rows = [(i, 1, i, datetime(2026, 3, 2), datetime(2026, 3, 2), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, batch_id long, position int, sent_at timestamp, "
                                       "received_at timestamp, body string")


def test_rules_in_order(spark):
    lat = "Invalid latitude: must be between -90 and 90"
    year = "Invalid yearBuilt: must be between 1800 and 2024"
    cases = [
        (EXAMPLE, None),
        (EXAMPLE + EXAMPLE, "Missing required features: " + str(REQUIRED_FEATURES)),
        (f"{EXAMPLE} and {EXAMPLE}", "Missing required features: " + str(REQUIRED_FEATURES)),
        (f"{EXAMPLE}, {EXAMPLE}", "Missing required features: " + str(REQUIRED_FEATURES)),
        (f"{EXAMPLE}] {EXAMPLE}", "Missing required features: " + str(REQUIRED_FEATURES)),
        (_with(city=_DROP, hasSpa=_DROP), "Missing required features: ['city', 'hasSpa']"),
        (_with(latitude=90, longitude=-180, yearBuilt=1800, avgSchoolRating=10), None),
        (_with(latitude=90.1), lat), (_with(latitude="30.2"), lat), (_with(latitude=None), lat),
        (_with(longitude=181), "Invalid longitude: must be between -180 and 180"),
        (_with(yearBuilt=1799), year), (_with(yearBuilt=2025), year),
        (EXAMPLE.replace('"yearBuilt": 1937', '"yearBuilt": 1937.0'), year),
        (_with(latitude=95, yearBuilt=2030), lat),
        (_with(numOfBedrooms=-1), "Invalid numOfBedrooms: must be non-negative"),
        (_with(numOfBathrooms=-1), "Invalid numOfBathrooms: must be non-negative"),
        (_with(lotSizeSqFt=-1), "Invalid lotSizeSqFt: must be non-negative"),
        (_with(lotSizeSqFt=float("nan")), "Missing required features: " + str(REQUIRED_FEATURES)),
        (_with(latitude=float("inf")), "Missing required features: " + str(REQUIRED_FEATURES)),
        (_with(city="NaN"), None),
        (_with(avgSchoolRating=10.5), "Invalid avgSchoolRating: must be between 0 and 10"),
        (_with(garageSpaces=-1), None),
        (_with(latitude=True), lat),
        ("  " + EXAMPLE + "\n", None),
        ("[" + EXAMPLE + "]", "Missing required features: " + str(REQUIRED_FEATURES)),
        (EXAMPLE[:-5], "Missing required features: " + str(REQUIRED_FEATURES)),
        (None, "Missing required features: " + str(REQUIRED_FEATURES)),
    ]
    df = _requests(spark, [c[0] for c in cases])
    got = {r.request_id: r.error for r in va.validate_rules(df).collect()}
    for i, (_, expect) in enumerate(cases):
        assert got[i] == expect, (i, cases[i][0], got[i])


def test_spa_flag_and_types(spark):
    bodies = ['{"hasSpa": true}', '{"hasSpa": false}', '{"hasSpa": 3}', '{"hasSpa": -1.7}',
              '{"hasSpa": "1"}', '{"hasSpa": null}', '{}', 'nope', '{"hasSpa": [1]}']
    got = {r.request_id: r.spa for r in va.spa_flag(_requests(spark, bodies)).collect()}
    assert [got[i] for i in range(len(bodies))] == [1, 0, 3, -1, None, None, None, None, None]


def test_request_parse_keeps_types(spark):
    body = ('{"city": "x", "homeType": null, "latitude": 1, "longitude": 2.5, "garageSpaces": "2", '
            '"hasSpa": false, "yearBuilt": [1], "lotSizeSqFt": {"a": 1}}')
    rows = {r.feature: r for r in va.request_parse(_requests(spark, [body])).collect()}
    assert len(rows) == 13
    assert (rows["city"].json_type, rows["city"].value_text) == ("string", "x")
    assert rows["homeType"].present and rows["homeType"].json_type == "null"
    assert rows["homeType"].value_text is None
    assert (rows["latitude"].json_type, rows["latitude"].value_text) == ("integer", "1")
    assert (rows["longitude"].json_type, rows["longitude"].value_text) == ("decimal", "2.5")
    assert (rows["garageSpaces"].json_type, rows["garageSpaces"].value_text) == ("string", "2")
    assert (rows["hasSpa"].json_type, rows["hasSpa"].value_text) == ("boolean", "false")
    assert (rows["yearBuilt"].json_type, rows["yearBuilt"].value_text) == ("array", "[1]")
    assert (rows["lotSizeSqFt"].json_type, rows["lotSizeSqFt"].value_text) == ("object", '{"a":1}')
    assert not rows["numOfBedrooms"].present and rows["numOfBedrooms"].json_type is None
    assert all(r.body_ok for r in rows.values())


def test_replays_count_once(spark):
    df = _requests(spark, [EXAMPLE, EXAMPLE])
    dup = df.unionByName(df.where("request_id = 0"))
    assert va.validate_rules(dup).count() == 2


def test_intake_types_valid_requests_and_keeps_rejected_bodies(spark):
    import json

    reordered = json.dumps(dict(reversed(json.loads(_with(garageSpaces="2", hasSpa=True)).items())), indent=2)
    bodies = [_with(numOfBathrooms=2.5, numOfBedrooms=4, lotSizeSqFt=750, yearBuilt=1974), reordered,
              _with(latitude=float("nan")), None]
    valid, rejected = va.request_intake(_requests(spark, bodies))
    good = {r.request_id: r for r in valid.collect()}
    assert set(good) == {0, 1}
    assert (good[0].property_age, good[0].total_rooms, good[0].bath_bed_ratio, good[0].lot_per_room) == (50, 6.5, 0.5, 100)
    assert (good[1].garageSpaces, good[1].hasSpa, good[1].city) == (None, 1, json.loads(EXAMPLE)["city"])
    assert {r.request_id: r.body for r in rejected.collect()} == {2: bodies[2], 3: None}


def test_intake_writes_both_tables(spark, odd):
    valid = q.request_intake(spark, odd)
    folder = valid.inputFiles()[0].rsplit("/valid/", 1)[0]
    rejected = spark.read.parquet(f"{folder}/rejected")
    ids = valid.select("request_id").union(rejected.select("request_id"))
    assert ids.count() == ids.distinct().count() == q._requests(spark, odd).select("request_id").distinct().count()
    assert rejected.where("error is null").count() == 0
