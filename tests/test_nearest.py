import math
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd

from lotline.operators.nearest import PLACES_PER_CELL, _boxes, _cuts, _deal, _home, _points, nearest


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, half))), 3)


def _plain(query, places, k):
    best = {}
    for key, lat, lon, band in places:
        if key is not None and lat is not None and abs(lat) <= 90 and abs(lon) <= 180:
            best[key] = min(best.get(key, (math.inf, "")), (_km(query, (lat, lon)), band))
    return [(key, band, km) for km, key, band in sorted((km, key, band) for key, (km, band) in best.items())[:k]]


def test_nearest_matches_all_pairs(spark):
    rng = random.Random(4)
    places = [(i, 30 + rng.gauss(0, 0.05), -97 + rng.gauss(0, 0.05), "a") for i in range(300)]
    places += [(i, rng.uniform(-90, 90), rng.uniform(-180, 180), "b") for i in range(280, 400)]  # some keys twice
    places += [(500 + i, 30.0, -97.0, rng.choice("cd")) for i in range(20)]  # many at one point
    places += [(505, 30.0, -97.0, "a"), (600, 10.0, 180.0, "a"), (601, 10.0, -180.0, "a"), (602, 90.0, 5.0, "a"),
               (603, None, 1.0, "a"), (604, math.nan, 1.0, "a"), (None, 30.0, -97.0, "a"), (605, 91.0, 0.0, "a")]
    queries = [(i, 30 + rng.gauss(0, 0.1), -97 + rng.gauss(0, 0.1)) for i in range(60)]
    queries += [(100 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    queries += [(200, 30.0, -97.0), (201, 10.0, 179.999), (202, 90.0, 0.0), (203, -90.0, 180.0), (204, None, 0.0)]
    clean = [p for p in places if p[1] is None or not math.isnan(p[1])]
    want = {i: [(n + 1, *x) for n, x in enumerate(_plain((lat, lon), clean, 5))] for i, lat, lon in queries if lat is not None}
    for per_cell in (PLACES_PER_CELL, 20):
        got = {}
        for r in nearest(spark.createDataFrame(queries, "request_id long, latitude double, longitude double"),
                         spark.createDataFrame(places, "uid long, latitude double, longitude double, band string"),
                         5, "request_id", "uid", "band", per_cell=per_cell).orderBy("request_id", "place").collect():
            got.setdefault(r.request_id, []).append((r.place, r.uid, r.band, r.distance_km))
        assert got == want


def test_queries_visit_few_cells():
    rng = np.random.default_rng(3)
    places, queries = (pd.DataFrame({"lat": 33 + rng.normal(0, 0.5, n), "lon": -112 + rng.normal(0, 0.5, n)}) for n in (40_000, 3_000))
    queries.loc[:99, "lon"] = 60.0  # far from all places
    cuts = _cuts(_points(places.iloc[:640]), 16)
    found = pd.DataFrame(_points(places), columns=[*"xyz"]).groupby(_home(_points(places), *cuts[:2])).agg(["min", "max"])
    found.columns = [f"{c}{'01'[side == 'max']}" for c, side in found.columns]
    boxes = _boxes(found.rename_axis("cell").reset_index(), len(cuts[0]))
    dealt = pd.concat(_deal(SimpleNamespace(value=cuts), SimpleNamespace(value=boxes), 5)([queries]))
    visits = dealt.groupby(level=0).size()
    assert len(found) == 32 and len(visits) == 3_000
    assert visits.mean() < 4 and visits[:100].mean() < 8


def test_all_places_if_there_are_few(spark):
    queries = spark.createDataFrame([(1, 0.0, 0.0)], "request_id long, latitude double, longitude double")
    places = spark.createDataFrame([(7, 0.0, 90.0, "a"), (8, 0.0, 180.0, "b")], "uid long, latitude double, longitude double, band string")
    rows = nearest(queries, places, 5, "request_id", "uid", "band").orderBy("place").collect()
    assert [(r.uid, r.distance_km) for r in rows] == [(7, 10007.543), (8, 20015.087)]
    assert nearest(queries, places.limit(0), 5, "request_id", "uid", "band").count() == 0
