"""Nearest places on the globe, exactly, without comparing every pair.

Places are points on a unit sphere, halved along one axis after the other into cells of
about a thousand. Where to cut comes from a sample, whose places also show how far a query
has to look at most: its nearest places are no farther than the nearest of the sample. A
query visits the few cells with places within that reach and is compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
PLACES_PER_CELL = 1_000
#: Places of the sample in each cell; at least three times as many as are looked for.
SAMPLED_PER_CELL = 16
#: Distances are compared after rounding to metres, so places this close to a bound (two metres) are kept.
SLACK = 0.002 / EARTH_KM
#: Queries compared with a cell's places at a time.
AT_A_TIME = 1_000


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = (F.sin(F.radians(lat2 - lat1) / 2) ** 2
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def on_the_globe(lat: str, lon: str) -> Column:
    """Whether a row has a usable position; null and NaN fail."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def _points(rows: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(rows["lat"].to_numpy(float)), np.radians(rows["lon"].to_numpy(float))
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distance of each point of ``a`` to each of ``b``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _kth(apart: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th smallest distance of each row, which bounds that of the k-th nearest place."""
    return np.partition(apart, k - 1)[:, k - 1] + SLACK if apart.shape[1] >= k else np.full(len(apart), np.inf)


def _cuts(points: np.ndarray, per_cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Axis and value of each cut, and some points of each cell.

    The cuts are a complete binary tree: those after cut i are 2i + 1 (below) and 2i + 2."""
    parts, axes, values = [np.arange(len(points))], [], []
    while len(parts) * 2 * per_cell <= len(points):
        halves = []
        for part in parts:
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[points[part, axis].argsort(kind="stable")]
            axes.append(axis)
            values.append(points[part[len(part) // 2], axis])
            halves += [part[:len(part) // 2], part[len(part) // 2:]]
        parts = halves
    fewest = min(map(len, parts))
    return np.array(axes, int), np.array(values, float), points[np.array([p[:fewest] for p in parts], int)]


def _home(points: np.ndarray, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The cell that each point lies in."""
    cut = np.zeros(len(points), int)
    for _ in range(len(axes).bit_length()):
        cut = 2 * cut + 1 + (points[np.arange(len(points)), axes[cut]] >= values[cut])
    return cut - len(axes)


def _boxes(found: pd.DataFrame, cuts: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest coordinates of the places below each cut and, after those, in each cell."""
    low, high = np.full((2 * cuts + 1, 3), np.inf), np.full((2 * cuts + 1, 3), -np.inf)
    low[found["cell"] + cuts], high[found["cell"] + cuts] = found[["x0", "y0", "z0"]], found[["x1", "y1", "z1"]]
    for i in reversed(range(cuts)):
        low[i], high[i] = low[2 * i + 1:2 * i + 3].min(axis=0), high[2 * i + 1:2 * i + 3].max(axis=0)
    return low, high


def _within(points: np.ndarray, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's number with each cell that has places within its reach."""
    row, at, cuts = np.arange(len(points)), np.zeros(len(points), int), len(low) // 2
    while True:
        gap = np.maximum(np.maximum(low[at] - points[row], points[row] - high[at]), 0)
        near = np.linalg.norm(gap, axis=1) <= reach[row]
        row, at = row[near], at[near]
        if not len(at) or at[0] >= cuts:
            return row, at - cuts
        row, at = np.concatenate([row, row]), np.concatenate([2 * at + 1, 2 * at + 2])


def _settle(shared):
    """Finds the cell of each place."""
    def settle(batches):
        axes, values, _ = shared.value
        for batch in batches:
            yield batch.assign(cell=_home(_points(batch), axes, values), reach=0.0)
    return settle


def _deal(shared, boxes, k: int):
    """Deals queries to all cells that may hold one of their ``k`` nearest places."""
    def deal(batches):
        axes, values, sampled = shared.value
        few = sampled.reshape(-1, 3)[::sampled.size // 3_000 + 1]
        for batch in batches:
            for i in range(0, len(batch), AT_A_TIME):
                some = batch.iloc[i:i + AT_A_TIME]
                points = _points(some)
                home = np.linalg.norm(sampled[_home(points, axes, values)] - points[:, None], axis=2)
                reach = np.minimum(_kth(_apart(points, few), k), _kth(home, k))
                row, cell = _within(points, reach, *boxes.value)
                np.minimum.at(reach, row, _kth(np.linalg.norm(sampled[cell] - points[row][:, None], axis=2), k))
                row, cell = _within(points, reach, *boxes.value)
                yield some.iloc[row].assign(cell=cell, reach=reach[row])
    return deal


def _closest(k: int):
    """Compares queries with the places of their cell, which come before them."""
    def compare(asked, places):
        one_each = ~places["id"].duplicated().to_numpy()
        there = _points(places)
        for i in range(0, len(asked), AT_A_TIME):
            some = asked.iloc[i:i + AT_A_TIME]
            apart = _apart(_points(some), there)
            bound = np.minimum(some["reach"].to_numpy(), _kth(apart[:, one_each], k))
            query, place = np.nonzero(apart <= bound[:, None])
            q, p = some.iloc[query], places.iloc[place]
            yield pd.DataFrame({"query": q["id"].to_numpy(), "qlat": q["lat"].to_numpy(), "qlon": q["lon"].to_numpy(), "key": p["id"].to_numpy(),
                                "info": p["info"].to_numpy(), "lat": p["lat"].to_numpy(), "lon": p["lon"].to_numpy()})

    def closest(batches):
        cell, places = None, None
        for batch in batches:
            for number, rows in batch.groupby("cell"):
                new, asked = rows[~rows["asks"]], rows[rows["asks"]]
                places = pd.concat([places, new]) if number == cell else new
                cell = number
                if len(places):
                    yield from compare(asked, places)
    return closest


def nearest(queries: DataFrame, places: DataFrame, k: int, query_id: str, key: str, info: str,
            lat: str = "latitude", lon: str = "longitude", per_cell: int = PLACES_PER_CELL) -> DataFrame:
    """The ``k`` nearest keys for each query: (query_id, place, key, info, distance_km).

    ``place`` counts from 1, nearest first. Distances are rounded to metres; ties go to the
    smaller key. A key with several rows counts once, by its nearest row and then the
    smaller ``info``. With fewer than ``k`` keys a query gets all of them. Rows without a key or
    a position on the globe take no part; query ids must be unique, and of the keys' type."""
    rows = places.where(on_the_globe(lat, lon) & F.col(key).isNotNull()).groupBy(
        F.col(key).alias("id"), F.col(lat).alias("lat"), F.when(F.col(lon) < 180, F.col(lon)).otherwise(-180.0).alias("lon")
    ).agg(F.min(info).alias("info"))
    # Of keys at the very same point only the k smallest can be among the nearest.
    in_turn = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    kept = rows.withColumn("in_turn", in_turn).where(F.col("in_turn") <= k).select(
        F.lit(False).alias("asks"), "id", "lat", "lon", "info").checkpoint()

    fewest = max(SAMPLED_PER_CELL, 3 * k)
    sample = kept.select("id", "lat", "lon").sample(min(1.0, fewest / per_cell), seed=1).toPandas().drop_duplicates("id")
    context, cuts = queries.sparkSession.sparkContext, _cuts(_points(sample), fewest)
    shared = context.broadcast(cuts)
    asked = queries.where(on_the_globe(lat, lon)).select(F.lit(True).alias("asks"), F.col(query_id).alias("id"), F.col(lat).alias("lat"),
                                                         F.col(lon).alias("lon"), F.lit(None).cast(kept.schema["info"].dataType).alias("info"))

    def columns(rows: DataFrame) -> str:
        return ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in rows.schema) + ", cell int, reach double"

    settled = kept.mapInPandas(_settle(shared), columns(kept))
    x, y = (F.cos(F.radians("lat")) * turn(F.radians("lon")) for turn in (F.cos, F.sin))
    sides = {"x": x, "y": y, "z": F.sin(F.radians("lat"))}
    found = settled.groupBy("cell").agg(*[F.min(c).alias(f"{n}0") for n, c in sides.items()], *[F.max(c).alias(f"{n}1") for n, c in sides.items()])
    boxes = context.broadcast(_boxes(found.toPandas(), len(cuts[0])))
    both = settled.unionByName(asked.mapInPandas(_deal(shared, boxes, k), columns(asked)))
    id_type, info_type = (both.schema[c].dataType.simpleString() for c in ("id", "info"))
    found = both.repartition(F.xxhash64("cell")).sortWithinPartitions("cell", "asks").mapInPandas(
        _closest(k), f"query {id_type}, qlat double, qlon double, key {id_type}, info {info_type}, lat double, lon double")

    measured = found.select("query", "key", F.struct(F.round(
        distance_km(F.col("qlat"), F.col("qlon"), F.col("lat"), F.col("lon")), 3).alias("distance_km"), "info").alias("found"))
    by_key = measured.repartition("query").groupBy("query", "key").agg(F.min("found").alias("found"))
    place = F.row_number().over(Window.partitionBy("query").orderBy("found.distance_km", "key"))
    return by_key.withColumn("place", place).where(F.col("place") <= k).select(
        F.col("query").alias(query_id), "place", F.col("key").alias(key), F.col("found.info").alias(info), "found.distance_km")
