"""DuckDB statements of the model-input encodings, used to test the Spark operators."""

from lotline.operators.clean_sql import CLEAN_AND_ENGINEER_SQL

_NUMERIC = ["latitude", "longitude", "garageSpaces", "hasSpa", "yearBuilt", "numOfPatioAndPorchFeatures",
            "lotSizeSqFt", "avgSchoolRating", "MedianStudentsPerTeacher", "numOfBathrooms", "numOfBedrooms",
            "property_age", "total_rooms", "bath_bed_ratio", "lot_per_room"]

LABEL_ORDINAL_SQL = r"""
SELECT uid, priceRange,
       CASE priceRange WHEN '0-250000' THEN 1 WHEN '250000-350000' THEN 2 WHEN '350000-450000' THEN 3
            WHEN '450000-650000' THEN 4 WHEN '650000+' THEN 5 END AS price_numeric
FROM listings"""

LABEL_INDEX_SQL = r"""
WITH c AS (
  SELECT priceRange AS band, (row_number() OVER (ORDER BY priceRange) - 1)::INTEGER AS idx
  FROM (SELECT DISTINCT priceRange FROM listings
        WHERE priceRange IN ('0-250000', '250000-350000', '350000-450000', '450000-650000', '650000+'))
)
SELECT l.uid, l.priceRange, c.idx AS label_index FROM listings l LEFT JOIN c ON c.band = l.priceRange"""

_PROJECTION = "WITH cleaned AS (" + CLEAN_AND_ENGINEER_SQL + r"""
), fp AS (
  SELECT uid, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _NUMERIC) + r""", city, homeType, priceRange AS label
  FROM cleaned
  WHERE priceRange IN ('0-250000', '250000-350000', '350000-450000', '450000-650000', '650000+')
)"""

FEATURE_PROJECTION_SQL = _PROJECTION + r"""
SELECT * FROM fp"""

_STATS = r""", st AS (
  SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NUMERIC) + r"""
  FROM fp
)"""

SCALING_STATISTICS_SQL = _PROJECTION + _STATS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, m_{c} AS mean, s_{c} AS std, CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END AS scale "
    f"FROM st" for c in _NUMERIC)

_SCALED = ", ".join(f"(fp.{c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END AS {c}" for c in _NUMERIC)

STANDARD_SCALE_SQL = _PROJECTION + _STATS + r"""
SELECT fp.uid, """ + _SCALED + r""" FROM fp CROSS JOIN st"""

_CATS = r""", cats AS (
  SELECT (SELECT list(DISTINCT city ORDER BY city) FROM fp WHERE city IS NOT NULL) AS city_cats,
         (SELECT list(DISTINCT homeType ORDER BY homeType) FROM fp WHERE homeType IS NOT NULL) AS home_cats
)"""

ONE_HOT_SQL = _PROJECTION + _CATS + r"""
SELECT fp.uid,
       list_transform(city_cats, lambda c: CASE WHEN c = fp.city THEN 1.0 ELSE 0.0 END) AS city_onehot,
       list_transform(home_cats, lambda c: CASE WHEN c = fp.homeType THEN 1.0 ELSE 0.0 END) AS home_type_onehot
FROM fp CROSS JOIN cats"""

ASSEMBLE_FEATURES_SQL = _PROJECTION + _STATS + _CATS + r"""
SELECT fp.uid,
       list_concat([""" + ", ".join(
    f"(fp.{c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END" for c in _NUMERIC) + r"""]::DOUBLE[],
                   list_transform(city_cats, lambda c: CASE WHEN c = fp.city THEN 1.0 ELSE 0.0 END),
                   list_transform(home_cats, lambda c: CASE WHEN c = fp.homeType THEN 1.0 ELSE 0.0 END)) AS features,
       list_concat([""" + ", ".join(f"'{c}'" for c in _NUMERIC) + r"""],
                   list_transform(city_cats, lambda c: 'city_' || c),
                   list_transform(home_cats, lambda c: 'homeType_' || c)) AS feature_names
FROM fp CROSS JOIN st CROSS JOIN cats"""
