"""DuckDB statements of the listing profiles, used to test the Spark operators."""

NULL_COUNTS_SQL = r"""
WITH m AS (
  SELECT count(*) FILTER (WHERE uid IS NULL) AS uid,
         count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE description IS NULL) AS description,
         count(*) FILTER (WHERE homeType IS NULL) AS homeType,
         count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS longitude,
         count(*) FILTER (WHERE garageSpaces IS NULL) AS garageSpaces,
         count(*) FILTER (WHERE hasSpa IS NULL) AS hasSpa,
         count(*) FILTER (WHERE yearBuilt IS NULL) AS yearBuilt,
         count(*) FILTER (WHERE numOfPatioAndPorchFeatures IS NULL) AS numOfPatioAndPorchFeatures,
         count(*) FILTER (WHERE lotSizeSqFt IS NULL OR isnan(lotSizeSqFt)) AS lotSizeSqFt,
         count(*) FILTER (WHERE avgSchoolRating IS NULL OR isnan(avgSchoolRating)) AS avgSchoolRating,
         count(*) FILTER (WHERE MedianStudentsPerTeacher IS NULL) AS MedianStudentsPerTeacher,
         count(*) FILTER (WHERE numOfBathrooms IS NULL OR isnan(numOfBathrooms)) AS numOfBathrooms,
         count(*) FILTER (WHERE numOfBedrooms IS NULL) AS numOfBedrooms,
         count(*) FILTER (WHERE priceRange IS NULL) AS priceRange
  FROM listings
), long_form AS (
  UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM long_form
UNION ALL
SELECT '(total)', CAST(sum(null_count) AS BIGINT) FROM long_form"""

PREVIEW_SQL = r"""SELECT * FROM listings ORDER BY uid LIMIT 5"""

CLASS_DISTRIBUTION_SQL = r"""
SELECT priceRange AS price_range, count(*) AS listings,
       100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM listings WHERE priceRange IS NOT NULL GROUP BY priceRange"""

GEO_CLASS_GRID_SQL = r"""
SELECT CAST(floor(longitude * 16) AS BIGINT) AS lon_cell, CAST(floor(latitude * 16) AS BIGINT) AS lat_cell,
       priceRange AS price_range, count(*) AS listings
FROM listings
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND priceRange IS NOT NULL
GROUP BY ALL"""

TABLE_PROFILE_SQL = r"""
WITH n AS (SELECT count(*) AS row_count FROM listings),
nn AS (
  SELECT count(uid) AS uid, count(city) AS city, count(description) AS description,
         count(homeType) AS homeType,
         count(*) FILTER (WHERE NOT isnan(latitude)) AS latitude,
         count(*) FILTER (WHERE NOT isnan(longitude)) AS longitude,
         count(garageSpaces) AS garageSpaces, count(hasSpa) AS hasSpa, count(yearBuilt) AS yearBuilt,
         count(numOfPatioAndPorchFeatures) AS numOfPatioAndPorchFeatures,
         count(*) FILTER (WHERE NOT isnan(lotSizeSqFt)) AS lotSizeSqFt,
         count(*) FILTER (WHERE NOT isnan(avgSchoolRating)) AS avgSchoolRating,
         count(MedianStudentsPerTeacher) AS MedianStudentsPerTeacher,
         count(*) FILTER (WHERE NOT isnan(numOfBathrooms)) AS numOfBathrooms,
         count(numOfBedrooms) AS numOfBedrooms, count(priceRange) AS priceRange
  FROM listings
), long_form AS (UNPIVOT nn ON COLUMNS(*) INTO NAME column_name VALUE non_null),
types(column_name, data_type) AS (VALUES
  ('uid', 'bigint'), ('city', 'string'), ('description', 'string'), ('homeType', 'string'),
  ('latitude', 'double'), ('longitude', 'double'), ('garageSpaces', 'int'), ('hasSpa', 'int'),
  ('yearBuilt', 'int'), ('numOfPatioAndPorchFeatures', 'int'), ('lotSizeSqFt', 'double'),
  ('avgSchoolRating', 'double'), ('MedianStudentsPerTeacher', 'int'), ('numOfBathrooms', 'double'),
  ('numOfBedrooms', 'int'), ('priceRange', 'string'))
SELECT l.column_name, t.data_type, CAST(l.non_null AS BIGINT) AS non_null,
       CAST(n.row_count AS BIGINT) AS row_count, 16 AS column_count
FROM long_form l JOIN types t USING (column_name) CROSS JOIN n"""
