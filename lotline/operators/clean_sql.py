"""DuckDB statements of cleaning and derived features, used to test the Spark operators."""

_MEDIANS = r"""
med AS (
  SELECT median(CASE WHEN NOT isnan(lotSizeSqFt) THEN lotSizeSqFt END) AS lotSizeSqFt,
         median(CASE WHEN NOT isnan(avgSchoolRating) THEN avgSchoolRating END) AS avgSchoolRating,
         median(MedianStudentsPerTeacher::DOUBLE) AS MedianStudentsPerTeacher,
         median(CASE WHEN NOT isnan(numOfBathrooms) THEN numOfBathrooms END) AS numOfBathrooms,
         median(numOfBedrooms::DOUBLE) AS numOfBedrooms,
         median(yearBuilt::DOUBLE) AS yearBuilt,
         median(garageSpaces::DOUBLE) AS garageSpaces,
         median(numOfPatioAndPorchFeatures::DOUBLE) AS numOfPatioAndPorchFeatures,
         median(CASE WHEN NOT isnan(latitude) THEN latitude END) AS latitude,
         median(CASE WHEN NOT isnan(longitude) THEN longitude END) AS longitude
  FROM listings
), modes AS (
  SELECT (SELECT city FROM listings WHERE city IS NOT NULL GROUP BY city
          ORDER BY count(*) DESC, city LIMIT 1) AS city,
         (SELECT homeType FROM listings WHERE homeType IS NOT NULL GROUP BY homeType
          ORDER BY count(*) DESC, homeType LIMIT 1) AS homeType,
         (SELECT hasSpa FROM listings WHERE hasSpa IS NOT NULL GROUP BY hasSpa
          ORDER BY count(*) DESC, hasSpa LIMIT 1) AS hasSpa
)"""

FILL_VALUES_SQL = "WITH " + _MEDIANS + r"""
SELECT column_name, fill_number, NULL::VARCHAR AS fill_text
FROM (UNPIVOT med ON COLUMNS(*) INTO NAME column_name VALUE fill_number)
UNION ALL SELECT 'city', NULL, city FROM modes
UNION ALL SELECT 'homeType', NULL, homeType FROM modes
UNION ALL SELECT 'hasSpa', hasSpa::DOUBLE, NULL FROM modes"""

_FILLED = r"""
filled AS (
  SELECT l.uid, coalesce(l.city, modes.city) AS city, l.description,
         coalesce(l.homeType, modes.homeType) AS homeType,
         coalesce(CASE WHEN NOT isnan(l.latitude) THEN l.latitude END, med.latitude) AS latitude,
         coalesce(CASE WHEN NOT isnan(l.longitude) THEN l.longitude END, med.longitude) AS longitude,
         coalesce(l.garageSpaces::DOUBLE, med.garageSpaces) AS garageSpaces,
         coalesce(l.hasSpa, modes.hasSpa)::INTEGER AS hasSpa,
         coalesce(l.yearBuilt::DOUBLE, med.yearBuilt) AS yearBuilt,
         coalesce(l.numOfPatioAndPorchFeatures::DOUBLE, med.numOfPatioAndPorchFeatures)
           AS numOfPatioAndPorchFeatures,
         coalesce(CASE WHEN NOT isnan(l.lotSizeSqFt) THEN l.lotSizeSqFt END, med.lotSizeSqFt) AS lotSizeSqFt,
         coalesce(CASE WHEN NOT isnan(l.avgSchoolRating) THEN l.avgSchoolRating END, med.avgSchoolRating)
           AS avgSchoolRating,
         coalesce(l.MedianStudentsPerTeacher::DOUBLE, med.MedianStudentsPerTeacher) AS MedianStudentsPerTeacher,
         coalesce(CASE WHEN NOT isnan(l.numOfBathrooms) THEN l.numOfBathrooms END, med.numOfBathrooms)
           AS numOfBathrooms,
         coalesce(l.numOfBedrooms::DOUBLE, med.numOfBedrooms) AS numOfBedrooms,
         l.priceRange
  FROM listings l CROSS JOIN med CROSS JOIN modes
)"""

_DERIVE = r"""
  2024 - yearBuilt AS property_age,
  numOfBathrooms + numOfBedrooms AS total_rooms,
  CASE WHEN numOfBedrooms + 1 <> 0 THEN numOfBathrooms / (numOfBedrooms + 1) END AS bath_bed_ratio,
  CASE WHEN numOfBathrooms + numOfBedrooms + 1 <> 0
       THEN lotSizeSqFt / (numOfBathrooms + numOfBedrooms + 1) END AS lot_per_room"""

CLEAN_AND_ENGINEER_SQL = "WITH " + _MEDIANS + "," + _FILLED + r"""
SELECT *, """ + _DERIVE + r"""
FROM filled"""

IMPUTE_MEDIAN_SQL = "WITH " + _MEDIANS + r"""
SELECT l.uid, l.city, l.description, l.homeType,
       coalesce(CASE WHEN NOT isnan(l.latitude) THEN l.latitude END, med.latitude) AS latitude,
       coalesce(CASE WHEN NOT isnan(l.longitude) THEN l.longitude END, med.longitude) AS longitude,
       coalesce(l.garageSpaces::DOUBLE, med.garageSpaces) AS garageSpaces, l.hasSpa,
       coalesce(l.yearBuilt::DOUBLE, med.yearBuilt) AS yearBuilt,
       coalesce(l.numOfPatioAndPorchFeatures::DOUBLE, med.numOfPatioAndPorchFeatures)
         AS numOfPatioAndPorchFeatures,
       coalesce(CASE WHEN NOT isnan(l.lotSizeSqFt) THEN l.lotSizeSqFt END, med.lotSizeSqFt) AS lotSizeSqFt,
       coalesce(CASE WHEN NOT isnan(l.avgSchoolRating) THEN l.avgSchoolRating END, med.avgSchoolRating)
         AS avgSchoolRating,
       coalesce(l.MedianStudentsPerTeacher::DOUBLE, med.MedianStudentsPerTeacher) AS MedianStudentsPerTeacher,
       coalesce(CASE WHEN NOT isnan(l.numOfBathrooms) THEN l.numOfBathrooms END, med.numOfBathrooms)
         AS numOfBathrooms,
       coalesce(l.numOfBedrooms::DOUBLE, med.numOfBedrooms) AS numOfBedrooms, l.priceRange
FROM listings l CROSS JOIN med"""

IMPUTE_MODE_SQL = "WITH " + _MEDIANS + r"""
SELECT l.uid, coalesce(l.city, modes.city) AS city, l.description,
       coalesce(l.homeType, modes.homeType) AS homeType, l.latitude, l.longitude, l.garageSpaces,
       coalesce(l.hasSpa, modes.hasSpa) AS hasSpa, l.yearBuilt, l.numOfPatioAndPorchFeatures,
       l.lotSizeSqFt, l.avgSchoolRating, l.MedianStudentsPerTeacher, l.numOfBathrooms,
       l.numOfBedrooms, l.priceRange
FROM listings l CROSS JOIN modes"""

DERIVED_FEATURES_SQL = r"""
WITH v AS (
  SELECT uid, yearBuilt::DOUBLE AS yearBuilt,
         CASE WHEN NOT isnan(numOfBathrooms) THEN numOfBathrooms END AS numOfBathrooms,
         numOfBedrooms::DOUBLE AS numOfBedrooms,
         CASE WHEN NOT isnan(lotSizeSqFt) THEN lotSizeSqFt END AS lotSizeSqFt
  FROM listings
)
SELECT uid, """ + _DERIVE + r"""
FROM v"""

PROPERTY_AGE_SQL = r"""SELECT uid, 2024 - yearBuilt AS property_age FROM listings"""
