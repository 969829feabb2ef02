"""DuckDB statements of request parsing and validation, used to test the Spark operators.

DuckDB reads the JSON bodies with its own parser, so these restate the rules
independently of Spark's VARIANT type."""

_KEYS = ["city", "homeType", "latitude", "longitude", "garageSpaces", "hasSpa", "yearBuilt",
         "numOfPatioAndPorchFeatures", "lotSizeSqFt", "avgSchoolRating",
         "MedianStudentsPerTeacher", "numOfBathrooms", "numOfBedrooms"]

_TYPE_OF = ", ".join(f"json_type(b, '$.{k}') AS t_{k}" for k in _KEYS)

_PARSED = r"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
p AS (
  SELECT *, trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed FROM d
), n AS (  -- DuckDB accepts bare NaN and Infinity, which JSON does not have
  SELECT *, regexp_replace(trimmed, '"([^"\\]|\\.)*"', '', 'g') AS bare FROM p
), q AS (
  SELECT *, CASE WHEN json_valid(trimmed) AND json_type(trimmed) = 'OBJECT'
                  AND NOT regexp_matches(bare, '(?i)nan|inf') THEN trimmed END AS b FROM n
), t AS (
  SELECT *, """ + _TYPE_OF + r""" FROM q
), m AS (
  SELECT *, list_filter([""" + ", ".join(f"CASE WHEN t_{k} IS NULL THEN '{k}' END" for k in _KEYS) + r"""],
                        lambda x: x IS NOT NULL) AS missing
  FROM t
)"""


def _num_ok(k, lo, hi, integer=False):
    types = "('BIGINT', 'UBIGINT')" if integer else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    cond = f"t_{k} IN {types}"
    if lo is not None:
        cond += f" AND json_extract(b, '$.{k}')::DOUBLE >= {lo}"
    if hi is not None:
        cond += f" AND json_extract(b, '$.{k}')::DOUBLE <= {hi}"
    return f"coalesce({cond}, false)"


_ERROR = (
    "CASE WHEN len(missing) > 0 THEN 'Missing required features: [' || "
    "array_to_string(list_transform(missing, lambda x: '''' || x || ''''), ', ') || ']' "
    f"WHEN NOT {_num_ok('latitude', -90, 90)} THEN 'Invalid latitude: must be between -90 and 90' "
    f"WHEN NOT {_num_ok('longitude', -180, 180)} THEN 'Invalid longitude: must be between -180 and 180' "
    f"WHEN NOT {_num_ok('yearBuilt', 1800, 2024, True)} THEN 'Invalid yearBuilt: must be between 1800 and 2024' "
    f"WHEN NOT {_num_ok('numOfBedrooms', 0, None)} THEN 'Invalid numOfBedrooms: must be non-negative' "
    f"WHEN NOT {_num_ok('numOfBathrooms', 0, None)} THEN 'Invalid numOfBathrooms: must be non-negative' "
    f"WHEN NOT {_num_ok('lotSizeSqFt', 0, None)} THEN 'Invalid lotSizeSqFt: must be non-negative' "
    f"WHEN NOT {_num_ok('avgSchoolRating', 0, 10)} THEN 'Invalid avgSchoolRating: must be between 0 and 10' "
    "END"
)

_CHECKED = _PARSED + r""", v AS (SELECT *, """ + _ERROR + r""" AS error FROM m)"""

REQUIRED_FIELDS_SQL = _PARSED + r"""
SELECT request_id, missing FROM m"""

VALIDATE_RULES_SQL = _CHECKED + r"""
SELECT request_id, error IS NULL AS valid, error FROM v"""

VALIDATION_ERROR_COUNTS_SQL = _CHECKED + r"""
SELECT error, count(*) AS requests FROM v GROUP BY error"""

SCORING_REQUESTS_BY_BATCH_SQL = _CHECKED + r"""
SELECT batch_id, count(*) AS requests, count(*) FILTER (WHERE error IS NULL) AS valid_requests,
       min(position) AS first_position, max(position) AS last_position,
       min(sent_at) AS first_sent, max(received_at) AS last_received
FROM v GROUP BY batch_id"""

_JSON_KIND = (
    "CASE {t} WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' "
    "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END"
)

REQUEST_FIELD_TYPES_SQL = _PARSED + r""", long_form AS (
""" + "\nUNION ALL\n".join(
    f"SELECT request_id, '{k}' AS feature, coalesce({_JSON_KIND.format(t='t_' + k)}, 'absent') AS json_type FROM t"
    for k in _KEYS) + r"""
)
SELECT feature, json_type, count(*) AS requests FROM long_form GROUP BY feature, json_type"""

SPA_FLAG_SQL = _PARSED + r"""
SELECT request_id,
       CASE WHEN t_hasSpa = 'BOOLEAN' THEN CASE WHEN json_extract(b, '$.hasSpa')::BOOLEAN THEN 1 ELSE 0 END
            WHEN t_hasSpa IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(b, '$.hasSpa')::DOUBLE) AS INTEGER)
       END AS spa
FROM t"""
