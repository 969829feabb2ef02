"""Validation of scoring requests and listing rows, with the error as data.

Rules are an ordered CASE chain, so the first failing rule is the error and one
bad record never fails a batch. Requests are deduplicated by id first: replays
of a request are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.stats import nan_to_null
from lotline.operators.encode import ScalerStats
from lotline.schema import REFERENCE_YEAR, REQUIRED_FEATURES
from lotline.sources import requests as rq
from lotline.sources.tables import spread

MISSING_PREFIX = "Missing required features: "
PREDICTION_ERROR_PREFIX = "Prediction error: "
MODEL_NOT_LOADED = "Model not loaded. Please check model file."

# The range rules, in evaluation order: (feature, low, high, error text). A None
# bound is open; "yearBuilt" must also be written as an integer.
RANGE_RULES = [
    ("latitude", -90.0, 90.0, "Invalid latitude: must be between -90 and 90"),
    ("longitude", -180.0, 180.0, "Invalid longitude: must be between -180 and 180"),
    ("yearBuilt", 1800.0, 2024.0, "Invalid yearBuilt: must be between 1800 and 2024"),
    ("numOfBedrooms", 0.0, None, "Invalid numOfBedrooms: must be non-negative"),
    ("numOfBathrooms", 0.0, None, "Invalid numOfBathrooms: must be non-negative"),
    ("lotSizeSqFt", 0.0, None, "Invalid lotSizeSqFt: must be non-negative"),
    ("avgSchoolRating", 0.0, 10.0, "Invalid avgSchoolRating: must be between 0 and 10"),
]
INTEGER_ONLY = {"yearBuilt"}

# Features without a rule that the model still needs as numbers.
UNCHECKED_NUMERIC = ["garageSpaces", "numOfPatioAndPorchFeatures", "MedianStudentsPerTeacher"]


def _in_range(x: Column, lo, hi) -> Column:
    """Inside the bounds; null and NaN are outside."""
    ok = x.isNotNull() & ~F.isnan(x)
    if lo is not None:
        ok = ok & (x >= F.lit(lo))
    if hi is not None:
        ok = ok & (x <= F.lit(hi))
    return F.coalesce(ok, F.lit(False))


def _first_failure(checks) -> Column:
    """The error of the first failing (ok, error) pair, else null."""
    out = F.lit(None).cast("string")
    for ok, error in reversed(checks):
        out = F.when(~ok, F.lit(error)).otherwise(out)
    return out


def python_list_text(items: Column) -> Column:
    """An array of strings as Python list text, e.g. ['city', 'hasSpa']."""
    quoted = F.transform(items, lambda k: F.concat(F.lit("'"), k, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def request_error(missing: Column) -> Column:
    """Missing keys first, then the range rules, where only JSON numbers pass.

    Expects the columns of ``requests.parse_bodies``."""
    checks = []
    for key, lo, hi, error in RANGE_RULES:
        ok = rq.is_number(key)
        if key in INTEGER_ONLY:
            ok = F.col(f"_type_{key}") == "integer"
        checks.append((F.coalesce(ok, F.lit(False)) & _in_range(rq.number(key), lo, hi), error))
    return F.when(F.size(missing) > 0, F.concat(F.lit(MISSING_PREFIX), python_list_text(missing))) \
        .otherwise(_first_failure(checks))


def request_prediction_error(error: Column) -> Column:
    """For requests that passed the rules: unusable unchecked features."""
    unusable = F.lit(False)
    for key in UNCHECKED_NUMERIC:
        unusable = unusable | ~F.coalesce(rq.is_number(key), F.lit(False))
    spa_ok = F.coalesce(rq.is_number("hasSpa") | (F.col("_type_hasSpa") == "boolean"), F.lit(False))
    unusable = unusable | ~spa_ok
    return F.when(error.isNull() & unusable,
                  F.lit(PREDICTION_ERROR_PREFIX + "a model input is null or not a number"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; replays are identical copies (partial aggregation
    collapses a heavily replayed id before the shuffle). The result is spread over
    all cores for the JSON work that follows."""
    return spread(requests.dropDuplicates(["request_id"]))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``body_ok``, ``missing`` and ``error`` (null when valid)."""
    parsed = rq.parse_bodies(distinct_requests(requests))
    parsed = parsed.withColumn("missing", rq.missing_keys())
    return parsed.withColumn("error", request_error(F.col("missing")))


def required_fields(requests: DataFrame) -> DataFrame:
    return rq.parse_bodies(distinct_requests(requests)).select(
        "request_id", rq.missing_keys().alias("missing"))


def validate_rules(requests: DataFrame) -> DataFrame:
    return checked_requests(requests).select(
        "request_id", F.col("error").isNull().alias("valid"), "error")


def split_valid(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected requests as two outputs (rejected keep their error).

    The checked rows are written to the checkpoint folder first, so that bodies are parsed once for both."""
    checked = validate_rules(requests).checkpoint()
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))


def request_intake(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid requests as typed columns with the derived numbers, and rejected ones with body and error.

    Values of another JSON type than their column's are null; nothing is imputed. The
    checked rows are written to the checkpoint folder first, so that bodies are parsed once for both."""
    typed = {"city": rq.text("city"), "homeType": rq.text("homeType"), "hasSpa": rq.spa_value()}
    checked = checked_requests(requests).select(
        "request_id", "batch_id", "position", *[typed.get(k, rq.number(k)).alias(k) for k in REQUIRED_FEATURES],
        "body", "error").checkpoint()
    valid = checked.where(F.col("error").isNull()).drop("body", "error")
    valid = valid.withColumns({
        "property_age": F.lit(REFERENCE_YEAR) - F.col("yearBuilt"),
        "total_rooms": F.col("numOfBathrooms") + F.col("numOfBedrooms"),
        "bath_bed_ratio": F.col("numOfBathrooms") / (F.col("numOfBedrooms") + 1),
        "lot_per_room": F.col("lotSizeSqFt") / (F.col("numOfBathrooms") + F.col("numOfBedrooms") + 1)})
    return valid, checked.where(F.col("error").isNotNull()).select("request_id", "body", "error")


def validation_error_counts(requests: DataFrame) -> DataFrame:
    return validate_rules(requests).groupBy("error").agg(F.count(F.lit(1)).alias("requests"))


def request_parse(requests: DataFrame) -> DataFrame:
    parsed = rq.parse_bodies(distinct_requests(requests))
    return parsed.select("request_id", "body_ok", F.inline(rq.field_rows())) \
        .select("request_id", "feature", "present", "json_type", "value_text", "body_ok")


def request_field_types(requests: DataFrame) -> DataFrame:
    parsed = rq.parse_bodies(distinct_requests(requests))
    kinds = F.array(*[F.struct(F.lit(k).alias("feature"),
                               F.coalesce(F.col(f"_type_{k}"), F.lit("absent")).alias("json_type"))
                      for k in REQUIRED_FEATURES])
    rows = parsed.select(F.inline(kinds))
    return rows.groupBy("feature", "json_type").agg(F.count(F.lit(1)).alias("requests"))


def spa_flag(requests: DataFrame) -> DataFrame:
    parsed = rq.parse_bodies(distinct_requests(requests), keys=["hasSpa"])
    return parsed.select("request_id", rq.spa_value("hasSpa").alias("spa"))


def requests_by_batch(requests: DataFrame) -> DataFrame:
    """Per batch: distinct requests, valid ones, position range, first sent, last received."""
    checked = checked_requests(requests)
    return checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNull()).alias("valid_requests"),
        F.min("position").alias("first_position"), F.max("position").alias("last_position"),
        F.min("sent_at").alias("first_sent"), F.max("received_at").alias("last_received"))


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests per full UTC hour in which they were sent: all, rejected ones, and
    those that arrived when the hour was over."""
    seconds = F.unix_timestamp("sent_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    checked = checked_requests(requests).withColumn("hour_start", hour)
    return checked.groupBy("hour_start").agg(
        F.count("*").alias("requests"), F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.count_if(F.col("received_at") >= F.col("hour_start") + F.expr("interval 1 hour")).alias("late"))


def listing_failures(listings: DataFrame) -> DataFrame:
    """``uid`` and error of every listing row that can't be scored, whatever the model."""
    error = F.coalesce(listing_error(listings), listing_prediction_error())
    return listings.select("uid", error.alias("error")).where(F.col("error").isNotNull())


def request_drift(requests: DataFrame, listings: ScalerStats) -> DataFrame:
    """How far valid requests have moved from the listings, in the listings' standard deviations.

    One row for each feature of the fitted statistics: (feature, requests, request_mean,
    listing_mean, shift). Requests without a value don't count; without any, the mean and
    the shift are null."""
    valid, _ = request_intake(requests)
    found = valid.agg(*[F.struct(F.count(c).alias("requests"), F.avg(c).alias("request_mean")).alias(c) for c in listings.features])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.requests").alias("requests"),
                              F.col(f"{c}.request_mean").alias("request_mean"), F.lit(mean).cast("double").alias("listing_mean"),
                              F.lit(scale).alias("scale"))
                     for c, mean, scale in zip(listings.features, listings.means, listings.scales)])
    return found.select(F.inline(rows)).select(
        "feature", "requests", "request_mean", "listing_mean",
        ((F.col("request_mean") - F.col("listing_mean")) / F.col("scale")).alias("shift"))


def listing_error(df: DataFrame) -> Column:
    """First failing range rule of a typed listing row; null and NaN always fail."""
    checks = [(_in_range(nan_to_null(F.col(key).cast("double")), lo, hi), error)
              for key, lo, hi, error in RANGE_RULES]
    return _first_failure(checks)


def listing_prediction_error() -> Column:
    """Typed rows that pass the rules but lack a model input the rules do not check."""
    missing = F.lit(False)
    for key in UNCHECKED_NUMERIC + ["hasSpa"]:
        missing = missing | nan_to_null(F.col(key).cast("double")).isNull()
    return F.when(missing, F.lit(PREDICTION_ERROR_PREFIX + "a model input is null"))

