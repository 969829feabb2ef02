"""Schemas and column roles of the listing tables, with the workload's fixed values."""

from __future__ import annotations

from pyspark.sql import types as T

# Price bands, lowest to highest; their string order is also their price order.
PRICE_BANDS = ["0-250000", "250000-350000", "350000-450000", "450000-650000", "650000+"]

# Reference year for property age: fixed, never the clock.
REFERENCE_YEAR = 2024

LABEL = "priceRange"
KEY = "uid"
TEXT = "description"

# Numeric columns filled with their median, and columns filled with their mode.
MEDIAN_COLUMNS = [
    "lotSizeSqFt", "avgSchoolRating", "MedianStudentsPerTeacher", "numOfBathrooms",
    "numOfBedrooms", "yearBuilt", "garageSpaces", "numOfPatioAndPorchFeatures",
    "latitude", "longitude",
]
MODE_COLUMNS = ["city", "homeType", "hasSpa"]

DERIVED_COLUMNS = ["property_age", "total_rooms", "bath_bed_ratio", "lot_per_room"]

# The 15 numeric model inputs, in vector order, then the two categorical ones.
NUMERIC_FEATURES = [
    "latitude", "longitude", "garageSpaces", "hasSpa", "yearBuilt",
    "numOfPatioAndPorchFeatures", "lotSizeSqFt", "avgSchoolRating",
    "MedianStudentsPerTeacher", "numOfBathrooms", "numOfBedrooms",
    "property_age", "total_rooms", "bath_bed_ratio", "lot_per_room",
]
CATEGORICAL_FEATURES = ["city", "homeType"]

# Keys every scoring request must carry, in the order they are reported when missing.
REQUIRED_FEATURES = [
    "city", "homeType", "latitude", "longitude", "garageSpaces", "hasSpa", "yearBuilt",
    "numOfPatioAndPorchFeatures", "lotSizeSqFt", "avgSchoolRating",
    "MedianStudentsPerTeacher", "numOfBathrooms", "numOfBedrooms",
]

LISTINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("homeType", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("garageSpaces", T.IntegerType()),
    T.StructField("hasSpa", T.IntegerType()),
    T.StructField("yearBuilt", T.IntegerType()),
    T.StructField("numOfPatioAndPorchFeatures", T.IntegerType()),
    T.StructField("lotSizeSqFt", T.DoubleType()),
    T.StructField("avgSchoolRating", T.DoubleType()),
    T.StructField("MedianStudentsPerTeacher", T.IntegerType()),
    T.StructField("numOfBathrooms", T.DoubleType()),
    T.StructField("numOfBedrooms", T.IntegerType()),
    T.StructField("priceRange", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRICE_PREDICTIONS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("actual", T.StringType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

LISTING_REPLIES = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("reply", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])
WORD_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])
SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])

TABLES = {
    "listings": LISTINGS,
    "score_requests": SCORE_REQUESTS,
    "price_predictions": PRICE_PREDICTIONS,
    "listing_replies": LISTING_REPLIES,
    "stop_words": STOP_WORDS,
    "word_forms": WORD_FORMS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}
