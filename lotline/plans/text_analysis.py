"""The whole text job: features for every listing, relation to price, band means, export.

Features are computed once, persisted, and reused by the correlation, the band
summary and the CSV export; persisted data is written out (a checkpoint in the
shared folder) so that losing an executor does not recompute the text work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotline.functions.text import WordResources
from lotline.operators import text_features as tf
from lotline.operators.sampling import sample_n
from lotline.session import shared_dir
from lotline.sources.csv_io import read_csv, write_csv
from pyspark.sql import types as T

from lotline.schema import LISTINGS

EXPORT_SCHEMA = T.StructType(LISTINGS.fields + [
    T.StructField("description_length", T.IntegerType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("luxury_keyword_count", T.IntegerType()),
    T.StructField("condition_keyword_count", T.IntegerType()),
    T.StructField("amenity_keyword_count", T.IntegerType()),
    T.StructField("unique_word_count", T.IntegerType()),
    T.StructField("exclamation_count", T.IntegerType()),
    T.StructField("price_numeric", T.IntegerType()),
])


@dataclass
class TextAnalysis:
    correlations: DataFrame
    band_means: DataFrame
    export_path: str | None


def analyse_text(listings: DataFrame, resources: WordResources, export_path: str | None = None,
                 sample_size: int | None = None) -> TextAnalysis:
    """Run the text job over all listing rows (or a seeded sample of ``sample_size``)."""
    rows = listings if sample_size is None else sample_n(listings, sample_size)
    shared_dir(listings.sparkSession)  # checkpoints go to the shared folder
    attached = tf.attach_features(rows, resources).checkpoint()
    if export_path is not None:
        write_csv(attached, export_path)
    return TextAnalysis(tf.correlations(attached), tf.class_feature_means(attached), export_path)


def export_round_trip(listings: DataFrame, resources: WordResources, path: str) -> DataFrame:
    """Write the enriched table as CSV and read it back with the listing CSV rules."""
    write_csv(tf.attach_features(listings, resources), path)
    return read_csv(listings.sparkSession, path, EXPORT_SCHEMA)


__all__ = ["analyse_text", "export_round_trip"]
