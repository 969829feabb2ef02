"""Property-listing analytics on Spark.

Profiles and cleans listing tables, derives and encodes model features, trains and
tunes a five-band price classifier with MLlib, validates and scores requests in bulk,
reports model quality, and relates the wording of descriptions to price.

Every job is a function from DataFrames to a DataFrame; the callables in
``lotline.queries`` bind them to Parquet tables in one data folder.
"""

__all__ = ["schema", "session"]
