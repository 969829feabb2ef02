"""Description features and how they relate to the price band.

The seven features of a description are its length, lexicon sentiment, counts of
luxury, condition and amenity keywords among its lemmas, distinct lemmas, and
exclamation marks. They are computed in one narrow projection over the listings;
the relations to price are single aggregations over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import text as tx
from lotline.functions.stats import pairs, pearson
from lotline.schema import LABEL, PRICE_BANDS, TEXT
from lotline.sources.tables import spread

FEATURES = [
    "description_length", "sentiment", "luxury_keyword_count", "condition_keyword_count",
    "amenity_keyword_count", "unique_word_count", "exclamation_count",
]
WORDING_FEATURES = [
    "luxury_keyword_count", "condition_keyword_count", "amenity_keyword_count",
    "description_length", "unique_word_count", "exclamation_count",
]

_TOKENS = "_tokens"
_LEMMAS = "_lemmas"
_SCORES = "_scores"


def price_numeric(label: Column) -> Column:
    """Band to its order 1..5 by exact string; anything else gives null."""
    mapping = F.create_map(*[x for i, band in enumerate(PRICE_BANDS)
                             for x in (F.lit(band), F.lit(i + 1))])
    return F.try_element_at(mapping, label).cast("int")


def with_tokens(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    return df.withColumn(_TOKENS, tx.tokens(F.col(text_col)))


def with_lemmas(df: DataFrame, resources: tx.WordResources, scores: bool = False) -> DataFrame:
    """Adds the lemma array (and the sentiment score array when asked); expects the
    token array from ``with_tokens``."""
    kept = tx.kept_tokens(F.col(_TOKENS), resources.stop_words)
    out = df.withColumn(_LEMMAS, tx.lemmatized(kept, resources.forms))
    if scores:
        out = out.withColumn(_SCORES, tx.sentiment_scores(F.col(_TOKENS), resources))
    return out


def feature_columns(resources: tx.WordResources, text_col: str = TEXT,
                    names=FEATURES) -> dict[str, Column]:
    """Feature expressions over a frame holding the token and lemma arrays."""
    text, lemmas = F.col(text_col), F.col(_LEMMAS)
    exprs = {
        "description_length": tx.description_length(text),
        "sentiment": tx.mean_score(F.col(_SCORES)),
        "luxury_keyword_count": tx.keyword_count(lemmas, tx.LUXURY_WORDS),
        "condition_keyword_count": tx.keyword_count(lemmas, tx.CONDITION_WORDS),
        "amenity_keyword_count": tx.keyword_count(lemmas, tx.AMENITY_WORDS),
        "unique_word_count": tx.unique_word_count(lemmas),
        "exclamation_count": tx.exclamation_count(text),
    }
    return {name: exprs[name] for name in names}


def _staged(df: DataFrame, resources, text_col: str, scores: bool) -> DataFrame:
    """``df`` with token, lemma (and score) arrays, inline or by joining word tables."""
    if isinstance(resources, tx.WordTables):
        from lotline.operators.text_lookup import with_text_arrays

        return with_text_arrays(df, resources, text_col, scores)
    return with_lemmas(with_tokens(spread(df), text_col), resources, scores=scores)


def add_text_features(df: DataFrame, resources, text_col: str = TEXT,
                      names=FEATURES) -> DataFrame:
    """All columns of ``df`` followed by the requested features (one row per input row).

    ``resources`` is a ``WordResources`` (inlined literals, no shuffle) or a
    ``WordTables`` (joined, for large dictionaries)."""
    staged = _staged(df, resources, text_col, "sentiment" in names)
    cols = feature_columns(resources, text_col, names)
    return staged.select(*[F.col(c) for c in df.columns], *[e.alias(n) for n, e in cols.items()])


def token_lists(listings: DataFrame) -> DataFrame:
    return spread(listings.select("uid", TEXT)).select("uid", tx.tokens(F.col(TEXT)).alias("tokens"))


def filtered_tokens(listings: DataFrame, resources) -> DataFrame:
    if isinstance(resources, tx.WordTables):
        no_forms = tx.WordTables(resources.stop_words, None, None)
        staged = _staged(listings.select("uid", TEXT), no_forms, TEXT, False)
        return staged.select("uid", F.col(_LEMMAS).alias("tokens"))
    toks = with_tokens(spread(listings.select("uid", TEXT)))
    return toks.select("uid", tx.kept_tokens(F.col(_TOKENS), resources.stop_words).alias("tokens"))


def lemma_lists(listings: DataFrame, resources) -> DataFrame:
    staged = _staged(listings.select("uid", TEXT), resources, TEXT, False)
    return staged.select("uid", F.col(_LEMMAS).alias("lemmas"))


def single_feature(listings: DataFrame, resources: tx.WordResources, name: str) -> DataFrame:
    """``uid`` and one feature, one row per listing row."""
    return add_text_features(listings.select("uid", TEXT), resources, names=[name]).select("uid", name)


def text_features(listings: DataFrame, resources: tx.WordResources) -> DataFrame:
    return add_text_features(listings.select("uid", TEXT), resources).select("uid", *FEATURES)


def attach_features(listings: DataFrame, resources: tx.WordResources) -> DataFrame:
    """Every listing column, the seven features of that same row, then ``price_numeric``.

    Features are computed in the same projection as the row they describe, so rows
    and features can never be misaligned and no join is needed."""
    enriched = add_text_features(listings, resources)
    return enriched.withColumn("price_numeric", price_numeric(F.col(LABEL)))


def class_feature_means(attached: DataFrame, features=FEATURES) -> DataFrame:
    """Mean of each feature per non-null price band (exact strings)."""
    return (attached.where(F.col(LABEL).isNotNull())
            .groupBy(F.col(LABEL).alias("price_range"))
            .agg(*[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in features]))


def correlations(attached: DataFrame, features=FEATURES, with_pairs: bool = False) -> DataFrame:
    """Pearson r of each feature with ``price_numeric``; undefined ones are left out.

    One aggregation computes every coefficient in a single pass; the per-feature rows
    are then unpivoted from that one-row result."""
    y = F.col("price_numeric").cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs.append(pearson(y, x).alias(f"r_{f}"))
        aggs.append(pairs(y, x).alias(f"n_{f}"))
    stats = attached.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"r_{f}").alias("correlation"),
                 F.col(f"n_{f}").alias("pairs"))
        for f in features]))
    out = stats.select(rows.alias("row")).select("row.*").where(F.col("correlation").isNotNull())
    cols = ["feature", "correlation"] + (["pairs"] if with_pairs else [])
    return out.select(*cols).orderBy(F.desc("correlation"), "feature")


def word_correlations(listings: DataFrame, resources) -> DataFrame:
    """How the presence of each word goes with the price band: (word, listings, mean_price, correlation).

    Words are lemmas; how often a row uses one doesn't matter. For a yes-or-no value,
    Pearson's r follows from the number of rows with the word and the sum of their bands,
    so one aggregation by word covers any vocabulary. Words that all rows use, and tables
    of a single band, have no correlation and give no row."""
    rows = listings.select(price_numeric(F.col(LABEL)).cast("long").alias("price"), TEXT).where(F.col("price").isNotNull())
    n, total, squares = rows.agg(F.count("*"), F.sum("price"), F.sum(F.col("price") * F.col("price"))).first()
    words = _staged(rows, resources, TEXT, False).select("price", F.explode(F.array_distinct(_LEMMAS)).alias("word"))
    used, price = F.col("listings"), F.col("price")
    spread_of_price = float(n * squares - total * total) if n else 0.0
    r = (n * price - used * (total or 0)) / F.sqrt(used.cast("double") * (n - used) * spread_of_price)
    return (words.groupBy("word").agg(F.count("*").alias("listings"), F.sum("price").alias("price"))
            .where((used < n) & F.lit(spread_of_price > 0))
            .select("word", "listings", (price / used).alias("mean_price"), (F.round(r, 6) + 0.0).alias("correlation")))


def wording_by_price_range(listings: DataFrame, resources: tx.WordResources) -> DataFrame:
    """Per band: listings and the mean of six wording features (no sentiment needed)."""
    labelled = listings.where(F.col(LABEL).isin(PRICE_BANDS)).select(LABEL, TEXT)
    feats = add_text_features(labelled, resources, names=WORDING_FEATURES)
    return (feats.groupBy(F.col(LABEL).alias("price_range"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in WORDING_FEATURES]))
