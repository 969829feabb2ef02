"""Description features with word tables joined instead of inlined.

Used when a word table is too large to inline into the plan. Features depend only
on the text, so they are computed once per distinct description: tokens are
exploded with their positions, joined to the stop words, base forms and lexicon,
and gathered back into per-text arrays (a text's tokens are bounded by its
length). The per-text results are joined back to the rows by text; a description
shared by many rows is one key there, which adaptive execution splits if skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import text as tx

_KEY = "_text_key"


def _ordered(values_col: str) -> F.Column:
    return F.transform(F.sort_array(F.collect_list(F.struct("pos", values_col))), lambda s: s[values_col])


def text_arrays(df: DataFrame, tables: tx.WordTables, text_col: str = "description",
                scores: bool = True) -> DataFrame:
    """One row per distinct text: ``_text_key``, ``_tokens``, ``_lemmas`` and ``_scores``."""
    texts = df.select(F.coalesce(F.col(text_col), F.lit("")).alias(_KEY)).distinct()
    toks = texts.withColumn("_tokens", tx.tokens(F.col(_KEY)))
    exploded = toks.select(_KEY, "_tokens", F.posexplode("_tokens").alias("pos", "tok"))

    stops = tables.stop_words.select(F.col("word").alias("tok")).distinct()
    kept = exploded.where(F.length("tok") > 2).join(stops, "tok", "left_anti")
    if tables.word_forms is not None:
        forms = tables.word_forms.select(F.col("form").alias("tok"), F.col("lemma"))
        kept = kept.join(forms, "tok", "left").withColumn("lemma", F.coalesce("lemma", "tok"))
    else:
        kept = kept.withColumn("lemma", F.col("tok"))
    lemmas = kept.groupBy(_KEY).agg(_ordered("lemma").alias("_lemmas"))
    out = toks.join(lemmas, _KEY, "left").withColumn(
        "_lemmas", F.coalesce(F.col("_lemmas"), F.array().cast("array<string>")))

    if scores:
        lex = tables.lexicon
        polar = lex.where(F.col("polarity").isNotNull() & ~F.isnan("polarity")) \
            .select(F.col("word").alias("tok"), "polarity")
        boost = lex.where(F.col("intensity").isNotNull() & ~F.isnan("intensity")) \
            .select(F.col("word").alias("prev1"), "intensity")
        with_prev = exploded.select(_KEY, "pos", "tok", F.get("_tokens", F.col("pos") - 1).alias("prev1"),
                                    F.get("_tokens", F.col("pos") - 2).alias("prev2"))
        scored = with_prev.join(polar, "tok").join(boost, "prev1", "left")
        negated = F.col("prev1").isin(tx.NEGATIONS) | F.col("prev2").isin(tx.NEGATIONS)
        value = (F.col("polarity") * F.coalesce(F.col("intensity"), F.lit(1.0))
                 * F.when(negated, F.lit(tx.NEGATION_FACTOR)).otherwise(F.lit(1.0)))
        scored = scored.withColumn("score", F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))
        per_text = scored.groupBy(_KEY).agg(_ordered("score").alias("_scores"))
        out = out.join(per_text, _KEY, "left").withColumn(
            "_scores", F.coalesce(F.col("_scores"), F.array().cast("array<double>")))
    return out


def with_text_arrays(df: DataFrame, tables: tx.WordTables, text_col: str = "description",
                     scores: bool = True) -> DataFrame:
    """``df`` with the per-text arrays joined on by text."""
    arrays = text_arrays(df, tables, text_col, scores)
    keyed = df.withColumn(_KEY, F.coalesce(F.col(text_col), F.lit("")))
    return keyed.join(arrays, _KEY, "left").drop(_KEY)
