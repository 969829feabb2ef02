"""Language-model ratings of descriptions: prompts, batch scoring, reply parsing.

A caller supplies the scorer: a function from a pandas Series of prompts to a
Series of raw reply texts. It runs inside ``mapInPandas`` on Arrow batches, one
failure never fails a batch (the row gets a null reply), and the replies are
written out before they are parsed, so later actions never call the scorer again.
Replies are parsed as JSON only; nothing in a reply is ever executed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.sources.requests import json_type, single_object
from lotline.sources.tables import spread

PROMPT_CHARS = 1000
SCORE_KEYS = ["sentiment", "luxury_score", "appeal"]
OUTPUT_COLUMNS = {"sentiment": "llm_sentiment", "luxury_score": "llm_luxury_score", "appeal": "llm_appeal"}

PROMPT_HEAD = """Task: score the property advert between the lines of dashes.
Answer in JSON, one object, nothing before or after it. Fields:
  sentiment     decimal, -1.0 for a negative tone up to 1.0 for a positive one
  luxury_score  whole number, 0 for plain up to 10 for lavish
  appeal        whole number, 0 if the advert would put buyers off up to 10 if it would draw them
----------
"""
PROMPT_TAIL = "\n----------"


def prompt(description: Column) -> Column:
    """The rating request around the first 1,000 characters of the description."""
    return F.concat(F.lit(PROMPT_HEAD), F.substring(description, 1, PROMPT_CHARS), F.lit(PROMPT_TAIL))


def prompts(listings: DataFrame) -> DataFrame:
    """``uid``, ``prompt`` for every listing row with a description."""
    return listings.where(F.col("description").isNotNull()) \
        .select("uid", prompt(F.col("description")).alias("prompt"))


Scorer = Callable[[pd.Series], pd.Series]


def _score_batches(scorer: Scorer):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            try:
                replies = pd.Series(scorer(pdf["prompt"]), index=pdf.index, dtype="object")
            except Exception:
                # One bad call must not fail the batch: retry row by row, isolating failures.
                replies = pd.Series([_one(scorer, p) for p in pdf["prompt"]], index=pdf.index, dtype="object")
            yield pd.DataFrame({"uid": pdf["uid"], "reply": replies})
    return run


def _one(scorer: Scorer, text: str):
    try:
        return scorer(pd.Series([text])).iloc[0]
    except Exception:
        return None


def score_descriptions(listings: DataFrame, scorer: Scorer) -> DataFrame:
    """Raw replies (``uid``, ``reply``) of the scorer for every described listing; stored copies are asked once."""
    return prompts(listings).distinct().mapInPandas(_score_batches(scorer), "uid long, reply string")


def _judged(replies: DataFrame) -> DataFrame:
    """Replies with their object ``_v`` and the reason why they have no scores (null if they have)."""
    text = F.btrim(F.col("reply"), F.lit(" \t\n\r\f\u000b"))
    staged = replies.withColumn("_v", single_object(text))
    numbers = F.lit(True)
    for k in SCORE_KEYS:
        kind = json_type(F.variant_get(F.col("_v"), f"$.{k}", "variant"))
        numbers = numbers & (kind.isNull() | kind.isin("integer", "decimal"))
    return staged.withColumn("reason", F.when(F.coalesce(text, F.lit("")) == "", "no reply")
                             .when(F.col("_v").isNull(), "not a JSON object").when(~numbers, "score is not a number"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """``uid`` and the three scores, one row per distinct uid (copies are identical).

    A good reply is, trimmed, exactly one JSON object whose score keys, where
    present, hold numbers; an absent key gives 0. Anything else gives three nulls."""
    cols = [F.when(F.col("reason").isNull(), F.coalesce(F.try_variant_get(F.col("_v"), f"$.{k}", "double"), F.lit(0.0)))
            .alias(OUTPUT_COLUMNS[k]) for k in SCORE_KEYS]
    return _judged(spread(replies.dropDuplicates(["uid"]))).select("uid", *cols)


def reply_failures(replies: DataFrame) -> DataFrame:
    """Replies without scores, one row per distinct uid: ``uid``, ``reason`` and the stored text."""
    return _judged(spread(replies.dropDuplicates(["uid"]))).where(F.col("reason").isNotNull()).select("uid", "reason", "reply")


def enrich(listings: DataFrame, scorer: Scorer, replies_path: str) -> DataFrame:
    """Score every description, persist the raw replies at ``replies_path`` (a new
    folder; an existing one is an error) and return them parsed. The scorer runs
    once per row per call."""
    score_descriptions(listings, scorer).write.parquet(replies_path)
    stored = listings.sparkSession.read.parquet(replies_path)
    return parse_replies(stored)


def texts_without_scores(listings: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct prompt texts (the first PROMPT_CHARS characters of a description) of which no
    listing has a reply with scores: (text, listings), with the number of their uids."""
    texts = listings.select("uid", F.substring("description", 1, PROMPT_CHARS).alias("text")).where(F.col("text") != "").distinct()
    scored = parse_replies(replies).where(F.col(OUTPUT_COLUMNS["appeal"]).isNotNull()).select("uid", F.lit(True).alias("scored"))
    return (texts.join(scored, "uid", "left").groupBy("text")
            .agg(F.count("*").alias("listings"), F.max("scored").alias("scored"))
            .where(F.col("scored").isNull()).select("text", "listings"))


def _ask_batches(scorer: Scorer):
    def ask(prompts_: pd.Series) -> list[tuple[str | None, str | None]]:
        """Reply and failure of each prompt; if a call for several fails, each is asked by itself."""
        try:
            return [(reply, None) for reply in scorer(prompts_)]
        except Exception as error:
            if len(prompts_) > 1:
                return [answer for i in range(len(prompts_)) for answer in ask(prompts_.iloc[i: i + 1])]
            return [(None, f"{type(error).__name__}: {error}")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = pd.DataFrame(ask(pdf["prompt"]), columns=["reply", "failure"], index=pdf.index, dtype="object")
            yield pd.concat([pdf[["text"]], answers], axis=1)
    return run


def ask_about(texts: DataFrame, scorer: Scorer, known: DataFrame | None) -> DataFrame:
    """Ask the scorer about each text that has no scores in ``known``, an earlier result of this
    function: (text, reply, failure). ``failure`` says why the call failed or why the reply
    gives no scores; it is null if there are some."""
    if known is not None:
        texts = texts.join(known.where(F.col("failure").isNull()).select("text"), "text", "left_anti")
    asked = texts.select("text", prompt(F.col("text")).alias("prompt"))
    replies = asked.mapInPandas(_ask_batches(scorer), "text string, reply string, failure string")
    return _judged(replies).select("text", "reply", F.coalesce("failure", "reason").alias("failure"))
