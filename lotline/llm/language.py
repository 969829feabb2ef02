"""Language identification: naive Bayes over hashed character n-grams.

Letters are lower-cased, everything between them counts as one space, and runs of one
to three characters are hashed into buckets. The model is one matrix of log
probabilities, sent to every task; a batch of texts is scored with lookups and sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lotline.llm.hashed_words import raw_bytes, text_slices

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
#: Training texts for each language, chosen by the hash of their id.
TEXTS_PER_LANGUAGE = 4000
#: More labels than this are no languages; the matrix is 128 KB for each.
MAX_LANGUAGES = 1000
#: Text worked on at a time; the arrays made for it take about 50 times the room.
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """languages[i] has the log probabilities log_probs[i] (of each bucket, then 0) and log prior priors[i]."""

    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower case of each letter's code point; 0 for what is no letter."""
    lower = ((c, chr(c)) for c in range(0x110000))
    return np.fromiter((ord(x.lower()[0]) if x.isalpha() else 0 for _, x in lower), np.uint32, 0x110000)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket numbers, one row for each n-gram length; where each text's letters start; their number in each text.

    N-grams that reach into the next text have bucket BUCKETS.
    """
    data, offsets = raw_bytes(texts)
    points = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = first_bytes[offsets]
    keep = points != 0
    letters = np.diff(np.concatenate([[0], np.cumsum(keep)])[bounds])
    keep[:-1] |= points[1:] != 0  # one space before each word
    kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
    points = points[keep].astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(kept))
    out, h = np.full((len(NGRAMS), len(points)), BUCKETS, np.int32), np.zeros(len(points), np.uint64)
    for i, n in enumerate(NGRAMS):
        m = max(0, len(points) - n + 1)
        h = (h[:m] + points[n - 1: n - 1 + m] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        bucket = (h >> np.uint64(49)).astype(np.int32)
        bucket[text[:m] != text[n - 1: n - 1 + m]] = BUCKETS
        out[i, :m] = bucket
    return out, kept, letters


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for a, b in text_slices(batch.column(1), limit=SLICE_BYTES):
            grams, bounds, _ = _grams(batch.column(1)[a:b])
            for i, language in enumerate(batch.column(0)[a:b].to_pylist()):
                total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                total += np.bincount(grams[:, bounds[i]: bounds[i + 1]].ravel(), minlength=BUCKETS + 1)
    if totals:
        yield pa.record_batch({"language": list(totals), "counts": pa.array([x.tobytes() for x in totals.values()])})


def fit_language_model(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                       texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows that have a text and a language; all their languages are learned.

    At most about ``texts_per_language`` texts of a language are read, those whose id
    has the smallest hash. The priors come from all labelled rows.
    """
    labelled = df.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("language"),
                         F.col(text_col).cast("string").alias("text")).filter("language is not null and text is not null")
    sizes = {r.language: r.n for r in labelled.groupBy("language").agg(F.count("*").alias("n"))
             .limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1), np.float32), np.zeros(0))
    share: Column = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("language") == language, min(1.0, texts_per_language / sizes[language])).otherwise(share)
    chosen = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("language", "text")
    parts = ceil(sum(min(texts_per_language, n) for n in sizes.values()) / 2000)
    counts = np.ones((len(languages), BUCKETS + 1))
    for row in chosen.repartition(parts).mapInArrow(_counts, "language string, counts binary").toLocalIterator():
        counts[languages.index(row.language)] += np.frombuffer(row.counts, np.int64)
    counts[:, BUCKETS] = 0
    log_probs = np.log(np.maximum(counts, 1e-9)) - np.log(counts.sum(axis=1, keepdims=True))
    log_probs[:, BUCKETS] = 0
    priors = np.log([sizes[x] for x in languages])
    return LanguageModel(languages, log_probs.astype(np.float32), priors - np.log(sum(sizes.values())))


def identify_language(df: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """The most probable language of each text: (id_col, lang_pred, score), then the columns in ``carry``.

    ``score`` is the language's posterior probability. A text without a letter, and a
    null one, is ``und`` with score 0; so is every text if the model knows no language.
    Each row is judged by itself, whatever its id; columns not in ``carry`` are ignored.
    """
    carry = [c for c in carry if c not in (id_col, "lang_pred", "score")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for a, b in text_slices(batch.column(1), limit=SLICE_BYTES):
                best, chance = np.full(b - a, len(names) - 1), np.zeros(b - a)
                grams, bounds, letters = _grams(batch.column(1)[a:b])
                some = np.flatnonzero(letters)
                if len(some) and model.languages:
                    logs = np.array([sum(np.add.reduceat(row[g], bounds[some], dtype=np.float64) for g in grams) + prior
                                     for row, prior in zip(model.log_probs, model.priors, strict=True)])
                    best[some] = logs.argmax(axis=0)
                    chance[some] = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
                judged = [batch.column(0)[a:b], pa.array(names[best], pa.string()), pa.array(chance)]
                yield pa.record_batch([*judged, *(c[a:b] for c in batch.columns[2:])], names=kinds.names)

    kinds = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("lang_pred", StringType()),
                        StructField("score", DoubleType()), *(df.schema[c] for c in carry)])
    columns = df.select(id_col, F.col(text_col).cast("string"), *carry)
    return columns.toDF(*(f"c{i}" for i in range(len(carry) + 2))).mapInArrow(score, kinds)
