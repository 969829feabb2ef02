"""Training-data jobs over a folder of Parquet tables, each a function of (spark, data_dir).

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import (
    collocations,
    contamination,
    language,
    licenses,
    line_runs,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    text_rules,
    vector_search,
    warc_bundles,
)
from lotline.llm.storage import fresh_folder, saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """The fold of an id: the same for every run and table."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the ids is never learned from and marked held_out."""
    statistics = saved(quality.document_statistics(_table(spark, data_dir, "documents")), "statistics")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_model(statistics.join(labels.filter(_fold("doc_id", 4) != 2), "doc_id"))
    return quality.score_quality(statistics, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the ids is never learned from and marked held_out."""
    documents = _table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(_fold("doc_id", 5) != 0))
    return language.identify_language(documents, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or in large part, even with their sentences moved."""
    return contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the text without them."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier one."""
    return line_runs.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def text_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether it passes the quality rules."""
    return text_rules.judge_texts(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC records and list what the archives hold."""
    index = warc_bundles.write_archives(_table(spark, data_dir, "pages"), fresh_folder(spark, "archives"))
    return warc_bundles.read_records(index, payloads=False).drop("payload").withColumnRenamed("id", "page_id")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar embeddings for every twentieth one, by exact inner product."""
    return vector_search.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest word collocations of each language."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
