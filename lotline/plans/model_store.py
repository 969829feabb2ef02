"""The saved price model and its training reports, kept in the shared folder.

The training job writes the fitted ``PipelineModel`` and its reports (summary,
search trials, cross-validation scores, holdout predictions, importances) into a
fresh attempt folder under one folder per data source, then publishes it by
creating a marker file that names the attempt. Nothing existing is ever
overwritten: a crashed attempt is left as it was, and if two processes train at
once the first to publish wins. Scoring jobs load the published model; when there
is none they run the training job once.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotline.plans import train as tr
from lotline.session import shared_dir
from lotline.sources.tables import table_path

LOG = logging.getLogger("lotline")
_LOCK = threading.Lock()
_LOADED: dict[str, tuple[PipelineModel, str]] = {}

TRIALS_SCHEMA = ("trial int, n_estimators int, max_depth int, min_samples_leaf int, "
                 "min_samples_split int, bootstrap boolean, mean_accuracy double, "
                 "std_accuracy double, rank int")


def model_home(spark: SparkSession, data_dir: str) -> str:
    """Folder for the model trained on ``data_dir`` (one for each state of its files)."""
    table, fs = _fs(spark, table_path(data_dir, "listings"))
    files = [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(table)]
    key = hashlib.sha1(repr([files, tr.SEARCH_FOLDS, tr.SCORE_FOLDS, tr.SEARCH_GRID]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/lotline/price-model-{key}"


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Preprocessing and forest together in one folder. An existing folder is an
    error unless ``overwrite`` is set (for folders the caller made itself)."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> tuple[PipelineModel | None, str | None]:
    """The model, or None with the failure recorded instead of raised."""
    try:
        return PipelineModel.load(path), None
    except Exception as exc:  # the failure is reported to the caller as data
        return None, f"{type(exc).__name__}: {exc}".splitlines()[0]


def write_reports(spark: SparkSession, attempt: str, result) -> None:
    trials = [(t["trial"], t["setting"].n_estimators, t["setting"].max_depth, t["setting"].min_samples_leaf,
               t["setting"].min_samples_split, t["setting"].bootstrap, t["mean_accuracy"],
               t["std_accuracy"], t["rank"]) for t in result.trials]
    spark.createDataFrame(trials, TRIALS_SCHEMA).coalesce(1).write.parquet(f"{attempt}/trials")
    cv = [(i, a) for i, a in enumerate(result.cv_accuracies)]
    spark.createDataFrame(cv, "fold int, accuracy double").coalesce(1).write.parquet(f"{attempt}/cv")
    spark.createDataFrame(result.importances, "feature string, importance double").coalesce(1) \
        .write.parquet(f"{attempt}/importances")
    result.holdout.write.parquet(f"{attempt}/holdout")
    summary = {k: v for k, v in result.summary.items()}
    spark.createDataFrame([(json.dumps(summary, default=str),)], T.StructType([T.StructField("summary", T.StringType())])) \
        .coalesce(1).write.parquet(f"{attempt}/summary")


def read_report(spark: SparkSession, attempt: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{attempt}/{name}")


def read_summary(spark: SparkSession, attempt: str) -> dict:
    return json.loads(read_report(spark, attempt, "summary").first().summary)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_attempt(spark: SparkSession, home: str) -> str | None:
    """The attempt folder named by the marker file, or None if nothing is published."""
    p, fs = _fs(spark, f"{home}/_PUBLISHED")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{home}/{name.strip()}"


def _publish(spark: SparkSession, home: str, attempt_name: str) -> None:
    """Create the marker naming the attempt; if another process published first, keep theirs."""
    p, fs = _fs(spark, f"{home}/_PUBLISHED")
    try:
        out = fs.create(p, False)
    except Exception:  # another process created the marker first
        return
    try:
        out.write(bytearray(attempt_name.encode("utf-8")))
    finally:
        out.close()


def trained_model(spark: SparkSession, data_dir: str, listings_reader) -> tuple[PipelineModel | None, str]:
    """The model published for ``data_dir`` and its attempt folder, training first if none.

    A saved model that can't be loaded is None; the failure is logged."""
    home = model_home(spark, data_dir)
    with _LOCK:
        if home in _LOADED:
            return _LOADED[home]
        attempt = published_attempt(spark, home)
        if attempt is None:
            name = f"attempt-{uuid.uuid4().hex}"
            result = tr.train_price_model(spark, listings_reader())
            save_model(result.model, f"{home}/{name}/model")
            write_reports(spark, f"{home}/{name}", result)
            _publish(spark, home, name)
            attempt = published_attempt(spark, home)
        model, error = load_model(f"{attempt}/model")
        if model is None:
            LOG.error("the saved model in %s could not be loaded: %s", attempt, error)
            return None, attempt
        _LOADED[home] = (model, attempt)
        return model, attempt
