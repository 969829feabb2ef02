"""Model-quality reports over any table of (actual, predicted, confidence) rows.

Per-class metrics are rolled up from the (actual, predicted) pair counts, a table of
at most classes x classes rows, so the only pass over the scored rows is one
partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confidence(probabilities: Column) -> Column:
    """Largest class probability; null values are ignored, null if there are none."""
    return F.array_max(F.map_values(probabilities))


def correct(actual: Column, predicted: Column) -> Column:
    """Exact string match; a null actual is never correct."""
    return F.coalesce(actual == predicted, F.lit(False))


def scored_rows(predictions: DataFrame, keep_null_actual: bool = False) -> DataFrame:
    """``actual``, ``predicted``, ``confidence``, ``correct`` from a stored-predictions table."""
    df = predictions if keep_null_actual else predictions.where(F.col("actual").isNotNull())
    return df.select("actual", "predicted", confidence(F.col("probabilities")).alias("confidence"),
                     correct(F.col("actual"), F.col("predicted")).alias("correct"))


def prediction_confidence(predictions: DataFrame) -> DataFrame:
    return predictions.select("uid", "predicted", confidence(F.col("probabilities")).alias("confidence"))


def accuracy(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("evaluated"),
                    F.count_if(F.col("correct")).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("evaluated")))


def mean_confidence(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"))


def confidence_by_predicted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("predicted").agg(F.count(F.lit(1)).alias("rows"),
                                         F.avg("confidence").alias("mean_confidence"))


def confidence_cutoffs(rows: DataFrame) -> DataFrame:
    """How accurate predictions of each tenth of confidence are, and those from that tenth on.

    (tenth, rows, mean_confidence, accuracy, rows_from_here, accuracy_from_here); tenth t holds
    confidences from t / 10 on, and 9 has no upper limit. Rows without a confidence are left
    out. The windows run over the ten aggregated rows."""
    c = F.col("confidence")
    tenth = sum((F.when(c >= i / 10, 1).otherwise(0) for i in range(1, 10)), F.lit(0))
    tenths = rows.where(c.isNotNull()).groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count("*").alias("rows"), F.avg(c).alias("mean_confidence"), F.count_if("correct").alias("hits"))
    onward = Window.orderBy(F.desc("tenth"))
    return tenths.select("tenth", "rows", "mean_confidence", (F.col("hits") / F.col("rows")).alias("accuracy"),
                         F.sum("rows").over(onward).alias("rows_from_here"),
                         (F.sum("hits").over(onward) / F.sum("rows").over(onward)).alias("accuracy_from_here"))


def predicted_vs_actual(rows: DataFrame) -> DataFrame:
    return rows.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def accuracy_by_actual(rows: DataFrame, places: int = 4) -> DataFrame:
    """Rows, correct rows and accuracy per actual class, rounded half to even."""
    return (rows.groupBy("actual")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("correct")).alias("correct"))
            .withColumn("accuracy", F.bround(F.col("correct") / F.col("rows"), places)))


def class_report(rows: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class in the union of actual and predicted.

    Undefined ratios are 0. Each pair count is emitted once for its actual class
    and once for its predicted class, so one aggregation yields both sides."""
    pairs = predicted_vs_actual(rows)
    hit = F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(F.lit(0))
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("actual").alias("price_range"), F.col("rows").alias("support"),
                 hit.alias("tp"), F.lit(0).cast("bigint").alias("predicted_rows")),
        F.struct(F.col("predicted").alias("price_range"), F.lit(0).cast("bigint").alias("support"),
                 F.lit(0).cast("bigint").alias("tp"), F.col("rows").alias("predicted_rows")))).alias("s"))
    per_class = sides.select("s.*").groupBy("price_range").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted_rows").alias("predicted_rows"))
    tp = F.col("tp").cast("double")
    precision = F.coalesce(F.try_divide(tp, F.col("predicted_rows")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, F.col("support")), F.lit(0.0))
    out = per_class.select("price_range", precision.alias("precision"), recall.alias("recall"),
                           F.col("support").cast("bigint").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.select("price_range", "precision", "recall", f1.alias("f1"), "support")


def report_averages(report: DataFrame) -> DataFrame:
    """Macro (plain mean) and support-weighted averages of a class report."""
    w = F.col("support")
    total = F.sum(w)

    def weighted(c: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(F.col(c) * w), total), F.lit(0.0))

    macro = report.agg(F.lit("macro").alias("average"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                       total.cast("bigint").alias("support"))
    weighted_row = report.agg(F.lit("weighted").alias("average"), weighted("precision").alias("precision"),
                              weighted("recall").alias("recall"), weighted("f1").alias("f1"),
                              total.cast("bigint").alias("support"))
    return macro.unionByName(weighted_row)


def backtest_summary(rows: DataFrame) -> DataFrame:
    """Total, correct, accuracy and mean confidence; zero counts and null ratios when empty."""
    return rows.agg(F.count(F.lit(1)).alias("total_predictions"),
                    F.count_if(F.col("correct")).alias("correct_predictions"),
                    F.avg("confidence").alias("average_confidence")) \
        .select("total_predictions", "correct_predictions",
                F.try_divide(F.col("correct_predictions").cast("double"),
                             F.col("total_predictions")).alias("accuracy"),
                "average_confidence")
