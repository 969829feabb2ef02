"""DuckDB statements of the model-quality reports, used to test the Spark operators."""

_ROWS = r"""
WITH r AS (
  SELECT actual, predicted, list_max(map_values(probabilities)) AS confidence,
         coalesce(actual = predicted, false) AS correct
  FROM price_predictions WHERE actual IS NOT NULL
)"""

ACCURACY_SQL = _ROWS + r"""
SELECT count(*) AS evaluated, count(*) FILTER (WHERE correct) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct))::DOUBLE / count(*) END AS accuracy
FROM r"""

MEAN_CONFIDENCE_SQL = _ROWS + r"""
SELECT count(*) AS rows, avg(confidence) AS mean_confidence FROM r"""

CONFIDENCE_BY_PREDICTED_SQL = _ROWS + r"""
SELECT predicted, count(*) AS rows, avg(confidence) AS mean_confidence FROM r GROUP BY predicted"""

PREDICTED_VS_ACTUAL_SQL = _ROWS + r"""
SELECT actual, predicted, count(*) AS rows FROM r GROUP BY actual, predicted"""

ACCURACY_BY_ACTUAL_SQL = _ROWS + r"""
SELECT actual, count(*) AS rows, count(*) FILTER (WHERE correct) AS correct,
       round_even((count(*) FILTER (WHERE correct))::DOUBLE / count(*), 4) AS accuracy
FROM r GROUP BY actual"""

_REPORT = _ROWS + r""",
classes AS (SELECT actual AS c FROM r UNION SELECT predicted FROM r),
per AS (
  SELECT c AS price_range,
         (SELECT count(*) FROM r WHERE r.actual = c AND r.predicted = c) AS tp,
         (SELECT count(*) FROM r WHERE r.predicted = c) AS npred,
         (SELECT count(*) FROM r WHERE r.actual = c) AS support
  FROM classes
), rep AS (
  SELECT price_range,
         CASE WHEN npred > 0 THEN tp::DOUBLE / npred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall, support
  FROM per
), report AS (
  SELECT price_range, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
         support
  FROM rep
)"""

CLASS_REPORT_SQL = _REPORT + r"""
SELECT price_range, precision, recall, f1, support::BIGINT AS support FROM report"""

REPORT_AVERAGES_SQL = _REPORT + r"""
SELECT 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
       sum(support)::BIGINT AS support FROM report
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM report"""

BACKTEST_SUMMARY_SQL = r"""
WITH r AS (
  SELECT list_max(map_values(probabilities)) AS confidence, coalesce(actual = predicted, false) AS correct
  FROM price_predictions
)
SELECT count(*) AS total_predictions, count(*) FILTER (WHERE correct) AS correct_predictions,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct))::DOUBLE / count(*) END AS accuracy,
       avg(confidence) AS average_confidence
FROM r"""

PREDICTION_CONFIDENCE_SQL = r"""
SELECT uid, predicted, list_max(map_values(probabilities)) AS confidence FROM price_predictions"""

# Accuracy per tenth of confidence, and over all higher tenths too.
CONFIDENCE_CUTOFFS_SQL = """
WITH scored AS (
  SELECT list_max(map_values(probabilities)) AS confidence, predicted = actual AS correct
  FROM price_predictions WHERE actual IS NOT NULL
), placed AS (
  SELECT *, (SELECT max(t) FROM range(0, 10) r(t) WHERE t = 0 OR confidence >= CAST(t AS DOUBLE) / 10) AS tenth
  FROM scored WHERE confidence IS NOT NULL
)
SELECT CAST(a.tenth AS INTEGER) AS tenth, a.rows, a.mean_confidence, a.accuracy,
       count(*) AS rows_from_here, avg(CAST(p.correct AS INTEGER)) AS accuracy_from_here
FROM (SELECT tenth, count(*) AS rows, avg(confidence) AS mean_confidence, avg(CAST(correct AS INTEGER)) AS accuracy
      FROM placed GROUP BY tenth) a JOIN placed p ON p.tenth >= a.tenth
GROUP BY ALL"""
