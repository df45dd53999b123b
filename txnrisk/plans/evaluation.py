"""Evaluation jobs over exported model scores.

Rows equal in (fold, model, row_id) are copies of one export, so scores are
de-duplicated first; rows without a score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import metrics as M
from txnrisk.plans.inputs import raw


def held_out_scores(spark: SparkSession, data_dir: str, cv: bool = False) -> DataFrame:
    """Distinct scored rows: the held-out test rows, or the cross-validation folds."""
    s = raw(spark, data_dir, "model_scores")
    s = s.where(F.col("fold") >= 1) if cv else s.where(F.col("fold") == 0)
    return M.with_prediction(s.dropDuplicates().where(F.col("score").isNotNull()))


_SCORED_CTE = """
s AS (SELECT DISTINCT * FROM model_scores WHERE fold = 0 AND score IS NOT NULL),
p AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM s)"""

_CURVE_CTE = _SCORED_CTE + """,
g AS (SELECT model, score, count(*) AS n, count_if(label = 1) AS pos FROM s GROUP BY ALL),
c AS (
  SELECT model, score, n, pos,
    sum(n) OVER (PARTITION BY model ORDER BY score DESC) AS pred,
    sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
    sum(pos) OVER (PARTITION BY model) AS P
  FROM g),
pts AS (
  SELECT model, score AS threshold, tp / pred AS precision,
    CASE WHEN P > 0 THEN tp / P END AS recall,
    CASE WHEN pred - n > 0 THEN (tp - pos) / (pred - n) ELSE 1.0 END AS prev_precision,
    CASE WHEN P > 0 THEN (tp - pos) / P END AS prev_recall, P
  FROM c),
areas AS (
  SELECT model,
    CASE WHEN max(P) > 0 THEN sum((recall - prev_recall) * (precision + prev_precision) / 2) END AS pr_auc,
    CASE WHEN max(P) > 0 THEN sum((recall - prev_recall) * precision) END AS average_precision
  FROM pts GROUP BY model),
f AS (
  SELECT model, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
    count_if(label = 1 AND prediction = 0) AS fn FROM p GROUP BY model)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True versus predicted class counts of each model's held-out scores."""
    return M.confusion_matrix(held_out_scores(spark, data_dir), ["model"])


CONFUSION_MATRIX_SQL = "WITH " + _SCORED_CTE + """
SELECT m.model, l.label, q.prediction, count(p.model) AS rows
FROM (SELECT DISTINCT model FROM p) m, (VALUES (0), (1)) l(label), (VALUES (0), (1)) q(prediction)
LEFT JOIN p ON p.model = m.model AND p.label = l.label AND p.prediction = q.prediction
GROUP BY ALL"""


def f1_positive_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-class F1 with its counts for each model's held-out scores."""
    return M.positive_f1(held_out_scores(spark, data_dir), ["model"])


F1_POSITIVE_CLASS_SQL = "WITH " + _CURVE_CTE + """
SELECT model, tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM f"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.classification_report(held_out_scores(spark, data_dir), ["model"])


CLASSIFICATION_REPORT_SQL = "WITH " + _SCORED_CTE + """,
c AS (
  SELECT model, count_if(label = 0 AND prediction = 0) AS n00, count_if(label = 0 AND prediction = 1) AS n01,
    count_if(label = 1 AND prediction = 0) AS n10, count_if(label = 1 AND prediction = 1) AS n11 FROM p GROUP BY model),
k AS (
  SELECT model, 0 AS k, COALESCE(n00 / NULLIF(n00 + n10, 0), 0) AS pr, COALESCE(n00 / NULLIF(n00 + n01, 0), 0) AS re,
    n00 + n01 AS support, n00 + n01 + n10 + n11 AS total, n00 + n11 AS correct FROM c
  UNION ALL
  SELECT model, 1, COALESCE(n11 / NULLIF(n01 + n11, 0), 0), COALESCE(n11 / NULLIF(n10 + n11, 0), 0),
    n10 + n11, n00 + n01 + n10 + n11, n00 + n11 FROM c),
kf AS (SELECT *, COALESCE(2 * pr * re / NULLIF(pr + re, 0), 0) AS f FROM k)
SELECT model, CAST(k AS VARCHAR) AS entry, pr AS precision, re AS recall, f AS f1, support FROM kf
UNION ALL
SELECT model, 'accuracy', NULL, NULL, COALESCE(max(correct) / NULLIF(max(total), 0), 0), max(total) FROM kf GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(pr), avg(re), avg(f), max(total) FROM kf GROUP BY model
UNION ALL
SELECT model, 'weighted avg', COALESCE(sum(pr * support) / NULLIF(max(total), 0), 0),
  COALESCE(sum(re * support) / NULLIF(max(total), 0), 0), COALESCE(sum(f * support) / NULLIF(max(total), 0), 0),
  max(total) FROM kf GROUP BY model"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct held-out score, plus the start point."""
    return M.pr_curve(held_out_scores(spark, data_dir), ["model"])


PRECISION_RECALL_CURVE_SQL = "WITH " + _CURVE_CTE + """
SELECT model, threshold, precision, recall FROM pts
UNION ALL
SELECT DISTINCT model, NULL, 1.0, 0.0 FROM s"""


def pr_auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's held-out precision-recall curve."""
    return M.pr_areas(held_out_scores(spark, data_dir), ["model"]).select("model", "pr_auc")


PR_AUC_TRAPEZOID_SQL = "WITH " + _CURVE_CTE + "\nSELECT model, pr_auc FROM areas"


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step area under each model's held-out precision-recall curve."""
    return M.pr_areas(held_out_scores(spark, data_dir), ["model"]).select("model", "average_precision")


AVERAGE_PRECISION_SQL = "WITH " + _CURVE_CTE + "\nSELECT model, average_precision FROM areas"


def _evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = held_out_scores(spark, data_dir)
    sizes = s.groupBy("model", "dataset").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_if(F.col("label") == 1).alias("positives"))
    return (sizes.join(M.pr_areas(s, ["model"]), "model")
            .join(M.positive_f1(s, ["model"]).select("model", "f1"), "model"))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, positives, PR-AUC, average precision and fraud-class F1 per model."""
    return _evaluation(spark, data_dir).select("model", "rows", "positives", "pr_auc",
                                               "average_precision", "f1")


EVALUATE_MODELS_SQL = "WITH " + _CURVE_CTE + """
SELECT s2.model, s2.rows, s2.positives, a.pr_auc, a.average_precision,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT model, count(*) AS rows, count_if(label = 1) AS positives FROM s GROUP BY model) s2
JOIN areas a USING (model) JOIN f USING (model)"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR-AUC and F1 of each dataset's models, marking the best of each."""
    e = _evaluation(spark, data_dir).select("dataset", "model", "pr_auc", "f1")
    return M.mark_best(e, ["dataset"], {"pr_auc": "best_pr_auc", "f1": "best_f1"})


COMPARE_MODELS_SQL = "WITH " + _CURVE_CTE + """,
e AS (
  SELECT d.dataset, a.model, a.pr_auc,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM areas a JOIN f USING (model) JOIN (SELECT DISTINCT model, dataset FROM s) d USING (model))
SELECT dataset, model, pr_auc, f1,
  COALESCE(pr_auc = max(pr_auc) OVER (PARTITION BY dataset), false) AS best_pr_auc,
  COALESCE(f1 = max(f1) OVER (PARTITION BY dataset), false) AS best_f1
FROM e"""


def cross_validated_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per exported cross-validation fold with mean and
    population standard deviation per model."""
    s = held_out_scores(spark, data_dir, cv=True)
    ap = M.pr_areas(s, ["model", "fold"]).select("model", "fold", "average_precision")
    summary = ap.groupBy("model").agg(F.avg("average_precision").alias("mean_ap"),
                                      F.stddev_pop("average_precision").alias("std_ap"))
    return ap.join(summary, "model")


CROSS_VALIDATED_AVERAGE_PRECISION_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE fold >= 1 AND score IS NOT NULL),
g AS (SELECT model, fold, score, count(*) AS n, count_if(label = 1) AS pos FROM s GROUP BY ALL),
c AS (
  SELECT *, sum(n) OVER (PARTITION BY model, fold ORDER BY score DESC) AS pred,
    sum(pos) OVER (PARTITION BY model, fold ORDER BY score DESC) AS tp,
    sum(pos) OVER (PARTITION BY model, fold) AS P FROM g),
ap AS (
  SELECT model, fold, CASE WHEN max(P) > 0 THEN sum((tp - (tp - pos)) / P * tp / pred) END AS average_precision
  FROM c GROUP BY ALL)
SELECT model, fold, average_precision, avg(average_precision) OVER (PARTITION BY model) AS mean_ap,
  stddev_pop(average_precision) OVER (PARTITION BY model) AS std_ap
FROM ap"""
