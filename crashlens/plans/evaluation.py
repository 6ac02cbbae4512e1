"""Evaluation jobs over the scored test rows of several classifiers, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import metrics
from crashlens.sources.tables import read_table
from crashlens.spec import DEFAULT_SPEC


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def loss_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean clipped cross-entropy and arg-max accuracy per model."""
    return metrics.loss_accuracy(scored_rows(spark, base_dir))


# First position of the largest probability, 0-based (DuckDB lists are 1-based).
_ARGMAX = "(list_position(probability, list_max(probability)) - 1)"

LOSS_ACCURACY_SQL = f"""SELECT model, count(*) AS rows,
  avg(-ln(least(greatest(probability[label + 1], 1e-8), 1 - 1e-8))) AS loss,
  avg(CASE WHEN {_ARGMAX} = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM model_scores GROUP BY model"""


def decode_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class index and class name of each scored row's largest probability."""
    return metrics.decode_class(scored_rows(spark, base_dir))


_CLASS_NAMES = "[" + ", ".join(f"'{c}'" for c in DEFAULT_SPEC.classes) + "]"

DECODE_CLASS_SQL = f"""SELECT score_id, CAST({_ARGMAX} AS INTEGER) AS class_index,
  {_CLASS_NAMES}[{_ARGMAX} + 1] AS class_name FROM model_scores"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense actual x predicted counts per model."""
    return metrics.confusion_matrix(scored_rows(spark, base_dir))


CONFUSION_MATRIX_SQL = """WITH seen AS (SELECT DISTINCT model, label AS c FROM model_scores
                   UNION SELECT DISTINCT model, prediction FROM model_scores),
grid AS (SELECT a.model, a.c AS actual, b.c AS predicted FROM seen a JOIN seen b USING (model)),
pairs AS (SELECT model, label AS actual, prediction AS predicted, count(*) AS n FROM model_scores GROUP BY ALL)
SELECT model, actual, predicted, CAST(coalesce(n, 0) AS BIGINT) AS count FROM grid LEFT JOIN pairs USING (model, actual, predicted)"""

_CLASS_COUNTS = """grid AS (SELECT model, c FROM (SELECT DISTINCT model FROM model_scores), range(7) AS r(c)),
lab AS (SELECT model, label AS c, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp
        FROM model_scores GROUP BY ALL),
pre AS (SELECT model, prediction AS c, count(*) AS predicted FROM model_scores GROUP BY ALL),
counts AS (SELECT model, c, coalesce(support, 0) AS support, coalesce(tp, 0) AS tp, coalesce(predicted, 0) AS predicted
           FROM grid LEFT JOIN lab USING (model, c) LEFT JOIN pre USING (model, c)),
pc AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM counts),
scores AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
           AS f1 FROM pc)"""


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows, per model."""
    return metrics.class_report(scored_rows(spark, base_dir))


CLASS_REPORT_SQL = f"""WITH {_CLASS_COUNTS},
tot AS (SELECT model, sum(support) AS n, sum(tp) AS hits, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
               sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
               sum(f1 * support) / sum(support) AS wf FROM scores GROUP BY model)
SELECT model, {_CLASS_NAMES}[c + 1] AS row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM scores
UNION ALL SELECT model, 'accuracy', hits / n, hits / n, hits / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT model, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT model, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM tot"""


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-rest average precision per model and class, with the macro mean."""
    return metrics.average_precision(scored_rows(spark, base_dir))


_AVERAGE_PRECISION = """pts AS (SELECT model, c, probability[c + 1] AS score, count(*) AS n,
               count(*) FILTER (WHERE label = c) AS pos
        FROM model_scores, range(7) AS r(c) GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER w AS n_cum, sum(pos) OVER w AS pos_cum, sum(pos) OVER (PARTITION BY model, c) AS p_all
        FROM pts WINDOW w AS (PARTITION BY model, c ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
ap AS (SELECT model, c, sum(CASE WHEN p_all = 0 THEN 0.0 ELSE pos * pos_cum / (p_all * n_cum) END) AS ap
       FROM cum GROUP BY ALL)"""

AVERAGE_PRECISION_SQL = f"""WITH {_AVERAGE_PRECISION}
SELECT model, CAST(c AS INTEGER) AS class_index, ap AS average_precision FROM ap
UNION ALL SELECT model, NULL, avg(ap) FROM ap GROUP BY model"""


def metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics per model."""
    return metrics.metric_summary(scored_rows(spark, base_dir))


_SUMMARY = f"""{_CLASS_COUNTS}, {_AVERAGE_PRECISION},
summary AS (SELECT model, sum(tp) / sum(support) AS accuracy,
                   avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy,
                   avg(precision) FILTER (WHERE support > 0 OR predicted > 0) AS macro_precision,
                   avg(recall) FILTER (WHERE support > 0 OR predicted > 0) AS macro_recall,
                   avg(f1) FILTER (WHERE support > 0 OR predicted > 0) AS macro_f1 FROM scores GROUP BY model),
macro AS (SELECT model, avg(ap) AS macro_ap FROM ap GROUP BY model)"""

METRIC_SUMMARY_SQL = f"""WITH {_SUMMARY}
SELECT model, accuracy, balanced_accuracy, macro_precision, macro_recall, macro_f1, macro_ap
FROM summary JOIN macro USING (model)"""


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All models on their shared test rows, ranked by accuracy."""
    return metrics.model_comparison(scored_rows(spark, base_dir))


MODEL_COMPARISON_SQL = "WITH model_scores AS (SELECT * FROM model_scores WHERE test_row IN (" \
    "SELECT test_row FROM model_scores GROUP BY test_row HAVING count(DISTINCT model) = " \
    "(SELECT count(DISTINCT model) FROM model_scores))), " + f"""{_SUMMARY},
sizes AS (SELECT model, count(*) AS test_rows FROM model_scores GROUP BY model)
SELECT model, test_rows, accuracy, balanced_accuracy, macro_f1, macro_ap,
       CAST(row_number() OVER (ORDER BY accuracy DESC, model) AS INTEGER) AS rank
FROM summary JOIN macro USING (model) JOIN sizes USING (model)"""


def majority_class_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of always predicting each model's most frequent test label."""
    return metrics.majority_class_baseline(scored_rows(spark, base_dir))


MAJORITY_CLASS_BASELINE_SQL = """WITH per AS (SELECT model, label, count(*) AS n FROM model_scores GROUP BY ALL),
top AS (SELECT model, label, n, sum(n) OVER (PARTITION BY model) AS rows,
               row_number() OVER (PARTITION BY model ORDER BY n DESC, label) AS rn FROM per),
acc AS (SELECT model, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS model_accuracy
        FROM model_scores GROUP BY model)
SELECT model, label AS majority_class, n / rows AS baseline_accuracy, model_accuracy,
       model_accuracy - n / rows AS lift FROM top JOIN acc USING (model) WHERE rn = 1"""
