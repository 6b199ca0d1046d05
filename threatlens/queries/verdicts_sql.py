"""DuckDB SQL equivalents of :mod:`threatlens.queries.verdicts`, run against views named after the tables."""

_CLASS_COUNTS_CTES = """
WITH answered AS (SELECT * FROM model_verdicts WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT model, actual AS class_name FROM answered UNION SELECT model, predicted FROM answered),
tallies AS (
    SELECT model, class_name, count(*) FILTER (actual = class_name) AS support,
           count(*) FILTER (predicted = class_name) AS claimed,
           count(*) FILTER (actual = class_name AND predicted = class_name) AS correct
    FROM classes JOIN answered USING (model) GROUP BY model, class_name)"""

PREDICTION_DISTRIBUTION = "SELECT model, actual, predicted, count(*) AS verdicts FROM model_verdicts GROUP BY ALL"

PER_CLASS_METRICS = f"""{_CLASS_COUNTS_CTES}
SELECT model, class_name, support, coalesce(correct / nullif(claimed, 0), 0) AS class_precision,
       coalesce(correct / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
FROM tallies"""

MODEL_COMPARISON = f"""{_CLASS_COUNTS_CTES}
SELECT model, sum(support)::BIGINT AS verdicts, count(*) AS classes, sum(correct) / sum(support) AS accuracy,
       sum(support * 2 * correct / (support + claimed)) / sum(support) AS weighted_f1, 1 / count(*) AS chance,
       sum(correct) * count(*) > sum(support) AS beats_chance
FROM tallies WHERE support > 0 GROUP BY model"""

CONFUSION_MATRIX = f"""{_CLASS_COUNTS_CTES}
SELECT model, actual, list(predicted ORDER BY predicted) AS labels, list(verdicts ORDER BY predicted) AS counts
FROM (SELECT model, actual, predicted, count(case_id) AS verdicts
      FROM classes a(model, actual) JOIN classes p(model, predicted) USING (model)
      LEFT JOIN answered USING (model, actual, predicted) GROUP BY model, actual, predicted)
GROUP BY model, actual"""

# Compute AUC with the Mann-Whitney rank-sum formula, giving tied scores their average rank.
ROC_AUC = """
SELECT model, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT model, actual = 'Success' AS positive,
             rank() OVER (PARTITION BY model ORDER BY score)
             + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mean_rank
      FROM model_verdicts WHERE actual IN ('Success', 'Failure') AND NOT isnan(score))
GROUP BY model"""
