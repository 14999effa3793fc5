"""The results of :mod:`garoa.queries.evaluation`, stated in DuckDB SQL."""

_SCORED = (
    "(SELECT * FROM model_scores WHERE probability IS NOT NULL AND label IS NOT NULL)"
)
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def _confusion_counts_sql(threshold: str = "0.3::DOUBLE") -> str:
    return f"""
    count(*) FILTER (probability >= {threshold} AND label = 1) AS tp,
    count(*) FILTER (probability >= {threshold} AND label = 0) AS fp,
    count(*) FILTER (probability < {threshold} AND label = 1) AS fn,
    count(*) FILTER (probability < {threshold} AND label = 0) AS tn"""


def _metrics_sql(group_by: str) -> str:
    """Build SQL for class counts, ROC AUC and F1 per group.

    ROC AUC is computed from the rank sum of the positives, using the average rank for ties.
    """
    return f"""
    SELECT {group_by}, tp + fn AS positives, fp + tn AS negatives,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS roc_auc,
           {_F1} AS f1
    FROM (
        SELECT {group_by}, {_confusion_counts_sql()}, sum(mean_rank * label) AS rank_sum
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mean_rank
              FROM {_SCORED})
        GROUP BY {group_by}
    )"""


THRESHOLD_DECISION_SQL = """
SELECT score_id, model, station_id, date,
       round_even(probability * 10000, 0) / 10000 AS shown_probability,
       probability >= 0.3::DOUBLE AS will_rain,
       CASE WHEN will_rain THEN 'Risco de Chuva' WHEN NOT will_rain THEN 'Tempo Seco' END AS status
FROM model_scores
"""

ROC_AUC_SQL = f"SELECT * EXCLUDE (f1) FROM ({_metrics_sql('model')})"

MODEL_LEADERBOARD_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model))::INT AS position
FROM (SELECT model, round_even(roc_auc * 10000, 0) / 10000 AS roc_auc,
             round_even(f1 * 10000, 0) / 10000 AS f1 FROM ({_metrics_sql("model")}))
"""

STATION_MODEL_SKILL_SQL = f"""
SELECT station_id, model, positives + negatives AS row_count, positives, roc_auc, f1
FROM ({_metrics_sql("station_id, model")})
"""

CONFUSION_MATRIX_SQL = (
    f"SELECT model, {_confusion_counts_sql()} FROM {_SCORED} GROUP BY model"
)

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS ({CONFUSION_MATRIX_SQL}), classes AS (
    SELECT model, line, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {_F1} AS f1, tp + fn AS support
    FROM (SELECT model, 'Chuva' AS line, tp, fp, fn FROM counts
          UNION ALL SELECT model, 'Sem Chuva', tn, fn, fp FROM counts)
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), tp + fp + fn + tn FROM counts
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT *, {_F1} AS f1,
       row_number() OVER (PARTITION BY model ORDER BY {_F1} DESC, threshold_pct) = 1 AS best
FROM (SELECT model, threshold_pct, {_confusion_counts_sql("threshold_pct / 100")}
      FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_SCORED})
      GROUP BY model, threshold_pct)
"""

FORECAST_CALIBRATION_SQL = f"""
SELECT model, least(floor(probability * 10), 9)::INT AS band, count(*) AS row_count,
       avg(probability) AS mean_probability, avg(label) AS rain_rate,
       avg((probability - label) ^ 2) AS brier_score
FROM {_SCORED} GROUP BY ALL
"""
