"""DuckDB reference SQL for the model evaluation reports."""

from tillwatch.plans.inputs_sql import SCORES


def _confusion_counts_sql(is_positive: str) -> str:
    return f"""
    count(*) FILTER (label = 1 AND {is_positive}) AS tp,
    count(*) FILTER (label = 0 AND {is_positive}) AS fp,
    count(*) FILTER (label = 1 AND NOT {is_positive}) AS fn,
    count(*) FILTER (label = 0 AND NOT {is_positive}) AS tn"""


_METRICS_SQL = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_at_cutoff"""

MONTHLY_METRICS = f"""
WITH {SCORES},
cells AS (SELECT model_id, xmit_month, {_confusion_counts_sql("grade >= 3")} FROM outcomes GROUP BY ALL)
SELECT *, {_METRICS_SQL} FROM cells
"""

CONFUSION_MATRIX = f"""
WITH {SCORES},
candidates AS (
    SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM outcomes
)
SELECT model_id, actual, predicted,
       count(*) FILTER (label = actual AND (grade >= 3)::INT = predicted) AS n
FROM candidates
GROUP BY ALL
"""

CUTOFF_SWEEP = f"""
WITH {SCORES},
tried AS (SELECT *, unnest(range(30, 90))::INT AS cutoff_pct FROM outcomes),
cells AS (
    SELECT model_id, cutoff_pct, cutoff_pct / 100 AS cutoff, {_confusion_counts_sql("result >= cutoff_pct / 100")}
    FROM tried
    GROUP BY model_id, cutoff_pct
)
SELECT *, {_METRICS_SQL} FROM cells
"""

MODEL_LEADERBOARD = f"""
WITH {SCORES},
cells AS (SELECT model_id, xmit_month, {_confusion_counts_sql("result > 0.5")} FROM outcomes GROUP BY ALL),
means AS (
    SELECT model_id, count(*) AS months, avg(accuracy) AS mean_accuracy,
           avg(f1_score) AS mean_f1_score
    FROM (SELECT *, {_METRICS_SQL} FROM cells)
    GROUP BY model_id
),
entries AS (
    SELECT *, unnest(['accuracy', 'f1_score']) AS ranked_by,
           round(unnest([mean_accuracy, mean_f1_score]), 9) AS mean
    FROM means
)
SELECT ranked_by,
       (row_number() OVER (PARTITION BY ranked_by ORDER BY mean DESC, model_id))::INT AS place,
       model_id, months, mean_accuracy, mean_f1_score
FROM entries
QUALIFY place <= 5
"""

RANKING_AUC = f"""
WITH {SCORES},
ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           avg(label) OVER (PARTITION BY model_id, xmit_month ORDER BY result DESC)
               AS precision_here
    FROM outcomes
    WINDOW rising AS (PARTITION BY model_id, xmit_month ORDER BY result)
)
SELECT model_id, xmit_month,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(middle_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision,
       avg((result - label) ** 2) AS brier
FROM ranked
GROUP BY model_id, xmit_month
"""

SCORE_DECILE_LIFT = f"""
WITH {SCORES},
placed AS (
    SELECT *, avg(label) OVER month AS month_rate, sum(label) OVER month AS month_churners,
           (row_number() OVER (month ORDER BY result DESC, reg_no) - 1) * 10
               // count(*) OVER month + 1 AS tenth
    FROM current_scores
    WHERE label IS NOT NULL
    WINDOW month AS (PARTITION BY xmit_month)
)
SELECT xmit_month, tenth::INT AS decile, count(*) AS merchants, sum(label)::BIGINT AS churners,
       min(result) AS min_result, avg(label) / nullif(month_rate, 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY xmit_month ORDER BY tenth) / nullif(month_churners, 0)
           AS captured_share
FROM placed
GROUP BY xmit_month, tenth, month_rate, month_churners
"""
