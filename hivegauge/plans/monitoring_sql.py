"""Reference SQL for the model monitoring queries."""

from hivegauge.plans.common_sql import DISTINCT_PREDICTIONS, expand_template, utc_date

_LABELLED_PREDICTIONS = f"""(
    SELECT *, predicted_strength = colony_size AS is_right,
        {expand_template("coalesce(nullif(prediction_probabilities.@, 'NaN'::DOUBLE), 0) AS p_@", "lms")}
    FROM {DISTINCT_PREDICTIONS} WHERE colony_size IS NOT NULL)"""

CONFUSION_MATRIX = f"""
WITH counted AS (
    SELECT model_version, colony_size AS label, predicted_strength, count(*) AS found
    FROM {DISTINCT_PREDICTIONS} GROUP BY ALL),
grid AS (
    SELECT DISTINCT model_version, t.label, p.predicted_strength
    FROM counted, unnest(['L', 'M', 'S']) t(label), unnest(['L', 'M', 'S']) p(predicted_strength))
SELECT model_version, label, predicted_strength, coalesce(found, 0) AS n,
    n / sum(found) OVER (PARTITION BY model_version, label) AS label_share
FROM grid LEFT JOIN counted USING (model_version, label, predicted_strength)
"""

MODEL_METRICS = f"""
WITH labelled AS {_LABELLED_PREDICTIONS},
classes AS (
    SELECT DISTINCT model_version, unnest([colony_size, predicted_strength]) AS size FROM labelled),
per_class AS (
    SELECT model_version,
        2 * count(*) FILTER (is_right AND colony_size = size) / (
            count(*) FILTER (colony_size = size) + count(*) FILTER (predicted_strength = size)
        ) AS f1
    FROM classes JOIN labelled USING (model_version) GROUP BY model_version, size)
SELECT model_version, count(*) AS n_calls, count(colony_size) AS n_labelled,
    (SELECT count(*) FROM per_class c WHERE c.model_version = a.model_version) AS n_classes,
    avg((predicted_strength = colony_size)::INT) AS accuracy,
    (SELECT avg(f1) FROM per_class c WHERE c.model_version = a.model_version) AS f1_macro
FROM {DISTINCT_PREDICTIONS} a GROUP BY model_version
"""

CLASS_REPORT = f"""
WITH viewed AS (
    SELECT model_version, label, colony_size = label AS is_true,
        predicted_strength = label AS is_predicted,
        CASE label WHEN 'L' THEN p_l WHEN 'M' THEN p_m ELSE p_s END AS score
    FROM {_LABELLED_PREDICTIONS}, unnest(['L', 'M', 'S']) t(label)),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank FROM viewed
    WINDOW by_score AS (PARTITION BY model_version, label ORDER BY score))
SELECT model_version, label, count(*) FILTER (is_true) AS n_true,
    count(*) FILTER (is_predicted) AS n_predicted,
    count(*) FILTER (is_true AND is_predicted) AS n_hit,
    coalesce(n_hit / nullif(n_predicted, 0), 0) AS precision_score,
    coalesce(n_hit / nullif(n_true, 0), 0) AS recall_score,
    coalesce(2 * n_hit / nullif(n_true + n_predicted, 0), 0) AS f1_score,
    (sum(middle_rank) FILTER (is_true) - n_true * (n_true + 1) / 2)
        / nullif(n_true * (count(*) - n_true), 0) AS auc
FROM ranked GROUP BY model_version, label
"""

ACCURACY_ALERTS = f"""
WITH baselines AS (
    SELECT run_timestamp AS model_version,
        max(nullif(metrics.val_accuracy, 'NaN'::DOUBLE)) AS baseline
    FROM training_runs WHERE config_path = 'configs/main.yaml' GROUP BY run_timestamp)
SELECT model_version, {utc_date("served_at")} AS served_day, count(*) AS n_labelled,
    avg(is_right::INT) AS accuracy, baseline, coalesce(baseline - accuracy > 0.05, false) AS alert
FROM {_LABELLED_PREDICTIONS} LEFT JOIN baselines USING (model_version)
GROUP BY model_version, served_day, baseline
"""

COMPARE_MODEL_VERSIONS = f"""
WITH judged AS (SELECT *, predicted_strength = colony_size AS is_right FROM {DISTINCT_PREDICTIONS})
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_shared,
    count(*) FILTER (a.predicted_strength = b.predicted_strength) AS n_agree,
    count(a.colony_size || b.colony_size) AS n_labelled,
    count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right,
    (n_only_b_right - n_only_a_right) / nullif(n_labelled, 0) AS accuracy_gain
FROM judged a JOIN judged b ON a.call_id = b.call_id AND a.model_version < b.model_version
GROUP BY version_a, version_b
"""

PROBABILITY_CALIBRATION = f"""
SELECT model_version,
    len([edge FOR edge IN range(1, 10) IF confidence >= edge / 10])::INT AS confidence_bin,
    count(*) AS n_labelled, avg(confidence) AS mean_confidence, avg(is_right::INT) AS accuracy
FROM (SELECT *, least(greatest(p_l, p_m, p_s, 0), 1) AS confidence FROM {_LABELLED_PREDICTIONS})
GROUP BY model_version, confidence_bin
"""

SENSOR_SIZE_VERDICTS = f"""
SELECT sensor_id, model_version, count(*) AS n_calls,
    first(predicted_strength ORDER BY n DESC, predicted_strength) AS verdict,
    max(n) / count(*) AS verdict_share, count(*) FILTER (predicted_strength <> previous) AS n_flips,
    max(served_at) AS last_served_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY sensor_id, model_version, predicted_strength) AS n,
        lag(predicted_strength) OVER (
            PARTITION BY sensor_id, model_version ORDER BY served_at, call_id) AS previous
    FROM {DISTINCT_PREDICTIONS})
GROUP BY sensor_id, model_version
"""
