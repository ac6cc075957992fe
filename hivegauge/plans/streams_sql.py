"""Reference SQL for the streaming jobs' output tables after all input has been processed."""

from hivegauge.plans.common_sql import (
    DISTINCT_PREDICTIONS,
    VALID_RANGES,
    unpivot_measures,
    with_finite_measures,
    expand_template,
    statistics,
    utc_date,
)
from hivegauge.plans.features_sql import build_transform_query
from hivegauge.plans.intake_sql import EXPORT_FILE_ACCOUNTS

STREAM_LOAD_EXPORTS = EXPORT_FILE_ACCOUNTS

STREAM_TRANSFORM_FEATURES = build_transform_query(fill="m.@")

STREAM_SENSOR_STATS = f"""
SELECT sensor_id, count(*) AS n_rows, max(timestamp_sensor) AS last_timestamp, {statistics()}
FROM {with_finite_measures("readings")} WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(timestamp_gateway) / 3600) * 3600) AS hour_start, measure,
    count(*) AS n_rows, count(*) FILTER (value IS NULL OR isnan(value)) AS n_null,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high AND NOT isnan(value)) AS n_above
FROM {unpivot_measures("new_readings")} JOIN {VALID_RANGES} USING (measure)
WHERE timestamp_gateway IS NOT NULL GROUP BY hour_start, measure
"""

STREAM_COLONY_ALERTS = f"""
SELECT sensor_id, {utc_date("timestamp_sensor")} AS reading_day, count(*) AS n_readings,
    avg(temperature_sensor) AS mean_temperature,
    CASE WHEN round(mean_temperature, 6) <= 10 THEN 'dead'
    WHEN round(mean_temperature, 6) >= 50 THEN 'error' END AS alert
FROM (SELECT DISTINCT sensor_id, timestamp_sensor, temperature_sensor FROM new_readings)
WHERE sensor_id IS NOT NULL AND timestamp_sensor IS NOT NULL AND isfinite(temperature_sensor)
GROUP BY sensor_id, reading_day HAVING alert IS NOT NULL
"""

STREAM_MODEL_ACCURACY = f"""
SELECT model_version,
    to_timestamp((floor(epoch(served_at) / 21600) - steps_back) * 21600) AS window_start,
    count(*) AS n_calls, {expand_template("count(*) FILTER (predicted_strength = upper('@')) AS n_@", "lms")},
    count(colony_size) AS n_labelled, avg((predicted_strength = colony_size)::INT) AS accuracy
FROM {DISTINCT_PREDICTIONS}, range(4) t(steps_back) GROUP BY model_version, window_start
"""

STREAM_LATEST_PREDICTIONS = f"""
SELECT sensor_id, served_at, call_id, model_version, predicted_strength,
    {expand_template("prediction_probabilities.@ AS probability_@", "lms")}
FROM past_predictions
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY served_at DESC, call_id DESC, model_version DESC) = 1
"""
