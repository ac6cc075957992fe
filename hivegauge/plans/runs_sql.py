"""Reference SQL for the training run history queries."""

from hivegauge.plans.common_sql import (
    FEATURES,
    SIGNAL_MEAN,
    SIGNAL_STD,
    with_finite_measures,
    expand_template,
    with_features,
)
from hivegauge.schema import MEASURES, RUN_SCORES, TEMPERATURES

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_FOLDER_CTES = """
listed AS MATERIALIZED (
    SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        CASE WHEN json_valid(content) THEN if(json_type(content) = 'OBJECT', content, NULL) END
            AS doc
    FROM model_files),
models AS (
    SELECT m.file_path AS model_path, d.doc,
        CASE WHEN d.file_path IS NULL THEN 'absent' WHEN d.doc IS NULL THEN 'unreadable'
        ELSE 'ok' END AS status,
        if(json_type(d.doc, '$.model_version') = 'VARCHAR', d.doc ->> '$.model_version', NULL)
            AS stamp,
        if(json_type(d.doc, '$.trained_features') = 'ARRAY',
           d.doc ->> '$.trained_features[*]', NULL) AS features
    FROM listed m LEFT JOIN listed d ON d.file_path = m.file_path[:-7] || '_metadata.json'
    WHERE ends_with(m.file_path, '.model'))
"""

LATEST_MODEL = f"""
WITH {_FOLDER_CTES}
SELECT folder, n_models, model_path, coalesce(status, 'absent') AS metadata_status,
    coalesce(stamp, 'unknown') AS model_version, len(features)::INT AS n_features, has_state
FROM (
    SELECT folder, count(*) FILTER (ends_with(file_path, '.model')) AS n_models,
        arg_max(file_path, file_name) FILTER (ends_with(file_path, '.model')) AS model_path,
        bool_or(file_name = 'preprocessor_state.json') AS has_state
    FROM listed GROUP BY folder)
LEFT JOIN models USING (model_path)
"""

_METRIC = f"""CASE WHEN json_type(doc, '$.metrics.@') IN {_NUMBER_TYPES}
    THEN (doc ->> '$.metrics.@')::DOUBLE END"""

APPEND_RUN_LOG = f"""
WITH {_FOLDER_CTES}
SELECT run_timestamp, model_path, metrics.val_accuracy, metrics.val_f1_macro, features_used,
    false AS appended
FROM training_runs
UNION ALL
SELECT stamp, model_path, {expand_template(_METRIC, ["val_accuracy", "val_f1_macro"])}, features, true
FROM models ANTI JOIN training_runs USING (model_path) WHERE status = 'ok'
"""

LATEST_RUN_METRICS = f"""
SELECT config_path, count(*) OVER (PARTITION BY config_path) AS n_runs, run_timestamp,
    {expand_template("@", RUN_SCORES)},
    {expand_template("lead(@) OVER newest_first AS previous_@", ["run_timestamp", "val_accuracy"])}
FROM (
    SELECT config_path, run_timestamp,
        {expand_template("max(nullif(metrics.@, 'NaN'::DOUBLE)) AS @", RUN_SCORES)}
    FROM training_runs GROUP BY config_path, run_timestamp)
WINDOW newest_first AS (PARTITION BY config_path ORDER BY run_timestamp DESC)
QUALIFY row_number() OVER newest_first = 1
"""

READ_SAVED_STATE = f"""
WITH {_FOLDER_CTES},
entries AS (
    SELECT file_path, unnest(json_keys(doc, '$.fit_params')) AS name,
        unnest(json_extract(doc, '$.fit_params.*')) AS entry
    FROM listed WHERE file_name = 'preprocessor_state.json'),
frame_rows AS (
    SELECT file_path, entry ->> '$.columns[*]' AS names,
        unnest(entry ->> '$.index[*]') AS sensor, unnest(json_extract(entry, '$.data[*]')) AS cells
    FROM entries
    WHERE {expand_template("json_type(entry, '$.@') = 'ARRAY'", ["index", "columns", "data"], " AND ")}),
found AS (
    SELECT file_path, name, NULL AS sensor, entry ->> '$' AS number
    FROM entries WHERE json_type(entry) IN {_NUMBER_TYPES}
    UNION ALL SELECT file_path, unnest(names), sensor, unnest(cells ->> '$[*]') FROM frame_rows)
SELECT file_path, name, sensor::BIGINT AS sensor_id, nullif(number::DOUBLE, 'NaN'::DOUBLE) AS value
FROM found
"""

_SAVED_VALUE = "(SELECT value FROM saved WHERE name = '@')"
_FILL = f"r.@, {expand_template(_SAVED_VALUE, ['@_fill_value'])}, avg(r.@) OVER ()"
_SENSOR_STAT_PIVOT = "max(value) FILTER (name = '@') AS @"
_STORED_STATISTICS = [
    f"{name}_{stat}" for name in TEMPERATURES for stat in ("mean", "std", "min", "max")
]

TRANSFORM_WITH_IMPORTED_STATE = f"""
WITH saved AS MATERIALIZED (
    SELECT * FROM ({READ_SAVED_STATE})
    JOIN (SELECT preprocessor_state_path AS file_path, max(run_timestamp) AS last_run
          FROM training_runs GROUP BY ALL) USING (file_path)
    QUALIFY rank() OVER (ORDER BY last_run DESC, file_path DESC) = 1),
sensors AS (
    SELECT sensor_id, {expand_template(_SENSOR_STAT_PIVOT, [*_STORED_STATISTICS, SIGNAL_MEAN, SIGNAL_STD])},
        {expand_template("@_max - @_min AS @_range", TEMPERATURES)}
    FROM saved GROUP BY sensor_id),
filled AS (
    SELECT row_id, sensor_id, {expand_template(f"coalesce({_FILL}) AS @", MEASURES)}
    FROM {with_finite_measures("new_readings")} r),
clipped AS (
    SELECT * REPLACE (if(temperature_sensor_mean IS NULL, NULL, least(
        greatest(temperature_sensor_mean, {expand_template(_SAVED_VALUE, ["temperature_sensor_mean_lower_bound"])}),
        {expand_template(_SAVED_VALUE, ["temperature_sensor_mean_upper_bound"])})) AS temperature_sensor_mean)
    FROM {with_features("filled", "sensors")})
SELECT row_id, sensor_id, {expand_template(f"coalesce({_FILL}, 0) AS @", FEATURES)} FROM clipped r
"""
