"""DuckDB reference SQL for the feature queries."""

from hivegauge.plans.common_sql import (
    SIGNAL_DEVIATION,
    FEATURES,
    FIT_CTES,
    HIGH_SIGNAL_FLAG,
    SIGNAL_MEAN,
    with_finite_measures,
    expand_template,
    statistics,
    utc_date,
    with_features,
)
from hivegauge.schema import MEASURES, READING, SIGNAL, TEMPERATURES

_TRAINING_TABLE = f"""{FIT_CTES},
training AS (
    SELECT row_id, sensor_id, {expand_template("coalesce(k.@, m.@, 0) AS @", FEATURES)}, colony_size
    FROM kept k, feature_means m WHERE colony_size IS NOT NULL)
"""

FIT_FEATURES = f"WITH {_TRAINING_TABLE} SELECT * FROM training"

FITTED_SENSOR_STATS = f"WITH {FIT_CTES} SELECT * FROM sensors"

_FILL_ROW = (
    "SELECT '@_fill_value' AS name, @ AS value, @_had_nulls AS had_nulls FROM learned"
)

FITTED_SCALARS = f"""
WITH {FIT_CTES}, learned AS (SELECT * FROM measure_means, feature_means)
{expand_template(_FILL_ROW, [*MEASURES, *FEATURES], " UNION ALL ")}
UNION ALL SELECT 'temperature_sensor_mean_lower_bound', lo, NULL FROM bounds
UNION ALL SELECT 'temperature_sensor_mean_upper_bound', hi, NULL FROM bounds
"""

_STORED_OR_OWN_MEAN = "if(m.@_had_nulls, m.@, NULL), avg(r.@) OVER ()"


def build_transform_query(
    fill: str = _STORED_OR_OWN_MEAN, sensors: str = "sensors"
) -> str:
    """Build the feature query for new readings. ``fill`` is the SQL that imputes column ``@``."""
    return f"""
    WITH {FIT_CTES},
    new_filled AS (
        SELECT row_id, sensor_id, {expand_template(f"coalesce(r.@, {fill}) AS @", MEASURES)}
        FROM {with_finite_measures("new_readings")} r, measure_means m),
    own_sensors AS (SELECT sensor_id, {statistics()} FROM new_filled GROUP BY sensor_id),
    clipped AS (
        SELECT e.* REPLACE (
            CASE WHEN temperature_sensor_mean < lo THEN lo WHEN temperature_sensor_mean > hi THEN hi
            ELSE temperature_sensor_mean END AS temperature_sensor_mean)
        FROM {with_features("new_filled", sensors)} e, bounds)
    SELECT row_id, sensor_id, {expand_template(f"coalesce(r.@, {fill}, 0) AS @", FEATURES)}
    FROM clipped r, feature_means m
    """


TRANSFORM_FEATURES = build_transform_query()

TRANSFORM_WITHOUT_STORED_STATS = build_transform_query(sensors="own_sensors")

_FILLED_EXPORTS_CTES = f"""{FIT_CTES},
both_filled AS (
    SELECT sensor_id, is_new, {expand_template("coalesce(r.@, m.@) AS @", MEASURES)}
    FROM (SELECT *, false AS is_new FROM clean
          UNION ALL SELECT *, true FROM {with_finite_measures("new_readings")}) r, measure_means m
    WHERE sensor_id IS NOT NULL)
"""

UPSERT_SENSOR_STATS = f"""
WITH {_FILLED_EXPORTS_CTES}
SELECT sensor_id, count(*) AS n_rows, {statistics()},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM both_filled GROUP BY sensor_id
"""

SENSOR_STATE_DRIFT = f"""
WITH {_FILLED_EXPORTS_CTES}
SELECT sensor_id,
    CASE WHEN bool_and(is_new) THEN 'unseen' WHEN bool_or(is_new) THEN 'known'
    ELSE 'silent' END AS status,
    count(*) FILTER (NOT is_new) AS n_train,
    count(*) FILTER (is_new) AS n_new,
    avg(temperature_sensor) FILTER (NOT is_new) AS stored_mean,
    stddev_samp(temperature_sensor) FILTER (NOT is_new) AS stored_std,
    avg(temperature_sensor) FILTER (is_new) AS new_mean,
    if(stored_std >= 0.001, (new_mean - stored_mean) / stored_std, NULL) AS mean_shift
FROM both_filled GROUP BY sensor_id
"""

LEGACY_FEATURES = f"""
WITH filled AS (
    SELECT * REPLACE ({expand_template("coalesce(@, avg(@) OVER ()) AS @", TEMPERATURES)})
    FROM {with_finite_measures("readings")})
SELECT row_id, sensor_id,
    {expand_template("avg(@) OVER sensor AS @_mean", TEMPERATURES)},
    {expand_template("stddev_samp(@) OVER sensor AS @_std", TEMPERATURES)},
    max(temperature_sensor) OVER sensor - min(temperature_sensor) OVER sensor AS sensor_temp_range,
    max(temperature_gateway) OVER sensor - min(temperature_gateway) OVER sensor
        AS gateway_temp_range,
    avg({SIGNAL}) OVER sensor AS {SIGNAL}_mean,
    stddev_samp({SIGNAL}) OVER sensor AS {SIGNAL}_std,
    if({SIGNAL} > 10, 1, 0) AS high_transmission,
    abs({SIGNAL} - {SIGNAL}_mean) AS transmission_deviation,
    colony_size,
    {expand_template("@ IS NOT NULL", [*READING.names, f"{SIGNAL}_std"], " AND ")} AS complete
FROM filled WHERE sensor_id IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY temperature_sensor_mean > 10 AND temperature_sensor_mean < 50
"""

_TIMESTAMPED_READINGS = f"""(SELECT * FROM {with_finite_measures("readings")}
    WHERE sensor_id IS NOT NULL AND timestamp_sensor IS NOT NULL)"""

POINT_IN_TIME_FEATURES = f"""
SELECT row_id, sensor_id, n_earlier, {expand_template("@", FEATURES)} FROM (
    SELECT row_id, sensor_id, count(*) OVER earlier AS n_earlier, {statistics("OVER earlier")},
        if({SIGNAL} > 10, 1, 0)::DOUBLE AS {HIGH_SIGNAL_FLAG}, abs({SIGNAL} - {SIGNAL_MEAN}) AS {SIGNAL_DEVIATION}
    FROM {_TIMESTAMPED_READINGS}
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY epoch_us(timestamp_sensor)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

TRAILING_WEEK_SENSOR_STATS = f"""
WITH dated AS (SELECT *, {utc_date("timestamp_sensor")} AS taken_on FROM {_TIMESTAMPED_READINGS})
SELECT d.sensor_id, reading_day, count(*) AS n_rows, {statistics()}
FROM (SELECT DISTINCT sensor_id, taken_on AS reading_day FROM dated) d
JOIN dated r ON r.sensor_id = d.sensor_id AND taken_on BETWEEN reading_day - 6 AND reading_day
GROUP BY d.sensor_id, reading_day
"""

_FEATURE_VALUES = f"""{_TRAINING_TABLE},
feature_values AS (UNPIVOT training ON {expand_template("@", FEATURES)} INTO NAME feature VALUE value)
"""

CLASS_FEATURE_PROFILE = f"""
WITH {_FEATURE_VALUES}
SELECT colony_size, feature, count(*) AS n_rows, avg(value) AS feature_mean,
    stddev_samp(value) AS feature_std, min(value) AS feature_min,
    median(value) AS feature_median, max(value) AS feature_max
FROM feature_values GROUP BY colony_size, feature
"""

FEATURE_CORRELATIONS = f"""
WITH {_FEATURE_VALUES}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
    if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9,
       corr(a.value, b.value), NULL) AS correlation
FROM feature_values a JOIN feature_values b USING (row_id)
GROUP BY a.feature, b.feature
HAVING list_position({FEATURES}, a.feature) < list_position({FEATURES}, b.feature)
"""
