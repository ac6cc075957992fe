"""Reference SQL for the data quality queries."""

from hivegauge.plans.common_sql import (
    VALID_RANGES,
    unpivot_measures,
    with_finite_measures,
    expand_template,
)
from hivegauge.schema import MEASURES, READING, SIGNAL

_WITHOUT_NAN = f"(SELECT * REPLACE ({expand_template('if(isnan(@), NULL, @) AS @', MEASURES)}) FROM readings)"

_NULL_COUNT = "SELECT '@', 'null', count(*) - count(@), []::DOUBLE[] FROM checked"

QUALITY_REPORT = f"""
WITH checked AS {_WITHOUT_NAN},
found(column_name, check_name, n_rows, examples) AS (
    {expand_template(_NULL_COUNT, READING.names, " UNION ALL ")}
    UNION ALL
    SELECT measure, 'range', count(*), list(value ORDER BY row_id)[1:3]
    FROM {unpivot_measures("checked")} JOIN {VALID_RANGES} USING (measure)
    WHERE value NOT BETWEEN low AND high GROUP BY measure)
SELECT column_name, check_name, n_rows, n_rows / (SELECT count(*) FROM readings) AS share, examples
FROM found WHERE n_rows > 0
"""

_DEVICES = expand_template(
    "SELECT *, '@' AS dimension, @ AS device FROM checked",
    ["gateway_id", "firmware_version_sensor", "firmware_version_gateway"],
    " UNION ALL ",
)

QUALITY_BY_DEVICE = f"""
WITH checked AS (
    SELECT *, {expand_template("@ IS NULL", MEASURES, " OR ")} AS missing,
        temperature_sensor NOT BETWEEN 0 AND 60 OR temperature_gateway NOT BETWEEN 0 AND 60
            OR {SIGNAL} NOT BETWEEN -150 AND 50 AS outside
    FROM {_WITHOUT_NAN})
SELECT dimension, device, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
    count(*) FILTER (missing) AS n_missing, count(*) FILTER (outside) AS n_out_of_range,
    count(*) FILTER (missing OR outside) / count(*) AS bad_share
FROM ({_DEVICES}) GROUP BY dimension, device
"""

INCOMPLETE_ROW_PATTERNS = f"""
SELECT concat_ws(',', {expand_template("if(@ IS NULL, '@', NULL)", sorted(READING.names))}) AS missing_columns,
    count(*) AS n_rows, count(*) / (SELECT count(*) FROM readings) AS share,
    {expand_template("count(*) FILTER (colony_size = upper('@')) AS n_@", "lms")},
    missing_columns = '' AS kept
FROM {_WITHOUT_NAN} GROUP BY missing_columns
"""

CLASS_DISTRIBUTION = """
WITH codes AS (
    SELECT colony_size, (row_number() OVER (ORDER BY colony_size) - 1)::INT AS class_index
    FROM readings WHERE colony_size IS NOT NULL GROUP BY colony_size)
SELECT dataset, colony_size, class_index, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
    count(DISTINCT sensor_id) AS n_sensors
FROM (SELECT *, 'readings' AS dataset FROM readings
      UNION ALL SELECT *, 'new_readings' FROM new_readings)
LEFT JOIN codes USING (colony_size)
WHERE colony_size IS NOT NULL GROUP BY dataset, colony_size, class_index
"""

LABEL_CONFLICTS = """
WITH used AS (
    SELECT sensor_id, colony_size AS size, lag(colony_size) OVER in_time AS previous,
        row_number() OVER in_time AS turn, count(*) OVER (PARTITION BY sensor_id, colony_size) AS n
    FROM readings WHERE sensor_id IS NOT NULL AND colony_size IS NOT NULL
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY timestamp_sensor NULLS FIRST, row_id))
SELECT sensor_id, list(DISTINCT size ORDER BY size) AS labels, count(*) AS n_rows,
    first(size ORDER BY n DESC, size) AS majority_label, count(*) - max(n) AS n_minority,
    count(*) FILTER (size <> previous) AS n_changes, arg_max(size, turn) AS last_label
FROM used GROUP BY sensor_id HAVING count(DISTINCT size) > 1
"""

MEASURE_DRIFT = f"""
WITH exports AS (
    SELECT *, 'train' AS side FROM {with_finite_measures("readings")}
    UNION ALL SELECT *, 'new' FROM {with_finite_measures("new_readings")}),
counted AS (
    SELECT measure, side, value,
        {expand_template("count(value) FILTER (side = '@') OVER up_to AS @_up_to", ["train", "new"])}
    FROM {unpivot_measures("exports")} WINDOW up_to AS (PARTITION BY measure ORDER BY value))
SELECT * EXCLUDE (steps),
    if(least(train_n, new_n) > 0, list_max([abs(s[1] / train_n - s[2] / new_n) FOR s IN steps]),
       NULL) AS ks_distance
FROM (
    SELECT measure,
        {expand_template("count(value) FILTER (side = '@') AS @_n", ["train", "new"])},
        {expand_template("avg((value IS NULL)::INT) FILTER (side = '@') AS @_null_share", ["train", "new"])},
        {expand_template("avg(value) FILTER (side = '@') AS @_mean", ["train", "new"])},
        list([train_up_to, new_up_to]) AS steps
    FROM counted GROUP BY measure)
"""
