"""DuckDB reference SQL for the cleaning queries."""

from hivegauge.plans.common_sql import (
    FIT_CTES,
    quantile_bounds,
    with_finite_measures,
    expand_template,
)
from hivegauge.schema import MEASURES, READING, TEXT_COLUMNS


def _build_fill_query(agg_func: str) -> str:
    return f"""
    WITH clean AS {with_finite_measures("readings")},
    fills AS (SELECT {expand_template(f"{agg_func}(@) AS @", MEASURES)} FROM clean)
    SELECT row_id, {expand_template("coalesce(r.@, f.@) AS @", MEASURES)},
        {expand_template("(r.@ IS NULL AND f.@ IS NOT NULL)::INT", MEASURES, " + ")} AS n_filled
    FROM clean r, fills f
    """


FILL_MEAN = _build_fill_query("avg")

FILL_MEDIAN = _build_fill_query("median")


def _mode_subquery(table: str) -> str:
    return f"(SELECT @ FROM {table} WHERE @ NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"


_MODE = f"""coalesce(
    if((SELECT count(@) < count(*) FROM readings),
       {_mode_subquery("readings")}, {_mode_subquery("new_readings")}),
    'Unknown') AS @"""

FILL_MODE = f"""
SELECT row_id, {expand_template("coalesce(r.@, m.@) AS @", TEXT_COLUMNS)},
    {expand_template("(r.@ IS NULL)::INT", TEXT_COLUMNS, " + ")} AS n_filled
FROM new_readings r, (SELECT {expand_template(_MODE, TEXT_COLUMNS)}) m
"""

DROP_INCOMPLETE_ROWS = f"""
SELECT * FROM readings
WHERE {expand_template("@ IS NOT NULL", READING.names, " AND ")} AND {expand_template("NOT isnan(@)", MEASURES, " AND ")}
"""

_CLIPPED = (
    "CASE WHEN @ < of_@.lo THEN of_@.lo WHEN @ > of_@.hi THEN of_@.hi ELSE @ END AS @"
)

CLIP_NEW_READINGS = f"""
WITH clean AS {with_finite_measures("readings")}
SELECT row_id, {expand_template(_CLIPPED, MEASURES)}
FROM {with_finite_measures("new_readings")}, {expand_template(quantile_bounds("clean", "@") + " of_@", MEASURES)}
"""


def _rule(rule_no: int, table: str, column: str) -> str:
    return f"""bounds_{rule_no} AS {quantile_bounds(table, column)},
    after_{rule_no} AS (SELECT r.* FROM {table} r, bounds_{rule_no} WHERE {column} BETWEEN lo AND hi),
    rule_{rule_no} AS (
        SELECT {rule_no} AS rule_no, '{column}' AS column_name, 'applied' AS status,
            lo AS lower_bound, hi AS upper_bound, n_in AS rows_in, n_in - n_out AS rows_removed
        FROM bounds_{rule_no}, (SELECT count(*) AS n_in FROM {table}),
            (SELECT count(*) AS n_out FROM after_{rule_no}))"""


SEQUENTIAL_OUTLIER_RULES = f"""
WITH {FIT_CTES},
{_rule(1, "engineered", "temperature_sensor_mean")},
{_rule(3, "after_1", "temperature_gateway_mean")},
{_rule(5, "after_3", "temperature_sensor")}
SELECT * FROM rule_1
UNION ALL SELECT 2, 'humidity', 'absent', NULL, NULL, count(*), 0 FROM after_1
UNION ALL SELECT * FROM rule_3
UNION ALL SELECT 4, 'gateway_id', 'not_numeric', NULL, NULL, count(*), 0 FROM after_3
UNION ALL SELECT * FROM rule_5
"""

OUTLIER_SENSORS = f"""
WITH {FIT_CTES}
SELECT sensor_id, n_rows, temperature_sensor_mean,
    CASE WHEN temperature_sensor_mean < lo THEN 'low' WHEN temperature_sensor_mean > hi THEN 'high'
    ELSE 'kept' END AS quantile_verdict,
    CASE WHEN temperature_sensor_mean <= 10 THEN 'dead'
    WHEN temperature_sensor_mean >= 50 THEN 'error' ELSE 'kept' END AS fixed_verdict
FROM sensors, bounds WHERE quantile_verdict <> 'kept' OR fixed_verdict <> 'kept'
"""

_TRIM_PASSES = ", ".join(f"""pass_{iteration} AS (
        SELECT sensor_id, n_values, value,
            if(bool_or(far) OVER (PARTITION BY sensor_id), {iteration}, rounds) AS rounds
        FROM (SELECT *, coalesce(
                  abs(value - avg(value) OVER sensor) > 3 * stddev_samp(value) OVER sensor + 1e-9,
                  false) AS far
              FROM pass_{iteration - 1} WINDOW sensor AS (PARTITION BY sensor_id))
        QUALIFY NOT far)""" for iteration in range(1, 11))

REPEATED_OUTLIER_TRIM = f"""
WITH pass_0 AS (
    SELECT sensor_id, count(*) OVER (PARTITION BY sensor_id) AS n_values,
        temperature_sensor AS value, 0 AS rounds
    FROM readings WHERE sensor_id IS NOT NULL AND isfinite(temperature_sensor)),
{_TRIM_PASSES}
SELECT sensor_id, n_values, count(*) AS n_kept, rounds, avg(value) AS kept_mean,
    stddev_samp(value) AS kept_std, min(value) AS kept_min, max(value) AS kept_max
FROM pass_10 GROUP BY sensor_id, n_values, rounds
"""
