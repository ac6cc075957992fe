"""SQL fragments shared by the DuckDB reference queries."""

from hivegauge.schema import MEASURES, SIGNAL, TEMPERATURES

TEMPERATURE_FEATURES = [
    f"{name}_{stat}"
    for name in TEMPERATURES
    for stat in ("mean", "std", "min", "max", "range")
]
HIGH_SIGNAL_FLAG = f"{SIGNAL}_high_signal"
SIGNAL_MEAN = f"{SIGNAL}_mean_by_sensor"
SIGNAL_STD = f"{SIGNAL}_std_by_sensor"
SIGNAL_DEVIATION = f"{SIGNAL}_deviation_from_sensor_mean"
SIGNAL_FEATURES = [HIGH_SIGNAL_FLAG, SIGNAL_MEAN, SIGNAL_STD, SIGNAL_DEVIATION]
FEATURES = TEMPERATURE_FEATURES + SIGNAL_FEATURES

VALID_RANGES = f"""(VALUES ('temperature_sensor', 0, 60), ('temperature_gateway', 0, 60),
    ('{SIGNAL}', -150, 50)) limits(measure, low, high)"""


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def with_finite_measures(table: str) -> str:
    """Build a subquery that replaces NaN and infinite measures with null."""
    return f"(SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @', MEASURES)}) FROM {table})"


def unpivot_measures(table: str) -> str:
    """Build a subquery that unpivots the measures into ``measure`` and ``value`` columns."""
    union_sql = expand_template(
        f"SELECT *, '@' AS measure, @ AS value FROM {table}", MEASURES, " UNION ALL "
    )
    return f"({union_sql})"


def statistics(over: str = "") -> str:
    """Build the twelve sensor aggregate expressions, with ``over`` as an optional OVER clause."""
    temperature_aggs = expand_template(
        f"""avg(@) {over} AS @_mean, stddev_samp(@) {over} AS @_std, min(@) {over} AS @_min,
        max(@) {over} AS @_max, max(@) {over} - min(@) {over} AS @_range""",
        TEMPERATURES,
    )
    return f"""{temperature_aggs}, avg({SIGNAL}) {over} AS {SIGNAL_MEAN},
        stddev_samp({SIGNAL}) {over} AS {SIGNAL_STD}"""


def quantile_bounds(table: str, column: str) -> str:
    """Build a one-row subquery of the interpolated 1% and 99% quantiles, ``lo`` and ``hi``."""
    quantile_exprs = expand_template(
        """v[floor(at_@)::BIGINT + 1] + (at_@ - floor(at_@))
            * (v[ceil(at_@)::BIGINT + 1] - v[floor(at_@)::BIGINT + 1]) AS @""",
        ["lo", "hi"],
    )
    return f"""(SELECT {quantile_exprs} FROM (
        SELECT list({column} ORDER BY {column}) AS v,
            0.01::DOUBLE * (count(*) - 1) AS at_lo, 0.99::DOUBLE * (count(*) - 1) AS at_hi
        FROM {table} WHERE {column} IS NOT NULL))"""


def with_features(imputed_table: str, stats_table: str) -> str:
    """Build a subquery adding sensor statistics, signal flag and deviation to imputed readings."""
    return f"""(SELECT *, if({SIGNAL} > 10, 1, 0)::DOUBLE AS {HIGH_SIGNAL_FLAG},
        abs({SIGNAL} - {SIGNAL_MEAN}) AS {SIGNAL_DEVIATION}
        FROM {imputed_table} LEFT JOIN {stats_table} USING (sensor_id))"""


_FILL_AGGREGATES = "avg(@) AS @, count(@) < count(*) AS @_had_nulls"

# CTEs that fit the default feature state on the ``readings`` table.
FIT_CTES = f"""
clean AS {with_finite_measures("readings")},
measure_means AS MATERIALIZED (SELECT {expand_template(_FILL_AGGREGATES, MEASURES)} FROM clean),
filled AS (
    SELECT r.* REPLACE ({expand_template("coalesce(r.@, m.@) AS @", MEASURES)}) FROM clean r, measure_means m),
sensors AS MATERIALIZED (
    SELECT sensor_id, count(*) AS n_rows, {statistics()}
    FROM filled WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
engineered AS {with_features("filled", "sensors")},
bounds AS {quantile_bounds("engineered", "temperature_sensor_mean")},
kept AS (SELECT e.* FROM engineered e, bounds WHERE temperature_sensor_mean BETWEEN lo AND hi),
feature_means AS (SELECT {expand_template(_FILL_AGGREGATES, FEATURES)} FROM kept)
"""

# The deduplicated log of served predictions.
DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM past_predictions)"


def utc_date(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"
