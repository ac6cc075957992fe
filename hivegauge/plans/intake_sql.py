"""Reference SQL for the ingestion queries."""

from hivegauge.plans.common_sql import expand_template
from hivegauge.schema import MEASURES, READING_VALUES, SIGNAL, export_name

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_NULL_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')"
)

# SQL templates that cast the string placeholder ``@`` to each data type.
_CAST_TEMPLATES = {
    "string": f"if(@ IN {_NULL_TOKENS}, NULL, @)",
    "double": f"if(regexp_full_match(@, {_DECIMAL_PATTERN}), TRY_CAST(@ AS DOUBLE), NULL)",
    "bigint": f"""if(regexp_full_match(@, {_DECIMAL_PATTERN}) AND TRY_CAST(@ AS DECIMAL(38, 18)) % 1 = 0,
        TRY_CAST(TRY_CAST(@ AS DECIMAL(38, 18)) AS BIGINT), NULL)""",
    "timestamp": rf"""TRY_CAST(
        CASE WHEN regexp_full_match(trim(@), '{_TIMESTAMP_PATTERN}') THEN trim(@) || 'Z'
        WHEN regexp_full_match(trim(@), '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN trim(@) END
        AS TIMESTAMPTZ)""",
}

_FILE_CTES = f"""
split AS MATERIALIZED (
    SELECT file_path, line_no, line, is_header,
        if(regexp_full_match(text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*'),
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || text, ',({_FIELD_PATTERN})', 1)],
           NULL) AS fields
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
              if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS text
          FROM csv_lines)),
files AS (
    SELECT file_path, regexp_replace(file_path, '(^|/)backup_([^/]*)$', '\\1\\2') AS source_path,
        coalesce(fields, []) AS header,
        [c FOR c IN ['sensor_id', 'timestamp', 'temperature_sensor', 'temperature_gateway', 'size']
         IF NOT list_contains(header, c)] AS missing_columns
    FROM split WHERE is_header),
records AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
    FROM split JOIN files USING (file_path) WHERE NOT is_header AND line <> '')
"""

_IS_LOADED = """len(missing_columns) = 0
    AND (source_path = file_path OR source_path NOT IN (SELECT file_path FROM files))"""


def _cast_column(column: str) -> str:
    template = _CAST_TEMPLATES[READING_VALUES[column].dataType.simpleString()]
    return expand_template(
        template, [f"fields[list_position(header, '{export_name(column)}')]"]
    )


LOAD_CSV_EXPORTS = f"""
WITH {_FILE_CTES}
SELECT file_path, line_no, {", ".join(f"{_cast_column(c)} AS {c}" for c in READING_VALUES.names)}
FROM records WHERE reason IS NULL AND {_IS_LOADED}
"""

QUARANTINED_EXPORT_LINES = f"""
WITH {_FILE_CTES}
SELECT file_path, line_no, reason, line FROM records WHERE reason IS NOT NULL AND {_IS_LOADED}
"""

EXPORT_FILE_ACCOUNTS = f"""
WITH {_FILE_CTES},
handled AS (
    SELECT file_path, reason IS NULL AS loaded, {_cast_column("sensor_id")} AS sensor_id,
        {_cast_column("timestamp_sensor")} AS timestamp_sensor
    FROM records WHERE len(missing_columns) = 0)
SELECT file_path, if(len(missing_columns) = 0, 'loaded', 'rejected') AS status,
    count(*) FILTER (loaded) AS n_loaded, count(*) FILTER (NOT loaded) AS n_quarantined,
    count(*) FILTER (loaded AND sensor_id IS NULL) AS n_without_sensor,
    max(timestamp_sensor) FILTER (loaded) AS last_timestamp
FROM files LEFT JOIN handled USING (file_path) WHERE source_path = file_path GROUP BY ALL
"""

RESOLVE_EXPORT_SOURCES = f"""
WITH {_FILE_CTES},
sources AS (
    SELECT DISTINCT source_path,
        if(source_path IN (SELECT file_path FROM files), source_path, file_path) AS used_path
    FROM files)
SELECT s.source_path, used_path, used_path <> s.source_path AS used_backup, missing_columns,
    list_contains(header, '{SIGNAL}') AS has_signal,
    (SELECT count(*) FROM records r WHERE r.file_path = used_path) AS n_lines
FROM sources s JOIN files ON file_path = used_path
"""

INFER_EXPORT_TYPES = rf"""
WITH {_FILE_CTES},
cells AS (
    SELECT file_path, position, column_name, line_no,
        {expand_template(_CAST_TEMPLATES["string"], ["fields[position]"])} AS value
    FROM (SELECT file_path, generate_subscripts(header, 1)::INT AS position,
              unnest(header) AS column_name FROM files)
    LEFT JOIN (SELECT * FROM records WHERE reason IS NULL) USING (file_path))
SELECT file_path, position, column_name, count(value) AS n_values,
    count(line_no) - count(value) AS n_null,
    count(*) FILTER (NOT regexp_full_match(value, {_DECIMAL_PATTERN})) AS n_unreadable,
    CASE WHEN n_unreadable > 0 OR count(line_no) = 0 THEN 'text'
    WHEN n_null = 0 AND bool_and(regexp_full_match(value, ' *[+-]?\d+ *')) THEN 'integer'
    ELSE 'float' END AS inferred_type
FROM cells GROUP BY file_path, position, column_name
"""

_KNOWN_EXPORT_COLUMNS = ", ".join(
    f"'{export_name(name)}'" for name in READING_VALUES.names
)

# Omits the content hash, which other engines cannot reproduce.
EXPORT_PROFILES = f"""
WITH {_FILE_CTES},
cells AS (
    SELECT file_path, position, name, line_no,
        name IN ({_KNOWN_EXPORT_COLUMNS}) AND list_position(names, name) = position AS is_taken,
        {expand_template(_CAST_TEMPLATES["string"], ["fields[position]"])} AS value,
        {expand_template(_CAST_TEMPLATES["double"], ["value"])} AS number
    FROM (SELECT file_path, header AS names, generate_subscripts(header, 1) AS position,
              unnest(header) AS name FROM files WHERE {_IS_LOADED})
    LEFT JOIN (SELECT * FROM records WHERE reason IS NULL) USING (file_path)),
counted AS (
    SELECT file_path, position, name, is_taken, count(line_no) AS n, n - count(value) AS n_null,
        CASE WHEN NOT is_taken OR count(number) < count(value) THEN NULL
        WHEN name LIKE 'temperature%' THEN count(*) FILTER (number NOT BETWEEN 0 AND 60)
        WHEN name = '{SIGNAL}' THEN count(*) FILTER (number NOT BETWEEN -150 AND 50)
        END AS n_outside
    FROM cells GROUP BY file_path, position, name, is_taken)
SELECT file_path, max(n) AS n_rows, list(name ORDER BY position) AS column_names,
    coalesce(list(name ORDER BY position) FILTER (NOT is_taken), []) AS extra_columns,
    list(n_null ORDER BY position) AS null_counts, list(n_outside ORDER BY position) AS range_counts
FROM counted GROUP BY file_path
"""

_OPTIONAL_TEXT = [
    "firmware_version_sensor",
    "gateway_id",
    "timestamp_gateway",
    "firmware_version_gateway",
    "experiment_point_id",
]
_OPTIONAL = [*MEASURES, *_OPTIONAL_TEXT]
_JSON_FIELD = "(doc ->> '$.@')"

VALIDATE_REQUESTS = f"""
WITH parsed AS (
    SELECT DISTINCT request_id,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM score_requests),
typed AS (
    SELECT *, {expand_template(expand_template(_CAST_TEMPLATES["bigint"], [_JSON_FIELD]) + " AS @", ["sensor_id"])},
        if(json_type(doc, '$.timestamp') = 'VARCHAR', doc ->> '$.timestamp', NULL)
            AS timestamp_text,
        {expand_template(expand_template(_CAST_TEMPLATES["double"], [_JSON_FIELD]) + " AS @", MEASURES)},
        {expand_template(f"if(json_type(doc, '$.@') = 'VARCHAR', {_JSON_FIELD}, NULL) AS @", _OPTIONAL_TEXT)}
    FROM parsed),
judged AS (
    SELECT *, if(doc IS NULL, ['body'], list_sort([name FOR name IN [
        if(sensor_id IS NULL, 'sensor_id', NULL), if(timestamp_text IS NULL, 'timestamp', NULL),
        {expand_template(f"if(@ IS NULL AND {_JSON_FIELD} IS NOT NULL, '@', NULL)", _OPTIONAL)}
    ] IF name IS NOT NULL])) AS errors
    FROM typed)
SELECT request_id, len(errors) = 0 AS valid, errors,
    {expand_template("if(valid, @, NULL) AS @", ["sensor_id", "timestamp_text", *_OPTIONAL])}
FROM judged
"""

MERGE_READING_EXPORTS = f"""
SELECT * EXCLUDE (row_id) REPLACE ({expand_template("if(isnan(@), NULL, @) AS @", MEASURES)}), row_id,
    count(*) OVER (PARTITION BY sensor_id, timestamp_sensor) AS n_versions
FROM (SELECT *, 'readings' AS source FROM readings
      UNION ALL SELECT *, 'new_readings' FROM new_readings)
WHERE sensor_id IS NOT NULL AND timestamp_sensor IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp_sensor ORDER BY source = 'readings', row_id DESC) = 1
"""
