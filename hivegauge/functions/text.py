"""Column expressions for parsing CSV text and file paths. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampType

# Field values treated as null (exact match).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ZERO_MANTISSA = r"\A[^1-9eE]*+(?:[eE]|\z)"
_ISO_TIME = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def split_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes; return null for malformed quoting."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_csv_fields``."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse column names from a header, ignoring any BOM; return an empty array if malformed."""
    names = F.transform(
        split_csv_fields(F.regexp_replace(line, "\\A\ufeff", "")), unquote
    )
    return F.coalesce(names, F.array().cast("array<string>"))


def unless_null_token(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_integer(text: Column) -> Column:
    """Check for digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def is_decimal(text: Column) -> Column:
    """Check for a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number. A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer without precision loss, including forms like ``7.0`` and ``7e3``."""
    magnitude = F.abs(parse_decimal(text))
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        F.when(is_integer(text), text.try_cast("bigint"))
        .when(
            magnitude >= 1,
            F.when(
                decimal_value == F.floor(decimal_value),
                decimal_value.try_cast("bigint"),
            ),
        )
        .when((magnitude == 0) & text.rlike(_ZERO_MANTISSA), 0)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    trimmed = F.trim(text)
    minute_prefix = F.substring(trimmed, 1, 16)
    suffix = F.substr(trimmed, F.lit(17))
    default_seconds = F.when(suffix.startswith(":"), "").otherwise(":00")
    default_zone = F.when(suffix.rlike("[Z+-]"), "").otherwise("Z")
    normalized = F.concat(minute_prefix, default_seconds, suffix, default_zone)
    return F.when(trimmed.rlike(_ISO_TIME), normalized.try_cast("timestamp"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as the data type of its column in the readings schema."""
    parsers = {
        LongType(): parse_whole,
        DoubleType(): parse_decimal,
        TimestampType(): parse_time,
    }
    return parsers.get(data_type, unless_null_token)(text)


def file_name(path: Column) -> Column:
    """Return the basename: the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def get_parent_dir(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)
