"""Strict, type-aware access to JSON text through Spark's variant type."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant; return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, and accepted only if that is the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    starts_with_brace = text.rlike(r"\A\s*+\{")
    parsed = F.try_parse_json(wrapped)

    def unwrap(values: Column) -> Column:
        sentinel_matches = F.try_variant_get(values, "$[1]", "string") == sentinel
        return F.when(
            sentinel_matches & starts_with_brace,
            F.try_variant_get(values, "$[0]", "variant"),
        )

    # Binding the parsed value to a lambda variable parses the text once instead of once per use.
    return F.transform(F.array(parsed), unwrap)[0]


def deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate JSON object keys, keeping the last value; return null for invalid JSON.

    JSON allows duplicate keys, but the variant type does not.
    """

    def normalize_json(payload: bytes | None) -> str | None:
        try:
            return json.dumps(json.loads(payload.decode())) if payload else None
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf("string")
    def normalize_json_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(map(normalize_json, payloads.to_pylist()), pa.string())

    return normalize_json_udf(text.cast("binary"))


def member(value: Column, path: str) -> Column:
    """Extract the field at a dotted path in a JSON object, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map; return null for other types."""
    return value.try_cast("map<string,variant>")


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for other types."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast any JSON value to text. Strings are unquoted and JSON null becomes SQL null."""
    return value.try_cast("string")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def has_type(value: Column, type_name: str, or_null: bool = False) -> Column:
    """Check that a value has the given SQL type; ``or_null`` also accepts null or missing."""
    actual_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return actual_type.isin(type_name, "VOID") if or_null else actual_type == type_name


def as_string(value: Column) -> Column:
    """Extract a JSON string; return null for other types."""
    return F.when(is_string(value), as_text(value))


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double; return null for other types."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, as_text(value).try_cast("double"))
