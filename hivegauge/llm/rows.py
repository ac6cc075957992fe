"""Helpers for joining annotations back to a table with an arbitrary schema and no unique key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.operators.skew import lookup_join

KEY_COLUMNS = ("key_high", "key_low")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def content_key(*columns: Column | str) -> list[Column]:
    """Return a null-safe 128-bit hash of the columns, split across the two ``KEY_COLUMNS``."""
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    return [F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in KEY_COLUMNS]


def annotate_rows(
    docs: DataFrame,
    join_key: list[Column],
    annotations: DataFrame,
    output_columns: Mapping[str, Column],
    **helper_columns: Column,
) -> DataFrame:
    """Left-join ``annotations`` to ``docs`` and add the ``output_columns`` derived from them.

    ``join_key`` is a ``content_key``; ``annotations`` is a materialised table with at most one row
    per key. Output expressions can reference the annotation columns (null for unmatched rows), the
    ``helper_columns`` and the ``row`` struct.
    """
    joined = lookup_join(
        docs.select(pack_row(), *join_key), annotations, KEY_COLUMNS, ["row.doc_id"]
    )
    return unpack_rows(joined.withColumns(helper_columns), output_columns)


def pack_row() -> Column:
    """Pack all columns into a single ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, output_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_columns``, replacing same-named columns."""
    row_columns = {
        name.lower() if name.lower() in output_columns else name: F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        [expr.alias(name) for name, expr in {**row_columns, **output_columns}.items()]
    )
