"""Content hashes that are independent of row order and partitioning.

Each row is hashed to 128 bits, and the hashes are summed exactly. Unlike XOR, a sum does not let
duplicate rows cancel out. The hashes are for change detection and are not cryptographically secure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.skew import with_group_aggregates
from hivegauge.persistence.workspace import checkpoint

_HASH_PARTS = ("low", "high")


def _exact_sum(value: Column) -> Column:
    """Sum 64-bit values exactly, returning a decimal.

    Wide decimal addition is slow, so the four 16-bit chunks are summed as longs, which is safe for
    up to 2**47 rows, and recombined once per group. The most significant chunk carries the sign.
    """
    acc = F.sum(F.shiftright(value, 48)).cast("decimal(38,0)")
    for shift in (32, 16, 0):
        acc = acc * (1 << 16) + F.sum(F.shiftright(value, shift).bitwiseAND(0xFFFF))
    return acc


def _digest(header: str, row_hashes: list[Column]) -> Column:
    sums = [_exact_sum(value).cast("string") for value in row_hashes]
    return F.sha2(
        F.concat_ws("|", F.lit(header), F.count("*").cast("string"), *sums), 256
    )


def content_hash(df: DataFrame) -> Column:
    """Return an aggregate expression that hashes all columns of ``df`` to 64 hex digits."""
    columns = sorted(df.dtypes)
    # Spark's hash functions skip nulls, so prefix each value with a null flag.
    hash_inputs = [
        expr for name, _ in columns for expr in (F.isnull(name), F.col(name))
    ]
    hashes = [F.xxhash64(F.lit(part), *hash_inputs) for part in _HASH_PARTS]
    schema_header = ",".join(f"{name} {dtype}" for name, dtype in columns)
    return _digest(schema_header, hashes)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and a ``fingerprint`` of the whole table."""
    return df.agg(F.count("*").alias("n_rows"), content_hash(df).alias("fingerprint"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Hash each file's lines in order and identify the first file path with the same content.

    Lines are hashed before ranking, so their text is never shuffled.
    """
    n_lines = lines.count()
    hashed = lines.select(
        "file_path",
        "line_no",
        *[F.xxhash64(F.lit(part), "line").alias(part) for part in _HASH_PARTS],
    )
    ranked = with_running_aggregates(
        hashed, ["file_path"], ["line_no"], {"rank": total(F.lit(1))}, n_lines
    )
    per_file = ranked.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        _digest("lines", [F.xxhash64(part, "rank") for part in _HASH_PARTS]).alias(
            "fingerprint"
        ),
    )
    duplicate_aggregates = {"same_as": F.min("file_path"), "n_copies": F.count("*")}
    return with_group_aggregates(
        checkpoint(per_file), ["fingerprint"], duplicate_aggregates
    )
