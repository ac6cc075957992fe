"""Detect benchmark items in a corpus, including those with altered numbers, names or units.

The benchmark's template windows form the build side of a broadcast hash join, so corpus windows are
never shuffled. The benchmark's size is computed first; if it is too large for a single index, the
join runs in multiple passes.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.arrays import decode_strings
from hivegauge.llm.rows import (
    KEY_COLUMNS,
    annotate_rows,
    content_key,
    pack_row,
    text_or_empty,
)
from hivegauge.llm.tasks import map_texts
from hivegauge.llm.templates import ContaminationRule, TemplateIndex
from hivegauge.persistence.workspace import materialize

INDEX_BYTES = 4 << 20

_MATCH_TYPE = pa.struct(
    {
        "text": pa.int64(),
        "item": pa.int64(),
        "share": pa.float64(),
        "slots_changed": pa.int64(),
    }
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Annotate each row with its matches against a benchmark of ``item_id`` and ``text``.

    Adds ``contaminated``, ``item_ids`` (sorted ascending), ``overlap`` (the largest matched fraction
    of any item's tokens) and ``reparameterised`` (some item matches only with different slot
    values). Each pass over the corpus handles about ``index_bytes`` of benchmark text.

    Null and empty texts are never flagged, and long texts are not truncated. Items with too few
    ordinary words never match; an item with a null id flags the row but is omitted from
    ``item_ids``. Duplicate rows are each annotated, and duplicate items count once. Other columns
    pass through unless an output column has the same name. An empty benchmark flags no rows, and an
    empty corpus returns no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_passes = math.ceil(n_bytes / index_bytes)
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    join_key = content_key("doc_id", "text")
    texts = docs.select(*join_key, text_or_empty())
    pass_matches = (
        _find_contamination(texts, items.filter(bucket == i), rule)
        for i in range(n_passes)
    )
    matches_by_doc = (
        reduce(lambda a, b: a.union(b), pass_matches)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("share").alias("share"),
            F.max("slots_changed").alias("slots_changed"),
        )
    )
    output_columns = {
        "contaminated": F.col("share").isNotNull(),
        "item_ids": F.coalesce("items", F.array()),
        "overlap": F.coalesce("share", F.lit(0.0)),
        "reparameterised": F.coalesce("slots_changed", F.lit(0)) > 0,
    }
    return annotate_rows(docs, join_key, materialize(matches_by_doc), output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, leaving the columns unchanged."""
    flagged = flag_contamination(
        docs.select("doc_id", "text", pack_row()), benchmark, rule
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def _find_contamination(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Run one join pass and materialize one row per matching (text, item) pair."""
    items_table = items.toArrow()
    index = TemplateIndex(decode_strings(items_table["text"]), rule)
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (index, items_table["item_id"].combine_chunks())
    )

    def probe_index(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, item_ids = broadcast.value
        matches = pa.array(index.leaks(decode_strings(batch["text"])), _MATCH_TYPE)
        return pa.record_batch(
            {name: batch[name].take(matches.field("text")) for name in KEY_COLUMNS}
            | {"item_id": item_ids.take(matches.field("item"))}
            | {name: matches.field(name) for name in ("share", "slots_changed")}
        )

    key_schema = "".join(f"{name} long, " for name in (*KEY_COLUMNS, "item_id"))
    matches = materialize(
        map_texts(texts, probe_index, key_schema + "share double, slots_changed long")
    )
    broadcast.destroy()
    return matches
