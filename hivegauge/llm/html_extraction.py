"""Extract the main text of web pages using per-host wrapper induction.

1. Pick a sample page with each host's most common layout, and align every page to it using simple
   tree matching. This assigns a *slot* to each text block.
2. Count nodes across each host's pages to find the constant ones. These form the host's template,
   along with the recurring texts of rotating slots such as ads. The region whose slots hold the
   most variable text is the host's content region.
3. Extract that region from each page and remove the template. Values naturally repeat in tables and
   quotes, so those inside the region are kept intact unless all of their text is constant.

Reader comments and some menus vary just as articles do, so elements that are marked as such or
consist of links are excluded up front. Only counts are grouped by host, never the pages themselves.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hivegauge.llm.arrays import decode_strings
from hivegauge.llm.dom import parse_page
from hivegauge.llm.page_layout import lay_out
from hivegauge.llm.rows import KEY_COLUMNS, content_key
from hivegauge.llm.sites import extract_host
from hivegauge.llm.tasks import map_texts
from hivegauge.llm.tree_matching import as_sample, compute_shapes
from hivegauge.operators.skew import lookup_join
from hivegauge.persistence.workspace import materialize

_LAYOUT_SCHEMA = """
    blocks array<struct<
        text: string, slot: long, is_prose: boolean, is_repeat: boolean, region: long, weight: long,
        opens_slot: boolean, inset: int
    >>,
    regions array<struct<
        slot: long, weight: long, first: int, end: int, headline: int, number: int
    >>
"""
_CONTAINER_TAG = r"(?i)<(article|aside|div|footer|form|header|main|nav|section|table)\b"
_SLICE_BYTES = 1 << 20


def extract_main_text(
    pages: DataFrame,
    constant_share: float = 0.7,
    min_pages: int = 2,
    min_avg_repeats: int = 5,
) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. See ``induce_wrappers`` for the parameters.

    Null, empty and textless pages produce an empty string, and long or deeply nested pages are not
    truncated. Rows without a URL are treated as one host. For a single-page host, extraction relies
    on markup alone. Duplicate pages count once but each produce an output row. Ties between regions
    go to the first. Other columns are ignored, and empty input returns no rows.
    """
    aligned = materialize(align_pages(pages), compression="zstd")
    wrappers, rotating_nodes = induce_wrappers(
        aligned, constant_share, min_pages, min_avg_repeats
    )

    def region_sort_key(region: Column) -> Column:
        is_content_region = region.slot.eqNullSafe(F.col("content"))
        return F.struct(
            is_content_region, region.weight, -region.first, region.alias("region")
        )

    def is_in_region(_: Column, position: Column) -> Column:
        region = F.col("region")
        return position.between(region.first, region.end - 1) | (
            position == region.headline
        )

    def contains_block(nodes_col: str, block: Column) -> Column:
        return F.coalesce(F.array_contains(nodes_col, _node_key(block)), F.lit(False))

    def is_inset(block: Column) -> Column:
        return block.inset >= F.col("region.number")

    def is_varying(block: Column) -> Column:
        in_template = contains_block("template", block) | contains_block(
            "rotating", block
        )
        in_varying_inset = F.array_contains("varying_insets", block.inset)
        return F.when(is_inset(block), in_varying_inset).otherwise(~in_template)

    insets = F.filter(
        "inside", lambda block: is_inset(block) & ~contains_block("template", block)
    ).inset
    # An entirely constant article is one the host has republished, so fall back to all its prose.
    text = F.coalesce(F.nullif(F.array_join("varying.text", "\n"), F.lit("")), "whole")
    return (
        lookup_join(
            _with_rotating_nodes(aligned, rotating_nodes),
            wrappers,
            ["host"],
            ["page_id", "url"],
        )
        .withColumn(
            "region", F.array_max(F.transform("regions", region_sort_key)).region
        )
        .withColumn("inside", F.filter("blocks", is_in_region))
        # The explode prevents Spark from inlining the array and recomputing it for every block.
        .withColumn("varying_insets", F.explode(F.array(F.array_distinct(insets))))
        .withColumn("varying", F.filter("inside", is_varying))
        .withColumn(
            "whole", F.array_join(F.filter("inside", lambda b: b.is_prose).text, "\n")
        )
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _with_rotating_nodes(aligned: DataFrame, rotating_nodes: DataFrame) -> DataFrame:
    """Add each page's own ``rotating`` nodes, since a host's full set may not fit in one row."""
    keyed = aligned.select("*", *content_key("host", "blocks.slot", "blocks.text"))
    non_prose_keys = F.transform(
        F.filter("blocks", lambda block: ~block.is_prose), _node_key
    )
    nodes = keyed.select(*KEY_COLUMNS, "host", F.explode(non_prose_keys).alias("node"))
    matched = lookup_join(nodes, rotating_nodes, ["host", "node"], KEY_COLUMNS, "inner")
    nodes_by_page = materialize(
        matched.groupBy(*KEY_COLUMNS).agg(F.collect_set("node").alias("rotating"))
    )
    return lookup_join(keyed, nodes_by_page, KEY_COLUMNS, ["page_id", "url"])


def align_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``host``, with its ``blocks`` and ``regions`` aligned to the host's slots."""
    html = F.coalesce("html", F.lit("")).alias("text")
    pages = pages.select("page_id", "url", extract_host("url").alias("host"), html)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LAYOUT_SCHEMA))

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        samples = map(json.loads, decode_strings(batch["sample"]))
        columns = zip(*map(lay_out, decode_strings(batch["text"]), samples))
        layout = {
            field.name: pa.array(values, field.type)
            for field, values in zip(arrow_schema, columns)
        }
        return pa.record_batch(
            {name: batch[name] for name in ("page_id", "url", "host")} | layout
        )

    joined = lookup_join(
        pages, _sample_shapes(pages), ["host"], ["page_id", "url"], "inner"
    )
    return map_texts(
        joined,
        align_batch,
        f"{pages.drop('text').schema.toDDL()}, {_LAYOUT_SCHEMA}",
        _SLICE_BYTES,
    )


def _sample_shapes(pages: DataFrame) -> DataFrame:
    """Materialize the tree shape of one sample page per host, as JSON in ``sample``."""

    def serialize_shapes(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = (parse_page(html)[0] for html in decode_strings(batch["text"]))
        samples = [json.dumps(as_sample(compute_shapes(root)[root])) for root in roots]
        return pa.record_batch({"host": batch["host"], "sample": samples})

    pages = pages.select("host", "text", F.xxhash64("text").alias("page"))
    layout_hash = F.xxhash64(F.regexp_extract_all("text", F.lit(_CONTAINER_TAG)))
    layout_counts = pages.groupBy("host", layout_hash).agg(
        F.count("*").alias("n"), F.min("page").alias("page")
    )
    sample_keys = layout_counts.groupBy("host").agg(
        F.max(F.struct("n", "page")).page.alias("page")
    )
    samples = lookup_join(
        pages, materialize(sample_keys), ["host", "page"], ["text"], "inner"
    )
    return materialize(
        map_texts(samples.distinct(), serialize_shapes, "host string, sample string")
    )


def induce_wrappers(
    aligned: DataFrame,
    constant_share: float = 0.7,
    min_pages: int = 2,
    min_avg_repeats: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables: each host's ``content`` slot and ``template``, and its rotating nodes.

    A node is constant if its text appears in its slot on more than ``constant_share`` of the host's
    distinct pages, and on at least ``min_pages`` (doubled for prose, which may match by chance). The
    template lists these nodes, so it is at most a few times the size of the host's average page. A
    non-prose slot is rotating if more than ``constant_share`` of the pages fill it and its texts
    occur at least ``min_avg_repeats`` times on average. Its rotating nodes are the texts that appear
    in it on at least ``min_pages`` pages.
    """

    def hash_block(block: Column) -> Column:
        return block.withField("text", _node_key(block)).dropFields("is_repeat")

    nodes = F.transform(
        F.filter("blocks", lambda block: ~block.is_repeat), hash_block
    ).alias("blocks")
    distinct_pages = materialize(
        aligned.select("host", nodes).distinct(), compression="zstd"
    )
    host_totals = materialize(
        distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    node_counts = (
        lookup_join(distinct_pages, host_totals, ["host"], ["blocks"])
        .select("host", "n_pages", F.inline("blocks"))
        .groupBy("host", "n_pages", "region", "slot", "is_prose", "text")
        .agg(
            F.count("*").alias("n"),
            F.count_if("opens_slot").alias("n_opened"),
            F.max("weight").alias("weight"),
        )
    )

    n, is_prose = F.col("n"), F.col("is_prose")
    page_threshold = constant_share * F.col("n_pages")
    is_constant = (n > page_threshold) & (
        n >= F.when(is_prose, 2 * min_pages).otherwise(min_pages)
    )
    slots = node_counts.groupBy("host", "n_pages", "region", "slot", "is_prose").agg(
        F.collect_list(F.when(is_constant, F.col("text"))).alias("template"),
        F.sum(
            F.when(~is_constant, F.col("weight") / n).otherwise(0).cast("long")
        ).alias("varying"),
    )
    template = F.flatten(
        F.collect_list(F.when(F.size("template") > 0, F.col("template")))
    )
    regions = slots.groupBy("host", "region").agg(
        template.alias("template"), F.sum("varying").alias("varying")
    )
    content_region = F.max(F.struct("varying", "region")).region
    wrappers = regions.groupBy("host").agg(
        content_region.alias("content"), template.alias("template")
    )

    non_prose = materialize(node_counts.where(~is_prose))
    slot_keys = ["host", "region", "slot"]
    is_rotating = (
        (F.sum("n_opened") > page_threshold) & (F.avg(n) >= min_avg_repeats)
    ).alias("rotates")
    rotating_slots = materialize(
        non_prose.groupBy(*slot_keys, "n_pages")
        .agg(is_rotating)
        .where("rotates")[slot_keys]
    )
    rotating_nodes = lookup_join(
        non_prose.where(n >= min_pages), rotating_slots, slot_keys, ["text"], "inner"
    )
    rotating_nodes = rotating_nodes.select(
        "host", F.col("text").alias("node")
    ).distinct()
    return materialize(wrappers), materialize(rotating_nodes)


def _node_key(block: Column) -> Column:
    return F.xxhash64(block.slot, block.text)
