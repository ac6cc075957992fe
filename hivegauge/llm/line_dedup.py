"""Remove boilerplate lines that repeat across many pages of the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.near_dedup import group_near_duplicates
from hivegauge.llm.rows import KEY_COLUMNS, annotate_rows, content_key
from hivegauge.llm.sites import extract_host
from hivegauge.operators.skew import lookup_join
from hivegauge.persistence.workspace import materialize

_WHITESPACE_CHARS = " \t\r\f\v\N{NO-BREAK SPACE}"


def find_boilerplate_lines(
    docs: DataFrame,
    url_col: str = "source",
    max_share: float = 0.01,
    min_pages: int = 4,
) -> DataFrame:
    """Materialize the boilerplate of each ``host``: ``line`` (a hash), ``n_pages`` and ``share``.

    A line is boilerplate if it appears on more than ``max_share`` of a host's pages and on at least
    ``min_pages``, which protects small sites. Duplicates count as one page for both thresholds, so
    a frequently republished document is not mistaken for boilerplate. Exact duplicates are always
    merged. Near-duplicates (see ``NearDedupConfig``) are merged only among texts that could lose a
    line: those containing a line found in at least ``min_pages`` distinct texts on some host.
    """
    host = extract_host(url_col).alias("host")
    page_hash = F.xxhash64("text").alias("page")
    texts = docs.select("doc_id", host, page_hash, "text")
    hashed = texts.select(
        "host", "page", F.array_distinct(_hash_lines()).alias("lines")
    )
    pages = materialize(hashed.distinct())
    lines = pages.select("host", "page", F.explode("lines").alias("line")).dropna()
    # Map-side partial aggregation keeps hot hosts and hot lines from causing skew.
    frequent_lines = (
        lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages)
    )
    frequent_lines = materialize(frequent_lines.select("line").distinct())
    lines = materialize(
        lookup_join(lines, frequent_lines, ["line"], ["host", "page"], "inner")
    )
    canonical_pages = _find_canonical_pages(
        texts, materialize(lines.select("page").distinct())
    )

    def count_distinct_pages(
        df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        n_documents = F.count_distinct(F.coalesce("original", "page")).alias(output_col)
        return (
            lookup_join(df, canonical_pages, ["page"], keys)
            .groupBy(*keys)
            .agg(n_documents)
        )

    line_counts = count_distinct_pages(lines, ["host", "line"], "n_pages")
    candidates = materialize(line_counts.filter(F.col("n_pages") >= min_pages))
    host_totals = materialize(
        count_distinct_pages(pages.drop("lines"), ["host"], "host_pages")
    )
    share = (F.col("n_pages") / F.col("host_pages")).alias("share")
    line_shares = lookup_join(candidates, host_totals, ["host"], ["line"]).select(
        *candidates.columns, share
    )
    return materialize(line_shares.filter(F.col("share") > max_share))


def drop_boilerplate_lines(
    docs: DataFrame,
    url_col: str = "source",
    max_share: float = 0.01,
    min_pages: int = 4,
) -> DataFrame:
    """Remove lines found by ``find_boilerplate_lines`` from ``text`` and add ``n_lines_dropped``.

    ``url_col`` names a column of URLs or hostnames. Lines are split on newlines and trimmed before
    comparison. A line counts once per page, however often it occurs there.

    Blank lines are always kept. Null and empty texts are unchanged but count as pages. Exact and
    near-duplicates count once, and each loses only its host's boilerplate. A text that is entirely
    boilerplate becomes empty; no rows are dropped. Rows without a URL are treated as one host, and a
    line exactly at ``max_share`` is kept. Long texts are not truncated. Other columns pass through,
    and empty input returns no rows.
    """
    boilerplate = find_boilerplate_lines(docs, url_col, max_share, min_pages).select(
        "host", "line"
    )
    join_key = content_key("doc_id", url_col, "text")
    pages = docs.select(*join_key, extract_host(url_col).alias("host"), "text")
    lines = pages.select(
        *KEY_COLUMNS, "host", F.posexplode(_hash_lines()).alias("number", "line")
    )
    matched = lookup_join(
        lines.dropna(), boilerplate, ["host", "line"], KEY_COLUMNS, "inner"
    )
    lines_to_drop = materialize(
        matched.groupBy(*KEY_COLUMNS).agg(F.collect_set("number").alias("dropped"))
    )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    output_columns = {
        "text": F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
            cleaned_text
        ),
        "n_lines_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)),
    }
    return annotate_rows(
        docs, join_key, lines_to_drop, output_columns, lines=F.split("row.text", "\n")
    )


def _find_canonical_pages(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize a mapping from each near-duplicate in ``pages`` to its canonical ``original``."""
    candidates = lookup_join(texts, pages, ["page"], ["host", "doc_id"], "inner")
    distinct_texts = materialize(
        candidates.select(F.col("page").alias("doc_id"), "text").distinct()
    )
    duplicates = group_near_duplicates(distinct_texts).filter(~F.col("kept"))
    return materialize(
        duplicates.select("doc_id", "component_id").toDF("page", "original")
    )


def _hash_lines() -> Column:
    """Hash each trimmed line of ``text``, returning null for blank lines."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
