"""Score document quality by combining a text classifier with a site-level prior.

The proportion of high-quality pages varies between hosts, and between the path sections of a host.
The variance at each level is estimated from the whole corpus (empirical Bayes), and determines how
far a sparse section is shrunk toward its host, and a sparse host toward the corpus. Posteriors are
the linear estimators of Jewell's hierarchical credibility model (1975). A document's prior is its
section's *leave-one-out* posterior, and the document's own text then updates the odds.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.arrays import decode_strings
from hivegauge.llm.examples import (
    collect_examples,
    get_valid_labels,
    sample_labelled_examples,
)
from hivegauge.llm.quality_model import (
    QualityModel,
    fit_quality_model,
    compute_text_statistics,
)
from hivegauge.llm.rows import (
    KEY_COLUMNS,
    annotate_rows,
    content_key,
    pack_row,
    text_or_empty,
)
from hivegauge.llm.sites import extract_host, extract_section
from hivegauge.llm.tasks import map_texts
from hivegauge.operators.skew import lookup_join
from hivegauge.persistence.workspace import materialize

# Clamp the site prior so it cannot override strong text evidence, however many pages the site has.
_MIN_PRIOR = 0.01


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    address: Column | str = "source",
    threshold: float = 0.5,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``evidence``, ``site_prior``, ``quality_score`` and a ``kept`` flag to every row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The classifier is fitted on at most
    ``max_rows`` texts and ``max_bytes`` per class. Site statistics cover all documents, using the
    label where available and the predicted probability otherwise. ``address`` is a column of URLs
    or host names. Rows that score at least ``threshold`` are marked as kept.

    Null and blank texts score 0, have no evidence or prior, and are excluded from site statistics.
    Long texts are not truncated. Duplicate rows are counted once and get the same result. Rows
    without an address are grouped as one host. Null and conflicting labels are ignored, and the
    evidence is 0 unless both classes have examples. Other columns pass through unless an output
    column has the same name. Empty input returns no rows.
    """
    valid_labels = materialize(get_valid_labels(labels, "quality"))
    n_labels, n_positive = valid_labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    model = _fit_from_examples(
        sample_labelled_examples(docs, valid_labels, "label", max_rows, max_bytes)
    )
    key = content_key("doc_id", address, "text")
    site_columns = extract_host(address).alias("host"), extract_section(address).alias(
        "section"
    )
    pages = docs.select(
        *key, F.col("doc_id").cast("long"), *site_columns, text_or_empty()
    )

    base_log_odds = math.log((n_positive + 1) / (n_labels - n_positive + 1))
    belief = F.coalesce("label", _sigmoid(F.col("evidence") + base_log_odds)).alias(
        "belief"
    )
    scored_pages = (
        _with_evidence(pages.filter(F.col("text").rlike(r"\S")), model)
        .groupBy(*KEY_COLUMNS, "doc_id", "host", "section")
        .agg(F.max("evidence").alias("evidence"))
        .join(valid_labels, "doc_id", "left")
        .select(*KEY_COLUMNS, "host", "section", "evidence", belief)
    )
    priors = with_site_priors(materialize(scored_pages))

    prior = F.col("site_prior")
    score = F.coalesce(
        _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))), F.lit(0.0)
    )
    output_columns = {
        "evidence": F.col("evidence"),
        "site_prior": prior,
        "quality_score": score,
        "kept": score >= threshold,
    }
    return annotate_rows(
        docs,
        key,
        materialize(priors.select(*KEY_COLUMNS, "evidence", prior)),
        output_columns,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    address: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their original columns."""
    nested = docs.select("doc_id", "text", address, pack_row())
    nested = nested.toDF("doc_id", "text", "url", "row")
    return (
        score_quality(nested, labels, "url", threshold).filter("kept").select("row.*")
    )


def with_site_priors(pages: DataFrame) -> DataFrame:
    """Add a leave-one-out ``site_prior`` to each page.

    ``pages`` must be materialized and have ``KEY_COLUMNS``, ``host``, ``section`` and ``belief``.
    """
    belief, n = F.col("belief"), F.col("n")
    mean = pages.agg(F.avg(belief)).first()[0] or 0.0
    sections = materialize(
        pages.groupBy("host", "section").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(belief - mean).alias("excess"),
            F.sum((belief - mean) ** 2).alias("squares"),
        )
    )
    host_ratio, section_ratio = _estimate_variance_ratios(sections)

    def to_host_contribution(value: Column, size: Column) -> Column:
        """Downweight a section total so even a large section counts as one sample of its host."""
        return value / (1 + section_ratio * size)

    weight = to_host_contribution(n, n)
    residual = to_host_contribution(F.col("excess"), n)
    hosts = sections.groupBy("host").agg(
        F.sum(weight).alias("host_weight"), F.sum(residual).alias("host_excess")
    )
    site_stats = materialize(
        lookup_join(sections, materialize(hosts), ["host"], ["section"])
    )

    loo_count = n - 1
    loo_residual = F.col("excess") - (belief - mean)
    host_weight = (
        F.col("host_weight") - weight + to_host_contribution(loo_count, loo_count)
    )
    host_residual = (
        F.col("host_excess") - residual + to_host_contribution(loo_residual, loo_count)
    )
    host_effect = host_ratio * host_residual / (1 + host_ratio * host_weight)
    site_effect = (section_ratio * loo_residual + host_effect) / (
        1 + section_ratio * loo_count
    )
    prior = F.greatest(
        F.least(mean + site_effect, F.lit(1 - _MIN_PRIOR)), F.lit(_MIN_PRIOR)
    )
    joined = lookup_join(pages, site_stats, ["host", "section"], KEY_COLUMNS)
    return joined.select(*pages.columns, prior.alias("site_prior"))


def _estimate_variance_ratios(sections: DataFrame) -> tuple[float, float]:
    """Estimate the host and section variances, each relative to the within-section variance.

    Uses the method of moments: a level's variance is the covariance of two pages that share it.
    """
    n = F.col("n")
    residual = F.col("excess")
    sum_squares = F.col("squares")
    hosts = sections.groupBy("host").agg(
        F.sum(n).alias("pages"),
        F.sum(sum_squares).alias("squares"),
        F.sum((residual**2 - sum_squares) / n).alias("within"),
        F.sum(n - 1).alias("pairs_within"),
        ((F.sum(residual) ** 2 - F.sum(residual**2)) / F.sum(n)).alias("across"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("pairs_across"),
    )
    totals = hosts.agg(*[F.sum(name).alias(name) for name in hosts.columns[1:]]).first()
    if not totals.squares:
        return 0.0, 0.0
    # If no pair of pages distinguishes the two levels, attribute all their variance to the host.
    section_cov = totals.within / totals.pairs_within if totals.pairs_within else 0.0
    host_cov = (
        totals.across / totals.pairs_across
        if totals.pairs_across >= 0.5
        else section_cov
    )
    host_variance = max(host_cov, 0.0)
    section_variance = max(section_cov - host_variance, 0.0)
    total_variance = totals.squares / totals.pages
    page_variance = max(
        total_variance - host_variance - section_variance, total_variance / 100
    )
    return host_variance / page_variance, section_variance / page_variance


def _fit_from_examples(examples: DataFrame) -> QualityModel | None:
    """Fit the model, collecting only the examples' statistics to the driver, not their texts."""

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        statistics = compute_text_statistics(decode_strings(batch["text"]))
        return batch.drop_columns("text").append_column(
            "statistics", pa.array(list(statistics))
        )

    rows = collect_examples(
        map_texts(
            examples, extract_features, "hash long, label int, statistics array<double>"
        )
    )
    return fit_quality_model(
        np.array(rows["statistics"].to_pylist()), rows["label"].to_numpy()
    )


def _with_evidence(pages: DataFrame, model: QualityModel | None) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence = (
            model.evidence(decode_strings(batch["text"]))
            if model
            else np.zeros(batch.num_rows)
        )
        return batch.drop_columns("text").append_column("evidence", pa.array(evidence))

    return map_texts(
        pages, score_batch, f"{pages.drop('text').schema.toDDL()}, evidence double"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
