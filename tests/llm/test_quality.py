import random

import pytest

from hivegauge.llm import queries
from hivegauge.llm.quality import drop_low_quality, score_quality, with_site_priors
from tests.llm.corpus import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    preserves_colliding_columns,
    generate_text,
    supplied,
    table,
)
from tests.support import data_dir, make_dataframe

LABEL_SCHEMA = "doc_id long, quality int"
PAGE_SCHEMA = "key_high long, key_low long, host string, section string, belief double"


def compute_section_priors(spark, site_counts):
    """Return the prior of an extra neutral page per section, given its good and bad page counts."""
    pages = [
        (*site, probability)
        for site, (n_good, n_bad) in site_counts.items()
        for probability in [0.5] + [1.0] * n_good + [0.0] * n_bad
    ]
    priors_df = with_site_priors(
        make_dataframe(spark, [(i, i, *x) for i, x in enumerate(pages)], PAGE_SCHEMA)
    )
    neutral_rows = priors_df.filter("belief = 0.5").collect()
    return {(row.host, row.section): row.site_prior for row in neutral_rows}


def test_sparse_site_priors_shrink_toward_parent_level(spark, any_scale):
    site_counts = {}
    for i in range(6):
        site_counts |= {(f"good{i}", "a"): (45, 5), (f"good{i}", "b"): (37, 13)}
        site_counts |= {(f"bad{i}", "a"): (5, 45), (f"bad{i}", "b"): (13, 37)}
    site_counts |= {
        ("good0", "new"): (0, 0),
        ("bad0", "new"): (0, 0),
        ("good1", "spam"): (0, 60),
    }
    site_counts |= {("sparse", "a"): (0, 1), ("unseen", "a"): (0, 0)}
    priors = compute_section_priors(spark, site_counts)
    global_mean = (
        sum(n_good for n_good, _ in site_counts.values()) + len(site_counts) / 2
    ) / sum(n_good + n_bad + 1 for n_good, n_bad in site_counts.values())
    assert priors["unseen", "a"] == pytest.approx(global_mean)
    assert priors["bad2", "a"] < priors["sparse", "a"] < global_mean
    assert priors["bad0", "new"] < 0.3 and priors["good0", "new"] > 0.7
    assert priors["good1", "spam"] < 0.1 and priors["good1", "a"] > 0.8


def test_sites_differing_only_by_sampling_noise_get_similar_priors(spark):
    rng = random.Random(2)
    good_counts = {
        (f"host{i}", s): rng.binomialvariate(10, 0.7) for i in range(900) for s in "ab"
    }
    priors = compute_section_priors(
        spark, {site: (n_good, 10 - n_good) for site, n_good in good_counts.items()}
    )
    assert max(priors.values()) - min(priors.values()) < 0.1


def test_site_prior_determines_quality_when_text_is_uninformative(spark):
    rows = [(i, generate_text(0, 50), f"http://host{i % 6}.test/") for i in range(120)]
    labels_df = table(spark, [(i, i % 2) for i in range(100)], LABEL_SCHEMA)
    result = drop_low_quality(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), labels_df
    ).collect()
    assert sorted(row.doc_id for row in result) == list(range(1, 120, 2))
    assert preserves_colliding_columns(result)


def test_handles_edge_case_rows(spark):
    # The spam text is synthetic.
    rows = [
        (i, generate_text(i, 40 + i) if i % 4 else "BUY NOW!!! " * (9 + i), "a")
        for i in range(80)
    ]
    good_rows = [
        (None, generate_text(1, 70), None),
        *[(90, generate_text(2, 70), "b")] * 2,
        (91, generate_text(3, 30_000), ""),
    ]
    bad_rows = [
        (90, "WIN $$$ " * 30, None),
        (92, None, "a"),
        (93, "", None),
        (94, " \n", "b"),
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] + [(1, 1), (None, 0), (90, None)]
    result = score_quality(
        table(spark, rows + good_rows + bad_rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        table(spark, labels, LABEL_SCHEMA),
    )
    result = result.collect()
    assert {row[:3] for row in result if not row.kept} == {*rows[::4], *bad_rows}
    assert all(row.quality_score == 0 for row in result if row.doc_id in (92, 93, 94))
    assert len(result) == 88 and preserves_colliding_columns(result)


def test_handles_empty_input(spark):
    empty_labels_df = table(spark, [], LABEL_SCHEMA)
    (row,) = score_quality(
        table(spark, [(1, "text", "a")], DOCUMENT_WITH_SOURCE_SCHEMA), empty_labels_df
    ).collect()
    assert (row.evidence, row.quality_score, row.kept) == (0, 0.5, True)
    assert (
        score_quality(
            table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), empty_labels_df
        ).count()
        == 0
    )


def test_held_out_recall_on_sample_documents(spark):
    input_dir = data_dir("sf0.1")
    docs_df, labels_df = (
        queries.read_corpus_table(spark, input_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0"), queries.document_address()
    )
    predictions = dict(scored_df.select("doc_id", "kept").collect())
    held_out = [row for row in supplied("labels", "sf0.1") if row["doc_id"] % 3 == 0]
    for label, min_recall in [(0, 0.95), (1, 0.99)]:
        is_correct = [
            predictions[row["doc_id"]] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
