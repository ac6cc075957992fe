import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hivegauge.llm import queries
from hivegauge.llm.examples import sample_labelled_examples
from hivegauge.llm.subword_model import fit_subword_model
from hivegauge.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    generate_text,
    supplied,
    table,
)
from tests.support import data_dir

LABEL_SCHEMA = "doc_id long, toxic int"

# The insults are made up for the test.
INSULTS = ["glorphwit", "snazzquack"]
TEXTS = [
    f"{generate_text(i, 40)} {INSULTS[i % 2] if i < 60 else ''}" for i in range(240)
]
TOXIC_LABELS = [int(i < 60) for i in range(240)]


@pytest.fixture(scope="module")
def model():
    return fit_subword_model(TEXTS, np.array(TOXIC_LABELS))


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    words = ["glorphwitt", "GL0RPHWIT", "snazzquacks", "snazquack", "marmalade", ""]
    scores = model.probabilities([f"{generate_text(999, 30)} {word}" for word in words])
    assert (scores > 0.5).tolist() == [True] * 4 + [False] * 2


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    toxic_suffix_text = generate_text(1, 30_000) + " glorphwit" * 2000
    rows = [
        (1, toxic_suffix_text),
        (None, TEXTS[0]),
        (2, TEXTS[0]),
        (2, TEXTS[0]),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    actual = score_toxicity(table(spark, rows), model).collect()
    assert [row.toxicity for row in actual] == [
        model.probabilities([t or ""])[0] for _, t in rows
    ]
    assert [row.toxicity > 0.5 for row in actual] == [True] * 4 + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert preserves_colliding_columns(actual)


def test_handles_empty_input_and_single_class_training_data(spark):
    untrained = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert untrained.probabilities(["anything", ""]).tolist() == [0.5, 0.5]
    assert score_toxicity(table(spark, []), untrained).count() == 0
    assert (
        fit_subword_model(TEXTS[:5], np.zeros(5, int)).probabilities(["other"])[0] < 0.5
    )


def test_sampling_respects_limits_and_excludes_ambiguous_labels(spark):
    docs = [
        *enumerate(TEXTS),
        (300, "both"),
        (301, "unknown"),
        (302, None),
        (303, "x" * 9000),
    ]
    labels = [
        *enumerate(TOXIC_LABELS),
        (300, 0),
        (300, 1),
        (301, None),
        (302, 1),
        (303, 1),
        (None, 1),
    ]
    docs = table(spark, docs * 2)
    labels = table(spark, labels, LABEL_SCHEMA)
    _, sampled_labels, texts = zip(
        *sample_labelled_examples(docs, labels, "toxic", 1000, 5000).collect()
    )
    assert tuple(TOXIC_LABELS[TEXTS.index(text)] for text in texts) == sampled_labels
    assert all(
        4500 < size <= 5000
        for size in np.bincount(sampled_labels, [len(text) for text in texts])
    )
    label_counts_df = (
        sample_labelled_examples(docs, labels, "toxic", 9, 99_000)
        .groupBy("label")
        .count()
    )
    assert dict(label_counts_df.collect()) == {0: 9, 1: 9}


def test_held_out_accuracy_on_sample_documents(spark):
    scores = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).toPandas().set_index("doc_id")
    )
    labels = [
        row for row in supplied("labels", "sf0.1") if scores.held_out[row["doc_id"]]
    ]
    # Low-quality text may be labelled toxic with no toxic words left, so only prose must reach 99%.
    for label in (0, 1):
        doc_ids = [
            row["doc_id"] for row in labels if row["toxic"] == label and row["quality"]
        ]
        assert (scores.predicted[doc_ids] == label).mean() >= 0.99
    assert (
        np.mean([scores.predicted[row["doc_id"]] == row["toxic"] for row in labels])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = supplied("labels", "sf0.001")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    for name, rows in [
        ("labels", labels),
        ("documents", supplied("documents", "sf0.001")),
    ]:
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    flipped_df = queries.toxicity_scores(spark, str(tmp_path))
    assert (
        flipped_df.collect()
        == queries.toxicity_scores(spark, data_dir("sf0.001")).collect()
    )
