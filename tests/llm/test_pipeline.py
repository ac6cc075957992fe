from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from hivegauge.llm import queries
from hivegauge.persistence.workspace import materialize
from tests.llm.corpus import (
    collect_row_counts,
    preserves_colliding_columns,
    generate_text,
    table,
)
from tests.support import write_rows
from tests.test_lost_executors import losing_shuffle_output

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(777, 30)

# Synthetic corpus: every fifth text is spam, and the others end with a boilerplate footer.
TEXTS = {
    i: f"{generate_text(i, 80 + i)}\nFollow us" if i % 5 else "WIN!!! " * (20 + i)
    for i in range(60)
}
TEXTS |= {
    60: generate_text(1, 81) + " Indeed.",
    61: generate_text(2, 82),
    62: f"{generate_text(62, 60)} {BENCHMARK_TEXT}",
}
TEXTS |= {63: None, 64: "", 65: generate_text(65, 9000), None: generate_text(66, 90)}
ROWS = [(i, text, "en", "a", len(text or "")) for i, text in TEXTS.items()]
ROWS += [ROWS[3], (67, generate_text(67, 90), None, None, None)]


def write_tables(base_dir, document_rows):
    tables = {
        "documents": (document_rows, DOCUMENTS_SCHEMA),
        "labels": (
            [(i, int(i % 5 > 0)) for i in range(50)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(0, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, (rows, ddl) in tables.items():
        schema = StructType.fromDDL(ddl)
        write_rows(
            base_dir / f"{name}.parquet",
            [dict(zip(schema.names, row)) for row in rows],
            schema,
        )
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir, docs_df = write_tables(tmp_path, ROWS), table(
        spark, ROWS, DOCUMENTS_SCHEMA
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, input_dir))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            i
            for (i,) in collect_row_counts(docs_df[["doc_id"]])
            - collect_row_counts(result_df[["doc_id"]])
        )
        docs_df = result_df
    assert dropped_ids == {
        "quality_classifier": [*range(0, 60, 5), 63, 64],
        "line_dedup": [],
        "near_dedup": [3, 60, 61],
        "decontamination": [62],
    }
    cleaned_rows = docs_df.collect()
    assert all(
        "Follow us" not in row.text and row.n_chars == len(row.text)
        for row in cleaned_rows
    )
    assert preserves_colliding_columns(cleaned_rows)

    packed_rows = collect_row_counts(corpus_pipeline.pack(spark, docs_df, input_dir))
    assert Counter(row[0] for row in packed_rows if row[1] == 0) == Counter(
        row.doc_id for row in cleaned_rows
    )
    with losing_shuffle_output(spark):
        assert collect_row_counts(corpus_pipeline.run(spark, input_dir)) == packed_rows


def test_keeps_one_intact_document_from_large_duplicate_cluster(spark, tmp_path):
    first_line = generate_text(100, 90)
    second_line = generate_text(101, 50)
    full_text = f"{first_line}\n{second_line}"
    cluster_texts = [full_text] * 15 + [
        f"{first_line} {generate_text(i, 2)}\n{second_line}" for i in range(10)
    ]
    cluster_texts += [f"{full_text} {generate_text(i, 2)}" for i in range(10)]
    duplicate_rows = [
        (i, f"{text}\nFollow us", "en", "a", None)
        for i, text in enumerate(cluster_texts, 100)
    ]
    input_dir = write_tables(tmp_path, ROWS + duplicate_rows)
    packed_df = corpus_pipeline.run(spark, input_dir).filter("doc_id >= 100")
    expected_df = corpus_pipeline.pack(
        spark, table(spark, [(100, full_text)]), input_dir
    )
    assert (
        packed_df.select("doc_id", "ids").collect()
        == expected_df.select("doc_id", "ids").collect()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.near_duplicate_groups, queries.exported_tokens],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tmp_path, query):
    input_dir = write_tables(tmp_path, ROWS)
    expected = collect_row_counts(query(spark, input_dir))
    with losing_shuffle_output(spark):
        assert collect_row_counts(query(spark, input_dir)) == expected
