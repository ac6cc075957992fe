from collections import Counter

from hivegauge.llm import queries, queries_sql
from hivegauge.llm.line_dedup import drop_boilerplate_lines
from hivegauge.llm.sites import extract_host, extract_section
from tests.llm.corpus import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    preserves_colliding_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows, data_dir, make_dataframe, run_sql


def test_drops_boilerplate_lines_per_host(spark, any_scale):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    # Each case is (doc_id, text, source, expected text, expected n_lines_dropped).
    cases = [
        (i, f"Menu\n\n{i}\n Menu\r", f"https://A.test/{i}", f"\n{i}", 2)
        for i in range(60)
    ]
    cases += [(60, "Menu", "a.test", "", 1), (None, "x\nMenu", "a.test", "x", 1)] * 2
    cases += [(61, long_text.replace("\n", "\nMenu\n"), "a.test", long_text, 49_999)]
    cases += [(62, "again\n" * 99, "a.test", "again\n" * 99, 0)]
    cases += [(63, None, "a.test", None, 0), (63, "", "a.test", "", 0)]
    cases += [
        (70 + i, text, "half.test", text, 0)
        for i, text in enumerate(["Menu", None] * 3)
    ]
    cases += [(80 + i, "Menu", "small.test", "Menu", 0) for i in range(2)]
    cases += [(90 + i, f"Hi\n{i}", None, str(i), 1) for i in range(3)]
    docs_df = table(spark, [case[:3] for case in cases], DOCUMENT_WITH_SOURCE_SCHEMA)
    result = drop_boilerplate_lines(docs_df, max_share=0.5, min_pages=3).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines_dropped) for row in result
    ) == Counter((case[0], *case[3:]) for case in cases)
    assert preserves_colliding_columns(result)


def test_exact_and_near_duplicates_count_as_one_page(spark):
    first_line = generate_text(100, 90)
    second_line = generate_text(101, 50)
    bodies = [generate_text(i, 40) for i in range(20)] + [
        f"{generate_text(102, 30)}\n{generate_text(103, 30)}"
    ] * 500
    bodies += [f"{first_line} Edit{i}\n{second_line}" for i in range(250)]
    bodies += [f"{first_line}\n{second_line} Edit{i}" for i in range(250)]
    # The footer appears in 5 of 22 deduplicated documents, but under 1% of rows or distinct texts.
    footer_doc_ids = {0, 1, 2, 20, 520}
    rows = [
        (i, body + "\nFollow us" * (i in footer_doc_ids), "a")
        for i, body in enumerate(bodies)
    ]
    result = drop_boilerplate_lines(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    ).collect()
    assert len(result) == len(rows)
    assert [row.doc_id for row in result if row.text != bodies[row.doc_id]] == []


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate_lines(table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)).count()
        == 0
    )


def test_extracts_host_and_section_from_url(spark):
    expected = {
        "HTTPS://me@Example.org:8080/blog/1?a=/b/": ("example.org", "blog"),
        "example.org/page.html": ("example.org", ""),
        "http://[::1]:80/a/": ("[::1]", "a"),
        "//src1/en/": ("src1", "en"),
        "src1": ("src1", ""),
        None: ("", ""),
    }
    urls_df = make_dataframe(spark, [(url,) for url in expected], "url string")
    result = urls_df.select(
        "url", extract_host("url"), extract_section("url")
    ).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_matches_reference_sql_on_sample_documents(spark):
    input_dir = data_dir("sf0.1")
    result = queries.texts_without_boilerplate(spark, input_dir).toArrow()
    assert_same_rows(result, run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, input_dir))
    assert sum(result["n_lines_dropped"].to_pylist()) > 1000
