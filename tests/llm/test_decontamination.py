import pytest

from hivegauge.llm import queries
from hivegauge.llm.decontamination import drop_contaminated, flag_contamination
from hivegauge.llm.templates import ContaminationRule, TemplateIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    generate_text,
    supplied,
    table,
)
from tests.support import data_dir

ITEM_SCHEMA = "item_id long, text string"

# These questions are synthetic and do not come from any real benchmark.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} to the same market. If {} starts first, "
    "how many more {} must {} walk before they meet?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "km", "Ann", "3.5", "km", "Tom", "km", "Ann"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Émile", "seven", "miles", "Zoe", "1,200", "miles", "Émile", "miles", "Zoe"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Bob", 1, "miles", "Sue", 2, "hours", "Joe", "kg", "Kim"
)
SHORT_QUESTION = "Which gas makes bread rise?"


def leaks(
    *texts,
    items=(QUESTION, SHORT_QUESTION, "1 2 3 4 5 6 7 8 9 10 11 12 13 14", "Why?", ""),
):
    return {
        (x.text, x.item): x
        for x in TemplateIndex(items, ContaminationRule()).leaks(texts)
    }


@pytest.mark.parametrize(
    "copy",
    [QUESTION, QUESTION.upper(), QUESTION.lower(), QUESTION.replace(" ", " |\n")],
)
def test_detects_copies_regardless_of_case_and_spacing(copy):
    assert list(
        leaks(f"{generate_text(1, 50)} {copy} {generate_text(2, 50)}").values()
    ) == [(0, 0, 1.0, 0)]


def test_detects_variants_only_with_consistent_substitutions():
    numeric_variant = QUESTION.replace("12 km", "9km")
    matches = leaks(
        QUESTION_VARIANT,
        INCONSISTENT_VARIANT,
        f"{INCONSISTENT_VARIANT} {QUESTION_VARIANT}",
        numeric_variant,
    )
    assert {key: leak[2:] for key, leak in matches.items()} == {
        (0, 0): (1.0, 9),
        (2, 0): (1.0, 9),
        (3, 0): (1.0, 1),
    }


@pytest.mark.parametrize(
    "values",
    [
        ("Tom", 12, "twenty five", "Ann"),
        ("Tom", "one hundred and six", "twenty-five", "Ann"),
        ("Jean Paul", 12, 5, "Mary Ann"),
    ],
)
def test_detects_substitutions_with_different_word_counts(values):
    # Synthetic question.
    template = "{} has {} apples and gives {} to {}. How many are left?"
    item = template.format("Tom", 12, 5, "Ann")
    variant = template.format(*values)
    n_changed = sum(old != new for old, new in zip(("Tom", 12, 5, "Ann"), values))
    assert list(leaks("Ask Bob", variant, items=[item]).values()) == [
        (1, 0, 1.0, n_changed)
    ]
    assert list(leaks(item, items=[variant]).values()) == [(0, 0, 1.0, n_changed)]


def test_multiword_substitutions_match_in_lowercase_but_not_when_inconsistent():
    lowercase_variant = QUESTION.replace("3.5", "twenty five").lower()
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Bob", "forty two", "miles", "Sue Lee", 2, "hours", "Joe Lee", "kg", "Kim"
    )
    assert list(leaks(lowercase_variant, inconsistent_variant).values()) == [
        (0, 0, 1.0, 1)
    ]


def test_detects_partial_and_edited_copies():
    words = QUESTION.split()
    with_insertion = " ".join([*words[:11], "very", "quickly", *words[11:22]])
    matches = leaks(
        " ".join(words[5:19]),
        " ".join(words[5:14]),
        with_insertion,
        f"Quiz: {SHORT_QUESTION}",
    )
    assert set(matches) == {(0, 0), (2, 0), (3, 1)}


def test_ignores_trivial_matches_and_items_split_across_documents():
    assert not leaks(
        " ".join(map(str, range(1, 99))), "Which gas makes", "bread rise?", "Why?"
    )


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 150], ids=["one_pass", "several_passes"]
)
def test_handles_edge_case_rows(spark, index_bytes):
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (3, SHORT_QUESTION),
        (None, generate_text(8, 30)),
        (9, None),
    ]
    rows = [
        (1, f"{generate_text(1, 60_000)} {QUESTION_VARIANT}"),
        (2, f"{SHORT_QUESTION} {QUESTION}"),
        (3, generate_text(8, 30)),
    ]
    rows += [
        (None, SHORT_QUESTION),
        (4, SHORT_QUESTION),
        (4, SHORT_QUESTION),
        (4, "clean"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = table(spark, rows)
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    result = flag_contamination(
        docs_df, benchmark_df, index_bytes=index_bytes
    ).collect()
    flagged = [
        (r.doc_id or 0, r.item_ids, r.reparameterised) for r in result if r.contaminated
    ]
    assert sorted(flagged) == [
        (0, [3], False),
        (1, [7], True),
        (2, [3, 7], False),
        (3, [], False),
        *[(4, [3], False)] * 2,
    ]
    assert len(result) == len(rows) and preserves_colliding_columns(result)


def test_drops_contaminated_rows_and_handles_empty_input(spark, any_scale):
    docs_df = table(spark, [(1, QUESTION_VARIANT), (2, None)])
    benchmark_df = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 2
    assert drop_contaminated(table(spark, []), benchmark_df).count() == 0


def test_matches_substring_search_on_sample_documents(spark):
    items = [(row["item_id"], row["text"].casefold()) for row in supplied("benchmark")]
    texts = {row["doc_id"]: row["text"].casefold() for row in supplied("documents")}
    expected = {
        doc_id: [i for i, item in items if item in text]
        for doc_id, text in texts.items()
    }
    result = queries.benchmark_leaks(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.item_ids for row in result} == expected
    assert any(expected.values())
