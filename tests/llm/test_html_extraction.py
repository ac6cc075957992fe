"""Tests for HTML main-text extraction. All pages, ads and reader comments here are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hivegauge.llm import queries
from hivegauge.llm.dom import parse_page
from hivegauge.llm.html_extraction import extract_main_text
from hivegauge.llm.page_layout import lay_out
from hivegauge.llm.tree_matching import match_trees, compute_shapes, assign_slots
from tests.llm.corpus import collect_row_counts, generate_text, supplied, table
from tests.support import data_dir

PAGE_SCHEMA = "page_id long, url string, html string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <h1> <script> <svg> <![x <!-- & <".split()


def shape(page):
    root, _ = parse_page(page)
    return compute_shapes(root)[root]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;\n <b>b</b>c&nbsp;&#233;&lt;p&gt;<p>d<br>e",
            ["a & bc é<p>", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<div>a<div>b</div>c</span></div><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<p hidden>a<p>b<b class=ad>c</b><button>d</button>e<i style="display:none">f',
            ["be"],
        ),
        ("<p>a<![CDATA[b]]><![if x]>c<a href='cut off", ["ac"]),
    ],
)
def test_parses_page_into_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_layout_regions_are_valid_for_arbitrary_markup(page):
    blocks, regions = lay_out(page, shape("<div><p>a</div>"))
    assert all(0 <= region.first < region.end <= len(blocks) for region in regions)


def test_tree_matching_preserves_slots_when_optional_element_is_inserted():
    base_page = "<div><h2>a</h2><p>story</div><div><ul><li>list</ul></div>"
    shifted_page = "<div><p>extra</div>" + base_page
    assert match_trees(shape(shifted_page), shape(base_page))[0] == 7

    def get_slots(page):
        root, blocks = parse_page(page)
        slot_by_node = assign_slots(root, shape(base_page))
        return {block.text: slot_by_node[block.node] for block in blocks}

    assert get_slots(base_page).items() < get_slots(shifted_page).items()
    assert get_slots(shifted_page)["extra"] not in get_slots(base_page).values()


def make_article_blocks(i):
    return [f"Title {i}", *(generate_text(10 * i + n, 25) for n in range(1 + i % 4))]


def make_non_semantic_page(i):
    """Build a page whose article can only be identified by comparing pages from the same host."""
    title, *paragraphs = make_article_blocks(i)
    return f"""{"<div><p>We use biscuits.</div>" * (i % 3 == 0)}
        <div><a href=/>Home</a> <a href=/{i}>Next {i}</a></div>
        <div><h1>{title}</h1><div class=q>Offer number {i % 2}</div>
        {"".join(f"<p>{text}" for text in paragraphs)}<p>Thanks for reading.</div>
        <div><h3>Terms</h3><p>{generate_text(9999, 2000)}</div>"""


def make_semantic_page(i):
    title, *paragraphs = make_article_blocks(i)
    return f"""<form><div class="page with-sidebar"><header><h1>Site</h1></header>
        <nav>Menu {i}</nav><div class=cookieNotice>Accept</div>
        <main><article><header><h1>{title}</h1><p>By me</header>
        {"".join(f"<section><p>{text}</section><div class=ad>Ad {i}</div>" for text in paragraphs)}
        </article><section id=comments><article><p>{generate_text(-i - 1, 300)}</article></section></main>
        <aside><p>{generate_text(i + 500, 90)}</aside><footer>Page {i}</footer></div></form>"""


def table_page(i):
    title, *paragraphs = make_article_blocks(i)
    comments = "".join(
        f"<div><b>Reader {n}</b><p>{generate_text(-9 * i - n, 30)}</div>"
        for n in range(3)
    )
    return f"""<table><tr><td><a href=/a>A</a><br><a href=/b>B</a><td><h1>{title}</h1>
        <p>{paragraphs[0]}<table>{"".join(f"<tr><td>{text}" for text in paragraphs[1:])}</table>
        <div>{comments}</div><td><p>{generate_text(700 + i, 40)}</table>"""


def page_without_paragraphs(i):
    title, *paragraphs = make_article_blocks(i)
    return f"""<div>Seen {i} times</div><div><div><h1>{title}</h1></div>
        <div>{"".join(f"<div>{text}</div>" for text in paragraphs)}</div></div>"""


def test_learns_templates_per_host(spark, any_scale):
    cases = [
        (i, f"http://a.test/{i}", make_non_semantic_page(i), make_article_blocks(i))
        for i in range(40)
    ]
    cases += [
        (i, f"http://b{i % 2}.test/", make_semantic_page(i), make_article_blocks(i))
        for i in range(40, 43)
    ]
    for make_page in (table_page, page_without_paragraphs):
        cases += [
            (
                i,
                f"http://{make_page.__name__}.test/",
                make_page(i),
                make_article_blocks(i),
            )
            for i in range(8)
        ]
    cases += [
        (50, "http://copies.test/", make_semantic_page(1), make_article_blocks(1))
    ] * 6
    cases += [(None, None, None, []), (60, "?", "", []), (61, None, "<nav>a</nav>", [])]
    cases += [(62, "http://plain.test", "No  markup 😀", ["No markup 😀"])]
    cases += [(63, "http://deep.test", "<div>" * 3000 + "far down", ["far down"])]
    paragraphs = [f"Paragraph {i}" for i in range(20_000)]
    cases += [
        (64, "http://long.test", "<article><p>" + "<p>".join(paragraphs), paragraphs)
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(*case[:2], "\n".join(case[3])) for case in cases]
    assert collect_row_counts(result_df) == Counter(
        (*row, len(row[2])) for row in expected
    )


def assert_articles(spark, cases):
    """Check the extracted article for each ``(host, page, expected_blocks)`` case."""
    rows = [
        (i, f"http://{host}.test/", page) for i, (host, page, _) in enumerate(cases)
    ]
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA)).collect()
    assert [row.text.split("\n") for row in sorted(result)] == [
        case[2] for case in cases
    ]


def test_drops_only_recurring_text_from_rotating_slots(spark, any_scale):
    def make_case(host, i, markup, retained_blocks):
        title, *paragraphs = make_article_blocks(i)
        page = f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</p>{markup}</article>"
        return host, page, make_article_blocks(i) + retained_blocks

    cases = []
    for i in range(40):
        cells = ["Year", str(2000 + i % 3), "yes", "no"]
        tables = f"<table><tr><td>{'<td>'.join(cells)}</table><table><tr><td>Print me</table>"
        cases.append(make_case("cells", i, tables, cells))
        cases.append(
            make_case(
                "quotes", i, f"<blockquote>Saw {i % 2}</blockquote>", [f"Saw {i % 2}"]
            )
        )
        note = f"Offer {i % 2}" if i else "A correction"
        cases.append(make_case("once", i, f"<div>{note}</div>", [] if i else [note]))
        steps = [f"Step {n}" for n in range(4) if i < 10]
        cases.append(
            make_case(
                "minority", i, "".join(f"<div>{step}</div>" for step in steps), steps
            )
        )
    assert_articles(spark, cases)


def test_extracts_lead_and_nested_body_as_one_article(spark):
    cases = []
    for i in range(12):
        comments = (
            f"<div><b>Reader {n}</b><p>{generate_text(-9 * i - n, 30)}</div>"
            for n in range(i % 4)
        )
        comments_html = f"<div><h3>{i} opinions</h3>{''.join(comments)}</div>"
        for host, n_words, section_template in [
            ("short", 10, "<h2>{}</h2><p>{}</p>"),
            ("long", 200, "<h2>{}</h2><p>{}</p>"),
            ("parts", 40, "<div><h2>{}</h2><p>{}</p></div>"),
        ]:
            title, lead = f"Title {i}", generate_text(i, 25)
            body = [
                (f"Part {i}.{n}", generate_text(100 * n + i, n_words)) for n in (1, 2)
            ]
            page = f"""<div><h1>{title}</h1><p>{lead}</p>
                <div class=body>{"".join(section_template.format(*texts) for texts in body)}</div>{comments_html}
                </div><div><p>{generate_text(900 + i, 20)}</div>"""
            cases.append((host, page, [title, lead, *body[0], *body[1]]))
    assert_articles(spark, cases)


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0


def extract_sample_articles():
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    return {
        row["page_id"]: extract_article(row["html"])
        for row in supplied("pages", "sf0.1")
    }


def test_extracts_article_elements_from_sample_pages(spark):
    result = queries.page_texts(spark, data_dir("sf0.1")).collect()
    assert {row.page_id: row.text for row in result} == extract_sample_articles()


def test_wrappers_extract_articles_without_semantic_markup(spark):
    pages_df = queries.read_corpus_table(spark, data_dir("sf0.1"), "pages")
    non_semantic_html = F.regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    result = extract_main_text(pages_df.withColumn("html", non_semantic_html)).collect()
    assert {row.page_id: row.text for row in result} == extract_sample_articles()
