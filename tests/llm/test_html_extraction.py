import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.html_blocks import Page
from kerbline.llm.html_extraction import Extractor, extract_main_text, fit_extractor
from kerbline.llm.min_cut import solve_min_cut
from tests.building import collect_sorted_rows
from tests.llm.inventing import (
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.sites import STYLES, SyntheticPage

# All pages in this file are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose all night, and by morning the lower fields had vanished under brown water."
SECOND = "Farmers moved their herds to the ridge, where they waited three days for the flood to fall."
UNRELATED_TEXT = (
    "This is a long and well formed sentence that nonetheless has nothing to do with the story. "
    * 2
)
MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
        <footer>{UNRELATED_TEXT}</footer></article><section id="comments"><article><p>{UNRELATED_TEXT * 5}</p></article></section></main>
        <aside><p>{UNRELATED_TEXT}</p></aside><form><label>{UNRELATED_TEXT}</label><button>Go</button></form>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{UNRELATED_TEXT}</div><div class="wrap with-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div id="sidebar"><p>See also.</p></div></div><div class="footer">© us</div>""",
    "nameless": f"""<div><ul>{MENU_HTML}</ul></div><div>We use cookies to count visits.</div><div>{ARTICLE_HTML}</div>
        <div><div>Buy now and save</div></div><div>© us. All rights reserved.</div>""",
    "in two boxes": f"""<div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div><p>Yes.</p><p>{SECOND}</p></div></div>
        <div><div><b>Ann</b><p>{UNRELATED_TEXT}</p></div><div><b>Bo</b><p>{UNRELATED_TEXT}</p></div></div>""",
    "tables": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=x>Imprint</a> of this site</table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "interrupted": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{UNRELATED_TEXT}</div>
        <p>Yes.<p hidden>{UNRELATED_TEXT}<p>{SECOND}<script>write("<p>{UNRELATED_TEXT}</p>")</script></article>""",
}


@st.composite
def graphs(draw):
    gains = draw(st.lists(st.integers(-9, 9), min_size=2, max_size=8))
    endpoints = st.lists(
        st.integers(0, len(gains) - 1), min_size=2, max_size=2, unique=True
    )
    return gains, [
        (*pair, weight)
        for pair, weight in draw(
            st.lists(st.tuples(endpoints, st.integers(0, 9)), max_size=16)
        )
    ]


@given(graphs())
@settings(max_examples=300, deadline=None)
def test_min_cut_selects_smallest_optimal_node_set(graph):
    gains, edges = graph

    def objective(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_weight, -sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == max(
        product([False, True], repeat=len(gains)), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert Extractor().main_text(LAYOUTS[layout]).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND,
    ]


def test_neighboring_blocks_override_classifier():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p><a href=map>See the map</a></p><p>{SECOND}</p></div>"
    assert "See the map" in Extractor().main_text(page)
    assert "See the map" not in Extractor(adjacency=0, kinship=0).main_text(page)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a&amp;b\n&#x41;&nbsp; &lt;p&gt; <b>c</b>d </p>", ["a&b A <p> cd"]),
        (
            "<p><b>one<br>two<p>three</b> four</div></p>five",
            ["one", "two", "three four", "five"],
        ),
        (
            "<head><title>t</title><style>p{}</style><body>a<!-- <p>b --><![if x]>c",
            ["ac"],
        ),
        (
            "<p>a<svg><title>b</title></svg><span style='display: none'>c</span><img alt='>'>d",
            ["ad"],
        ),
        ("a</p>b<div/>c", ["a", "b", "c"]),
        ("1 < 2 &#" + "9" * 5000 + "; &unknown;", ["1 < 2 \ufffd &unknown;"]),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_handles_random_tag_sequences(random):
    fragments = "<p> </p> <div> </div> <li> <td> <table> <a href> </a> <nav> <article> <h1> <svg> <br>".split()
    fragments += "<!-- < & x . <![ >".split()
    for _ in range(2000):
        assert "\n\n" not in Extractor().main_text(
            " ".join(random.choices(fragments, k=random.randrange(20)))
        )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner_html)
                ),
            )
        )

    pages = read_sample_rows(data_dir, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, data_dir)) == sorted(expected)


def test_excludes_comments_and_ads_across_mixed_layouts(spark, random):
    synthetic_pages = [
        SyntheticPage(random, style) for style in STYLES for _ in range(100)
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, page.style, page.html)
            for page_id, page in enumerate(synthetic_pages)
        ],
        PAGE_SCHEMA,
    )
    actual = extract_main_text(
        pages_df, fit_extractor(pages_df, training_pages=100)
    ).collect()
    correct_by_style = Counter(
        row.url for row in actual if row.text == synthetic_pages[row.page_id].main_text
    )
    assert min(correct_by_style[style] for style in STYLES) >= 95


def test_classifier_learns_from_labeled_main_text(spark, random):
    rows = [
        (f"<div><h1>Title</h1><p>{text}</p></div>", text)
        for n in range(60)
        for text in [generate_text(random, 5 + n)]
    ]
    labeled_df = spark.createDataFrame(
        [*rows, (None, None), ("", "")], "html string, main string"
    )
    extractor = fit_extractor(labeled_df, main_text_column="main", prior_strength=0.1)
    assert (
        extractor.main_text(f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div>")
        == FIRST_PARAGRAPH
    )


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    rows = [
        (0, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", f"<nav>{MENU_HTML}</nav>"),
    ]
    rows += [
        (3, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000),
        (4, "u", "<div>" * 20_000 + FIRST_PARAGRAPH),
        (None, "u", "<p>Olé 😀</p>"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_sorted_rows(
        extract_main_text(pages_df, fit_extractor(pages_df))
    ) == [
        *((page_id, url, "", 0) for page_id, url, _ in rows[:4]),
        *[
            (3, "u", long_text, len(long_text)),
            (4, "u", FIRST_PARAGRAPH, len(FIRST_PARAGRAPH)),
            (None, "u", "Olé 😀", 5),
        ],
    ]


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        fit_extractor(pages_df) == Extractor()
        and extract_main_text(pages_df).collect() == []
    )
