"""Tests for boilerplate removal by diffing synthetic pages, and line parsing of edge-case HTML."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import queries
from stationlake.llm.html_extraction import (
    longest_common_subsequence,
    extract_main_text,
)
from stationlake.llm.html_lines import FURNITURE, parse_page_lines
from stationlake.llm.tables import read_corpus_table
from tests.llm.samples import (
    make_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_clashing_columns,
)
from tests.settings import session_settings


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string, html string")


def unmarked(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (left[i] == right[j]) + lcs_length(i + 1, j + 1),
        )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)
    assert len(positions) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>\n\t c&amp;d &#233;<br>e<p>f &amp", ["a b c&d é", "e", "f &"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ('<p title="a>b">1 < 2</p><![odd]>x<!-- never closed', ["1 < 2", "x"]),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p class='ad'>buy<p>a<span class='ad'>buy</span> b<p hidden>h<p>c",
            ["a b", "c"],
        ),
        ("<div>x</div><article><header><h1>t</h1></header><p>a</article>y", ["t", "a"]),
        (
            "<main><p>a</p><div id='comments'><article><p>nice</article></div></main>",
            ["a"],
        ),
        (
            "<body class='sidebar'><div class='has-sidebar address'>a</div></i></body>",
            ["a"],
        ),
        ("<ul><li class='share'>s<li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
    ],
)
def test_parses_lines_from_edge_case_markup(page, expected):
    assert [
        text for text, zone in parse_page_lines(page) if zone != FURNITURE
    ] == expected


def test_fuzzed_markup_yields_single_trimmed_lines():
    rng = random.Random(1)
    fragments = [
        *"<>/&#;='\"! \n\x00x[]-?",
        "<p",
        "</p>",
        "<![",
        "<!--",
        "<li>",
        "<script>",
        "CDATA[",
    ]
    fragments += [
        "<!DOCTYPE",
        " class",
        "=ad",
        "&#xD800",
        "&#" + "9" * 5_000,
        "<article>",
        "<svg/>",
    ]
    for _ in range(5_000):
        for text, _ in parse_page_lines("".join(rng.choices(fragments, k=12))):
            assert text and text == text.strip() and b"\n" not in text.encode()


def test_diffing_removes_section_templates_without_markup_hints(spark):
    rows, expected = [], []
    for page_id in range(120):
        host = ("big", "big", "small")[page_id % 3]
        section = ("news", "shop")[page_id % 2]
        article = [prose(20, page_id)] + ["Home", prose(30, 500)] * (page_id == 7)
        page = unmarked("Home", f"{section} menu", *article, f"About {host}")
        rows.append((page_id, f"https://{host}.example.com/{section}/{page_id}", page))
        expected.append((page_id, "\n".join(article), 3))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        uncoalesced_df = extract_main_text(
            make_pages_df(spark, rows), trust_markup=False
        )
    assert (
        collect_sorted_rows(uncoalesced_df, "page_id", "text", "n_shared_lines")
        == expected
    )
    assert collect_sorted_rows(uncoalesced_df) == collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows))
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    story, other_story = prose(60, 1), prose(60, 2)
    rows = [
        (1, "http://a.example.com/1", unmarked("Menu", other_story)),
        (2, "http://a.example.com/story", unmarked("Menu", story)),
        (
            3,
            "https://A.example.com/story/?utm_source=feed#top",
            unmarked("Menu", story, "New."),
        ),
        (4, "http://a.example.com/story-print", unmarked("Menu", story)),
        (5, "http://a.example.com/z", unmarked("Menu", other_story)),
    ]
    texts = [other_story, story, f"{story}\nNew.", story, other_story]
    result_df = extract_main_text(make_pages_df(spark, rows))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(texts, 1)
    )


def test_only_explicit_markup_overrides_diffing(spark):
    def make_page(n):
        advert = f"<div class='ad'>Buy {n}</div>"
        return f"{advert}<article><p>Said {n}<p>Same.<div>Print</div></article>"

    pages_df = make_pages_df(
        spark, [(n, f"http://a.example.com/{n}", make_page(n)) for n in (1, 2)]
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "text")[0] == (
        "Said 1\nSame.",
    )
    assert collect_sorted_rows(extract_main_text(pages_df, trust_markup=False), "text")[
        0
    ] == ("Buy 1\nSaid 1",)


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"Line {i}." for i in range(20_000)]
    rows = [
        (1, "http://a.example.com/1", None),
        (2, "http://a.example.com/2", unmarked("Menu", *long_page_lines)),
        (3, "http://a.example.com/3", ""),
        *[(None, "http://a.example.com/4", unmarked("Menu", "four"))] * 2,
        (5, None, unmarked("Menu", "five")),
        (5, "no address", unmarked("Menu", "six")),
        (7, "http://alone.example.com/", "<nav>Menu</nav>seven"),
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_pages_df(spark, rows), "text")
    )
    texts = [
        "",
        "\n".join(long_page_lines),
        "",
        "four",
        "four",
        "Menu\nfive",
        "Menu\nsix",
        "seven",
    ]
    expected = ((row[0], text, "mine") for row, text in zip(rows, texts))
    assert collect_sorted_rows(result_df, "page_id", "text", "host") == sort_rows(
        expected
    )


def test_empty_input_returns_no_pages(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_query_extracts_article_element_text(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "pages")
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.html_main_text(spark, medium_dir)
    assert (
        collect_sorted_rows(result_df, "page_id", "url", "text", "n_chars") == expected
    )
