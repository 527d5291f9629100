"""Tests for wrapper induction and article extraction. The malformed markup is synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanroom.llm.main_text import extract_main_text
from scanroom.llm.markup import read_page
from scanroom.llm.wrappers import align_all, collapse_repeats, from_tokens
from tests.llm.corpus import row_multiset, prose, table
from tests.llm.sites import SITE_TEMPLATES, generate_page

FRAGMENTS = [
    "<div>",
    "<div class=a>",
    "</div>",
    "<p>",
    "</p>",
    "<ul>",
    "<li>",
    "<br>",
    "x",
    "y",
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<b>b</b> c&amp;lt;\n d<br>e", ["ab c&lt; d", "e"]),
        ("1 < 2 <a title='>'>and</a> 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<SCRIPT>a</p><!--</script >b<!-- <p>c -->d<style>e", ["bd"]),
        (
            "<svg/>a<svg><text>b</text></svg><button>c</button><p>d<img alt='e",
            ["a", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_read_page_extracts_only_content_text(html, blocks):
    assert read_page(html).blocks == blocks


def infer_wrapper(*htmls):
    return str(
        align_all(
            [collapse_repeats(from_tokens(read_page(html).tokens)) for html in htmls]
        )
    )


def test_mismatches_become_optional_and_repeated_nodes():
    assert (
        infer_wrapper(
            "<h1>a</h1><p>b<ul><li>c</ul>",
            "<div class='note-1'>d</div><h1>e</h1><p>f<h2>g</h2><p>h<ul><li>i<li>j</ul>",
        )
        == "<div.note # >? <h1 # > ( <h2 # >? <p # >? )+ <ul <li # >+ >"
    )


def find_match_ends(node, tokens, starts):
    """Return the token positions where a match of `node` can end, given its start positions."""

    def match_once(offsets):
        opening = {"#": ["#"], "(": [], "": []}.get(node.name, [f"<{node.name}"])
        offsets = {
            i + len(opening) for i in offsets if tokens[i : i + len(opening)] == opening
        }
        for child in node.parts:
            offsets = find_match_ends(child, tokens, offsets)
        is_element = node.name not in ("#", "(", "")
        return (
            {i + 1 for i in offsets if tokens[i : i + 1] == [">"]}
            if is_element
            else offsets
        )

    ends = match_once(starts)
    while node.is_repeated and not (next_ends := match_once(ends)) <= ends:
        ends |= next_ends
    return ends | starts if node.is_optional else ends


@settings(deadline=None, database=None, max_examples=200)
@given(
    htmls=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
    )
)
def test_inferred_wrapper_matches_all_source_pages(htmls):
    wrapper = from_tokens(infer_wrapper(*htmls).split())
    for tokens, *_ in map(read_page, htmls):
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})


@pytest.mark.parametrize(
    "sizes", [{}, {"layouts_per_wrapper": 30, "broadcast_bytes": 0}]
)
def test_extracts_exact_articles_for_all_site_templates(spark, sizes):
    cases = [
        generate_page(template, n)
        for template in SITE_TEMPLATES
        for n in [*range(80), *[0] * 40]
    ]
    texts = extract_main_text(
        pages(spark, [(n, *row[:2]) for n, row in enumerate(cases)]), **sizes
    )
    pairs_by_url = {
        row.url: (row.text, cases[row.page_id][2]) for row in texts.collect()
    }
    assert {url: pair for url, pair in pairs_by_url.items() if pair[0] != pair[1]} == {}
    assert len(pairs_by_url) == 80 * len(SITE_TEMPLATES)


def test_extraction_keeps_all_article_lines_for_small_hosts_and_is_exact_from_ten_pages(
    spark,
):
    cases = [
        (size, n, template)
        for size in (1, 2, 3, 10, 60)
        for n in range(60)
        for template in SITE_TEMPLATES
    ]
    rows = [
        (
            page_id,
            f"http://{template}-{size}-{n // size}.example/{n}",
            generate_page(template, n)[1],
        )
        for page_id, (size, n, template) in enumerate(cases)
    ]
    texts = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    for (size, n, template), row in zip(cases, texts, strict=True):
        article = generate_page(template, n)[2]
        assert set(article.split("\n")) <= set(row.text.split("\n")), row.url
        assert size < 10 or row.text == article, row.url


def test_handles_edge_cases_and_single_page_hosts(spark):
    (url, html, text), paragraph = (
        generate_page("semantic", 3),
        re.sub(r"\s+", " ", prose(1, 200)).strip(),
    )
    cases = [
        (1, url, html, text),
        (1, url, html, text),
        (None, None, *generate_page("classes", 4)[1:]),
        (2, None, None, ""),
        (3, "", "", ""),
        (4, "not a url", "Just text", "Just text"),
        (5, "http://empty.example", "<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            6,
            "http://long.example",
            f"<p>{paragraph}" * 2000,
            "\n".join([paragraph] * 2000),
        ),
        (
            8,
            "http://echo.example",
            f"<h1>{paragraph}</h1><p>la<p>la<p>la",
            f"{paragraph}\nla\nla\nla",
        ),
        (7, "http://deep.example", "<div>" * 5000 + "deep", "deep"),
    ]
    texts = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert row_multiset(texts) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
