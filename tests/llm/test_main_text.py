import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftalk.llm import jobs, main_text
from shelftalk.llm.main_text import (
    extract_article,
    content_threshold,
    extract_main_text,
    smooth,
)
from tests.llm.corpus import read_input_rows, to_sorted_tuples, prose

# The pages defined here, including their notices and reader comments, are synthetic.
A, B, C, NOISE = (prose(size, size) for size in (60, 45, 80, 25))
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("home", "news", "about")
    )
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{B}<p>{C}</p><p>End.</p>"
ARTICLE_TEXT = "\n".join(["Title", A, "Yes.", "Part", "one", "two", B, C, "End."])
COMMENTS_HTML = f"<div><span>reader</span><p>{NOISE}</p></div>" * 12
ARTICLE_BODY = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
OFFER = '<div><a href="/buy"><img src="x"></a><span><b>Big</b> sale</span> <span>today</span> <i>only</i></div>'
ADVERT = f'<div class="reklam">{OFFER * 2}</div>'
DIV_WRAPPED_LINES = [
    f'<div class="k7"><div class="q2">{line}</div></div>'
    for line in ARTICLE_TEXT.splitlines()
]
LINKS = "".join(
    f'<div><a href="/{name}">{name}</a></div>' for name in ("home", "news", "about")
)
DIV_ONLY_PAGE = (
    f'<div class="x1">{LINKS}</div><div class="x2">{"".join(DIV_WRAPPED_LINES[:7])}{ADVERT}{"".join(DIV_WRAPPED_LINES[7:])}</div>'
    f'<div class="x3">{OFFER * 100}</div>'
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE_HTML}</article><aside><p>{NOISE}</p></aside>"
    f'<section id="comments">{COMMENTS_HTML}</section></main><footer>{NOISE}</footer>',
    "named": f'<div class="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}'
    f'<div class="ad-slot">{NOISE}</div><form><p>{NOISE}</p></form></div><div id="sidebar">{NOISE}</div></div>',
    "unnamed": f"<div>{MENU}</div><div><p>{NOISE}</p></div><div><div>{ARTICLE_HTML}{MENU}</div><div>{COMMENTS_HTML}</div></div>",
    "no element of its own": f"<div>{MENU}</div><div>{NOISE}</div>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div><div>{NOISE}</div>",
    "one wrapper for all": f"<div><div><p>{NOISE}</p></div>{ARTICLE_HTML}{COMMENTS_HTML}<footer>{NOISE}</footer></div>",
    "unnamed in main": f"{MENU}<main><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></main>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article><p>{NOISE}</p></article></section></article>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{MENU}<tr><td>{NOISE}</table>",
    "wrapped in a form": f'<form><nav>{MENU}</nav><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div></div></form>',
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE_HTML}</article>",
    "unseen": f"<title>T</title><article>{ARTICLE_HTML}<script>a='<p>x</p>'</script><!-- x --><p hidden>{NOISE}</article>",
    "title outside": f'<h1>Title</h1><article class="post comments-open">{ARTICLE_BODY}</article>',
    "page builder": f'{MENU}<h1>Title</h1><div class="elementor-widget-container">{ARTICLE_BODY}</div>',
    "misleading name": f'{MENU}<div><h1>Title</h1><div class="comments">{ARTICLE_BODY}</div></div>',
    "named sections": f'<article><h1>Title</h1><p>{A}<p>Yes.<section id="social-history"><h2>Part</h2><ul><li>one'
    f'<li>two</ul><p>{B}</section><section id="related-work"><p>{C}</section><section><p>End.</section></article>',
    "advert inside": f"<article>{ARTICLE_HTML.replace(f'<p>{C}', f'{ADVERT}<p>{C}')}</article>",
    "comments inside": f"<article>{ARTICLE_HTML}<div><h3>Views</h3>{COMMENTS_HTML}</div></article>",
    "loose comments inside": f"<article>{ARTICLE_HTML}{COMMENTS_HTML}</article>",
    "only boxes": DIV_ONLY_PAGE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_across_layouts(layout):
    assert (
        extract_article(f"<html><body>{LAYOUTS[layout]}</body></html>") == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "layout",
    ["advert inside", "comments inside", "loose comments inside", "only boxes"],
)
def test_boilerplate_remains_without_content_threshold(layout, monkeypatch):
    monkeypatch.setattr(main_text, "content_threshold", lambda *_ratios: 0)
    assert len(extract_article(LAYOUTS[layout])) > len(ARTICLE_TEXT)


def test_smoothing_keeps_short_div_between_paragraphs(monkeypatch):
    page = f"<div><p>{A}</p><div><span>Or so it seemed.</span></div><p>{B}</p></div>"
    assert extract_article(page) == f"{A}\nOr so it seemed.\n{B}"
    monkeypatch.setattr(main_text, "smooth", lambda values, _sigma: values)
    assert extract_article(page) == f"{A}\n{B}"


def test_keeps_links_between_paragraphs_and_spans_with_boilerplate_classes():
    sources = (
        '<ul><li><a href="/1">First source</a><li><a href="/2">Second source</a></ul>'
    )
    page = f'<article><p>{A}</p>{sources}<p>It closed at <span class="share-price ad">X</span> today.</p></article>'
    assert (
        extract_article(page)
        == f"{A}\nFirst source\nSecond source\nIt closed at X today."
    )


def test_extracts_article_from_pages_of_plain_divs():
    def wrap_in_divs(*parts):
        return "".join(f"<div>{part}</div>" for part in parts)

    lines = ["Title", A, "Yes.", B, C, "End."]
    comment = wrap_in_divs("Al", "today", NOISE[:90], '<a href="/re">Answer</a>')
    for page in [
        LINKS + wrap_in_divs(*lines) + LINKS + wrap_in_divs("All rights reserved"),
        wrap_in_divs(
            LINKS, wrap_in_divs(*lines), LINKS + wrap_in_divs("All rights reserved")
        ),
        wrap_in_divs(NOISE, LINKS, wrap_in_divs(*lines, wrap_in_divs(*[comment] * 5))),
    ]:
        assert extract_article(page).splitlines() == lines


BOILERPLATE_CASES = {
    "small advert": '<div class="reklam"><a href="/buy"><img src="x"></a><span>Buy</span> <span>now</span></div>',
    "share bar": '<div><a href="/1">Mail</a> | <a href="/2">Print</a></div>',
    "listed comments": "<ol>"
    + f"<li><b>Al</b> <time>today</time><p>{NOISE}</p><span>2 likes</span>" * 3
    + "</ol>",
    "comment section": "<section><h2>Your say</h2>"
    + f"<div><b>Al</b><p>{NOISE[:60]}</p></div>" * 3
    + "</section>",
    "named comments": f'<div id="comments"><p>{NOISE[:80]}</p><p>{NOISE[80:]}</p></div>',
}
SHORT_CONTENT_CASES = {
    "section": '<section id="related-work"><h2>Earlier</h2><p>See <a href="/x">Li</a> and <span>Oz</span>.</section>',
    "boxed section": "<div><h2>Outlook</h2><p>More will follow.</p></div>",
    "list": '<ul><li>Read <a href="/x">this</a> first<li>Then try <span>that</span> one</ul>',
    "table": "<div><table><tr><th>Year<th>Sales<tr><td>2023<td>12<tr><td>2024<td>15</table></div>",
    "code": "<div><pre><span>x</span> <span>=</span> <span>1</span></pre></div>",
    "quotation": "<div><blockquote><p>Never again.</p></blockquote></div>",
}


@pytest.mark.parametrize("name", BOILERPLATE_CASES | SHORT_CONTENT_CASES)
@pytest.mark.parametrize(
    "page",
    ["<article><h1>Title</h1><p>{A}</p>{part}<p>{B}</p>", "<p>{A}<p>{B}<p>{C}{part}"],
)
def test_removes_boilerplate_and_keeps_short_content_within_article(page, name):
    def extract_words(markup):
        return re.sub("<[^>]*>", " ", markup).replace(" .", ".").split()

    parts = (BOILERPLATE_CASES | SHORT_CONTENT_CASES)[name], SHORT_CONTENT_CASES.get(
        name, ""
    )
    input_html, expected_html = (
        page.format(A=A, B=B, C=C, part=part) for part in parts
    )
    assert extract_article(
        f"<div>{LINKS}</div><div>{input_html}</div>"
    ).split() == extract_words(expected_html)


@pytest.mark.parametrize(
    ("tag", "name"), [("section", ""), ("div", ""), ("div", "part-")]
)
def test_multi_section_article_keeps_title_and_all_sections(tag, name):
    first, second = (f'<{tag} class="{name and name + number}">' for number in "12")
    sections = f'{first}<p>{A}<p>{B}</{tag}>{MENU}{second}<h2 id="related-work">Part</h2><p>{C}</{tag}>'
    page = f"{MENU}<div><h1>Title</h1>{sections}</div>"
    assert extract_article(page) == "\n".join(["Title", A, B, "Part", C])


def test_keeps_paragraphs_marked_up_as_divs():
    page = f"<body><h1>Title</h1><div>{A}</div><h2>Part</h2><div>{B}</div><div>{C}</div></body>"
    assert extract_article(page) == "\n".join(["Title", A, "Part", B, C])


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p> Fish &amp;\n\tch<b>ips</b>&nbsp;at <a href="/x">the</a> caf&#233; &lt;3 </p>'
    assert extract_article(page) == "Fish & chips at the café <3"


@given(
    st.lists(
        st.sampled_from(
            [
                *LAYOUTS.values(),
                *"<p> </p> <a <![ ]> <td> <b> </div> <main> & x <h1>".split(),
            ]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert "\n\n" not in extract_article("".join(parts) + "&#" + "9" * 5000)


def test_content_cluster_includes_short_gap_and_adjacent_lines():
    ratios = smooth(np.array([0.5, 0.5, 0.5, 0.5, 5, 5, 1, 5, 5, 0.5, 0.5, 0.5]), 1.0)
    assert np.flatnonzero(ratios >= content_threshold(ratios)).tolist() == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    deeply_nested = "<div>" * 5000 + f"<p>{A}</p>" * 3000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (A, A),
        (A, A),
        (deeply_nested, "\n".join([A] * 3000)),
    ]
    pages_df = spark.createDataFrame(cases, "html string, wanted string").withColumn(
        "text", F.lit(1)
    )
    assert [
        row.text == row.wanted for row in extract_main_text(pages_df).collect()
    ] == [True] * len(cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_dataset_pages(spark, data_root):
    def expected_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = [
        (row["page_id"], row["url"], expected_article(row["html"]))
        for row in read_input_rows(data_root, "pages", "sf0.1")
    ]
    actual = jobs.page_main_text(spark, str(data_root / "sf0.1")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*page, len(page[2])) for page in pages
    )
    for row in read_input_rows(data_root, "pages", "sf0.01"):
        assert extract_article(
            re.sub(' class="[^"]*"', "", row["html"])
        ) == expected_article(row["html"])
