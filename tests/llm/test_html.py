"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.html_text import extract_text, render_text
from forecourt.llm.html_tree import parse_html
from tests.llm.corpora import (
    count_rows,
    documents,
    count_result_rows,
    with_clashing_columns,
)

VISIBLE_TAGS = "a b blockquote br caption dd div dl h1 li ol p pre span table tbody td tfoot th tr ul".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("a <b>b</b><i>c</i>\n\t d", "a bc d"),
        (
            "<h1>Title</h1><p>one<p>two<div>three</div><div>four</div>",
            "Title\n\none\n\ntwo\n\nthree\nfour",
        ),
        ("one<br>two<br><br>three<br></p>four", "one\ntwo\n\nthree\n\nfour"),
        ("<p><b>bold<br><p>next</article>", "bold\n\nnext"),
        ("<b>one<p>two</b> three</p>", "one\n\ntwo three"),
        ("x<pre>\n  a  b\n\n c</pre>y", "x\n\n  a  b\n\n c\n\ny"),
        (
            "&lt;a&gt; &amp; &copy &#x41;&nbsp;b 1 < 2 &#" + "9" * 5000,
            "<a> & © A b 1 < 2 �",
        ),
        ("<a title='a > b' href=x>link</a><img alt=picture>", "link"),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f",
            "- a\n  - b\n  - c\n- d\n  e\n\nf",
        ),
        ("<ol start=9><li>a<li hidden>x<li>b<li value=20>c</ol>", "9. a\n10. b\n20. c"),
        ("<ol reversed><li>d<li>e", "2. d\n1. e"),
        (
            "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>",
            "term\n  meaning\nnext\n\n  said",
        ),
        (
            "<table><tr><th>Name<th>n<tr><td>語<td>10<tr><td><td>7</table>",
            "Name  n\n語    10\n      7",
        ),
        (
            "<table><td rowspan=2>a<td>b<td>c<tr><td>d<br>e<td>f",
            "a  b  c\n   d  f\n   e",
        ),
        ("<table><td>a<td>b<td>c<tr><td colspan=2>g<td>h", "a  b  c\ng     h"),
        (
            "<table>stray<caption>cap</caption><tfoot><tr><td>foot<tbody><tr><td>body</table>",
            "stray\ncap\nbody\nfoot",
        ),
        ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
        (
            "<head><title>t</title><style>p{}</style><script>x='</p>'</script></head>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "a<p hidden>b<p style='color:red; DISPLAY : none'>c</p><template><p>d</template><noscript>e</noscript>",
            "a",
        ),
        (
            "<div style='visibility:hidden'>a<span style='visibility:visible'>b</span></div>",
            "b",
        ),
        (
            "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details><dialog>e",
            "a\nc\nd",
        ),
        (
            "<span style='display:block'>a</span><div style='display:inline'>b</div><i aria-hidden=true>c</i>",
            "a\nbc",
        ),
        ("<svg><title/><desc/></svg>a</body></html>b<a href='cut", "ab"),
    ],
)
def test_layout_and_visibility(html, text):
    assert render_text(parse_html(html)) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=25,
    )
)
def test_visible_text_appears_exactly_once_for_any_tag_nesting(tags):
    html = "".join(f"{prefix}{name}> w{i} " for i, (prefix, name) in enumerate(tags))
    words = [
        word for word in render_text(parse_html(html)).split() if word.startswith("w")
    ]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@given(st.lists(st.text("a<>&\"'é;#", min_size=1), min_size=1))
def test_escaped_paragraphs_round_trip(paragraphs):
    assert (
        render_text(
            parse_html("".join(f"<p>{escape(text)}" for text in paragraphs))
        ).split("\n\n")
        == paragraphs
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<b><p>w ",
        "w </i>",
        "<td colspan=999>w ",
    ],
)
def test_pathological_pages_render_fully_within_time_limit(unit):
    start_time = time.process_time()
    text = render_text(parse_html("<table>" + unit * 5000))
    assert text.split().count("w") == 5000
    assert time.process_time() - start_time < 20


def test_handles_duplicate_null_empty_and_long_pages(spark):
    page = "<title> A &amp;\n B </title><p>text"
    long_page = "<p>word" * 50_000
    rows = [(1, page), (1, page), (None, None), (2, ""), (3, long_page)]
    extracted = extract_text(
        with_clashing_columns(documents(spark, rows, "page_id long, html string"))
    )
    expected = [
        *[(1, "A & B", "text")] * 2,
        (None, None, ""),
        (2, None, ""),
        (3, None, "\n\n".join(["word"] * 50_000)),
    ]
    assert count_result_rows(extracted, "page_id", "title", "text") == count_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_text(documents(spark, [], "page_id long, html string")).collect() == []
    )
