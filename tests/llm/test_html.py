"""Tests for HTML text extraction. The pages are synthetic, and many are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jobs
from landfall.llm.html_text import extract_text, render
from landfall.llm.html_tree import Page
from tests.comparing import sorted_tuples
from tests.made_up import read_rows

CASES = {
    "blocks": (
        "<h1>A</h1><p>b  \n c</p><div>d</div><div><div>e</div></div>f",
        "A\n\nb c\n\nd\ne\nf",
    ),
    "inline spacing": ("a<b>b</b> <i> c </i>d&nbsp;&nbsp;e", "ab c d  e"),
    "line breaks": ("<br>a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "implied body": ("<head><title>t</title><meta charset=x>a</body></html>b", "ab"),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>",
        "- a\n- b\n  9. c\n     d\n  10. e\n- f",
    ),
    "numbered items": (
        "<ol><li>a<li value=7>b<li>c</ol><li value=3>d",
        "1. a\n7. b\n8. c\n\n- d",
    ),
    "countdown": (
        "<ol reversed><li>a<li>b</ol><ol reversed start=0><li>c<li>d",
        "2. a\n1. b\n\n0. c\n-1. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": ("a<pre>\n  b  <i>c</i>\n\n d</pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "table": (
        "<table><th>name<th>n<tr><td>漢<td>10<tr><td><td>2</table>",
        "name  n\n漢    10\n      2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide head<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide head  z\n   b  c       y",
    ),
    "cells of several lines": (
        "<table><td>a<br>bbb<td><table><td>c<td>d</table></table>",
        "a    c  d\nbbb",
    ),
    "table parts in order": (
        "<table>x<tfoot><td>f<tbody><td>b<thead><td>h<caption>c</table><td>y",
        "x\n\nc\nh\nb\nf\n\ny",
    ),
    "raw text": (
        'a<script>s="</p><!--"</script><style>p{}</STYLE ><noscript><p>n</noscript>b',
        "ab",
    ),
    "comments": ("<!DOCTYPE html>a<!-- <p>b --><?x y?><!-->c<!-- d", "ac"),
    "characters": ("1 < 2 &amp;lt; &#x41;&copy &bogus; <3", "1 < 2 &lt; A© &bogus; <3"),
    "attributes": (
        """<a title="a>b" href=x'y data-x='<p>'>c</a><img alt=d><p class="hidden">e""",
        "c\n\ne",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY : none'>c<b>d</b></span><template><td>e</template>f",
        "bf",
    ),
    "hidden rows": ("<table><tr hidden><td>a<tr><td hidden>b<td>c</table>", "c"),
    "visibility": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>",
        "b",
    ),
    "style sheet": (
        "<style>.x,#y{display:none}@media print{i{color:red}b{display:none}}u{display:block}</style>"
        "<i class='w x'>a</i><i id=y>b</i><b>c</b><u>d</u><i class=x style=display:inline>e</i>",
        "c\nd\ne",
    ),
    "tag with class or id": (
        "<style>I.x,b#y{display:none}</style><i class=x>a</i><b class=x>b</b><b id=y>c</b><i id=y>d</i>",
        "bd",
    ),
    "later rule wins": (
        "<style>.a{display:inline}.b{display:none}</style><i class='b a'>a</i>b",
        "b",
    ),
    "more specific rule wins": (
        "<style>i.a{display:inline}.a,i{display:none}</style><i class=a>a</i><i>b</i>",
        "a",
    ),
    "important rule wins": (
        "<style>.a{display:none !important}.a,#b{display:block}</style><i class=a id=b style=display:block>a</i>b",
        "b",
    ),
    "styled fallback text": ("<video style=display:block>no player</video>a", "a"),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d</div></span>e", "a\n\nbc\n\nde"),
    "drawing": ("<svg><title/><desc>a</desc><text>b</text></svg>c", "bc"),
    "cut off": ('a<a href="b>c', "a"),
}

TAGS = "a b blockquote br caption dd div h1 li ol option p pre span svg table tbody td tr ul".split()


@pytest.mark.parametrize(("markup", "text"), CASES.values(), ids=CASES)
def test_layout(markup, text):
    assert render(Page(markup)) == text


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    markup = "".join(f"{tag}[{i}]" for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"\[(\d+)]", render(Page(markup))))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<table><td>x",
        "<ul><li>x",
        "<b style=display:block><p>x</b>",
        "<td colspan=9999>x",
        "x<",
    ],
)
def test_deep_nesting_preserves_all_text(piece):
    assert render(Page("<table>" + f"{piece} " * 2000)).count("x") == 2000


def test_handles_oversized_numeric_character_references():
    assert render(Page(f"&#{'9' * 5000};&#{'0' * 5000}65;")) == "\ufffdA"


def test_extract_text_handles_edge_case_rows(table):
    markup = [None, "", "<title> A &amp; b </title>c", "d", "d", "<p>e" * 50_000]
    actual = sorted_tuples(
        extract_text(table("page_id", [1, 2, None, 4, 4, 5], html=markup))
    )
    long_text = "\n\n".join("e" * 50_000)
    assert actual == [
        (1, None, ""),
        (2, None, ""),
        *[(4, None, "d")] * 2,
        (5, None, long_text),
        (None, "A & b", "c"),
    ]
    assert extract_text(table("page_id", html=[])).count() == 0


def test_preserves_all_body_words_in_sample_pages(spark, sample_tables):
    text_by_id = {
        row.page_id: row.text
        for row in jobs.extract_page_texts(spark, sample_tables).collect()
    }
    for page in read_rows(sample_tables, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " - ")
        assert (
            text_by_id.pop(page["page_id"]).split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
    assert not text_by_id
