"""Tests that extracted text matches the rendered page.

All markup is synthetic, and some is deliberately malformed.
"""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursemart.llm.html_text import extract_text, render_visible_text
from coursemart.llm.queries import page_texts
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import stored_rows, to_sorted_tuples

SPACING_CASES = {
    "<h1>Title</h1><p>one\n two<p>three": "Title\n\none two\n\nthree",
    "<div>a</div>  <div><div> b </div></div>c": "a\nb\nc",
    "un<b>bro</b>ken <i> and </i> apart": "unbroken and apart",
    "a<br>b<br/><br>c</br>d": "a\nb\n\nc\nd",
    "<p>a<br></p><p>b": "a\n\nb",
    "x<pre>\n a  b\n\n<b> c</b>\n</pre>y": "x\n\n a  b\n\n c\n\ny",
    "a<blockquote>b<br>c</blockquote>": "a\n\n  b\n  c",
    "&lt;p&gt; &amp;amp; &#233;&nbsp;&copy 1 < 2": "<p> &amp; é\xa0© 1 < 2",
    "\ufeffa\r\nb\0": "a b",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><meta charset=x>seen": "seen",
    '<script>var t="</p>";</script >a<style>p{}</STYLE>b': "ab",
    "a<!-- <p>x --><!-->b<![CDATA[c]]><?x?>d<!-- open": "abd",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span>": "b",
    '<div style="visibility:hidden">a<i style="visibility:visible">b</i></div>': "b",
    "<style>.x,#y{display:none}</style><i class='z x'>a</i><i id=y>b</i>c": "c",
    "<style>@media print{i{display:none}} /* i{display:none} */</style><i>a</i>": "a",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<dialog>a</dialog><template><p>b</template><noscript>c</noscript>d": "d",
    '<i aria-hidden=true title="a > b hidden">seen</i><textarea>&lt;b></textarea>': "seen\n<b>",
    "<svg><title/><defs/><text>a</text></svg><div hidden/>b": "a",
}
STYLE_CASES = {
    "<style>DIV.ad{display:none}</style><div class=ad>a</div><i class=ad>b</i><div>c": "b\nc",
    "<style>.m .x{display:none}</style><p class=m><b><i class=x>a</i>b</p><i class=x>c": "b\n\nc",
    "<style>p > i{display:none}</style><p><i>a</i><b><i>b</i></b>": "b",
    "<style>.js .x{display:none}</style><html class=js><i class=x>a</i>b": "b",
    "<style>#y{display:inline} i.x.z{display:none}</style><i id=y class='z x'>a</i>": "a",
    "<style>.b{display:none} .a{display:inline}</style><i class='a b'>a</i>": "a",
    "<style>i{display:none !important}</style><i style='display:inline'>a</i>b": "b",
    "<style>#y{display:none}</style><i id=y style='display:none;display:inline'>a</i>": "a",
    "<style>i:hover,i[x],b+i,i>,{display:none}</style><b></b><i>a</i>": "a",
    "<style>html{display:none}</style>a": "a",
    "<style>span{display:block}</style><span>a</span><span>b</span>": "a\nb",
    "<style>div{display:inline}</style><div>a</div><div>b</div>": "ab",
    "<style>li{display:inline-block}</style><ul><li>a<li>b</ul>c": "a b\n\nc",
    "<i style='white-space:pre'>a  b</i><pre style='white-space:normal'>c  d": "a  b\n\nc d",
}
LIST_CASES = {
    "<ol type=a start=26><li>x<li>y<li value=0>z": "z. x\naa. y\n0. z",
    "<ol type=I start=1948><li>x<li>y<li value=4000>z": "MCMXLVIII. x\nMCMXLIX. y\n4000. z",
    "<ol reversed><li>x<li hidden>y<li>z": "2. x\n1. z",
    "<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>f": "- a\n- b\n  1. c\n  2. d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=2>d": "9. a\n10. b\n    c\n2. d",
    "<ul><li><p>a<p>b<li></ul>": "- a\n\n  b",
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>": "name  n\na     100\n      7",
    "<table><td colspan=2>a wide cell<td>c<tr><td>d<td>e<td>f": "a wide cell  c\nd  e         f",
    "<table><td rowspan=2>aa<td>b<tr><td>c<tr><td>d": "aa  b\n    c\nd",
    "<table><td>a<br>bbb<td>c<br>d<br>e": "a    c\nbbb  d\n     e",
    "<table><td>日本<td>a<tr><td>e\u0301<td>b": "日本  a\ne\u0301     b",
    "<table><caption>c<tfoot><td>z<tbody><td>m<thead><td>a</table>": "c\na\nm\nz",
    "<table><tr><td>in</td>out<b>side</b></table>": "outside\n\nin",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a  b  c",
    "<table><tr hidden><td>a<tr><td hidden>b<td>c": "c",
}
MALFORMED_HTML_CASES = {
    "<b>a<div>b<p>c</b> d</p>e</div>f": "a\nb\n\nc d\n\ne\nf",
    "<b hidden><p>a</b>b</p>c": "b\n\nc",
    "<table hidden>a<td>b</table>": "a",
    "<p><b>a<br><p>b</b></div></span>c": "a\n\nbc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "a</p>b": "a\n\nb",
    "<td>a</td> <tr>b</body></html> c": "a b c",
    'a<a href="never closed>b': "a",
}
CASES = (
    SPACING_CASES
    | VISIBILITY_CASES
    | STYLE_CASES
    | LIST_CASES
    | TABLE_CASES
    | MALFORMED_HTML_CASES
)
VISIBLE_TAGS = (
    "p div b a li ul ol dd h1 pre br table tr td th tbody caption option svg".split()
)


@pytest.mark.parametrize(("html", "text"), CASES.items())
def test_layout(html, text):
    assert render_visible_text(html) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(("<", "<", "</")), st.sampled_from(VISIBLE_TAGS))
    )
)
def test_text_appears_exactly_once_for_any_tag_order(tags):
    text = render_visible_text(
        "".join(f"{prefix}{tag}>[{i}]" for i, (prefix, tag) in enumerate(tags))
    )
    assert [text.count(f"[{i}]") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999999 rowspan=9>x",
        "x< ",
        "x</",
    ],
)
def test_pathological_pages_render_in_linear_time_without_losing_text(unit):
    start_time = time.process_time()
    text = render_visible_text("<table><td>" + unit * 5_000)
    assert text.count("x") == (1 if unit.endswith("</") else 5_000)
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("unclosed", ["<font>", "<span>", "<div>"])
def test_layout_is_independent_of_nesting_depth(unclosed):
    html = (
        "<div hidden><p>x</p></div><ol><li>a<li>b</ol><table><td><b>c</b><td>d</table>"
    )
    assert render_visible_text(unclosed * 5_000 + html) == "1. a\n2. b\n\nc  d"


def test_decodes_very_long_character_references():
    html = f"<p title='&#{'1' * 5_000};'>&#{'9' * 5_000};&#{'0' * 5_000}65;&#{'0' * 5_000};"
    assert render_visible_text(html) == "\ufffdA\ufffd"


def test_many_css_rules_and_long_selectors_render_within_time_limit():
    rules = "".join(f".c{i} div, i{{display:none}}" for i in range(5_000))
    html = f"<style>{rules} {'div ' * 50} > b{{display:none}}</style>{'<div>x<i>y</i>' * 5_000}"
    start_time = time.process_time()
    assert render_visible_text(html).count("x") == 5_000
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word" * 100_000),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text"
    )
    assert to_sorted_tuples(extract_text(pages), "page_id", "text") == [
        *[(None, "a"), (1, ""), (2, ""), (3, "b"), (3, "b")],
        (4, "\n\n".join(["word"] * 100_000)),
    ]
    assert extract_text(pages.limit(0)).collect() == []


def test_extracts_visible_text_from_sample_pages(spark, data_root):
    texts = dict(page_texts(spark, f"{data_root}/sf0.01").collect())
    assert len(texts) == len(stored_rows(f"{data_root}/sf0.01", "pages"))
    for text in texts.values():
        assert text.startswith("- ") and "©" in text
        assert not any(
            hidden in text for hidden in ("track(", "margin:", "<p>", "&quot;")
        )
