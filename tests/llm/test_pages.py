"""Operators over web pages, on small made-up pages."""

from __future__ import annotations

import pytest

from shelfwise.llm.html_text import extract_text, render_html
from shelfwise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>one<p>two", "one\n\ntwo"),
        ("<title>no</title>a<script>'<p>'</script><!-- x --> b", "a b"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
        ("<table><tr><th>Name<th>Price<tr><td>Fig<td>3</table>", "Name  Price\nFig   3"),
        ("<div hidden>x<p>y</div><p style='display: none'>z</p>seen &amp; kept", "seen & kept"),
        ("<p class='hidden md:block'>a<p title='The hidden cost'>b<p data-x=\"style='display:none'\">c", "a\n\nb\n\nc"),
        ("<p HIDDEN=''>a<p class=x hidden>b<p style='color:red; Display : None'>c<p hidden/>d<p>e", "e"),
        ("<ol data-start=7 start='3'><li>a</ol>", "3. a"),
        ("<head><title>T</title><p>text", "text"),
        ("<head><meta charset=utf-8>\n<title>T</title>\ntext <b>more</b>", "text more"),
        ("<head><template><p>no</p></template><noscript><p>no</p></noscript><style>no</style></head>yes", "yes"),
        ("so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>.", "so x=2."),
        ("<svg><title>no</title><defs><text>no</text></defs><text>A</text><text>B</text></svg>c", "A\nB\nc"),
        ("<svg><style/><defs/><desc>no</desc><path d='M0'/><text><![CDATA[a > b &lt;]]></text></svg>", "a > b &lt;"),
        ("<svg/><desc>a</desc><svg><foreignObject><div/>b</foreignObject></svg>", "a\nb"),
        ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("a < b </p> c <", "a < b\n\nc <"),
        ("", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p class=\"a\"\">text</p><p>more</p>", "text\n\nmore"),
        ("<p title=don't>text", "text"),
        ('<img alt="5" tall">seen', "seen"),
        ("<p title = 'a > b' x='>'>a<p title=\"open>b", "a"),
        ("a<!-->b<!--->c<!-- > -->d<!-- --!>e<!-- f", "abcde"),
        ("<table><tr><th colspan=2>Size<th>Price<tr><td>a<td>b<td>3</table>", "Size  Price\na  b  3"),
        ("<table><tr><td rowspan=2>fig<td>1<td>x<tr><td>22<td>y</table>", "fig  1   x\n     22  y"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ],
)
def test_layout(html, text):
    assert render_html(html) == text


def test_long_cells_and_deep_drawings_stay_in_proportion():
    rows = "".join(f"<tr><td>{n}<td>b" for n in range(3000))
    text = render_html(f"<table><tr><td>{'long ' * 10000}<td>end{rows}</table>")
    assert len(text) < 100_000 and text.endswith("2999  b")
    wide = "<td>" * 3000 + "x" + "<tr><td colspan=9999>a<td>b" * 1000
    assert len(render_html(f"<table><tr>{wide}</table>")) < 1_000_000
    assert render_html("<svg>" + "<g>" * 50_000 + "<text>deep") == "deep"


def test_repeated_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "mine")] * 2, "page_id bigint, html string, text string")
    assert [tuple(row) for row in extract_text(pages).collect()] == [(1, "a")] * 2


def test_null_pages(spark):
    pages = spark.createDataFrame([(1, None), (None, "<b>x</b>")], "page_id bigint, html string")
    assert {(row.page_id, row.text) for row in extract_text(pages).collect()} == {(1, None), (None, "x")}
    assert extract_text(pages.where("false")).count() == 0


RULES = (UrlRule(ALLOW, "com"), UrlRule(BLOCK, "shop.com", "/ad/"))


def test_longest_rule_wins_and_the_rest_is_learned(spark):
    urls = [f"http://w{n}.SHOP.com/ad/{n}" for n in range(40)] + [f"http://w{n}.shop.com/news/{n}" for n in range(40)]
    urls += ["http://x.org/ad/7", "http://x.org/news/7", None, "no url", "https://notshop.com/ad/?q#f", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {row.page_id: row for row in filter_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    assert (found[0].host, found[0].rule, found[0].verdict) == ("w0.shop.com", "shop.com/ad/", BLOCK)
    assert (found[40].rule, found[40].verdict) == ("com/", ALLOW)
    assert [found[80].verdict, found[81].verdict] == [BLOCK, ALLOW]
    assert (found[82].host, found[82].path, found[83].path) == ("", "", "")
    assert (found[84].path, found[84].rule) == ("/ad/", "com/")
    assert (found[85].path, found[85].rule) == ("", None)


def test_urls_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a"), (2, None)], "page_id bigint, url string")
    assert {row.verdict for row in filter_urls(pages, RULES).collect()} == {ALLOW}
    assert filter_urls(pages.where("false"), RULES).count() == 0
