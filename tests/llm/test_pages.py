"""Main text of pages written for these tests, and templates learned from a site's own pages."""

import math
from collections import Counter

import pytest

from loadonce.llm import pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div id="cookie-notice">We use cookies</div><!-- <p>not this</p> -->
<article><header><h1>A&nbsp;title &amp; more</h1></header><p>First <b>bold</b>
  line<br>goes on.<p title="a > b">Second&#33;</p><ul><li>one<li>two</ul>
<div class="ad">Buy</div><form><input><label>Mail</label></form><section class="comments"><p>I agree</p></section></article>
<aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert pages.main_text(PAGE) == "A title & more\nFirst bold line goes on.\nSecond!\none\ntwo"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a</p>b<p>c", "a\nb\nc"), ("<p>a &lt; b &am", "a < b &am"),
    ("<div>open <b>never <i>closed", "open never closed"), ("</p></div>x</span>", "x"), ("<script>all script", ""), ("a < b", "a < b"),
    ("<main><p>in</p></main><p>out</p>", "in"), ("<form id=all><main><p>in</p></main><input></form>", "in"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"), ("<p hidden>x</p><p role=alert>y</p><p>z</p>", "z"),
    ("<div class='entry-header with-ads'>kept</div><div class='site-footer'>gone</div>", "kept"),
    ("<textarea><p>typed</textarea><p>read", "read"), ("<p>" + "word " * 50_000, ("word " * 50_000).strip())])
def test_small_pages(html, text):
    assert pages.main_text(html) == text


def site(host, n, same="Always the same words", odd=""):
    return [(i, f"https://{host}/{i}{odd}", f"<div class=x1><p>{same}</p></div><div class=x2><p>Text {i} of its own</p><p>More {i * i}</p></div>", host)
            for i in range(n)]


def test_template_branches_go_and_own_text_stays(spark):
    rows = site("a.example", 40) + site("user@B.example:80", 40) + site("few.example", 3) + [(None, None, None, None), (7, "no url", "<p>x", ""), (7, "no url", "<p>x", "")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, template string")
    found = pages.extract(df).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.url and "example" in r.url:
            i = int(r.url.rsplit("/", 1)[1])
            assert r.text == ("Always the same words\n" if "few" in r.url else "") + f"Text {i} of its own\nMore {i * i}"
        else:
            assert r.text == ("x" if r.url else "")
    assert pages.extract(df.limit(0)).count() == 0


def test_headings_that_recur_stay_in_articles(spark):
    page = lambda i: f"<article><h1>Title {i}</h1><h2>Part {i % 4}</h2><p>Text {i}</p><div>Tell your friends</div></article>"
    rows = [("https://large.example/", page(i), f"Title {i}\nPart {i % 4}\nText {i}") for i in range(300)]
    rows += [("https://copies.example/", page(max(i, 100)), f"Title {max(i, 100)}\nPart {max(i, 100) % 4}\nText {max(i, 100)}") for i in range(120)]
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "page_id bigint, url string, html string, want string")
    assert {r.page_id: r.text for r in pages.extract(df).collect()} == {n: row[2] for n, row in enumerate(rows)}


def test_the_same_subheading_on_every_page_stays(spark):
    page = "<div class=q7><a href=/>Start</a></div><article><h1>Title {0}</h1><div><h2>Summary</h2><p>Text {0}</p></div><div>Send to a friend</div></article>"
    df = spark.createDataFrame([(i, "https://same.example/", page.format(i)) for i in range(40)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in pages.extract(df).collect()} == {i: f"Title {i}\nSummary\nText {i}" for i in range(40)}


def test_importance_is_entropy_over_the_site(spark):
    texts = ["same"] * 16 + [f"own {i}" for i in range(4)]
    rows = spark.createDataFrame([("h", f"<p>{t}</p>") for t in texts], "host string, html string")
    share = [n / 20 for n in Counter(texts).values()]
    content = -sum(p * math.log(p, 20) for p in share)
    for least, found in ((pages.CONTENT_SHARE * content + 0.001, ["/p"]), (pages.CONTENT_SHARE * content - 0.001, None)):
        row = pages.style_tree(rows, 10, least).first()
        assert (row and row.template) == found
