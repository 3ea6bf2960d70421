"""Main text of web pages. All pages are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from scourkit.llm.webpages import extract_text, main_text

LONG = "A long line of an article, with words enough to make it dense. "


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain <text> of a & b &amp; &#99; &copy", "plain of a & b & c ©"),
        ("<html><body><nav><a href=x>menu</a></nav><article><h1>Title</h1><p>Short.<p>a <b>b</b>c<br>d\n\t e</article><footer>" + LONG + "</footer>", "Title Short. a bc d e"),
        # No article is marked: the dense sections stay, with their short lines.
        ("<div id=menu><a>One</a><a>Two</a></div><div><p>" + LONG + "</p><p>Yes.</p><p>" + LONG + "</p></div><div class='side-bar sidebar'>" + LONG + "</div>", f"{LONG}Yes. {LONG}".strip()),
        ("<main><header><h1>T</h1></header><p>" + LONG + "<form>Name <input> send</form><script>'</p>'</script><div class='comments'><p>" + LONG + "</div></main><div class=cookieNotice>We" + LONG, f"T {LONG}".strip()),
        ("<body class='has-sidebar'><article class=comment>No</article><article>" + LONG + "<aside>x</aside></article>", LONG.strip()),
        ("<p>kept<span class=ad>buy <span>this</span> now</span> too</p>", "kept too"),
        ("<p>text<!-- no end <p>more", "text"),
        ("<p>text<![if IE]>more</p", "textmore"),
        ("<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>", "one two 3 4"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_null_pages_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "<p>a</p>", None)], "page_id int, html string, text string")
    rows = pages.withColumn("found", extract_text(F.col("html"))).collect()
    assert sorted((r.found, r.text) for r in rows if r.text) == [("", "x"), ("", "x")] and {r.found for r in rows} == {"", "a"}
    assert pages.limit(0).select(extract_text(F.col("html"))).collect() == []


def test_broken_pages_take_no_longer_than_whole_ones():
    begun = time.perf_counter()
    for piece in ("<!--", "<a ", '<a b="', "<b>", "<div>", "<span class=ad>", "</i>"):
        main_text("<p>text" + piece * 20_000)
    assert time.perf_counter() - begun < 60
