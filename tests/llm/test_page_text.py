"""Main text of web pages: held-out accuracy on labelled pages, and odd pages. All pages are invented for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from veloledger.llm.page_blocks import page_blocks
from veloledger.llm.page_layouts import labelled_page
from veloledger.llm.page_text import default_model, extract_pages, fit, main_blocks, page_text_report, training_pages

PAGE = """<html><head><title>Title</title><style>p{}</style><script>var a = "</p><p>no";</script></head><body>
<header class="site-header"><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-banner"><p>We use cookies on this site.</p><form><input name="a"><button>Accept</button></form></div>
<div class="content"><h1>Bikes &amp; docks</h1><p>First   paragraph &lt;one&gt;,<br>with <b>bold</b>
text.<p>Second paragraph&#33; It has a <a href="x">link</a>.</p><div class="ad">Buy a bike now.</div><ul><li>A point.</li></ul></div>
<section id="comments"><p>I like this article a lot.</p></section>
<aside class="sidebar">Most read</aside><footer>&copy; 2024 Site</footer>"""


def text_of(html: str) -> str:
    blocks = page_blocks(html)
    return "\n".join(t for (t, _), y in zip(blocks, main_blocks(default_model(), [f for _, f in blocks])) if y)


def test_held_out_pages_are_labelled_right():
    right = total = 0
    for features, labels in training_pages(range(10**6, 10**6 + 200)):
        found = main_blocks(default_model(), features)
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right > 0.99 * total


def test_only_the_article_of_a_page_is_kept():
    assert text_of(PAGE) == ("Bikes & docks\nFirst paragraph <one>, with bold text.\n"
                             "Second paragraph! It has a link.\nA point.")


def test_blocks_of_labelled_pages_are_found_as_written():
    for seed in range(50):
        html, labelled = labelled_page(seed)
        assert [t for t, _ in page_blocks(html)] == [t for t, _ in labelled]


def test_labels_that_follow_each_other_are_learned():
    # made up: the second block of each page looks alike, and only the first tells what it is
    pages = [([["a"], ["x"]], [True, True]), ([["b"], ["x"]], [False, False])] * 20
    model = fit(pages)
    assert main_blocks(model, [["a"], ["x"]]) == [True, True]
    assert main_blocks(model, [["b"], ["x"]]) == [False, False]
    assert fit([]).weights == {} and main_blocks(fit([]), []) == []


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), (" \n", ""), ("<", ""), ("<script>", ""), ("<article><p>" + "Long text. " * 50_000 + "</article>",
                                                                      ("Long text. " * 50_000).strip()),
    ("<article><p>One.<br/>Two.<hr/>Three.</article>", "One. Two.\nThree."),
    ("<article></nav></p><p>Stray end tags. <svg><path/></svg>End.</article>", "Stray end tags.\nEnd.")])
def test_odd_pages(html, text):
    assert text_of(html) == text


def test_report_has_each_row_of_the_table(spark, tmp_path):
    rows = [(1, "u", PAGE, "extra"), (1, "u", PAGE, "extra"), (2, None, None, None), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = page_text_report(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found) == sorted(
        (i or 0, text_of(html), len(text_of(html))) for i, _, html, _ in rows)
    assert extract_pages(pages, into="main").columns == [*pages.columns, "main"]
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_text_report(spark, f"{tmp_path}/none").collect() == []
    assert extract_pages(pages).where(F.col("text").isNull()).count() == 0
