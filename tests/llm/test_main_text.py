"""Main text of labelled pages not trained on, of stored pages, and of odd markup made up for the test."""

import html
import os
import re

import numpy as np

from livecast.llm.labelled_pages import labelled_pages
from livecast.llm.main_text import extract_main_text, features, main_text_of, text_blocks, trained_tree
from livecast.llm.decision_tree import shares

PAGE = """<!DOCTYPE html><html><head><title>Bread</title><style>p{}</style><body>
<div class="cookieNotice"><p>We use cookies to make this site better for you and for us. <a href="#">Agree</a></p></div>
<nav><a href="/">Home</a> <a href="/bread">Bread &amp; rolls</a></nav>
<main><h1>How to bake&nbsp;bread</h1><p>Mix flour,\n   water and <b>salt</b>,<br>then wait for <a href="/yeast">the yeast</a> to work for an hour or two.
<p>Bake.</p><script>var p = "<p>not text</p>";</script>
<aside class="promo">Buy our famous baking book today and save ten percent on your first order</aside>
<p>Eat it while it is warm, ideally with butter &lt;salted&gt; and a glass of milk.</p></main>
<section id="comments"><h2>2 comments</h2><p>I tried this and it was the best bread that I have ever had in my life, thank you so much!</p></section>
<form><label>Your comment</label><textarea>Write here</textarea></form><footer>&copy; Bakers</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text_of(PAGE, trained_tree()).split("\n") == [
        "How to bake bread", "Mix flour, water and salt, then wait for the yeast to work for an hour or two.", "Bake.",
        "Eat it while it is warm, ideally with butter <salted> and a glass of milk.",
    ]


def test_accuracy_on_pages_not_trained_on():
    right = total = 0
    for page, main in labelled_pages(200, seed=77):
        blocks = text_blocks(page)
        kept = shares(trained_tree(), features(blocks)) >= 0.5
        right += np.sum(kept == [b.text.split()[0] in main for b in blocks])
        total += len(blocks)
    assert right / total > 0.95


def test_stored_pages_give_their_articles(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet"))
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for r in pages.collect():
        article = re.sub("<[^<>]*>", " ", r.html.partition("<article>")[2].partition("</article>")[0])
        assert texts[r.page_id].split() == html.unescape(article).split()


def test_odd_pages(spark):
    pages = ["", None, "just some words", "<p>a<b>b</p", "<!-- never closed <p>text</p>", "<script>x", "<a title='1 > 0'>x</a>", "&#0;&bogus;"]
    rows = [(i, None, p, "x") for i, p in enumerate(pages)] + [(0, None, "", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(df)
    assert found.columns == ["page_id", "url", "text"] and found.count() == len(rows)
    assert {r.page_id: r.text for r in found.collect()}[4] == ""
    assert extract_main_text(df.limit(0)).count() == 0


def test_reading_takes_linear_time():
    for part in ("<div>a", "</div>", "<", "<a ", "<p '", '<a b="', "<!--", "&amp;", "a ", "<li>a</ul>", "<script>", "<svg></svg>"):
        text_blocks(part * 50_000)
