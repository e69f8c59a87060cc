"""Labelled web pages to train the main-text classifier on.

The pages are composed by rule from the parts that pages are made of, in the
markup that sites commonly use for them. Only lengths, links and element
names matter to the classifier, so the words themselves are numbered fillers.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PAGES = 600

# Parts around an article. L is a short link, S a few words, P a sentence or more.
AROUND = [
    "<nav><ul><li>L</li><li>L</li><li>L</li></ul></nav>",
    "<div id='menu'><a href='/'>S</a> <a href='/'>S</a></div>",
    "<div><ul><li>L</li><li>L</li><li>L</li><li>L</li></ul></div>",
    "<header><a href='/'>S</a><p>S</p></header>",
    "<div class='site-header'><h2>S</h2><p>P</p></div>",
    "<ol class='breadcrumb'><li>L</li><li>L</li><li>S</li></ol>",
    "<div class='ad'>S</div>",
    "<div class='advert'><p>P</p></div>",
    "<div class='sponsored'><h3>S</h3><p>P L</p></div>",
    "<div class='cookie-notice'><p>P</p><p>L</p></div>",
    "<section id='consent'>P L</section>",
    "<aside><h3>S</h3><ul><li>L</li><li>L</li></ul><p>P</p></aside>",
    "<div class='sidebar'><h4>S</h4><p>P</p><p>L</p></div>",
    "<form action='/'><label>S</label><p>P</p></form>",
    "<div class='newsletter-signup'><h3>S</h3><p>P</p></div>",
    "<div class='share'>L L L</div>",
    "<p>L | L | L</p>",
    "<div class='related'><h3>S</h3><p>L</p><p>P</p><p>L</p></div>",
    "<section class='comments'><h2>S</h2><div class='comment'><p>S</p><p>P</p></div><div class='comment'><p>P</p><p>S</p></div></section>",
    "<div id='comments'><article><p>P</p></article><article><p>P</p><p>P</p></article></div>",
    "<ul class='comment-list'><li>S<p>P</p></li><li>S<p>P</p></li></ul>",
    "<footer>S</footer>",
    "<footer><p>P</p><p>L L</p></footer>",
    "<div class='copyright'>S</div>",
    "<div>L L L L</div>",
]

# Parts of an article.
INSIDE = [
    *["<p>P</p>"] * 8, *["<p>S</p>"] * 3, "<p>P L P</p>", "<h2>S</h2>", "<h3>S</h3>", "<ul><li>S</li><li>P</li><li>P</li></ul>",
    "<ol><li>P</li><li>S L</li></ol>", "<blockquote><p>P</p></blockquote>", "<pre>P</pre>", "<figure><figcaption>S</figcaption></figure>",
    "<table><tr><td>S</td><td>S</td></tr><tr><td>S</td><td>S</td></tr></table>", "<div>P</div>", "P<br>P", "<section><h2>S</h2><p>P</p></section>",
]
ARTICLES = [
    "<article><h1>S</h1>{}</article>", "<article><header><h1>S</h1></header>{}</article>", "<main><h1>S</h1>{}</main>",
    "<div class='content'><h1>S</h1>{}</div>", "<div id='post-12' class='post'><h2>S</h2>{}</div>", "<h1>S</h1><div class='entry-content'>{}</div>",
    "<div><h1>S</h1>{}</div>", "<table><tr><td>{}</td></tr></table>", "<section itemprop='articleBody'>{}</section>", "{}",
]


def _filled(rng: random.Random, part: str, words: Iterator[int], main: set[str] | None) -> str:
    """Replace the letters L, S and P of a part by words that no other part has."""
    out = []
    for piece in part.replace("L", "\0L\0").replace("S", "\0S\0").replace("P", "\0P\0").split("\0"):
        if piece in ("L", "S", "P"):
            n = rng.randint(1, 3) if piece == "L" else rng.randint(1, 9) if piece == "S" else round(10 ** rng.uniform(0.9, 2.3))
            text = " ".join(f"w{next(words)}" for _ in range(n))
            if main is not None:
                main.update(text.split())
            piece = f"<a href='/'>{text}</a>" if piece == "L" else text
        out.append(piece)
    return "".join(out)


def labelled_pages(pages: int = PAGES, seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """Pages, each with the words of its article. No word occurs twice in a page."""
    rng = random.Random(seed)
    for _ in range(pages):
        words, main = iter(range(10**9)), set()
        before = "".join(_filled(rng, rng.choice(AROUND), words, None) for _ in range(rng.randint(0, 5)))
        parts = "".join(rng.choice(INSIDE) for _ in range(rng.randint(1, 14)))
        article = _filled(rng, rng.choice(ARTICLES).format(parts), words, main)
        if rng.random() < 0.2:  # an advert or the like within the article
            inner = _filled(rng, rng.choice([p for p in AROUND if "class" in p]), words, None)
            cut = article.rfind("<p>")
            article = article[:cut] + inner + article[cut:] if cut >= 0 else article
        after = "".join(_filled(rng, rng.choice(AROUND), words, None) for _ in range(rng.randint(0, 6)))
        yield f"<html><body>{before}{article}{after}</body></html>", main
