"""Extract the main text of web pages: the article without menus, adverts, comments and the like.

A page is read as a flat list of text blocks. What a block is shows in its
length and share of linked words, in those of its neighbours, and in what the
elements around it are called. A decision tree weighs these; it is trained on
the labelled blocks of ``labelled_pages``.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.decision_tree import grow, shares
from livecast.llm.labelled_pages import labelled_pages

DEPTH, LEAST_BLOCKS = 8, 10

# Elements without text to read, by name. Their content is skipped to the closing tag.
_SKIPPED = {
    "script", "style", "noscript", "template", "title", "svg", "math", "select", "textarea", "button", "iframe", "object",
    "canvas", "audio", "video", "datalist",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold others; what they are called says what is inside them.
_CONTAINERS = {
    "address", "article", "aside", "body", "dialog", "details", "div", "dl", "fieldset", "figure", "footer", "form", "header",
    "main", "menu", "nav", "ol", "section", "table", "tbody", "td", "th", "tr", "ul",
}
# Elements that end a block, besides containers and headings.
_ENDS = {"blockquote", "caption", "center", "dd", "dt", "figcaption", "hr", "label", "legend", "li", "option", "p", "pre", "summary"}

# Words in names, classes and ids of elements around text that is, or isn't, part of an article.
_AROUND = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertis\w+|aside|author-?bio|banner|breadcrumbs?|byline|captcha|comments?|consent|cookies?|"
    r"copyright|dialog|disclaimer|disqus|footer|form|gdpr|header|hidden|legal|login|masthead|menu|meta|modal|nav\w*|newsletter|"
    r"notice|notification|pager|pagination|popup|privacy|promo\w*|recommend\w*|related|replies|reply|respond|search|share|sharing|"
    r"sidebar|signup|skip|social|sponsor\w*|subscri\w+|tags?|teasers?|toolbar|trending|widget)(?![a-z])"
)
_ARTICLE = re.compile(r"(?<![a-z])(?:article|articlebody|blog-?post|content|entry|main|post|story)(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|(?<![a-z-])hidden(?![a-z-])")
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s<>/]*)((?>(?:[^<>"']+|"[^"<]*"|'[^'<]*'|["'])*))>|<[!?/][^<>]*>""")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|_")


@dataclass
class Block:
    """A run of text between the edges of elements."""

    text: str
    words: int
    linked: int  # words inside links
    heading: bool
    item: bool  # of a list
    around: bool  # the innermost telling element holds what goes around an article
    article: bool  # some element around it holds an article


def _telling(name: str, attributes: str) -> str | None:
    """What an element says about its content: ``around``, ``article``, or nothing."""
    called = " ".join([name, *(_CAMEL.sub("-", v) for v in _NAMES.findall(attributes))]).lower()
    if _AROUND.search(called) or _HIDDEN.search(attributes):
        return "around"
    return "article" if _ARTICLE.search(called) else None


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single spaces."""
    found: list[Block] = []
    # Open containers: name, whether the innermost telling one holds what goes around an article, and whether any holds one.
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, inner = 0, False, ""
    lower = page.lower() if page.isascii() else None

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            _, around, article = open_elements[-1]
            found.append(Block(
                " ".join(words), len(words), min(linked, len(words)), inner in _HEADINGS, inner in ("li", "dt", "dd"),
                around, article,
            ))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    at = 0
    while tag := _TAG.search(page, at):
        read(page[at : tag.start()])
        at = tag.end()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if name in _SKIPPED:
            if not closing and not tag[3].endswith("/"):
                mark = f"</{name}"
                end = lower.find(mark, at) if lower else _closing(name).search(page, at)
                end = end.start() if isinstance(end, re.Match) else -1 if end is None else end
                at = len(page) if end < 0 else end
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in _CONTAINERS or name in _HEADINGS or name in _ENDS:
            end_block()
            inner = "" if closing else name
            if name in _CONTAINERS:
                if not closing:
                    _, around, article = open_elements[-1]
                    telling = _telling(name, tag[3])
                    around = telling == "around" if telling else around
                    open_elements.append((name, around, article or telling == "article"))
                    open_names[name] += 1
                while closing and open_names[name]:
                    last = open_elements.pop()[0]
                    open_names[last] -= 1
                    closing = last != name
    read(page[at:])
    end_block()
    return found


@functools.cache
def _closing(name: str) -> re.Pattern:
    return re.compile(f"</{name}", re.I)


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words and link density of the block before, the block and the one after, and its surroundings."""
    if not blocks:
        return np.zeros((0, 10))
    words = np.array([b.words for b in blocks], float)
    density = np.array([b.linked for b in blocks]) / words
    beside = lambda v, k: np.concatenate([[0.0], v, [0.0]])[1 + k : 1 + k + len(v)]
    flags = [[getattr(b, name) for b in blocks] for name in ("heading", "item", "around", "article")]
    return np.column_stack([*(beside(v, k) for k in (-1, 0, 1) for v in (words, density)), *np.array(flags, float)])


@functools.cache
def trained_tree():
    """The decision tree, trained once in each process on the labelled blocks."""
    rows, labels = [], []
    for page, main in labelled_pages():
        blocks = text_blocks(page)
        rows.append(features(blocks))
        labels += [b.text.partition(" ")[0] in main for b in blocks]
    return grow(np.concatenate(rows), np.array(labels), DEPTH, LEAST_BLOCKS)


def main_text_of(page: str, tree) -> str:
    """The blocks that belong to the article, one on each line."""
    blocks = text_blocks(page)
    kept = shares(tree, features(blocks)) >= 0.5
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(df: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns in ``keep`` and its main ``text``, empty if there is none.

    Nulls count as empty pages. Pages are read whole, whatever their length,
    and repeated rows each keep a row. Broken markup is read as far as it goes.
    """
    tree = trained_tree()
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text_of(page or "", tree) for page in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], schema.names)

    return df.select(*keep, F.col(html_col)).mapInArrow(run, schema)
