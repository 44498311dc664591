"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

A page is read into a tree of block elements with pieces of text.  The trees
score each piece by what its element and the elements around it look like,
and a last step decides for whole subtrees, so that nothing inside a menu is
kept against the menu and nothing inside an article is lost to one odd line.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.boosted_trees import Forest, train
from logtide.llm.text import sample_by_hash

#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template svg textarea title iframe select"
#: Elements that don't break a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in element names, classes, ids and roles that mark what an element is for.
MAIN = set("article main content post entry story body text".split())
ASIDE = set(
    "nav navigation navbar menu header masthead footer aside sidebar ad ads advert advertisement adverts banner promo sponsor sponsored notice cookie cookies consent "
    "alert popup modal form newsletter subscribe signup login search comment comments reply replies disqus share social related breadcrumb breadcrumbs pagination widget toolbar".split()
)
#: Pages that the trees are trained on.
SAMPLE_PAGES = 1_500
#: What dividing a subtree into kept and dropped parts must gain.
SPLIT_COST = 4.0
#: Shares of a page's text above which an element wraps the page: where some of the text is marked as main, and where none is.
MOST, NEARLY_ALL = 0.5, 0.8

_NODE = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({HIDDEN.replace(' ', '|')})(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
_CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}


@dataclass
class Page:
    """Block elements, parents before children, and pieces of text in page order."""

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: ["html"])
    depth: list[int] = field(default_factory=lambda: [0])
    hint: list[int] = field(default_factory=lambda: [0])
    owner: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def _mark(tag: str, attributes: str) -> int:
    """1 for an element marked as main text, -1 for one marked as something else, 0 where nothing tells."""
    words = {tag, *(w for found in _HINT.findall(attributes) for w in _PART.findall("".join(found).lower()))} if "=" in attributes else {tag}
    return 0 if tag in ("html", "body") else -1 if words & ASIDE else 1 if words & MAIN else 0


def _inherit(page: Page) -> None:
    """Turn the marks of elements into hints that hold for everything inside them.

    What is marked as something else rules over what is inside it, unless it
    wraps the page: then it holds most of the text, and all that is marked as
    main, like a form around everything or a column named after its sidebar.
    A header inside the main text belongs to it.
    """
    own, n = page.hint, len(page.parent)
    inside = [mark > 0 for mark in own]
    for i in range(1, n):
        inside[i] = inside[i] or inside[page.parent[i]]
    size, main = [0] * n, [0] * n
    for owner, text in zip(page.owner, page.texts):
        size[owner] += len(text)
        main[owner] += len(text) * inside[owner]
    for i in range(n - 1, 0, -1):
        size[page.parent[i]] += size[i]
        main[page.parent[i]] += main[i]
    least = size[0] * (MOST if main[0] else NEARLY_ALL)
    for i in range(1, n):
        above, mark = own[page.parent[i]], own[i]
        if mark < 0 and (page.tag[i] == "header" and above > 0 or size[i] > least and main[i] == main[0]):
            mark = 0
        own[i] = -1 if above < 0 else mark or above


def read_page(source: str | None) -> Page:
    """The block tree of a page, also of one that is cut off or has tags that don't match; null is an empty page."""
    page, source, at, now, links = Page(), source or "", 0, 0, 0
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.owner.append(now), page.texts.append(text), page.linked.append(linked)
        parts.clear()
        linked = 0

    for m in _NODE.finditer(source):
        if m.start() > at:
            parts.append(source[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag in EMPTY:
            continue
        close()
        if m[2]:
            above = now
            while above and page.tag[above] != tag:
                above = page.parent[above]
            now = page.parent[above] if above else now
            continue
        while now and page.tag[now] in _CLOSED_BY.get(tag, {"p"}):
            now = page.parent[now]
        page.parent.append(now), page.tag.append(tag), page.depth.append(page.depth[now] + 1)
        page.hint.append(_mark(tag, m[4]))
        now = len(page.tag) - 1
    parts.append(source[at:])
    close()
    _inherit(page)
    return page


def describe(page: Page) -> np.ndarray:
    """A row of features for each piece of text; the first is the hint of its element."""
    if not page.texts:
        return np.empty((0, 11))
    owner, parent = np.array(page.owner), np.array(page.parent)
    size = np.array([len(t) for t in page.texts], float)
    chars, pieces = np.bincount(owner, size, len(parent)), np.bincount(owner, minlength=len(parent)).astype(float)
    around_chars, around_pieces = np.bincount(parent, chars, len(parent)), np.bincount(parent, pieces, len(parent))
    above = parent[owner]
    stops = np.array([t.count(".") + t.count("?") + t.count("!") for t in page.texts], float)
    return np.stack([
        np.array(page.hint)[owner],
        np.log1p(size),
        np.minimum(np.array(page.linked) / size, 1),
        stops / size * 100,
        np.array(page.depth)[owner],
        np.log1p(around_chars[above] / np.maximum(around_pieces[above], 1)),
        np.log1p(around_pieces[above]),
        (np.cumsum(size) - size) / size.sum(),
        size / size.sum(),
        np.array([page.tag[o] in ("p", "blockquote", "pre") for o in page.owner], float),
        np.array([page.tag[o][0] == "h" and page.tag[o][1:].isdigit() for o in page.owner], float),
    ], axis=1)


def choose(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which pieces to keep, given the log odds of each.

    From the leaves up, every element is worth most when kept whole, dropped
    whole, or divided among its children at a cost; an element around a single
    other one divides nothing and costs nothing.  From the root down, the
    first element that isn't divided decides for all below it.
    """
    n = len(page.parent)
    value = np.clip(odds, -6, 6) * np.log1p([len(t) for t in page.texts])
    whole = np.bincount(page.owner, value, n)
    divided, parts = np.bincount(page.owner, np.maximum(value, 0), n), np.bincount(page.owner, minlength=n)
    state = [0] * n
    for i in range(n - 1, -1, -1):
        divided[i] -= SPLIT_COST * (parts[i] > 1)
        best = max(whole[i], 0.0, divided[i])
        state[i] = 1 if whole[i] == best else -1 if best == 0 else 0
        if i:
            whole[page.parent[i]] += whole[i]
            divided[page.parent[i]] += best
            parts[page.parent[i]] += parts[i] > 0
    for i in range(1, n):
        state[i] = state[page.parent[i]] or state[i]
    return np.array([state[o] > 0 if state[o] else v > 0 for o, v in zip(page.owner, value)], bool)


def train_extractor(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE_PAGES) -> Forest:
    """Trees fitted to at most ``sample`` pages, chosen by a hash of their id.

    The authors' own markup teaches: text inside an article against text
    inside menus, footers, adverts and so on.  Half of the pieces are learned
    again without these hints, so pages that have none can be judged by their
    structure, and all of them again with the structure of another piece, so
    that a hint outweighs how a piece looks.
    """
    sources = sample_by_hash(pages.select(id_col, html_col), id_col, sample).select(html_col).toPandas()[html_col]
    rows = np.concatenate([np.empty((0, 11)), *(describe(read_page(s)) for s in sources)])
    rows = rows[rows[:, 0] != 0]
    plain, crossed = rows[::2].copy(), rows[np.random.default_rng(7).permutation(len(rows))]
    plain[:, 0] = 0
    crossed[:, 0] = rows[:, 0]
    hints = np.concatenate([rows[:, 0], rows[::2, 0], rows[:, 0]])
    return train(np.concatenate([rows, plain, crossed]), hints > 0, {0: 1}, trees=30)


def main_texts(sources: Iterable[str | None], forest: Forest) -> list[str]:
    pages = [read_page(s) for s in sources]
    rows = np.concatenate([np.empty((0, 11)), *map(describe, pages)])
    p = np.clip(forest.score(rows), 1e-6, 1 - 1e-6)
    odds = np.split(np.log(p / (1 - p)), np.cumsum([len(page.texts) for page in pages]))
    return [" ".join(t for t, keep in zip(page.texts, choose(page, o)) if keep) if page.texts else "" for page, o in zip(pages, odds)]


def extract(spark: SparkSession, source: Column, forest: Forest) -> Column:
    """Main text of each page: its blocks in page order, joined by a space; empty for null and for pages without one."""
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("string")
    def texts(sources: pd.Series) -> pd.Series:
        return pd.Series(main_texts(sources, shared.value), dtype=object)

    return texts(source)
