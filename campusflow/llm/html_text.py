"""Main text of web pages by wrapper induction: pages of one host are aligned, and what never varies is template.

A page's tree of blocks is reduced to its outline, in which a run of alike
siblings counts once.  The host's most frequent outline is its reference.
Simple tree matching aligns every other outline with it, so that blocks of
different pages meet in the same slot.  A text that fills its slot on most
pages of the host is template; slots whose texts vary hold content.  Menus,
adverts and the like, which vary too, go by their element or class names.  An
``article`` is a hint only: it tells copies of a page from template, and teasers
from main text.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize, write_out
from campusflow.llm.url_filter import host_of

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe noframes xmp".split())
#: Elements that never hold main text; a header inside an article is the article's own.
CHROME = set("nav footer aside form head menu dialog select button svg canvas object audio video map".split()) | RAW
#: Words in class or id names, and roles, that mark such parts in other elements.
CHROME_NAMES = set(
    "ad ads advert adverts advertisement advertising adbox banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices newsletter subscribe subscription signup sidebar comment comments respond disqus "
    "menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended popup "
    "modal overlay widget pagination pager toolbar complementary contentinfo search dialog alert".split())
#: Words that say where or how something stands, next to those above.
PLACE_NAMES = set(
    "site page main global top bottom left right inner outer primary secondary mobile desktop fixed sticky box bar block area "
    "section wrapper wrap container content list item items link links button buttons icon icons form field text title head "
    "header body post posts article articles story stories wp id js u".split())
#: Elements that end an open paragraph, list item or table cell.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "blockquote"}

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


class Node:
    """A block element: its name, the blocks in it, and what it means for the text inside."""

    __slots__ = ("tag", "children", "parent", "chrome", "article", "number")

    def __init__(self, tag: str, parent: Node | None, chrome: bool):
        self.tag, self.parent, self.chrome = tag, parent, chrome
        #: The outermost article around the text.
        self.article: Node | None = parent and parent.article or (self if tag == "article" else None)
        self.children: list[Node] = []
        self.number = 0

    def place(self) -> str:
        """The way from the root to this element in the page's outline."""
        return f"{self.parent.place()}/{self.number}" if self.parent else ""


class Block(NamedTuple):
    text: str
    node: Node


def _is_chrome(tag: str, attributes: str, inside: Node) -> bool:
    if tag in CHROME or tag == "header" and not inside.article:
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in attributes:
        return False
    # Every word of one name must say so: "cookie-banner" and "site-footer" do, "share-price" and "notice-period" don't.
    names = (set(_PART.findall(name)) for m in _NAMES.finditer(attributes) for name in m[1].lower().split())
    return any(words & CHROME_NAMES and words <= CHROME_NAMES | PLACE_NAMES for words in names)


def parse(page: str) -> tuple[Node, list[Block]]:
    """The tree of block elements and the page's texts, each with the block element it lies in."""
    root = Node("", None, False)
    stack, texts, blocks, at = [("", root)], [], [], 0

    def flush() -> None:
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            texts.clear()
            if text:
                blocks.append(Block(text, stack[-1][1]))

    def close(depth: int) -> None:
        if any(node is not stack[depth - 1][1] for _, node in stack[depth:]):
            flush()
        del stack[depth:]

    while m := _TAG.search(page, at):
        if m.start() > at:
            texts.append(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag == "br":
            texts.append(" ")
        if tag in INLINE:
            node = stack[-1][1]
            if tag not in VOID and _is_chrome(tag, m[3], node):
                flush()
                hidden = Node(tag, node, True)
                node.children.append(hidden)
                stack.append((tag, hidden))
            elif tag not in VOID:
                stack.append((tag, node))
            continue
        ends = ENDS.get(tag, set()) | {"p"}
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ends:
                close(depth)
            elif stack[depth][0] in SCOPES:
                break
        flush()
        parent = stack[-1][1]
        node = Node(tag, parent, parent.chrome or _is_chrome(tag, m[3], parent))
        parent.children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            stack.append((tag, node))
    texts.append(page[at:])
    flush()
    return root, blocks


def outline(node: Node) -> tuple:
    """``(tag, outlines of the blocks in it)``; neighbours with equal outlines count once and share a place."""
    children = []
    for child in node.children:
        shape = outline(child)
        if not children or children[-1] != shape:
            children.append(shape)
        child.number = len(children) - 1
    return node.tag, tuple(children)


@functools.lru_cache(100_000)
def match(a: tuple, b: tuple) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Simple tree matching: the most nodes that two outlines share in order, and which children pair up."""
    if a[0] != b[0]:
        return 0, ()
    left, right = a[1], b[1]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(x, y)[0])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1] + 1, tuple(reversed(pairs))


@functools.lru_cache(2_000)
def slots(own: str, reference: str) -> dict[str, str]:
    """The slot of every place in an outline: its place in the reference, or else in the outline itself."""
    found = {"": ""}

    def align(shape: tuple, other: tuple | None, place: str) -> None:
        known = {j: i for i, j in match(other, shape)[1]} if other else {}
        for j, child in enumerate(shape[1]):
            i = known.get(j)
            found[f"{place}/{j}"] = f"{found[place]}/{i}" if i is not None else f"{found[place]}/+{child[0]}{j}"
            align(child, other[1][i] if i is not None else None, f"{place}/{j}")

    align(_reference(own), _reference(reference), "")
    return found


def _read(page: str | None) -> tuple[str, list[Block]]:
    """The page's outline in text form, and its texts outside of menus and the like."""
    root, blocks = parse(page or "")
    return _written(outline(root)), [b for b in blocks if not b.node.chrome]


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@functools.lru_cache(10_000)
def _reference(text: str) -> tuple:
    """An outline from its text form, ``tag(child child)``."""
    stack: list[tuple[str, list]] = [("", [])]
    for tag, mark in re.findall(r"([^()]*)([()])", text):
        if mark == "(":
            stack.append((tag, []))
        else:
            name, children = stack.pop()
            stack[-1][1].append((name, tuple(children)))
    return stack[0][1][0]


def _written(shape: tuple) -> str:
    return f"{re.sub('[()]', '', shape[0])}({''.join(map(_written, shape[1]))})"


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's outline, and the places and keys of its texts, each once."""
    for batch in batches:
        pages = [_read(page) for page in batch["html"]]
        texts = [sorted({(b.node.place(), _key(b.text)) for b in blocks}) for _, blocks in pages]
        yield pd.DataFrame({"host": batch["host"], "own": [own for own, _ in pages],
                            "article": [any(b.node.article for b in blocks) for _, blocks in pages],
                            "places": [[place for place, _ in x] for x in texts], "keys": [[key for _, key in x] for x in texts]})


def _fillings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of each page's texts, once per page, with their slots."""
    for batch in batches:
        rows = [(host, article, slot, key) for host, article, own, reference, places, keys in zip(
                    batch["host"], batch["article"], batch["own"], batch["outline"], batch["places"], batch["keys"])
                for slot, key in {(slots(own, reference)[place], key) for place, key in zip(places, keys)}]
        yield pd.DataFrame(rows, columns=["host", "article", "slot", "key"])


def _size(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def main_text(page: str | None, reference: str | None, template: set[tuple[str, int]]) -> str:
    """The page's blocks that are not template, joined by line feeds.

    If most text of its articles would go and what else is left is shorter
    than they are, pages are copies of one another, and the articles stay.
    Several articles with less text than the rest of the page are teasers.
    """
    own, blocks = _read(page)
    slot = slots(own, own if reference is None else reference)
    kept = [b for b in blocks if (slot[b.node.place()], _key(b.text)) not in template]
    articles, inside = ([b for b in x if b.node.article] for x in (blocks, kept))
    rest = _size(kept) - _size(inside)
    if 2 * _size(inside) < _size(articles) and rest < _size(articles):
        fresh = set(map(id, kept))
        kept = [b for b in blocks if b.node.article or id(b) in fresh]
    elif rest > _size(inside) and len({id(b.node.article) for b in inside}) > 1:
        kept = [b for b in kept if not b.node.article]
    return "\n".join(b.text for b in kept)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page, reference, {(x["slot"], x["key"]) for x in template} if template is not None else set())
                 for page, reference, template in zip(batch["html"], batch["outline"], batch["template"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def extract_text(pages: DataFrame, share: float = 0.5, least: int = 3) -> DataFrame:
    """The main text of every page, from its whole HTML.

    ``pages`` has ``page_id, url, html``.  Returns ``page_id, url, text``, one
    row per input row.  Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by line feeds in page
    order.  A text is template if it fills one slot on at least ``least``
    pages and at least ``share`` of the host's pages, or of those without
    an article.  A NULL, empty or
    textless page gives an empty text; pages without a host are aligned with
    one another.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string").alias("html"), host_of(F.col("url")).alias("host"))
    # Outlines and keys of texts are far smaller than pages, so pages themselves are only moved once, to be cut.
    shapes = write_out(rows.select("host", "html").mapInPandas(
        _outlines, "host string, own string, article boolean, places array<string>, keys array<long>"))
    hosts = materialize(shapes.groupBy("host", "own").agg(F.count("*").alias("n"), F.count_if(~F.col("article")).alias("bare")).groupBy("host").agg(
        F.max_by("own", F.struct("n", "own")).alias("outline"), F.sum("n").alias("pages"), F.sum("bare").alias("bare_pages")))
    often = (shapes.join(hosts.select("host", "outline"), "host").mapInPandas(_fillings, "host string, article boolean, slot string, key long")
             .groupBy("host", "slot", "key").agg(F.count("*").alias("n"), F.count_if(~F.col("article")).alias("bare")).where(F.col("n") >= least)
             .join(hosts.select("host", "pages", "bare_pages"), "host").where(
                 (F.col("n") >= share * F.col("pages")) | (F.col("bare") >= least) & (F.col("bare") >= share * F.col("bare_pages"))))
    template = materialize(often.groupBy("host").agg(F.collect_list(F.struct("slot", "key")).alias("template")))
    known = rows.join(hosts, "host", "left")
    return known.join(template, "host", "left").select("page_id", "url", "html", "outline", "template").mapInPandas(
        _extract, "page_id long, url string, text string")
