"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered where links hold much of its text. The node whose
children have the largest sum of densities holds the article. The least density on the way to it from the
body is the threshold for what else on that way belongs to the article. Names of classes and the like only
lower the density of what they mark, so a marked wrapper around the article stays. Marked parts inside the
article go, however dense they are, unless they hold its title.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.llm.words import texts

#: Elements without content, those whose content is never article text, and those that mostly surround it.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video map button select textarea".split()
)
OUTER = frozenset("form dialog nav aside footer".split())
#: What a mark leaves of a density: one of layout, and one of text by others.
MARKED_SHARE, FOREIGN_SHARE = 0.2, 0.02
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what surrounds an article.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|sidebar\w*|aside|footer|masthead|header|comment\w*|"
    r"disqus\w*|respond|cookie\w*|consent|notice\w*|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|pagination|pager|"
    r"contentinfo|complementary|navigation|search)(?:$|[\s_-])", re.IGNORECASE,
)
#: The marks of text by others: adverts and comments.
FOREIGN = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|comment\w*|disqus\w*|respond)(?:$|[\s_-])", re.IGNORECASE)
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The article of each page as plain text: the columns ``keep`` and ``text``, one row per row of ``pages``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by one space. A null or empty page, or one of menus and the like alone, has an empty text. Markup that
    is never closed or closed out of order is read as browsers do in the common cases.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.decode("utf-8", "replace")) for html in texts(batch, "html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], [*keep, "text"])

    kept = pages.select(*keep)
    schema = T.StructType([*kept.schema, T.StructField("text", T.StringType())])
    return pages.select(*keep, F.col(html_col).alias("html")).mapInArrow(extract, schema)


class _Node:
    __slots__ = ("tag", "parent", "parts", "article", "foreign", "dropped", "outer", "marked", "weight", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool = False, outer: bool = False, marked: bool = False, foreign: bool = False):
        self.tag, self.parent, self.dropped, self.outer, self.marked = tag, parent, dropped, outer, marked
        self.weight = (parent.weight if parent else 1.0) * (FOREIGN_SHARE if foreign else MARKED_SHARE if outer or marked else 1.0)
        self.foreign = foreign or parent is not None and parent.foreign
        self.article = not self.foreign and (tag in ("article", "main") or parent is not None and parent.article)
        self.parts: list[_Node | str] = []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("body", None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br" or tag in VOID:
            self.at.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag not in INLINE:
            self.close(_CLOSED_BY_BLOCK)
        if tag in _SAME:
            self.close(_SAME[tag])
        marks = [f" {value} " for name, value in attrs if name in ("class", "id", "role") and value]
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in (value or "").replace(" ", "") for name, value in attrs)
        outer = tag in OUTER or tag == "header" and not self.at.article
        foreign = any(map(FOREIGN.search, marks))
        node = _Node(tag, self.at, tag in DROPPED or hidden, outer, foreign or tag not in ("article", "main") and any(map(MARKED.search, marks)), foreign)
        self.at.parts.append(node)
        self.at = node

    def close(self, tags) -> None:
        """Close an open element of these, unless a container stands between."""
        node = self.at
        while node.parent and (node.tag in INLINE or node.tag in tags):
            if node.tag in tags:
                self.at = node.parent
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag not in INLINE and tag in INLINE:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section up to the next ``>``, as browsers do; the parser stops at kinds it does not know."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def main_text(html: str) -> str:
    tree = _Tree()
    tree.feed(html)
    tree.goahead(True)
    nodes = [tree.root]
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]
        nodes += [p for p in node.parts if not isinstance(p, str)]
    _measure(nodes)
    articles = [n for n in nodes if n.tag in ("article", "main") and n.article and n.chars]
    # Where a page names its article, the text is in there.
    best = max((n for n in reversed(nodes) if n.article or not articles), key=lambda n: n.total * n.weight)
    if not articles and best.weight < 1 and best.chars <= best.link_chars:
        return ""
    way = _way(best)
    whole = next((n for n in reversed(way) if n.tag in ("article", "main")), best)
    least = min(n.density for n in way)
    wholes = {id(whole)} | {id(n) for n in articles if n.density * n.weight >= least * whole.weight}
    on_way = {id(n) for n in way} | {id(x) for n in articles if id(n) in wholes for x in _way(n)}
    out: list[str] = []
    _write(tree.root, on_way, wholes, bool(articles), least, out)
    return " ".join("".join(out).split())


def _way(node: _Node) -> list[_Node]:
    """The node and all that it lies in."""
    way = [node]
    while way[-1].parent:
        way.append(way[-1].parent)
    return way


def _measure(nodes: list[_Node]) -> None:
    """Characters, tags and densities of all nodes, children first."""
    for node in reversed(nodes):
        children = [p for p in node.parts if not isinstance(p, str)]
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in children)
        node.link_tags = node.tags + 1 if link else sum(c.link_tags for c in children)
    body = nodes[0]
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, node.link_tags
        base = math.log(c / max(1, c - lc) * lc + body.link_chars / max(1, body.chars) * c + math.e) if c else 1
        node.density = c / t * max(0.0, math.log(max(1.0, c / max(1, lc) * t / max(1, lt)) + 1e-9) / math.log(max(base, 1.0 + 1e-9))) if c and base > 1 else c / t
        node.total = sum(p.density * (MARKED_SHARE if p.outer or p.marked else 1) for p in node.parts if not isinstance(p, str)) + sum(len(p.strip()) for p in node.parts if isinstance(p, str))


def _write(top: _Node, way: set[int], wholes: set[int], named: bool, least: float, out: list[str]) -> None:
    """Collect the text of the article: all of ``wholes``, and beside the way to them what is dense enough."""

    def belongs(part: _Node | str, inside: bool) -> bool:
        if isinstance(part, str):
            return inside
        if id(part) in way:
            return True
        if inside:
            return not part.outer and (not part.marked or _heading(part))
        return not named and not part.outer and not part.marked and part.density >= least

    stack: list[tuple] = [(top, False)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        inside = inside or id(part) in wholes or id(part) not in way
        if part.tag not in INLINE:
            out.append(" ")
        after = [] if part.tag in INLINE else [(" ", True)]
        stack += after + [(p, inside) for p in part.parts if belongs(p, inside)][::-1]


def _heading(node: _Node) -> bool:
    """Whether the node holds the title of the article."""
    nodes = [node]
    for inner in nodes:
        if inner.tag == "h1":
            return True
        nodes += [p for p in inner.parts if not isinstance(p, str)]
    return False
