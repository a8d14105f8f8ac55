"""Main text of web pages from a tree-structured graphical model over the DOM.

Every block element is a node that is either content or not. A node's own
evidence is its tag, the words in its class, id and role, how much text it
holds, and how much of that is links. Parent-child potentials say how often a
child is content if its parent is. Sum-product messages, first from the leaves
up and then from the root down, give each node its exact marginal, and the text of
nodes that are more likely content than not is the page's main text. Both kinds
of potentials are counted on labelled pages.

Pages are worked on one at a time where they lie, in time linear in their length.
Null and empty pages give an empty text. Unclosed, misplaced and cut-off tags are
repaired as browsers do. Repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is no markup and never text of the page.
RAW = set("script style textarea title".split())
#: Elements that are never text of the page, with all that is in them.
HIDDEN = set("annotation annotation-xml audio button canvas iframe noscript object select svg template video".split())
#: Elements inside a line, formulas among them; they neither end a block nor become nodes.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr "
             "math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
             "mtable mtd mtext mtr munder munderover semantics".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements that hold text of the element around them.
PARAGRAPHS = set("p pre h1 h2 h3 h4 h5 h6".split())
#: Open elements that the start of an element ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_ATTRIBUTES = r"""(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+){_ATTRIBUTES}|<[!?/][^>]*+(?:>|\Z)|<[a-z][^>]*+\Z", re.S | re.I)
_RAW_END = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I) for tag in RAW}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TARGET = re.compile(r"(?:^|\s)href\s*=", re.I)
_LABEL = re.compile(r'data-content="(true|false)"')


@dataclass
class Node:
    """A block element, with the characters of text in it or in paragraphs of its own, of all text and of all link text below it."""

    tag: str
    parent: int
    rest: str = ""
    own: int = 0
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    """Nodes in page order, parents first, and text blocks with the node that holds each.

    The first node is the page's body. It also holds text that no element does, so a page without markup is a body of text.
    """

    nodes: list[Node] = field(default_factory=lambda: [Node("#root", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _marks(html: str) -> list[tuple[int, int, str, bool, str]]:
    """All that is not text of a page: start, end, tag, whether it closes, attributes.

    Comments and hidden elements are one mark each, without a tag. An element
    that isn't closed before its parent hides nothing.
    """
    marks: list[tuple[int, int, str, bool, str]] = []
    opened: list[tuple[str, int]] = []
    open_tags, at = Counter(), 0
    while found := _TAG.search(html, at):
        start, at = found.span()
        tag, close, rest = (found["tag"] or "").lower(), bool(found["close"]), found["rest"] or ""
        if tag in RAW:
            if not close and not (rest.endswith("/") and open_tags["svg"]):
                end = _RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
            tag = ""
        elif close and open_tags[tag]:
            name = ""
            while name != tag:
                name, first = opened.pop()
                open_tags[name] -= 1
            if tag in HIDDEN:
                start, tag = marks[first][0], ""
                del marks[first:]
        elif tag and not close and tag not in INLINE and tag not in VOID and not (tag == "svg" and rest.endswith("/")):
            opened.append((tag, len(marks)))
            open_tags[tag] += 1
        marks.append((start, at, "" if tag in HIDDEN else tag, close, rest))
    return marks


def parse(html: str | None) -> Page:
    """The block elements and text blocks of a page."""
    page, html = Page(), html or ""
    nodes, open_nodes, open_tags = page.nodes, [0], Counter()
    pieces: list[str] = []
    #: The node in which a link is open, or -1. An anchor without a target is no link, and an unclosed link ends with its node.
    link_in, at, linked = -1, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((open_nodes[-1], text))
            nodes[open_nodes[-1]].own += len(text)
            nodes[open_nodes[-1]].chars += len(text)
            nodes[open_nodes[-1]].linked += min(linked, len(text))
        pieces.clear()
        linked = 0

    def pop() -> None:
        nonlocal link_in
        link_in = -1 if link_in == open_nodes[-1] else link_in
        open_tags[nodes[open_nodes.pop()].tag] -= 1

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) * (link_in >= 0)

    for start, end, tag, close, rest in _marks(html):
        add(html[at:start])
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link_in = open_nodes[-1] if not close and _TARGET.search(rest) else -1
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag in ("html", "body"):
            while not close and nodes[open_nodes[-1]].tag == "head":
                pop()
            nodes[0].rest += f" {rest}"
        elif close:
            if open_tags[tag] > 0:
                while nodes[open_nodes[-1]].tag != tag:
                    pop()
                pop()
        elif tag not in VOID:
            ended = ENDS.get(tag, ()) | {"p"} if tag in ENDS else {"p"}
            while nodes[open_nodes[-1]].tag in ended:
                pop()
            nodes.append(Node(tag, open_nodes[-1], rest))
            open_nodes.append(len(nodes) - 1)
            open_tags[tag] += 1
    add(html[at:])
    end_block()
    for node in reversed(nodes[1:]):
        nodes[node.parent].own += node.own * (node.tag in PARAGRAPHS)
        nodes[node.parent].chars += node.chars
        nodes[node.parent].linked += node.linked
    return page


def features(node: Node) -> list[str]:
    """What a node shows: its tag, the words that name it, its amount of text and its share of links.

    The body's names tell of the whole site, so what counts there is how much text lies in no other element.
    """
    if node.parent < 0:
        return [f"body:{min(node.own, 4000).bit_length() // 2}"]
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(node.rest)) if "=" in node.rest else ""
    words = {f"name:{w.lower()}" for w in _WORD.findall(names)}
    share = 4 * node.linked // node.chars if node.chars else -1
    return [f"tag:{node.tag}", f"size:{min(node.chars, 4000).bit_length() // 2}", f"links:{share}", *sorted(words)]


@dataclass(frozen=True)
class ContentModel:
    """Log odds of content for each feature, and how likely a child is content below content and below other nodes."""

    weights: dict[str, float]
    below_content: float
    below_other: float

    def marginals(self, page: Page) -> list[float]:
        """Log odds of content for every node, by sum-product message passing over the tree."""
        nodes, p, q = page.nodes, self.below_content, self.below_other
        up = [sum(self.weights.get(f, 0.0) for f in features(n)) for n in nodes]
        message = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            odds = math.exp(max(-30.0, min(30.0, up[i])))
            message[i] = math.log((p * odds + 1 - p) / (q * odds + 1 - q))
            up[nodes[i].parent] += message[i]
        belief = up[:]
        for i in range(1, len(nodes)):
            odds = math.exp(max(-30.0, min(30.0, belief[nodes[i].parent] - message[i])))
            belief[i] += math.log((odds * p + q) / (odds * (1 - p) + 1 - q))
        return belief

    def main_text(self, html: str | None) -> str:
        page = parse(html)
        odds = self.marginals(page)
        return "\n".join(text for node, text in page.blocks if odds[node] > 0)


def train_content_model(labelled: Iterable[str]) -> ContentModel:
    """Count the potentials on pages whose elements carry ``data-content="true"`` or ``"false"``.

    An element without the attribute has its parent's label; a body without it is not content.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    totals, steps = [0, 0], Counter()
    for html in labelled:
        nodes = parse(html).nodes
        labels = [int('data-content="true"' in nodes[0].rest)]
        for node in nodes[1:]:
            own = _LABEL.search(node.rest)
            labels.append(labels[node.parent] if own is None else int(own[1] == "true"))
            steps[labels[node.parent], labels[-1]] += 1
        for node, label in zip(nodes, labels):
            seen[label].update(features(node))
            totals[label] += 1
    weights = {f: math.log((seen[1][f] + 0.5) / (totals[1] + 1)) - math.log((seen[0][f] + 0.5) / (totals[0] + 1))
               for f in {*seen[0], *seen[1]}}
    below = [(steps[label, 1] + 1) / (steps[label, 0] + steps[label, 1] + 2) for label in (0, 1)]
    return ContentModel(weights, below[1], below[0])


def main_text(html: Column | str, model: ContentModel) -> Column:
    """The main text of each page: its blocks in page order, one to a line."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield part.map(model.main_text)

    return extract(html)
