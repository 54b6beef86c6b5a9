"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. For every block, weighted evidence (its containers, their class
names, its length, its share of linked text) says how much it costs to call it boilerplate or
content; these costs are the capacities from the block to the two terminals. Edges between
neighbouring blocks and between blocks of one container make it costly to separate them. The
minimum cut is the cheapest labelling as a whole, so a short line amid an article stays with it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import chunks

_SKIPPED = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|button|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_SKIPPED})\b(?:=\s*\"[^\"]*+\"|=\s*'[^']*+'|[^>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*\"[^\"]*+\"|=\s*'[^']*+'|[^>])*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_UNFINISHED_TAG = re.compile(r"<[a-z/!?][^>]*\Z", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article main section div nav header footer aside form ul ol dl table blockquote figure details dialog body menu".split())

#: Evidence for content (above 0) or boilerplate (below 0), in tenths.
TAG_EVIDENCE = {"article": 40, "main": 40, "nav": -120, "footer": -120, "aside": -120, "form": -120, "header": -120, "dialog": -120, "menu": -120}
HINTED_BOILERPLATE, HINTED_CONTENT = -120, 20
BASE, PER_WORD, MOST_WORDS, LINKED, HEADING = -15, 1, 40, -40, 5
#: Linked text tells less inside an article, whose lists and notes often consist of links.
LINKED_IN_ARTICLE = -15
NEAR, SAME_CONTAINER = 5, 10

_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_BOILERPLATE = re.compile(
    r"(?:^|[^a-z])(?:nav(?:bar|igation)?|menu|foot(?:er)?|(?:site|page|top)-?header|masthead|side-?bar|aside|complementary|banner|contentinfo|ads?|advert\w*|"
    r"sponsor\w*|promo\w*|cookies?|consent|notices?|gdpr|alert|pop-?up|modal|overlay|newsletter|subscri\w*|sign-?up|log-?in|search|shar(?:e|ing)|"
    r"social|related|recommend\w*|comments?|disqus|repl(?:y|ies)|respon(?:d|ses)|breadcrumbs?|pag(?:er|ination)|(?<!elementor-)widget|toolbar|copyright|legal|disclaimer)(?:$|[^a-z])"
)
_CONTENT = re.compile(r"(?:^|[^a-z])(?:article|content|post|entry|story|main|prose|text)(?:$|[^a-z]|body)")


@dataclass
class Element:
    above: int
    tag: str
    own: int
    content: bool = False
    named: bool = False
    hidden: bool = False
    letters: int = 0


@dataclass
class Block:
    container: int
    element: int
    evidence: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False
    text: str = ""


def _element(above: int, tag: str, attributes: str, in_article: bool) -> Element:
    own = 0 if tag == "header" and in_article else TAG_EVIDENCE.get(tag, 0)  # an article's own header
    found = Element(above, tag, own, content=tag in ("article", "main"))
    if attributes:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
        found.hidden = bool(_HIDDEN.search(attributes))
        # The names of a body tell what the page has, not what the body is.
        found.named = tag != "body" and bool(names and _BOILERPLATE.search(names))
        if not found.hidden and not found.named and names and _CONTENT.search(names):
            found.own += HINTED_CONTENT
            found.content |= tag != "body"
    return found


def _article_wrappers(elements: list[Element]) -> set[int]:
    """The elements around the page's article, whatever their names: its largest main element, the
    largest article element in that or else in the page, and all above them. If neither these nor
    others look like content, those with most of the text."""
    away, beside = [], []
    for e in elements:
        fixed = e.hidden or e.own < 0 and e.tag != "form"  # some sites wrap the whole page in a form
        beside.append(fixed or e.above >= 0 and beside[e.above])
        away.append(fixed or e.named or e.tag == "form" or e.above >= 0 and away[e.above])
    around: set[int] = set()
    within = [True] * len(elements)
    for tag in ("main", "article"):
        found = [i for i, e in enumerate(elements) if e.tag == tag and e.letters and within[i] and not beside[i]]
        if found:
            top = i = max(found, key=lambda i: elements[i].letters)
            within = []
            for k, e in enumerate(elements):
                within.append(k == top or e.above >= 0 and within[e.above])
            while i >= 0:
                around.add(i)
                i = elements[i].above
    if not around and not any(e.content and e.letters and not out for e, out in zip(elements, away)):
        around = {i for i, e in enumerate(elements) if 2 * e.letters > elements[0].letters}
    return around


def _weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Give every block the evidence of the elements around it."""
    for block in blocks:
        elements[block.element].letters += len(block.text)
    for e in reversed(elements[1:]):
        elements[e.above].letters += e.letters
    doubtful = any(e.named or e.tag == "form" for e in elements)
    around = _article_wrappers(elements) if doubtful else set()
    evidence: list[int] = []
    for i, e in enumerate(elements):
        own = max(e.own, 0) if i in around and e.tag == "form" else e.own
        if e.hidden or e.named and i not in around:
            own = min(own, HINTED_BOILERPLATE)
        above = evidence[e.above] if e.above >= 0 else 0
        evidence.append(above + own if own < 0 else max(above, own) if above >= 0 else above)
    for block in blocks:
        block.evidence = evidence[block.element]


def text_blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order, with their container and its evidence."""
    blocks: list[Block] = []
    elements = [Element(-1, "", 0)]
    stack = [("", 0, False)]  # tag, container (its place in elements), inside an article
    links = at = 0
    block = Block(0, 0)

    def close() -> Block:
        if block.parts:
            block.text = " ".join(html.unescape("".join(block.parts)).split())
            if block.text:
                blocks.append(block)
        return Block(stack[-1][1], stack[-1][1])

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            text = page[at : mark.start()]
            block.parts.append(text)
            block.linked += len(text) if links else 0
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "a":
                links = 0 if mark["close"] else 1
            continue
        if tag == "br":
            block.parts.append(" ")
            continue
        if tag in _CONTAINERS:
            if not mark["close"]:
                block = close()
                _, above, inside = stack[-1]
                elements.append(_element(above, tag, mark["attributes"], inside))
                stack.append((tag, len(elements) - 1, inside or tag in ("article", "main")))
            elif any(tag == entry[0] for entry in stack):
                block = close()
                while stack.pop()[0] != tag:
                    pass
            block = close() if block.parts else Block(stack[-1][1], stack[-1][1])
            links = 0
            continue
        block = close()
        if not mark["close"]:
            block.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            if mark["attributes"]:
                elements.append(_element(block.element, tag, mark["attributes"], stack[-1][2]))
                block.element = len(elements) - 1
    if at < len(page):
        block.parts.append(_UNFINISHED_TAG.sub("", page[at:]))
    close()
    _weigh(elements, blocks)
    return blocks


def minimum_cut(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes stay with the source, at the least total cost.

    ``costs``: capacity from the source if above 0, to the sink if below. ``edges`` (i, j) cost
    their capacity if i and j are parted. Ties go to the sink.
    """
    around: list[dict[int, int]] = [{} for _ in costs]
    for (i, j), capacity in edges.items():
        around[i][j] = around[i].get(j, 0) + capacity
        around[j][i] = around[j].get(i, 0) + capacity
    costs, side = list(costs), [None] * len(costs)
    # A node whose own cost outweighs all its edges has its side in every minimum cut.
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(costs[i]) > sum(around[i].values()):
            side[i] = costs[i] > 0
            for j, capacity in around[i].items():
                costs[j] += capacity if side[i] else -capacity
                del around[j][i]
                queue.append(j)
            around[i] = {}
    # Augmenting paths among the others.
    rest = [i for i, s in enumerate(side) if s is None]
    while True:
        came, queue = {i: i for i in rest if costs[i] > 0}, deque(i for i in rest if costs[i] > 0)
        end = None
        while queue and end is None:
            i = queue.popleft()
            for j, capacity in around[i].items():
                if capacity > 0 and j not in came:
                    came[j] = i
                    if costs[j] < 0:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min([costs[path[-1]], -costs[end], *(around[i][j] for i, j in steps)])
        costs[path[-1]] -= flow
        costs[end] += flow
        for i, j in steps:
            around[i][j] -= flow
            around[j][i] += flow
    for i in rest:
        side[i] = i in came
    return side


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one to a line. Null and empty pages have none.

    If no block looks like content, as on a page of one short sentence, those stay that nothing
    marks as boilerplate and that are not mostly links.
    """
    blocks = text_blocks(page or "")
    costs, plain = [], []
    for block in blocks:
        raw = max(sum(map(len, block.parts)), 1)
        words = min(block.text.count(" ") + 1, MOST_WORDS)
        linked = LINKED_IN_ARTICLE if block.evidence >= TAG_EVIDENCE["article"] else LINKED
        costs.append(BASE + block.evidence + PER_WORD * words + linked * block.linked // raw + HEADING * block.heading)
        plain.append(block.evidence >= 0 and 2 * block.linked < raw)
    edges: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEAR
        if block.container in last:
            pair = last[block.container], i
            edges[pair] = edges.get(pair, 0) + SAME_CONTAINER
        last[block.container] = i
    labels = minimum_cut(costs, edges)
    return "\n".join(block.text for block, content in zip(blocks, labels if any(labels) else plain) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if there is none) and n_chars. Repeated rows stay."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"]
            )

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
