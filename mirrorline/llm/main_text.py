"""Take the main text out of web pages by cutting a graph of their text blocks.

A classifier says for each block what it would cost to call it content or boilerplate.  These costs
tie the block to the two ends of a flow network; blocks that follow each other or share a parent element are
tied together.  The minimum cut is the labelling that is cheapest in total, so a
short paragraph stays with its article and a long notice with its sidebar.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, packed, quoted, unpacked
from mirrorline.llm.text import slices
from mirrorline.sources.files import read_table

# Elements that end the text before them.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with markup inside, but without text of the page.
UNREAD = frozenset("noscript template object svg select button canvas audio video".split())
# Those of them that can lie in another of their kind.
NESTING = frozenset("template object svg".split())
EMPTY = frozenset("br hr img input meta link area base col embed source track wbr".split())
# An element that can't lie directly in another of its kind ends it.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Words in class, id and role that name what a part of a page is for.
ADVERTS = frozenset(
    """ad ads advert adverts advertisement advertising adsense banner cookie cookies consent gdpr notice alert popup modal overlay
    promo promotion sponsor sponsored newsletter subscribe subscription""".split()
)
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
SIDE_PARTS = ADVERTS | COMMENTS | frozenset(
    """aside breadcrumb breadcrumbs contentinfo copyright footer legal login menu nav navbar navigation pager
    pagination recommended related search share sharing sidebar signup social toolbar widget""".split()
)
CONTENT = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A tag, or a stretch without tags: comments, and elements that hold no markup and end at their closing tag only.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>
    |(?i:<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?:[^>"']++|"[^"]*"|'[^']*')*+(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z))
    |<(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>""",
    re.S | re.X,
)
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[a-z]+")

_REGION_SCORE = {"content": 6.0, "": 0.0, "side": -5.0, "boilerplate": -8.0}
# A word that more than this share of the text lies under names no side part, but describes the page, as has-sidebar does.
# Comments can be longer than their article, and a notice longer than a short page.
_MOST = 0.5
_NEARLY_ALL = 0.9
# Elements that are never closed pile up.  Deeper ones of the same kind count as one, so that each has few marks.
_DEEPEST = 8
_NEXT_TO = 1.0
_SAME_PARENT = 0.5
_NOTHING = 1e-12
_CLEAR = 1.5  # the least score of a page's best block


class Block(NamedTuple):
    """A run of text without a block element's edge in it."""

    text: str
    link_share: float
    region: str
    parent: int
    heading: bool


class _Mark(NamedTuple):
    """A word for side parts in the names of an element, the how many-th around the text, and the article around the element."""

    word: str
    depth: int
    article: int


class _Element(NamedTuple):
    name: str
    region: str
    number: int
    # The marks that may make its text a side part, and all marks and articles around it.
    marks: frozenset[_Mark] = frozenset()
    around: frozenset[_Mark | int] = frozenset({0})
    article: int = 0


def _region(name: str, attributes: str, words: set[str], outer: str) -> str:
    """What part of the page an element opens, apart from words for side parts.  Boilerplate stays so, except for a main element."""
    if name == "main" or (name == "article" and outer == ""):
        inner = "content"
    elif outer == "boilerplate":
        return outer
    else:
        inner = outer
    if name in BOILERPLATE_ELEMENTS or (name == "header" and outer != "content") or _HIDDEN.search(attributes):
        return "boilerplate"
    return "content" if words & CONTENT else inner


def _open(name: str, attributes: str, number: int, outer: _Element) -> _Element:
    """The element that a tag opens.  An article may follow an advert that was not closed, and a main element any side part."""
    words = set()
    if attributes and name not in ("html", "body"):
        words = {w for names in _NAMES.findall(attributes) for w in _WORD.findall(names.lower())}
    region = _region(name, attributes if name not in ("html", "body") else "", words, outer.region)
    marks, around, article = outer.marks, outer.around, outer.article
    if name in ("article", "main"):
        marks = frozenset(m for m in marks if name == "article" and m.word not in ADVERTS)
        around = frozenset(m for m in around if isinstance(m, int) or m.word not in ADVERTS)
        if sum(isinstance(m, int) for m in around) <= _DEEPEST:
            around, article = around | {number}, number
    elif name not in HEADINGS:
        named = words & SIDE_PARTS | ({"header"} & words if outer.region != "content" else set())
        depths = {w: sum(isinstance(m, _Mark) and m.word == w and m.article == article for m in around) for w in named}
        new = {_Mark(w, min(depth, _DEEPEST), article) for w, depth in depths.items()}
        if not new <= marks:
            marks, around = marks | new, around | new
    return _Element(name, region, number, marks, around, article)


def _with_side_parts(blocks: list[Block], elements: list[_Element]) -> list[Block]:
    """Name the blocks that lie in side parts: under a word that does not hold most of the text of its article or page."""
    if not any(e.marks for e in elements):
        return blocks
    for words in (COMMENTS, SIDE_PARTS | {"header"}):
        held: dict[_Mark | int, float] = defaultdict(float)
        for block, element in zip(blocks, elements):
            if block.region not in ("side", "boilerplate"):
                for part in element.around:
                    held[part] += len(block.text) * (1 - block.link_share)
        is_side = {
            m: held[m] <= (_NEARLY_ALL if m.word in ADVERTS | COMMENTS else _MOST) * held[m.article]
            for m in {m for e in elements for m in e.marks if m.word in words}
        }
        blocks = [
            b._replace(region="side") if b.region != "boilerplate" and any(is_side.get(m) for m in e.marks) else b
            for b, e in zip(blocks, elements)
        ]
    return blocks


def _closed_at(html: str) -> dict[int, int]:
    """Where the closing tags of unread elements end, by where their opening tags end.  Elements that are not closed are missing."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = defaultdict(list)
    for tag in _TAG.finditer(html):
        closing, name, attributes = tag.group("closing", "name", "attributes")
        if name is None or (name := name.lower()) not in UNREAD:
            continue
        if closing:
            if opened[name]:
                ends[opened[name].pop()] = tag.end()
        elif not attributes.endswith("/"):
            if name not in NESTING:
                opened[name].clear()
            opened[name].append(tag.end())
    return ends


def _after_unread(html: str, position: int, end: int | None, around: list[_Element]) -> int:
    """Where the text goes on after the opening tag of an unread element.

    That is after its closing tag, or before it where an element around it closes or an article or main
    element opens.  If it is not closed, any block that opens ends it too.
    """
    inside: list[str] = []
    for tag in _TAG.finditer(html, position, len(html) if end is None else end):
        name = (tag["name"] or "").lower()
        if name not in BLOCKS or name in EMPTY:
            continue
        if not tag["closing"]:
            if end is None or name in ("article", "main"):
                return tag.start()
            inside.append(name)
        elif name in inside:
            while inside.pop() != name:
                pass
        elif any(e.name == name for e in around):
            return tag.start()
    return len(html) if end is None else end


def text_blocks(html: str) -> list[Block]:
    """The text of a page in its order, cut at the edges of block elements."""
    blocks: list[Block] = []
    holders: list[_Element] = []
    pieces: list[str] = []
    stack = [_Element("", "", 0)]
    closed_at: dict[int, int] | None = None
    linked = in_link = elements = position = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            top = stack[-1]
            heading = top.name in HEADINGS
            parent = stack[-2].number if len(stack) > 1 and (heading or top.name in ("p", "li")) else top.number
            blocks.append(Block(text, min(1.0, linked / len(text)), top.region, parent, heading))
            holders.append(top)
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if in_link else 0

    while tag := _TAG.search(html, position):
        add(html[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.group("closing", "name", "attributes")
        if name is None:
            if tag[0].startswith("<![CDATA["):
                add(tag[0][9:].removesuffix("]]>"))
            continue
        name = name.lower()
        if name in UNREAD:
            if not closing and not attributes.endswith("/"):
                closed_at = _closed_at(html) if closed_at is None else closed_at
                position = _after_unread(html, position, closed_at.get(position), stack)
        elif name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            flush()
            in_link = 0
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
                if depth:
                    del stack[depth:]
            elif name not in EMPTY:
                if name in SELF_CLOSING and stack[-1].name == name or stack[-1].name == "p":
                    stack.pop()
                elements += 1
                stack.append(_open(name, attributes, elements, stack[-1]))
    add(html[position:])
    flush()
    return _with_side_parts(blocks, holders)


def content_score(block: Block) -> float:
    """Log odds that a block is content, by itself: where it lies, how long it is, and how much of it is links."""
    words = block.text.count(" ") + 1
    score = _REGION_SCORE[block.region] - 4 * block.link_share
    score += 1.5 if words >= 25 else 0.5 if words >= 10 else -1.0
    if block.text[-1] in ".!?…\"”»:" and words >= 4:
        score += 1.0
    return score + 0.5 * block.heading


def page_scores(blocks: Sequence[Block]) -> list[float]:
    """The score of each block, judged against the rest of its page.

    Where no element is named as content, short texts are all that a page has to say: the scores of its plain blocks are raised by the same
    amount, so that the best of them counts as content.  Lists of links stay far below it.
    """
    scores = [content_score(b) for b in blocks]
    if any(b.region == "content" for b in blocks):
        return scores
    best = max((s for s, b in zip(scores, blocks) if b.region == "" and b.link_share < 0.5 and any(map(str.isalnum, b.text))), default=_CLEAR)
    return [s + max(0.0, _CLEAR - best) * (b.region == "") for s, b in zip(scores, blocks)]


def _push(source: int, labels: list[bool | None], scores: list[float], near: dict[int, dict[int, float]]) -> None:
    """Send what a content node has left to the nearest boilerplate nodes that its ties reach.

    Once none is in reach, no later flow can leave the nodes that are, so all of them are content for good.
    """
    while scores[source] > _NOTHING and labels[source] is None:
        came_from: dict[int, int | None] = {source: None}
        queue, end = deque([source]), None
        while queue and end is None:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > _NOTHING and other not in came_from and labels[other] is None:
                    came_from[other] = node
                    if scores[other] < -_NOTHING:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            for node in came_from:
                labels[node] = True
            return
        path = [end]
        while (before := came_from[path[-1]]) is not None:
            path.append(before)
        flow = min(scores[source], -scores[end], *(near[a][b] for b, a in zip(path, path[1:])))
        scores[source] -= flow
        scores[end] += flow
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow


def minimum_cut(scores: Sequence[float], ties: Iterable[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the sum of going against scores and of ties (a, b, strength) between unlike nodes is smallest.

    A node whose score outweighs all its ties has its label from the start.  The others
    form a flow network, in which augmenting paths are followed from one node after the other until no more flow fits.
    """
    near: dict[int, dict[int, float]] = defaultdict(dict)
    for a, b, strength in ties:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + strength
    labels: list[bool | None] = [None] * len(scores)
    scores = list(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is None and abs(scores[node]) >= sum(near[node].values()):
            labels[node] = scores[node] > 0
            for other, strength in near.pop(node, {}).items():
                del near[other][node]
                scores[other] += strength if labels[node] else -strength
                waiting.append(other)
    for node in range(len(scores)):
        _push(node, labels, scores, near)
    return [bool(label) for label in labels]


def main_text(html: str) -> str:
    """The content blocks of a page in their order, one on each line."""
    blocks = text_blocks(html)
    ties, last = [(i - 1, i, _NEXT_TO) for i in range(1, len(blocks))], {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            ties.append((last[block.parent], i, _SAME_PARENT))
        last[block.parent] = i
    labels = minimum_cut(page_scores(blocks), ties)
    return "\n".join(b.text for b, is_content in zip(blocks, labels) if is_content)


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Replace the html column by the main text of each page.

    Null and empty pages, and pages without content, have an empty text.  All rows stay, repeated ones
    too, with their other columns, except one that has the name of ``output`` already.
    """
    kept = [c for c in pages.columns if c not in (html, output)]
    rows = pages.select(packed(kept), F.coalesce(F.col(quoted(html)), F.lit("")).cast("binary").alias("html"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").cast(pa.string()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return map_batches(rows, extract, schema).select(*unpacked(kept), F.col("text").alias(output))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
