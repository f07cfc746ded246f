"""Extract the article of a web page by scoring its element tree.

Each paragraph earns points for its length and commas and passes them to the
elements around it, less the further out. Containers are then discounted by
the share of their text that is links. The best container shows where the
article is; the article or main element around it, or without one whatever
around it holds further paragraphs, is kept whole.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    # A tag ends where the next one begins, so that unclosed ones are not read to the end again and again.
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>]|<(?![a-zA-Z/!]))*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that run within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of the same kind closes, within the nearest of the elements given.
CLOSED_BY_NEXT = {
    "p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",),
}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Elements that are never part of an article.
ASIDE = frozenset("head nav footer aside button dialog menu".split())
#: Words in an element's class, id or role that set it aside, as a form is, unless the article turns out to lie in it.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner sidebar aside menu nav "
    "navbar navigation breadcrumb breadcrumbs footer header masthead comment comments commentlist replies "
    "responses disqus respond cookie cookies consent notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup share sharing social related recommended widget widgets search login toolbar "
    "pagination pager".split()
)
#: A name that begins with one of these tells what an element holds or lacks, not what it is: "has-sidebar".
ABOUT_CONTENTS = frozenset("has with no without".split())
#: Of these words, those for what readers wrote: an article element in there is one of their comments.
COMMENT_NAMES = frozenset("comment comments commentlist replies responses disqus respond".split())
ARTICLE_NAMES = frozenset("article main content post entry story body text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    skipped: bool
    bonus: float = 0.0
    points: float = 0.0
    size: int = 0
    linked: int = 0
    first: int = sys.maxsize
    end: int = 0
    #: Set aside by its name or as a form only, not by an element of ASIDE around it.
    doubtful: bool = False
    comments: bool = False
    held: float = 0.0


@dataclass(slots=True)
class Block:
    text: str
    here: Element
    points: float
    mostly_links: bool


def name_words(names: str) -> set[str]:
    """The words of class names and the like: 'side-bar' and 'sideBar' are side, bar and sidebar; 'has-sidebar' is none."""
    out = set()
    for name in names.split():
        parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        words = [part.lower() for part in (*parts, "".join(parts))]
        if words[0] not in ABOUT_CONTENTS and "with" not in words:
            out.update(words)
    return out


def _open(tag: str, attributes: str, parent: Element, spared: bool) -> Element:
    names = {w for m in _NAMES.finditer(attributes) for w in name_words(m[1] or m[2] or m[3] or "")}
    own = tag in ("article", "main", "body", "html")
    inside = parent.bonus > 0 and parent.tag in ("article", "main")
    aside = tag in ASIDE or (tag == "header" and not inside)
    named = tag == "form" or (bool(names & ASIDE_NAMES) and not own)
    bonus = 25.0 * (tag in ("article", "main") or bool(names & ARTICLE_NAMES and tag in ("div", "section")))
    doubtful = not aside and (parent.doubtful or (named and not spared and not parent.skipped))
    comments = parent.comments or (bool(names & COMMENT_NAMES) and not own)
    return Element(tag, parent, parent.skipped or aside or doubtful, bonus, doubtful=doubtful, comments=comments)


def main_text(page: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text outside menus and the like."""
    elements, blocks = _read(page, frozenset())
    if any(e.held for e in elements):
        misnamed = _misnamed(elements, blocks)
        if spared := next(misnamed):
            elements, blocks = _read(page, spared)
        # Only where no paragraph is left can the article lie in what was set aside.
        for spared in misnamed:
            if any(b.here.tag not in HEADINGS for b in blocks):
                break
            elements, blocks = _read(page, spared) if spared else (elements, blocks)
    return "\n".join(blocks[i].text for i in sorted(_article(elements, blocks)))


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1))


def _misnamed(elements: list[Element], blocks: list[Block]) -> Iterator[frozenset[int]]:
    """Places of elements set aside that the article may lie in, the best guess first.

    These are the ones around an article or main element, unless another such
    element was read: its article is the page's, however long the surroundings
    are. The further guesses are for pages without any other text: what holds
    most of the page's points, then everything but comments, then everything.
    """
    total = sum(e.points + e.held for e in elements)
    articles = {id(e) for e in elements if e.tag in ("article", "main") and not e.comments}
    holds = set()
    for e in reversed(elements):
        if e.parent is not None:
            e.parent.held += e.held
            if e.held and (id(e) in articles or id(e) in holds):
                holds.add(id(e.parent))
    # The innermost articles around the paragraphs read, and how many of them are around each element.
    nearest: dict[int, int | None] = {}
    for e in elements:
        nearest[id(e)] = id(e) if id(e) in articles else nearest.get(id(e.parent))
    seen = {nearest[id(b.here)] for b in blocks if b.here.tag not in HEADINGS} - {None}
    around: dict[int, int] = {id(None): 0}
    for e in elements:
        around[id(e)] = around[id(e.parent)] + (id(e) in seen)
    doubtful = [(i, e) for i, e in enumerate(elements) if e.doubtful]
    yield frozenset(i for i, e in doubtful if id(e) in holds and len(seen) <= around[id(e)])
    yield frozenset(i for i, e in doubtful if e.held > total / 2 and not e.comments)
    yield frozenset(i for i, e in doubtful if not e.comments)
    yield frozenset(i for i, _ in doubtful)


def _read(page: str, spared: frozenset[int]) -> tuple[list[Element], list[Block]]:
    """The page's elements, and its blocks of text with the element each lies in; ``spared`` are not set aside by name."""
    root = Element("", None, False)
    stack, elements, blocks = [root], [root], []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    #: Text set aside in the open block, and where it begins.
    unread: list[str] = []
    place = root
    unread_linked = 0
    linked = at = 0

    def end_block() -> None:
        nonlocal linked, unread_linked
        if unread:
            if text := " ".join("".join(unread).split()):
                place.held += _points(text, unread_linked)
            unread.clear()
            unread_linked = 0
        text = " ".join(html.unescape("".join(parts)).split())
        here = next(e for e in reversed(stack) if e.tag not in INLINE)
        if text and not here.skipped:
            here.first, here.end = min(here.first, len(blocks)), len(blocks) + 1
            points = _points(text, linked)
            blocks.append(Block(text, here, points, 2 * linked > len(text)))
            here.size, here.linked, here.points = here.size + len(text), here.linked + linked, here.points + points
        parts.clear()
        linked = 0

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
            if stack[i].tag == tag:
                opened.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    def add(text: str) -> None:
        nonlocal linked, unread_linked, place
        if stack[-1].skipped:
            if stack[-1].doubtful:
                place = place if unread else stack[-1]
                unread.append(text)
                unread_linked += len(text.strip()) if any(e.tag == "a" for e in stack[-4:]) else 0
            return
        parts.append(text)
        if any(e.tag == "a" for e in stack[-4:]):
            linked += len(text.strip())

    for m in _TAG.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in ("br", "wbr", "img"):
            parts.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            end_block()
        if m[2]:
            close(tag)
            continue
        if tag in ENDS_PARAGRAPH:
            close("p", ("article", "body", "div", "section", "td", "li", "blockquote"))
        elif tag in CLOSED_BY_NEXT:
            close(tag, CLOSED_BY_NEXT[tag])
        if tag not in EMPTY:
            stack.append(_open(tag, m[4], stack[-1], len(elements) in spared))
            elements.append(stack[-1])
            opened[tag] += 1
    if at < len(page):
        add(page[at:].partition("<")[0] if re.match(r"[^<]*<[a-zA-Z/!][^>]*\Z", page[at:]) else page[at:])
    end_block()
    return elements, blocks


def _article(elements: list[Element], blocks: list[Block]) -> set[int]:
    """The blocks of the article around the best container, with headings before it and the paragraphs beside it."""
    if not blocks:
        return set()
    scores: dict[int, float] = {}
    for here in {id(b.here): b.here for b in blocks}.values():
        share, up = 1.0, here if here.tag not in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td") else here.parent
        while up is not None and share > 0.1:
            scores[id(up)] = scores.get(id(up), up.bonus) + here.points * share
            share, up = share / 2, up.parent
    # Sizes, links and blocks of everything inside, from the innermost out; an element's blocks follow each other.
    for e in reversed(elements):
        if e.parent is not None:
            e.parent.size += e.size
            e.parent.linked += e.linked
            e.parent.first, e.parent.end = min(e.parent.first, e.first), max(e.parent.end, e.end)
    final = {id(e): scores[id(e)] * (1 - e.linked / max(e.size, 1)) for e in elements if id(e) in scores}
    best = max((e for e in elements if id(e) in final), key=lambda e: final[id(e)])
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    marked = [i for i, e in enumerate(path) if e.tag in ("article", "main")]
    start = max((i for i in marked if path[i].tag == "article"), default=marked[-1] if marked else 0)
    top = path[start]
    kept = set(range(top.first, top.end))
    for i in range(start + 1, len(path)):
        up, inside = path[i], bool(marked) and i <= marked[-1]
        more = [b for b in (*range(up.first, top.first), *range(top.end, up.end)) if not blocks[b].mostly_links]
        # Next to a marked article, short lines are rather notes about the page.
        if inside or any(blocks[b].points > 2 or (blocks[b].here.tag == "p" and not marked) for b in more):
            kept.update(more)
        else:
            kept.update(b for b in more if b < top.first and blocks[b].here.tag in HEADINGS and blocks[b].here.parent is up)
        top = up
        if marked and not inside:
            break
    return kept


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and text.

    A null or empty page, or one that is all menus, has an empty text. Broken markup is read as browsers do: what is left open ends with the
    element around it. Repeated rows each get their text; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    columns = F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html"
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string")
