"""Main text of web pages, chosen by the tag paths that hold it.

A page's text nodes are grouped by their path of tags from the root.  Paths of an article have
long texts with punctuation, paths of menus and teasers short ones without.  Both ratios are
multiplied, smoothed over neighbouring nodes, so that a heading gains from the paragraphs below
it, and every path with a sufficient share of the best path's value is content.  So are short
blocks, such as a list's, between content blocks of the same part of the page, and lists beside
the last of these, unless they consist of links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the text of an article.
APART = frozenset(
    "head script style noscript template nav footer aside form menu button select textarea "
    "iframe object svg canvas audio video dialog".split()
)
#: Words that make up the class, id or role of what stands around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter popup promo promoted related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside these: "ad-box" is an ad, but "has-sidebar" isn't a sidebar.
BESIDE = frozenset(
    "area bar block body bottom box button buttons container content form group inner item items left "
    "link links list main module notice notices outer panel posts right section site slot thread top "
    "unit wrap wrapper".split()
)
#: Of those around an article, the ones that may hold articles of their own: readers' comments.
READERS = frozenset("comment comments disqus replies reply".split())
#: Words that mark such an element whatever stands beside them, as in "user-comments" ...
PLAIN = frozenset(
    "advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus gdpr "
    "newsletter sidebar sponsored".split()
)
#: ... but for words that tell how the page is set up, as in "comments-open".
SETTINGS = frozenset(
    "allowed closed disabled enabled has hidden hide is no not off on open show to with without".split()
)
#: A marked element that holds nearly all text is the article's, unless this many characters of text
#: lie outside and its mark is plain.
OUTSIDE = 200
#: Elements of lists and tables.
LISTED = frozenset("li dt dd td th pre blockquote".split())
#: Elements whose id names what their text is about.
NAMED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements that a new block inside a paragraph ends.
ENDED_BY_BLOCK = frozenset(["p"])
#: Elements that one of the same kind ends.
ENDED_BY_LIKE = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
CONTAINERS = frozenset("article body div main section table ul ol dl td th blockquote".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
MARK_WORDS = re.compile(r"[a-z]+")
#: Comments and declarations, closed or not; scripts and styles are matched to be left as they are.
UNSEEN = re.compile(
    r"<(script|style)\b.*?(?:</\1|\Z)|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE
)


class Path(NamedTuple):
    """Numbers of a path of tags, and of its part up to the innermost article or main element."""

    number: int = 0
    article: int = 0


class Place(NamedTuple):
    """Where a block lies: how many elements hold it, how many of these hold the block before it too,
    how many of them are the page's own (html and body), and whether it is an item that isn't mostly links."""

    depth: int
    shared: int
    outer: int
    item: bool = False


class Marked:
    """An element that is marked as standing around an article, and what it holds."""

    def __init__(self, above: Marked | None, marks: set[str]) -> None:
        self.above = above
        self.readers, self.plain = not READERS.isdisjoint(marks), not PLAIN.isdisjoint(marks)
        self.length = self.articles = 0
        self.dropped = False


def marks_of(value: str, topic: bool = False) -> set[str]:
    """The marking words of the names in a class, id or role.

    A name that has other words too counts only for its plain marks, and not at all if it may be
    the ``topic`` of a part of an article, like the id "cookies-explained".
    """
    found: set[str] = set()
    for name in value.lower().split():
        words = set(MARK_WORDS.findall(name))
        if words <= AROUND | BESIDE:
            found |= words & AROUND
        elif not topic and words.isdisjoint(SETTINGS):
            found |= words & PLAIN
    return found


class TextNodes(HTMLParser):
    """Collects the blocks of text outside of what stands around an article, with their paths."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, Path, Marked]] = []
        self.apart = 0
        self.numbers: dict[tuple[int, str], int] = {}
        self.marked = [Marked(None, set())]
        self.shared = self.outer = self.linked = 0
        self.pieces: list[tuple[Path, Place, list[tuple[Marked, str]]]] = []
        self.text: list[tuple[Marked, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.end_implied(tag)
        elif tag == "br":
            self.text.append((self.around(), " "))
        if tag not in VOID:
            apart = self.stands_apart(tag)
            self.apart += apart
            self.open.append((tag, apart, self.path_to(tag), self.marked_by(tag, attrs)))
            if tag in ("html", "body"):
                self.outer = len(self.open)

    def around(self) -> Marked:
        """The innermost marked element; the first of all stands for the page."""
        return self.open[-1][3] if self.open else self.marked[0]

    def marked_by(self, tag: str, attrs: list[tuple[str, str | None]]) -> Marked:
        above = self.around()
        if self.apart or tag in ("html", "body", "main"):
            return above
        names = ("class", "role") if tag in NAMED else ("class", "id", "role")
        inside = any(name == "article" for name, *_ in self.open)
        marks = {x for k, v in attrs if v and k in names for x in marks_of(v, inside and k == "id")}
        if marks:
            self.marked.append(Marked(above, marks))
            return self.marked[-1]
        above.articles += tag == "article"
        return above

    def path(self) -> Path:
        return self.open[-1][2] if self.open else Path()

    def path_to(self, tag: str) -> Path:
        above = self.path()
        if tag in INLINE:
            return above
        number = self.numbers.setdefault((above.number, tag), len(self.numbers) + 1)
        return Path(number, number if tag in ("article", "main") else above.article)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(name == tag for name, *_ in self.open):
            self.close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self.apart:
            self.text.append((self.around(), data))
            self.around().length += len(data.strip())
            if any(name == "a" for name, *_ in self.open[-4:]):
                self.linked += len(data.strip())

    def stands_apart(self, tag: str) -> bool:
        return tag in APART or tag == "header" and not self.path().article

    def end_implied(self, tag: str) -> None:
        """Close elements whose end tag may be left out before ``tag``."""
        ended = set(ENDED_BY_LIKE.get(tag, "").split()) | ENDED_BY_BLOCK
        for name, *_ in reversed(self.open):
            if name in ended:
                self.close_through(name)
                return
            if name in CONTAINERS:
                return

    def close_through(self, tag: str) -> None:
        while self.open:
            name, apart, *_ = self.open.pop()
            self.apart -= apart
            self.shared = min(self.shared, len(self.open))
            if name == tag:
                return

    def end_block(self) -> None:
        if self.text:
            depth = len(self.open)
            mostly_links = 2 * self.linked > sum(len(text.strip()) for _, text in self.text)
            item = not mostly_links and any(name in LISTED for name, *_ in self.open[-2:])
            self.pieces.append((self.path(), Place(depth, self.shared, self.outer, item), self.text))
            self.shared, self.text, self.linked = depth, [], 0

    def blocks(self) -> tuple[list[tuple[Path, str]], list[Place]]:
        """All blocks of text but those of marked elements, and their places.

        A marked element stays if it holds an article, or most of the page's text while no article
        is outside of it: an advert or a thread can be longer than a short article, so a plain mark
        counts as soon as some text is outside.  Readers' comments can be articles themselves, so
        for them only the second holds.
        """
        page = self.marked[0]
        for x in reversed(self.marked[1:]):
            x.above.length += x.length
            x.above.articles += x.articles
        for x in self.marked[1:]:
            outside = page.length - x.length
            most = x.length > outside and x.articles == page.articles and not (x.plain and outside >= OUTSIDE)
            x.dropped = x.above.dropped or not (most or x.articles and not x.readers)
        blocks, places, shared = [], [], self.outer
        for path, place, pieces in self.pieces:
            text = " ".join("".join(t for x, t in pieces if not x.dropped).split())
            shared = min(shared, place.shared)
            if text:
                blocks.append((path, text))
                places.append(place._replace(shared=shared))
                shared = place.depth
        return blocks, places


def with_those_between(content: list[bool], places: list[Place]) -> list[bool]:
    """Content blocks, all blocks between two of them that one part of the page holds, and the lists
    that follow the last one.

    The closest element that holds both must lie within the body, or hold one of them directly.  The
    one that holds the last block directly must hold the lists, too.
    """
    kept, last, shared = content.copy(), None, 0
    for i, place in enumerate(places):
        shared = min(shared, place.shared)
        if content[i]:
            if last is not None:
                directly = shared >= min(places[last].depth, place.depth) - 1
                if shared > place.outer or directly:
                    kept[last:i] = [True] * (i - last)
            last, shared = i, place.depth
        elif last is not None and place.item and kept[i - 1] and shared >= places[last].depth - 1:
            kept[i] = True
    return kept


def content_paths(blocks: list[tuple[Path, str]], share: float) -> set[Path]:
    """Paths with enough text and punctuation, and all others of the articles that hold these."""
    nodes: dict[Path, int] = defaultdict(int)
    length: dict[Path, int] = defaultdict(int)
    marks: dict[Path, int] = defaultdict(int)
    for path, text in blocks:
        nodes[path] += 1
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
    fused = {p: length[p] / n * (1 + marks[p] / n) for p, n in nodes.items()}
    series = [fused[path] for path, _ in blocks]
    padded = [series[0], *series, series[-1]]
    smooth: dict[Path, float] = defaultdict(float)
    for i, (path, _) in enumerate(blocks):
        smooth[path] += (padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4 / nodes[path]
    most = max(smooth.values())
    content = {path for path, value in smooth.items() if value >= share * most}
    articles = {path.article for path in content} - {0}
    return content | {path for path in smooth if path.article in articles}


def seen(html: str) -> str:
    """The page without comments, declarations and a last tag that never ends."""
    html = UNSEEN.sub(lambda m: m[0] if m[1] else "", html)
    end = html.rfind(">") + 1
    return html[:end] + re.split(r"<[A-Za-z/]", html[end:], maxsplit=1)[0]


def main_text(html: str | None, share: float = 0.1) -> str:
    """Content blocks in page order, one a line; white space within a block becomes one blank."""
    if not html:
        return ""
    page = TextNodes()
    page.feed(seen(html))
    page.close()
    page.end_block()
    blocks, places = page.blocks()
    if not blocks:
        return ""
    content = content_paths(blocks, share)
    kept = with_those_between([path in content for path, _ in blocks], places)
    return "\n".join(text for (_, text), keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html: str = "html", share: float = 0.1) -> DataFrame:
    """Add the columns text and n_chars (its characters) to every page.

    A tag path is content if its value is at least ``share`` of the page's best.  Null and empty
    pages, and pages without content, have an empty text.  Repeated rows give equal texts, and
    input columns named text or n_chars, in any case, are replaced.  An empty table gives an empty one.
    """

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), share) for x in column], pa.string())

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")]
    found = pages.select(*kept, F.arrow_udf(extract, "string")(F.col(f"`{html}`")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
