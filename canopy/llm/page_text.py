"""The main text of web pages, found by agreement among the pages of a host.

A page is read as blocks of text, each with the path of the elements around it:
their tags and classes, with digits generalised, such as
``body/div.post-#/article``.  Menus, footers, adverts, comments and the like
are left out by tag or class.

1. Each page proposes its containers of article text: it goes inward to where
   most of the text is, up to an article or main element, and on the way takes
   along what stands beside it and has a headline or a fair share of the text.
2. The proposals are counted per host, for and against each container.
3. Each page is read again.  Its text is in the containers that at least half of
   the host's pages with them propose, and in those of its own proposal that
   the host has no opinion on.  A page that has none of them keeps its proposal.

Character references are decoded, white space in a block becomes one space, and
blocks are joined by line feeds in page order.  A null or empty page has an
empty text, and pages without a host are judged together.  An empty table gives
an empty result.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.word_arrays import slices
from canopy.session import cut_lineage, prepare

#: A container keeps this share of the text of the one around it, or that one is proposed.
MOST = 0.6
#: A container beside it with this share belongs to the article, too.
FAIR = 0.1
#: Lists, tables and quotes are parts of an article, never all of it, if other text stands beside them.
_PARTS = {"ul", "ol", "dl", "table", "blockquote", "figure", "details"}

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
_TAG = re.compile(r"<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_OPENING = re.compile("</?[a-zA-Z]")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_OUTSIDE = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "menu", "dialog", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Blocks of text, which end where another block begins.
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "figcaption", "caption", "summary"}
#: Words in a class, id or role that mark what isn't the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|menu|nav(?:bar|igation)?"
    r"|breadcrumbs?|sidebar|side-bar|widget|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|recommended"
    r"|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|skip-link|complementary|contentinfo)(?:$|[\s_\-\d])", re.I
)
#: Classes that tell about the layout or topic of an element, or mark an article's own header.
_LAYOUT = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|category|tag)[_-]\S+|(?:comments?|pings?|sharing)[_-](?:open|closed|enabled|disabled)"
    r"|(?:entry|post|article|story|content)[_-]+header)(?!\S)", re.I
)
_HEADER = re.compile(r"(?:^|(?<=[\s_-]))(?:header|masthead)(?=$|[\s_\-\d])", re.I)
#: A comment may be an article element as well.
_REPLY = re.compile(r"(?:^|[\s_-])(?:comment|reply)(?:$|[\s_-])", re.I)


def _is_aside(tag: str, names: str, inside: bool) -> bool:
    """Whether class, id and role say that an element isn't part of the article; ``inside`` one, headers are."""
    names = _LAYOUT.sub(" ", names)
    if tag in ("article", "main"):
        return bool(_REPLY.search(names))
    return bool(_ASIDE.search(_HEADER.sub(" ", names) if inside else names))


@functools.lru_cache(maxsize=100_000)
def _key(outer: int, step: str) -> int:
    """Key of a container from that of the one around it; equal for equal paths in all pages."""
    return int.from_bytes(hashlib.blake2b(b"%d/%s" % (outer, step.encode("utf-8", "replace")), digest_size=8).digest(), "big", signed=True)


class _Paths:
    """Paths of containers, each stored as its last step and the number of the path before it."""

    def __init__(self):
        self.outer, self.step, self.key, self.found = [0], [""], [0], {}

    def add(self, outer: int, step: str) -> int:
        number = self.found.get((outer, step))
        if number is None:
            number = self.found[outer, step] = len(self.step)
            self.outer.append(outer)
            self.step.append(step)
            self.key.append(_key(self.key[outer], step))
        return number

    def tag(self, number: int) -> str:
        return self.step[number].partition(".")[0]


class _Tags:
    """Finds the tags of a page from left to right, in time that grows with its length only.

    A tag ends at the first ``>`` outside quotes.  On a page where some don't
    end at all, all possible ends are worked out once, from right to left.
    """

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        self.marks: list[int] | None = None
        self.ends: list[bool] = []

    def _work_out(self) -> None:
        self.marks = [m.start() for m in re.finditer("[>\"']", self.page)]
        self.ends = [False] * (len(self.marks) + 1)
        later: dict[str, int] = {}
        for i in range(len(self.marks) - 1, -1, -1):
            mark = self.page[self.marks[i]]
            self.ends[i] = mark == ">" or mark in later and self.ends[later[mark] + 1]
            later[mark] = i

    def next(self, at: int) -> re.Match | None:
        while (at := self.page.find("<", at)) >= 0:
            if self.page.startswith("<!--", at):
                return _COMMENT.match(self.page, at)
            if at > self.last:
                at = self.page.find("<!--", at)
                return _COMMENT.match(self.page, at) if at >= 0 else None
            if self.marks is None or self.page[at + 1 : at + 2] in ("!", "?") or self.ends[bisect.bisect_left(self.marks, at)]:
                if match := _TAG.match(self.page, at):
                    return match
                if self.marks is None and _OPENING.match(self.page, at):
                    self._work_out()
            at += 1
        return None


class _Element(NamedTuple):
    """An open element: its tag, the container that its text is in, and how it stands to what is left out."""

    tag: str
    path: int
    container: int
    away: bool
    #: Whether it is in an article, and in an element that is left out by tag.
    inside: bool
    outside: bool
    #: Where the nearest elements start that are left out by class, from the inner to the outer ones.
    asides: tuple | None


def blocks(page: str) -> tuple[_Paths, list[tuple[int, str, bool]]]:
    """Path and text of each block outside the parts that are left out, and whether it is a headline.

    If all articles of a page are in elements that are left out by class, and
    hold more text than the rest, those elements are read after all.
    """
    paths, found, around = _read(page, frozenset())
    if around:
        again, more, _ = _read(page, around)
        if sum(len(b[1]) for b in more) > 2 * sum(len(b[1]) for b in found):
            return again, more
    return paths, found


def _read(page: str, spared: frozenset[int]) -> tuple[_Paths, list[tuple[int, str, bool]], frozenset[int]]:
    """The blocks, with the elements that start at ``spared`` not left out by class.

    Also where the elements start that are left out by class and hold an
    article, if there is no article outside them.
    """
    paths, tags = _Paths(), _Tags(page)
    out: list[tuple[int, str, bool]] = []
    stack = [_Element("", 0, 0, False, False, False, None)]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements with a tag, on the stack
    around: set[int] = set()
    free = False
    text: list[str] = []

    def end() -> None:
        if text:
            value = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if value and not stack[-1].away:
                out.append((stack[-1].container, value, any(e.tag == "h1" for e in stack[-3:])))

    def pop() -> None:
        places[stack.pop().tag].pop()

    at, size = 0, len(page)
    while at < size:
        match = tags.next(at)
        text.append(page[at : match.start() if match else size])
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower() if match.re is _TAG else ""
        if tag == "br":
            text.append(" ")
        if not tag or tag in _VOID and tag != "hr":
            continue
        if match[1]:
            if tag in _INLINE:
                if stack[-1].tag == tag:
                    end()
                    pop()
                continue
            end()
            if places[tag]:
                depth = places[tag][-1]
                while len(stack) > depth:
                    pop()
            continue
        named = _NAMES.findall(match[3]) if "=" in match[3] else []
        names = " ".join(a or b or c for _, a, b, c in named)
        inside = stack[-1].inside
        outside = tag in _OUTSIDE or tag == "header" and not inside
        aside = bool(names) and tag not in ("html", "body") and match.start() not in spared and _is_aside(tag, names, inside)
        away = outside or aside
        if tag in _RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else size
            continue
        if tag in _INLINE and not away:
            continue
        end()
        if tag == "hr":
            continue
        if tag not in _INLINE:
            while stack[-1].tag in _INLINE or stack[-1].tag in _TEXT and (tag in _TEXT or stack[-1].tag == "p"):
                if stack[-1].tag == tag or tag not in ("ul", "ol", "p") or stack[-1].tag not in ("li", "dd", "td", "th"):
                    pop()
                else:
                    break
        top = stack[-1]
        if tag in ("article", "main") and not away:
            free = free or not top.away
            asides = None if top.outside else top.asides
            while asides and asides[0] not in around:
                around.add(asides[0])
                asides = asides[1]
        classes = sorted(set(re.sub(r"\d+", "#", " ".join(a or b or c for k, a, b, c in named if k.lower() == "class")).split()))
        path = paths.add(top.path, ".".join([tag, *classes]))
        places[tag].append(len(stack))
        stack.append(_Element(
            tag, path, top.container if tag in _TEXT else path, top.away or away, inside or tag in ("article", "main"), top.outside or outside,
            (match.start(), top.asides) if aside and not outside else top.asides,
        ))
    end()
    return paths, out, frozenset() if free else frozenset(around)


def proposal(paths: _Paths, found: list[tuple[int, str, bool]]) -> dict[int, bool]:
    """Keys of the containers that were looked at, and whether they hold article text.

    The text directly in a container counts as one more container inside it.
    """
    own = [(paths.add(at, ""), len(text), headline) for at, text, headline in found]
    size, titled = [0] * len(paths.step), [False] * len(paths.step)
    for at, n, headline in own:
        size[at] += n
        titled[at] |= headline
    inner: defaultdict[int, list[int]] = defaultdict(list)
    for at in range(len(size) - 1, 0, -1):  # a container is numbered before those inside it
        if size[at]:
            outer = paths.outer[at]
            size[outer] += size[at]
            titled[outer] |= titled[at]
            inner[outer].append(at)
    if not size[0]:
        return {}
    best, seen = 0, {}
    while paths.tag(best) not in ("article", "main"):
        top = max(inner[best], key=lambda p: (size[p], paths.step[p]))
        if not paths.step[top] or size[top] < MOST * size[best] or paths.tag(top) in _PARTS and size[top] < size[best]:
            break
        seen[paths.key[best]] = False
        seen |= {paths.key[p]: titled[p] or size[p] >= FAIR * size[best] for p in inner[best] if p != top}
        best = top
    return seen | {paths.key[best]: True}


def main_text(page: str, wanted: list[int], others: list[int]) -> str:
    """Text in the containers that the host wants, and in those of the page's proposal that aren't among its ``others``."""
    paths, found = blocks(page)
    own = {key for key, holds in proposal(paths, found).items() if holds}
    for keys in ({*wanted, *own.difference(others)}, own):
        holds = [False] * len(paths.step)
        for at, key in enumerate(paths.key):
            holds[at] = key in keys or holds[paths.outer[at]]
        if kept := [text for at, text, _ in found if holds[paths.add(at, "")]]:
            return "\n".join(kept)
    return ""


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", share: float = 0.1) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of each page.

    A host has an opinion on a container if several of its pages have it, and
    at least ``share`` as many as have its most frequent one.  On other
    containers each page decides for itself.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            pages, votes = Counter(), Counter()
            for at, x in zip(part["host"].to_pylist(), part["page"].to_pylist(), strict=True):
                for path, holds in proposal(*blocks(x or "")).items():
                    pages[at, path] += 1
                    votes[at, path] += holds
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in pages], pa.string()), pa.array([k[1] for k in pages], pa.int64())]
                + [pa.array(list(pages.values()), pa.int64()), pa.array([votes[k] for k in pages], pa.int64())],
                names=["host", "path", "pages", "votes"],
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            texts = [main_text(x or "", w or [], o or []) for x, w, o in zip(*(part[c].to_pylist() for c in ("page", "wanted", "others")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    prepare(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][^:/]*://(?:[^/?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(page).alias("page"))
    votes = rows.select("host", "page").mapInArrow(propose, "host string, path bigint, pages bigint, votes bigint")
    votes = cut_lineage(votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes")), "votes")
    top = votes.groupBy("host").agg(F.max("pages").alias("top"))
    leading = votes.join(top, "host").where(f"pages > 1 AND pages >= {share} * top")
    judged = leading.groupBy("host").agg(
        F.expr("collect_list(path) FILTER (WHERE 2 * votes >= pages)").alias("wanted"),
        F.expr("collect_list(path) FILTER (WHERE 2 * votes < pages)").alias("others"),
    )
    return rows.join(judged, "host", "left").select("id", "url", "page", "wanted", "others").mapInArrow(
        read, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string, n_chars bigint"
    ).withColumnsRenamed({"id": key, "url": url})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in the ``pages`` table of ``folder``."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
