"""Main text of web pages by consensus paths per host.

Pages of one host share a template.  Each page votes for the container of its
article, named by its generalised path of tags and classes: the one around the
container that holds most of the running text, with title, lead and all sections.
The path with most votes wins for the host, and all its pages are extracted with
it.  A page without such a container falls back on its own best one.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.llm.url_filter import host_of
from tomescope.session import ship_package
from tomescope.sources.tables import new_run_dir, write_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold other blocks.
CONTAINERS = frozenset("html body main article section div td aside nav header footer form menu dialog figure".split())
#: Elements that begin a new block of text.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th blockquote pre hr address figcaption details summary".split()
)
SKIPPED = frozenset("nav header footer aside form menu dialog".split())
#: Some pages wrap everything in a form, or never close a menu.  Then these hold the running text.
WRAPPERS = frozenset("nav form".split())
#: Blocks that hold further blocks, but do not count as containers of an article.
LISTS = frozenset("ul ol dl table".split())
#: A host and its path take about 200 bytes.
HOSTS_AT_ONCE = 500_000
#: Blocks of so many characters are running text, not labels or links.
RUNNING = 80
#: Elements that hold the page or its article, whatever their names say about the layout.
NEVER_SKIPPED = frozenset("html body main article".split())
FURNITURE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|notices?|menu|nav\w*|breadcrumbs?|sidebar|header"
    r"|footer|comments?|disqus|replies|share|social|related|subscribe|newsletter|popup|login"
)
#: Words that say which piece of furniture it is.  Others, as in "has-sidebar" or "nav-open", describe a layout or state.
WHICH = re.compile(
    r"\d*|site|page|main|global|primary|secondary|top|bottom|left|right|upper|lower|user|reader|mobile|desktop|sub|inner|outer"
    r"|bar|box|block|area|list|links?|buttons?|icons?|items?|slot|unit|widget|form|section|panel|thread|consent|media"
    r"|posts?|articles?|stor(?:y|ies)|wrap|wrapper|container"
)


def is_furniture(name: str) -> bool:
    """Whether a whole class, id or role names page furniture."""
    parts = re.split("[_-]+", name.lower())
    if "header" in parts and re.search("post|article|story", name, re.I):
        return False  # holds the title
    return any(map(FURNITURE.fullmatch, parts)) and all(FURNITURE.fullmatch(p) or WHICH.fullmatch(p) for p in parts)


@dataclass(frozen=True)
class Element:
    tag: str
    path: str
    hidden: bool  # page furniture
    wrapped: bool  # inside a menu or form


def blocks(page: str) -> list[tuple[str, str]]:
    """The path of the container and the text of each block, in page order, without page furniture.

    Menus and forms are furniture, unless they hold most of the page's running text.
    """
    stack = [Element("", "", False, False)]
    found: list[tuple[str, str, bool]] = []
    text: list[str] = []
    at, hidden = 0, False  # whether the present block itself is furniture

    def finish() -> None:
        said = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if said and not (hidden or stack[-1].hidden):
            found.append((stack[-1].path, said, stack[-1].wrapped))

    for m in TAG.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        hidden = False
        if m[2]:
            if tag in CONTAINERS | LISTS and any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        names = " ".join("".join(found) for found in NAMES.findall(m[4])).split()
        named = tag not in NEVER_SKIPPED and any(map(is_furniture, names))
        outer = stack[-1]
        if tag in LISTS:
            stack.append(Element(tag, outer.path, outer.hidden or named, outer.wrapped))
        elif tag in CONTAINERS:
            general = ".".join([tag, *sorted({re.sub(r"\d+", "0", n.lower()) for n in names})])
            title = tag == "header" and any(e.tag == "article" for e in stack)  # an article's own header
            furniture = named or (tag in SKIPPED - WRAPPERS and not title)
            stack.append(Element(tag, f"{outer.path}/{general}", outer.hidden or furniture, outer.wrapped or tag in WRAPPERS))
        else:
            hidden = named
    text.append(page[at:])
    finish()
    running = [sum(len(said) for _, said, inside in found if inside == wrapped and len(said) >= RUNNING) for wrapped in (False, True)]
    return [(path, said) for path, said, wrapped in found if not wrapped or running[1] > running[0]]


def densest(found: list[tuple[str, str]]) -> str:
    """The container with most text of its own, counting half of what its inner containers hold."""
    scores: dict[str, float] = defaultdict(float)
    for path, said in found:
        share = float(len(said))
        while path:
            scores[path] += share
            share /= 2
            path = path.rpartition("/")[0]
    return max(scores, key=lambda p: (scores[p], p), default="")


def best_path(found: list[tuple[str, str]]) -> str:
    """The densest container, or the one around it that holds the whole article.

    That is the outermost article element, else the main element; the main element also
    if it has text beside the article, such as the title.  Without either, it is the outermost container with text of its own, such as title or lead; the
    page itself only counts if that is running text and not a label or link.
    """
    dense = densest(found)
    steps = dense.split("/")
    tags = [step.partition(".")[0] for step in steps]
    own: dict[str, int] = defaultdict(int)
    for path, said in found:
        own[path] = max(own[path], len(said))
    if "main" in tags and own[main := "/".join(steps[: tags.index("main") + 1])]:
        return main
    for tag in ("article", "main"):
        if tag in tags:
            return "/".join(steps[: tags.index(tag) + 1])
    for i, tag in enumerate(tags[1:], 2):
        outer = "/".join(steps[:i])
        if own[outer] >= (RUNNING if tag in ("html", "body") else 1):
            return outer
    return dense


def extract(page: str, path: str | None) -> str:
    found = blocks(page)
    for chosen in (path, best_path(found)):
        if chosen and (said := [t for p, t in found if p == chosen or p.startswith(f"{chosen}/")]):
            return "\n".join(said)
    return "\n".join(t for _, t in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null and empty pages have an empty text.  Pages without a host vote together, and
    repeated rows vote and are extracted one by one.  Pages stay where they are read: up
    to ``HOSTS_AT_ONCE`` winning paths are sent to them.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(blocks(page)) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extract(p, w) for p, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").filter("path <> ''")
    winners = (
        votes.groupBy("host", "path").count().groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    )
    winners = write_table(winners, f"{new_run_dir(pages.sparkSession, 'main_text')}/paths")
    few = winners.count() <= HOSTS_AT_ONCE
    chosen = pages.join(F.broadcast(winners) if few else winners, "host", "left").select("page_id", "url", "html", "path")
    return chosen.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
