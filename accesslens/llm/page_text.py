"""Main text of web pages by consensus of each host's pages.

Every page is cut into blocks of text, each with the path of containers around
it.  A page votes for the container that holds most of its running text; a path
is written with tags and classes but without numbers, so pages of one template
vote for the same path.  The path with the most votes on a host is then used to
extract all of its pages, and a page without that path falls back on its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.sources.tables import read_table

# Elements whose content is no text of the page.
_UNREAD = "script|style|template|noscript|iframe|svg|title|textarea|select|object|canvas|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({_UNREAD})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_CONTAINERS = frozenset(
    "html body div article main section nav header footer aside form menu dialog table ul ol dl figure fieldset".split()
)
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd blockquote pre hr caption figcaption address summary".split())
_BESIDE = frozenset("nav footer aside form menu dialog button".split())
# Names in class, id or role by which pages mark what is not their main text: of
# any element, and of containers only.
_BESIDE_BLOCK = (
    r"ads?|advert\w*|promo\w*|sponsor\w*|cookies?|consent|notices?|comments?|replies|share|sharing|related|breadcrumbs?"
    r"|newsletter|subscribe"
)
_BESIDE_CONTAINER = (
    rf"{_BESIDE_BLOCK}|banner|alert|menu|nav\w*|sidebar|aside|footer|social|recommend\w*|signup|login|popup|modal|widget|search"
    r"|toolbar|masthead"
)
_BLOCK_NAME, _CONTAINER_NAME = (
    re.compile(rf"(?:^|[\s_-])(?:{names})(?:$|[\s_-])", re.IGNORECASE) for names in (_BESIDE_BLOCK, _BESIDE_CONTAINER)
)
# The header of a site; that of an article holds its headline.
_HEADER_NAME = re.compile(r"(?:^|\s)(?:(?:site|page|top|main|global)[_-]?)?header(?:$|\s)", re.IGNORECASE)
_COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply)(?:$|[\s_-])", re.IGNORECASE)
# Names such as has-sidebar tell of a page's layout.
_LAYOUT_NAME = re.compile(r"(?<![\w-])(?:has|no|with|without)-[\w-]+", re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# A page's vote goes down to the innermost container with this share of its text.
_MOST = 0.7
# Containers nested deeper count as part of the one at this depth.
_DEEPEST = 100


def _names(attributes: str) -> dict[str, str]:
    return {m[1].lower(): _LAYOUT_NAME.sub("", m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)}


class _Container:
    """An open or closed element around blocks, and what is known about it."""

    def __init__(self, tag: str, names: dict[str, str], parent: _Container | None):
        self.tag, self.parent = tag, parent
        self.label = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).split())])
        self.inside = parent is not None and (parent.inside or parent.tag in ("article", "main"))
        self.by_tag = tag in _BESIDE or tag == "header" and not self.inside
        if tag == "article":
            self.by_name = any(map(_COMMENT_NAME.search, names.values()))
        else:
            self.by_name = tag not in ("html", "body", "main") and any(
                _CONTAINER_NAME.search(name) or not self.inside and _HEADER_NAME.search(name) for name in names.values()
            )
        self.path = (*parent.path, self.label)[:_DEEPEST] if parent else (self.label,)
        # Characters of running text, and whether the container is left out.
        self.size, self.beside = 0, False


def _leave_out(containers: list[_Container]) -> None:
    """Mark the containers beside the main text.  A name never rules out what holds
    the longest article or, on a page without one, most of the text."""
    for container in reversed(containers):
        if container.parent:
            container.parent.size += container.size
    total = sum(container.size for container in containers if not container.parent)
    for container in containers:
        container.by_tag = container.by_tag or bool(container.parent and container.parent.by_tag)
    articles = [c for c in containers if c.tag in ("article", "main") and not (c.by_tag or c.by_name) and c.size]
    around = max(articles, key=lambda c: c.size, default=None)
    holders = {id(c) for c in containers if not articles and total and c.size >= _MOST * total}
    while around:
        holders.add(id(around))
        around = around.parent
    for container in containers:
        named = container.by_name and id(container) not in holders
        container.beside = container.by_tag or named or bool(container.parent and container.parent.beside)


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(container path, text, characters inside links) of every block of running
    text, in page order, without what lies beside the main text."""
    found: list[tuple[_Container | None, str, int]] = []
    containers: list[_Container] = []
    around: list[_Container] = []
    parts: list[str] = []
    linked = link = at = 0
    skipped = False

    def end_block() -> None:
        nonlocal linked, skipped
        text = " ".join(unescape("".join(parts)).split())
        if text and not skipped:
            linked = min(linked, len(text))
            found.append((around[-1] if around else None, text, linked))
            if around:
                around[-1].size += len(text) - linked
        parts.clear()
        linked, skipped = 0, False

    for token in _TOKEN.finditer(html):
        parts.append(html[at:token.start()])
        linked += link * (token.start() - at)
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag in _CONTAINERS:
            end_block()
            if not closing:
                around.append(_Container(tag, _names(token[4]), around[-1] if around else None))
                containers.append(around[-1])
            elif any(tag == container.tag for container in around):
                while around.pop().tag != tag:
                    pass
        elif tag in _BLOCKS:
            end_block()
            skipped = not closing and any(map(_BLOCK_NAME.search, _names(token[4]).values()))
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = int(not closing)
    parts.append(html[at:])
    end_block()
    _leave_out(containers)
    return [(place.path if place else (), text, linked) for place, text, linked in found if not (place and place.beside)]


def main_path(found: list[tuple[tuple[str, ...], str, int]]) -> str:
    """The innermost container path with most of the text outside links."""
    weights: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, linked in found:
        for depth in range(len(path) + 1):
            weights[path[:depth]] += len(text) - linked
    named = [path for path in weights if path and path[-1].split(".")[0] in ("article", "main") and weights[path]]
    path = max(named, key=lambda p: weights[p]) if named else ()
    while True:
        below = [p for p in weights if len(p) == len(path) + 1 and p[:-1] == path and p[-1].split(".")[0] not in ("ul", "ol", "dl", "table")]
        best = max(below, key=lambda p: weights[p], default=None)
        if named or best is None or weights[best] < _MOST * weights[path] or not weights[best]:
            return "/".join(path)
        path = best


def main_text(html: str, path: str) -> str:
    """Blocks under ``path``, or under the page's own main path if it has none."""
    found = blocks(html)
    inside = lambda wanted: [text for place, text, _ in found if f"{'/'.join(place)}/".startswith(f"{wanted}/" if wanted else "")]
    return "\n\n".join(inside(path) or inside(main_path(found)))


def extract_text(pages: DataFrame, id: str = "page_id") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (url, html).

    White space inside a block is one space, blocks are joined by an empty line,
    and character references are decoded.  Null and empty pages give an empty
    text; pages without a url vote as one host; repeated rows stay repeated."""
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    given = pages.select(F.col(id).alias("page_id"), "url", host.alias("host"), html.alias("html"))

    def vote(column: pa.Array) -> pa.Array:
        return pa.array([main_path(blocks(page)) for page in column.to_pylist()], pa.string())

    def extract(column: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(*row) for row in zip(column.to_pylist(), paths.to_pylist())], pa.string())

    votes = annotate(given.select("host", "html"), "path", "string", vote, F.col("html"))
    counted = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    chosen = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))
    placed = given.join(chosen, "host", "left").select("page_id", "url", "html", F.coalesce("path", F.lit("")).alias("path"))
    texts = annotate(placed, "text", "string", extract, F.col("html"), F.col("path"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, folder, "pages"))
