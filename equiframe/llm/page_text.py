"""Main text of web pages by the agreement of a host's pages on where the article stands.

Pages of one host share a template. Each page scores its containers by the text that stands in them outside links, and
votes for the best one under a general path of tags and classes. The votes are added up per host, and every page is then
extracted from the containers with its host's winning path. A page that has most of its text elsewhere uses its own best one.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table, stored

# Elements whose content is never text of the page.
_OPAQUE = "script|style|noscript|template|textarea|iframe|svg|math|object|canvas|video|audio|select|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_OPAQUE})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that stand inside a block of text; every other element begins a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Blocks of text; they are not containers, and the next block ends them even when their end tag is missing.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr figcaption summary caption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text blocks that can hold others, and the tags that begin the next of their kind; all others end where any block begins.
_CELLS = {"td": "td th tr", "th": "td th tr", "tr": "tr", "li": "li", "dt": "dt dd", "dd": "dt dd"}
# Elements that hold something other than the article, and words in a class, id or role that hint at it.
_ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe signup login form search share sharing social related recommended comment comments reply replies "
    "respond disqus pagination pager toolbar widget complementary contentinfo".split())
# Of these, the words for what is never the article, even where it is longer: readers' remarks, and adverts and notices. The
# latter count at the beginning of a name, too (``cookie-bar``).
_REMARKS = frozenset("comment comments reply replies respond disqus".split())
_NOTICES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent".split())
# First words of names that tell how a page is laid out, not what an element holds.
_STATES = frozenset("has no with without is open show hide allow".split())

PATH_SHARE = 0.75   # of a page's text, which must stand under the host's path


class Block(NamedTuple):
    """One block of text: the path of its container, its text, how much of it is links, and whether an article element holds it."""

    path: tuple[str, ...]
    text: str
    linked: int
    in_article: bool = False


class Place(NamedTuple):
    """Where an open element stands: whether it is surely apart from the article, and the doubtful elements around it.

    ``outside`` counts those of them that also hold the nearest article element (none: there is no such element). Of an
    article's own header, only the ``headings`` belong to it.
    """

    apart: bool = False
    headings: bool = False
    doubtful: tuple[int, ...] = ()
    outside: int | None = None


def _hints(names: str) -> set[str]:
    """Aside words that are a whole name or end one (``site-footer``, but not ``has-sidebar`` or ``comments-open``)."""
    parts = [re.findall("[a-z]+", name) for name in names.split()]
    parts = [p for p in parts if p and not (len(p) > 1 and p[0] in _STATES)]
    return {p[-1] for p in parts} & _ASIDE_WORDS | {p[0] for p in parts} & _NOTICES


def _label(tag: str, attributes: str) -> tuple[str, bool, set[str]]:
    """General name of an element (tag and class without digits), whether it is surely apart from the article, and hints at it."""
    if "=" not in attributes:
        return tag, tag in _ASIDE_TAGS, set()
    names = {name.lower(): (a or b or c).lower() for name, a, b, c in _NAMES.findall(attributes)}
    general = ".".join(sorted({re.sub(r"\d+", "", w) for w in names.get("class", "").split()} - {""}))
    hints = _hints(" ".join(names.values()))
    apart = tag in _ASIDE_TAGS or (tag == "article" and bool(hints & {"comment", "comments"}))
    return (f"{tag}.{general}" if general else tag), apart, set() if tag in ("html", "body", "main", "article") else hints


def _without_asides(found: list[tuple[Block, Place]], never: list[bool]) -> list[Block]:
    """Blocks outside the doubtful elements, of which ``never`` tells those that are surely not the article.

    A doubtful element is no aside when it holds most of the page's unlinked text or most of what stands in article elements,
    the sure ones not counted. When nothing else is left, all blocks count.
    """
    if not never:
        return [block for block, _ in found]
    held, held_articles = [0] * len(never), [0] * len(never)
    total = articles = 0
    for block, place in found:
        if any(never[d] for d in place.doubtful):
            continue
        free = len(block.text) - block.linked
        total += free
        for d in place.doubtful:
            held[d] += free
        if place.outside is not None:
            articles += free
            for d in place.doubtful[:place.outside]:
                held_articles[d] += free
    asides = {d for d, sure in enumerate(never) if sure or not (2 * held[d] > total or 2 * held_articles[d] > articles)}
    return [block for block, place in found if asides.isdisjoint(place.doubtful)] or [block for block, _ in found]


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order without those set apart from the article; white space is single spaces."""
    found: list[tuple[Block, Place]] = []
    never: list[bool] = []                          # of each doubtful element
    open_tags: list[tuple[str, str, Place]] = []    # tag, general name, place
    parts: list[str] = []
    linked = links = 0
    kind = ""                                       # tag of the text block that is open

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(references.unescape("".join(parts)).split())
            place = open_tags[-1][2] if open_tags else Place()
            if text and (not place.apart or (place.headings and kind in _HEADINGS)):
                path = tuple(name for _, name, _ in open_tags)
                found.append((Block(path, text, min(linked, len(text)), place.outside is not None), place))
            parts.clear()
        linked = 0

    def set_apart(tag: str, attributes: str) -> None:
        """Open an element, with what it tells about the text in it."""
        name, apart, hints = _label(tag, attributes)
        place = open_tags[-1][2] if open_tags else Place()
        if apart:
            own = tag == "header" and place.outside is not None and not place.apart
            place = place._replace(apart=True, headings=own)
        elif hints:
            place = place._replace(doubtful=(*place.doubtful, len(never)))
            never.append(bool(hints & (_REMARKS | _NOTICES)))
        elif tag in ("article", "main"):
            place = place._replace(outside=len(place.doubtful))
        elif tag in _TEXT_BLOCKS:
            return      # it tells nothing, and is no container
        open_tags.append((tag, name, place))

    end = 0
    for match in _MARKUP.finditer(page):
        if match.start() > end:
            parts.append(page[end:match.start()])
            if links:
                linked += match.start() - end
        end = match.end()
        tag = (match[3] or "").lower()
        if tag in _INLINE:
            if tag == "a":
                links = 0 if match[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        close_block()
        kind = ""
        if tag in _VOID:
            links = 0
            continue
        if match[2]:
            links *= tag not in _TEXT_BLOCKS
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
                if tag in _TEXT_BLOCKS and open_tags[depth][0] not in _TEXT_BLOCKS:
                    break
            continue
        while open_tags and open_tags[-1][0] in _TEXT_BLOCKS and tag in _CELLS.get(open_tags[-1][0], tag).split():
            open_tags.pop()
        if tag in _TEXT_BLOCKS:
            links, kind = 0, tag
            if "=" in match[4]:
                set_apart(tag, match[4])
        elif not match[4].endswith("/"):
            set_apart(tag, match[4])
    if end < len(page):
        parts.append(page[end:])
    close_block()
    return _without_asides(found, never)


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks in article elements if these hold most of the page's unlinked text, otherwise all."""
    inside = [b for b in blocks if b.in_article]
    return inside if 2 * _free(inside) > _free(blocks) else blocks


def _free(blocks: list[Block]) -> int:
    return sum(len(b.text) - b.linked for b in blocks)


def container_scores(blocks: list[Block]) -> dict[tuple[str, ...], int]:
    """Score of every container: the text in it, less twice what is linked. A container with more of the article scores more,
    and one that only adds lists of links scores less."""
    scores: dict[tuple[str, ...], int] = defaultdict(int)
    for block in blocks:
        for depth in range(len(block.path) + 1):
            scores[block.path[:depth]] += len(block.text) - 2 * block.linked
    return scores


def best_container(blocks: list[Block]) -> tuple[str, ...] | None:
    """The container with the highest score (the innermost of equals), or none for a page without text."""
    scores = container_scores(article_blocks(blocks))
    return min(scores, key=lambda path: (-scores[path], -len(path), path)) if scores else None


def main_text(blocks: list[Block], agreed: str | None) -> str:
    """Text in the containers with the agreed path, or in the page's own best container if most of its text is not there."""
    blocks = article_blocks(blocks)
    path = tuple(agreed.split(">")) if agreed else ()
    if not path or _free([b for b in blocks if b.path[:len(path)] == path]) < PATH_SHARE * _free(blocks):
        path = best_container(blocks) or ()
    return "\n".join(b.text for b in blocks if b.path[:len(path)] == path)


def host_of(url: Column) -> Column:
    """Lower-case host of an address; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Votes of a task's pages, added up per host and path."""
    votes: dict[tuple[str, str], int] = defaultdict(int)
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            if path := best_container(page_blocks(page)):
                votes[host, ">".join(path)] += 1
    if votes:
        yield pd.DataFrame([(*k, n) for k, n in votes.items()], columns=["host", "path", "votes"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        agreed = batch["path"].where(batch["path"].notna(), None)
        texts = [main_text(page_blocks(page), path) for page, path in zip(batch["html"], agreed)]
        yield pd.DataFrame({"key": batch["key"], "url": batch["url"], "text": texts})


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page.

    A missing or empty page, or one without text, gives an empty text. Pages without a readable address vote together as
    one host. Repeated rows are each extracted and each vote; further columns are ignored. Ties between paths go to the
    first in alphabetical order.
    """
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                        F.coalesce(html, F.lit("")).alias("html"))
    votes = page.select("host", "html").mapInPandas(_votes, "host string, path string, votes long")
    ranked = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    agreed = stored(votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
                    .withColumn("place", ranked).where("place = 1").select("host", "path"), "host-paths")
    kind = pages.schema[key].dataType.simpleString()
    return (page.join(agreed, "host", "left").select("key", "url", "html", "path")
            .mapInPandas(_texts, f"key {kind}, url string, text string").withColumnRenamed("key", key))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    texts = extract_pages(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
