"""Main text of web pages by a site style tree.

Pages of one host share templates. Every page's elements are merged into one tree per host, where a style
node is the path of tags and classes that leads to it. The importance of a text block is the information it
carries at its node across the host's different pages: text that stands there on every page scores 0, text
on a tenth of them or fewer scores 1, however many pages there are. Blocks of low importance are cut from each page,
inside articles too. A heading belongs to the branch of text below it and goes only if all of that does. Copies
of a page count once. Elements that say themselves what they are need no statistics: menus, footers, forms,
adverts and the like are cut, and where a page has an article, only that is kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickfunnel.plans.storage import stage_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line of text; any other element starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
FIRST_HEADING = re.compile(r"\s*(?:<(?:a|div|span|header)\b[^>]*>\s*|</a\s*>\s*)*<h[1-6]\b[^>]*>(.{0,500}?)</h[1-6]", re.I | re.S)
BOILERPLATE_TAGS = frozenset("nav footer aside form menu button select dialog".split())
#: Classes, ids and roles that name something other than the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that may stand beside those in one name, as in "site-footer"; "has-sidebar" and "related-work" name no boilerplate.
FRAME_WORDS = frozenset(
    "area articles bar block bottom box button buttons container group header inner item items left links list main outer panel posts "
    "right section site slot top widget wrap wrapper".split()
)
WORD = re.compile(r"[^\W\d_]+")
TAG = re.compile(r"<[^>]*>")
CLOSED_BY_BLOCK = frozenset(("p", "li", "dt", "dd", "td", "th", "tr", "option"))


DEEPEST = 512  # elements nested deeper are read as if they were siblings, as browsers do


def _signature(*parts: str | int) -> int:
    joined = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1 << 16)
def _style_node(parent: int, tag: str, classes: str) -> int:
    """The node of an element below ``parent``. Numbers in classes often count pages and are left out."""
    return _signature(parent, tag, *WORD.findall(classes))


@lru_cache(maxsize=1 << 16)
def _names_boilerplate(names: str) -> bool:
    """Whether one of the names, taken whole, is that of boilerplate."""
    parts = [set(WORD.findall(name)) for name in names.split()]
    return any(words and words <= BOILERPLATE_WORDS | FRAME_WORDS and words & BOILERPLATE_WORDS for words in parts)


def _made_from_heading(name: str, html: str, at: int) -> bool:
    """Whether an id repeats the heading that the element's content, from ``at`` on, starts with."""
    heading = FIRST_HEADING.match(html, at)
    return heading is not None and WORD.findall(unescape(TAG.sub("", heading[1])).lower()) == WORD.findall(name)


def page_blocks(html: str) -> list[tuple[str, bool, int, int]]:
    """The page's text blocks outside boilerplate, as ``(text, stands in an article, style node, heading level)``; other text has level 0.

    If the page has an article, only blocks in articles count. Unclosed elements end with their parent; a
    paragraph or list item also ends where the next block of its kind starts.
    """
    blocks: list[tuple[str, bool, int, int]] = []
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    text: list[str] = []

    def end_block() -> None:
        tag, node, article, boilerplate = stack[-1]
        joined = "" if boilerplate else " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((joined, article, node, int(tag[1]) if tag in HEADINGS else 0))

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            text.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE or tag in VOID and tag != "hr":
            continue
        end_block()
        names = [open_tag for open_tag, *_ in stack]
        if found["close"]:
            if tag in names[1:]:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if tag == "hr" or len(stack) > DEEPEST:
            continue
        if names[-1] in CLOSED_BY_BLOCK and (names[-1] == tag or names[-1] == "p"):
            stack.pop()
        if tag in ARTICLE:  # an article isn't part of a menu or footer that was never closed
            while stack[-1][0] in ("nav", "footer", "header", "ul", "li", "menu"):
                stack.pop()
        _, node, article, boilerplate = stack[-1]
        named = {name.lower(): "".join(value).lower() for name, *value in NAMES.findall(found["attributes"])}
        classes, own_id = named.get("class", ""), named.get("id", "")
        if tag in ARTICLE:  # nor of a frame named for its sidebar, unless it is named like that itself, as comments are
            boilerplate = boilerplate and (article or _names_boilerplate(classes))
        elif not boilerplate:
            boilerplate = tag in BOILERPLATE_TAGS or tag == "header" and not article
            if not boilerplate and named and tag not in HEADINGS and tag not in ("body", "html"):
                boilerplate = _names_boilerplate(f"{classes} {named.get('role', '')}") or _names_boilerplate(own_id) and not _made_from_heading(own_id, html, at)
        stack.append((tag, _style_node(node, tag, classes), article or tag in ARTICLE, boilerplate))
    text.append(html[at:])
    end_block()
    return [block for block in blocks if block[1]] or blocks


def main_text(html: str | None, low_blocks: set[int]) -> str:
    """The page's main text: its blocks without those in ``low_blocks``. Where that leaves nothing, all are kept."""
    blocks = page_blocks(html or "")
    kept, below = [], 0  # from the end; the level of the highest heading that the text kept last still belongs to is under ``below``
    for text, _, node, level in reversed(blocks):
        if level and level < below or not low_blocks or _signature(node, text) not in low_blocks:
            kept.append(text)
            below = level or len(HEADINGS) + 1
        elif level:
            below = min(below, level)
    return " ".join(reversed(kept)) if kept else " ".join(text for text, *_ in blocks)


def _page_styles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each page: its style nodes, each with a block 0 that stands for the page, and the blocks at them."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            found = [(node, _signature(node, text)) for text, _, node, _ in page_blocks(html)]
            items = sorted({*found, *((node, 0) for node, _ in found)})
            rows.append((host, _signature(*(block for _, block in found)), [node for node, _ in items], [block for _, block in items]))
        yield pd.DataFrame(rows, columns=["host", "page", "nodes", "blocks"])


def low_blocks(pages: DataFrame, threshold: float = 0.2, min_pages: int = 10) -> DataFrame:
    """Per ``host``, the blocks (``low_blocks``) whose importance at their style node is below ``threshold``.

    Needs columns ``host`` and ``html``. A node is judged from ``min_pages`` different pages on; pages without host are not merged.
    """
    styles = pages.where("host is not null and html is not null").select("host", "html")
    styles = styles.mapInPandas(_page_styles, "host string, page long, nodes array<long>, blocks array<long>").dropDuplicates(["host", "page"])
    items = styles.select("host", F.explode(F.arrays_zip("nodes", "blocks")).alias("item")).select("host", "item.nodes", "item.blocks")
    repeated = stage_table(items.groupBy("host", "nodes", "blocks").count().where("count > 1"), "repeated-blocks")
    spread = repeated.where("blocks = 0").where(F.col("count") >= min_pages).select("host", "nodes", F.col("count").alias("pages"))
    importance = F.log(F.col("pages") / F.col("count")) / F.log(F.lit(10))
    low = repeated.where("blocks <> 0").join(spread, ["host", "nodes"]).where(importance < threshold)
    return low.groupBy("host").agg(F.collect_set("blocks").alias("low_blocks"))


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series, low: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, set() if blocks is None else set(blocks)) for page, blocks in zip(html, low, strict=True)], dtype=object)


def extract_main_text(pages: DataFrame, threshold: float = 0.2, min_pages: int = 10) -> DataFrame:
    """Adds ``text``, the main text of column ``html``, to the other columns of ``pages``.

    Pages are merged by the host in ``url``; a page without one is judged by its own elements alone. A null or
    empty page, and one that holds boilerplate only, gets an empty text. A column ``text`` is replaced.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1)
    kept = [name for name in pages.columns if name not in ("text", "html")]
    hosted = pages.select(*kept, "html", F.when(host != "", host).alias("_host"))
    low = stage_table(low_blocks(hosted.select(F.col("_host").alias("host"), "html"), threshold, min_pages), "low-blocks")  # so that a small table is broadcast
    judged = hosted.join(low.select(F.col("host").alias("_host"), F.col("low_blocks").alias("_low_blocks")), "_host", "left")
    return judged.select(*kept, _main_texts("html", "_low_blocks").alias("text"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
