"""Main text of web pages, by deducing each host's page template.

Tokens of a page are its elements (named by their path) and its runs of text.
Tokens that occur equally often on the same pages of a host form an equivalence
class: they were written by the same piece of the host's template.  Classes
that span nearly all pages of the host and stand in an element of such a class
make up the template; what remains are its slots.  The main text is the text in
the slots, without elements that are page furniture by their name or label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

# A template is deduced from this many pages of a host at least, and lies on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.9
# Word tokens in a class; fewer may agree by chance.
MIN_CLASS_TOKENS = 2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp "
                   "rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Furniture inside a line of text, which goes on behind it.
INLINE_FURNITURE = frozenset("button select iframe object video audio canvas map".split())
FURNITURE = frozenset("nav header footer aside form menu dialog option head title".split())
MAIN = frozenset(("article", "main"))
# Labels of these speak of the page, not of their text.
UNLABELLED = MAIN | {"html", "body"}
# Whole classes, ids and roles that mark page furniture.
FURNITURE_LABELS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header masthead menu menus modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted promotion related reply replies respond share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<broken>/?[a-z!?])[^>]*(?:>|\Z)", re.I | re.S)
# Words that mark furniture also as a part of a label.
FURNITURE_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments consent cookie cookies notice "
                            "notices newsletter promo sidebar sponsored".split())
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL_WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text of one block, with the hashed path of the element it stands in.

    ``labelled`` numbers the innermost element around it whose label marks
    furniture; 0 if there is none.
    """

    path: int
    text: str
    furniture: bool
    main: bool
    labelled: int


class Page:
    """Blocks of text in page order; unclosed, unopened and broken tags are tolerated.

    ``elements`` counts the elements of each path, and ``outer`` gives, for each element with a label of furniture, the next such
    element around it.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = Counter({0: 1})
        self.outer = [0]
        self._read(html)

    def _read(self, html: str) -> None:
        # Open elements: name, path, in furniture, in the main element, innermost labelled element.
        stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        opened: Counter = Counter()
        parts: list[str] = []
        # Name and depth of an inline element whose text is furniture, and the blocks opened in it.
        hidden, depth, at = "", 0, 0
        inner: Counter = Counter()

        def flush() -> None:
            text = SPACE.sub(" ", unescape("".join(parts))).strip()
            parts.clear()
            if text:
                self.blocks.append(Block(stack[-1][1], text, *stack[-1][2:]))

        def close(name: str) -> None:
            while len(stack) > 1:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    return

        for found in MARKUP.finditer(html):
            if not hidden:
                parts.append(html[at:found.start()])
            at = found.end()
            if not found["name"]:
                continue
            name = found["name"].lower()
            if name in INLINE or name in INLINE_FURNITURE:
                if name == hidden:
                    depth += -1 if found["close"] else 1
                    hidden = hidden if depth else ""
                elif not hidden and not found["close"] and name not in VOID and (
                        name in INLINE_FURNITURE or _element(name, found["attributes"])[1]):
                    hidden, depth = name, 1
                    inner.clear()
                elif name == "br" and not hidden:
                    parts.append(" ")
                continue
            if hidden in INLINE_FURNITURE and (not found["close"] or inner[name]):
                inner[name] += -1 if found["close"] else 1
                continue
            # The end of a block around an unclosed inline element ends that too.
            hidden = ""
            flush()
            if found["close"]:
                if opened[name]:
                    close(name)
            elif name not in VOID and not found["attributes"].endswith("/"):
                if opened["p"]:
                    close("p")
                if name in ("li", "option", "tr", "td", "th", "dt", "dd") and stack[-1][0] == name:
                    close(name)
                label, marked = _element(name, found["attributes"])
                _, path, furniture, main, labelled = stack[-1]
                if marked:
                    self.outer.append(labelled)
                    labelled = len(self.outer) - 1
                stack.append((name, _token(str(path), label), furniture or name in FURNITURE, main or name in MAIN, labelled))
                self.elements[stack[-1][1]] += 1
                opened[name] += 1
        if not hidden:
            parts.append(html[at:])
        flush()


def _element(name: str, attributes: str) -> tuple[str, bool]:
    """Name with its labels, and whether one of these marks page furniture."""
    if "=" not in attributes:
        return name, False
    labels = " ".join("".join(found) for found in LABELS.findall(attributes)).lower()
    words = LABEL_WORD.findall(labels)
    marked = name not in UNLABELLED and not (FURNITURE_LABELS.isdisjoint(labels.split()) and FURNITURE_WORDS.isdisjoint(words))
    return f"{name}.{'.'.join(words)}" if words else name, marked


def _token(*parts: str) -> int:
    value = xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host, page, token, slot, words, n``: how often each token occurs on each page.

    ``slot`` is the token of the element that a run of text stands in, or NULL
    for an element.  ``words`` counts the word tokens a run stands for.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
                found: Counter = Counter()
                read = Page(html or "")
                found.update({(path, None, 1): n for path, n in read.elements.items()})
                for block in read.blocks:
                    found[_token(str(block.path), block.text), block.path, block.text.count(" ") + 1] += 1
                rows += [(host, page, *token, n) for token, n in found.items()]
            kinds = [pa.string(), *[pa.int64()] * 5]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                                             ["host", "page", "token", "slot", "words", "n"])

    return pages.select("host", "page", "html").mapInArrow(
        tokens, "host string, page long, token long, slot long, words long, n long")


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``template_host`` and the ``template`` (array of text tokens) of each host that shows one.

    An occurrence vector (the page and the count, for all pages with a token)
    is held as its size and the sum of its hashed entries, so it never has to
    be gathered; pages that occur twice count twice for all of their tokens.  At most 1 / ``min_share`` times the tokens of one page can
    lie on that share of the pages, so templates do not grow with the host.
    """
    sizes = pages.groupBy("host").agg(F.count("*").alias("host_pages")).where(F.col("host_pages") >= min_pages)
    vectors = (page_tokens(pages).groupBy("host", "token", "slot", "words")
               .agg(F.count("*").alias("on_pages"), F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")))
    frequent = stored(vectors.join(sizes, "host").where(F.col("on_pages") >= min_share * F.col("host_pages"))
                      .drop("host_pages"), "frequent-tokens")
    key = ["host", "on_pages", "vector"]
    classes = frequent.groupBy(*key).agg(F.sum("words").alias("tokens")).where(F.col("tokens") >= MIN_CLASS_TOKENS)
    texts = frequent.where("slot is not null").join(classes, key, "left_semi")
    elements = frequent.where("slot is null").join(classes, key, "left_semi").select("host", F.col("token").alias("slot"))
    nested = texts.join(elements, ["host", "slot"], "left_semi")
    return nested.groupBy(F.col("host").alias("template_host")).agg(F.collect_set("token").alias("template"))


def _without_furniture(page: Page, template: frozenset[int]) -> list[Block]:
    """Blocks outside page furniture.

    A label does not count on an element that holds most of the text in the
    slots, unless an article or main element has text elsewhere.
    """
    blocks = [block for block in page.blocks if not block.furniture]
    if not any(block.labelled for block in blocks):
        return blocks
    held, held_main = [0] * len(page.outer), [0] * len(page.outer)
    total = total_main = 0
    for block in blocks:
        if not template or _token(str(block.path), block.text) not in template:
            size = len(block.text)
            total += size
            total_main += size * block.main
            held[block.labelled] += size
            held_main[block.labelled] += size * block.main
    # Elements are numbered from the outside in.
    for element in range(len(page.outer) - 1, 0, -1):
        held[page.outer[element]] += held[element]
        held_main[page.outer[element]] += held_main[element]
    wraps = [True]
    for element in range(1, len(page.outer)):
        wraps.append(wraps[page.outer[element]] and 2 * held[element] > total and held_main[element] == total_main)
    return [block for block in blocks if wraps[block.labelled]]


def main_text(html: str, template: frozenset[int]) -> str:
    """Text in the slots of the template that is not page furniture, one line per block.

    Article and main elements are a second sign.  Without a template only
    their text counts, if it is most of the page's.  When the template covers
    all of it and it is longer than the slots, the host's pages are copies of
    one article, which is then kept.
    """
    def size(some: list[Block]) -> int:
        return sum(len(block.text) for block in some)

    blocks = _without_furniture(Page(html), template)
    main = [block for block in blocks if block.main]
    if not template:
        return "\n".join(block.text for block in (main if 2 * size(main) > size(blocks) else blocks))
    slots = [block for block in blocks if _token(str(block.path), block.text) not in template]
    if not any(block.main for block in slots) and size(main) > size(slots):
        slots = main
    return "\n".join(block.text for block in slots or blocks)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page; ``text`` is empty when the page has none.

    Pages without a host share one.  Repeated rows stay repeated.  The
    templates are joined to the pages by host; Spark broadcasts them while
    their table is small and splits a busy host otherwise.
    """
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host_of(F.col(url_column)).alias("host"),
                          F.col(html_column).alias("html"))
    keyed = source.withColumn("page", F.xxhash64("page_id", "url"))
    templates = stored(host_templates(keyed), "templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            found = []
            for html, host, at in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), range(batch.num_rows)):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = frozenset(batch.column(4)[at].as_py() or ())
                found.append(main_text(html or "", known[host]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    kind = source.schema["page_id"].dataType.simpleString()
    return (source.join(templates, F.col("host") == F.col("template_host"), "left")
            .select("page_id", "url", "html", "host", "template")
            .mapInArrow(texts, f"page_id {kind}, url string, text string"))
