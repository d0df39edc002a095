"""Main text of web pages, found with one inferred template (wrapper) per host.

A page is reduced to its tree of block elements. Trees of the same host are
aligned one after the other into a union-free regular expression over tags:
neighbours that repeat become a repeated group, elements that only some pages have
become optional, and texts become slots. The finished wrapper tells which part of
the host's pages is the article, and every page's text is read from that part.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.storage import Workspace

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td
tfoot th thead title tr ul""".split())
VOID = frozenset(["hr"])
# Elements whose content is not text of the page.
RAW = "script|style|noscript|template|svg|math|iframe|object|textarea|canvas|audio|video"
# Elements that an opening tag closes when they are still open, up to the nearest element that limits the search.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LIMITS = frozenset(["ul", "ol", "menu", "dl", "table", "select", "body", "html"])
ENDS_PARAGRAPH = BLOCKS - {"html", "head", "body", "title", "option", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "legend", "button"}
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names that pages give to parts beside the article.
BESIDE = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies
disqus disclaimer menu modal navbar navigation nav newsletter notice notices notification paywall popup promo promotion related recommended respond reply replies
share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
BESIDE_TAGS = frozenset(["nav", "aside", "form", "button", "select", "menu", "dialog", "search", "head", "title", "fieldset"])
PAGE_EDGES = frozenset(["header", "footer", "masthead", "contentinfo"])
ARTICLE = frozenset(["article", "main", "articlebody"])
# Elements that hold the article. Their classes tell of the layout, as in "no-sidebar" or "comments-open", not of their content.
HOLDERS = frozenset(["html", "body", "main", "article"])
# A form may hold the whole page, as may an element whose class tells of the layout, such as "with-sidebar".
WRAPPING_TAGS = frozenset(["form", "fieldset"])
# Names of the parts that hold readers' comments.
READERS = frozenset("comment comments commentlist disqus respond reply replies".split())
SALTS = 32
# Deeper elements count as part of the element at this depth, with all their text.
DEPTH = 100
# Longest group of neighbours that is recognised when it repeats.
GROUP = 8


def label(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role that say what it holds."""
    if "=" not in attributes:
        return tag
    words = {w for found in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return ".".join([tag, *sorted(words & (BESIDE | PAGE_EDGES | ARTICLE))])


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """The page's elements and blocks in order.

    Each comes with the labels of the open elements, down to ``DEPTH``: an element as it
    opens with None, a block with its text, white space made single, which may be empty.
    """
    page, path, text, at = page or "", [], [], 0

    def opened(names: tuple[str, ...]) -> int | None:
        for i in range(len(path) - 1, -1, -1):
            tag = path[i].partition(".")[0]
            if tag in names:
                return i
            if tag in LIMITS:
                return None
        return None

    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        yield tuple(path[:DEPTH]), " ".join(html.unescape("".join(text)).split())
        text = []
        if token[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].partition(".")[0] == tag:
                    del path[i:]
                    break
            continue
        if path and path[-1].partition(".")[0] == "p" and tag in ENDS_PARAGRAPH:
            path.pop()
        if tag in CLOSES and (i := opened(CLOSES[tag])) is not None:
            del path[i:]
        if tag not in VOID:
            path.append(label(tag, token[4]))
            if len(path) <= DEPTH:
                yield tuple(path), None
    yield tuple(path[:DEPTH]), " ".join(html.unescape("".join(text) + page[at:]).split())


# A wrapper element: label, optional, repeated, has a text slot, children.
Element = list


def page_tree(page: str | None) -> Element:
    """The page's elements as a wrapper of its own, with equal neighbours folded."""
    root: Element = ["", False, False, False, []]
    stack: list[Element] = [root]
    for path, text in blocks(page):
        if text is None:
            del stack[len(path):]
            stack[-1][4].append([path[-1], False, False, False, []])
            stack.append(stack[-1][4][-1])
        elif text:
            stack[len(path)][3] = True
    return fold(root)


def fold(element: Element) -> Element:
    """Join neighbours that repeat, one or several together, into repeated groups."""
    return [*element[:4], repeated_groups([fold(child) for child in element[4]])]


def repeated_groups(children: list[Element]) -> list[Element]:
    """Merge each group of neighbours into an equal group right before it.

    Heading, paragraph, heading, paragraph become one heading and one paragraph,
    both marked as repeated; so long pages have short wrappers.
    """
    result: list[Element] = []
    names: list[str] = []
    for child in children:
        result.append(child)
        names.append(child[0])
        size = 1
        while size <= min(GROUP, len(names) // 2):
            if names[-size:] == names[-2 * size:-size]:
                for i in range(-size, 0):
                    optional = result[i - size][1] and result[i][1]
                    result[i - size] = merge(result[i - size], result[i])
                    result[i - size][1:3] = [optional, True]
                del result[-size:], names[-size:]
                size = 1
            else:
                size += 1
    return result


def merge(a: Element, b: Element) -> Element:
    """Align two wrappers of the same element; what only one of them has becomes optional."""
    first, second = a[4], b[4]
    lengths = np.zeros((len(first) + 1, len(second) + 1), dtype=int)
    for i in range(len(first) - 1, -1, -1):
        for j in range(len(second) - 1, -1, -1):
            lengths[i, j] = lengths[i + 1, j + 1] + 1 if first[i][0] == second[j][0] else max(lengths[i + 1, j], lengths[i, j + 1])
    children, i, j = [], 0, 0
    while i < len(first) or j < len(second):
        if i < len(first) and j < len(second) and first[i][0] == second[j][0]:
            children.append(merge(first[i], second[j]))
            i, j = i + 1, j + 1
        elif j == len(second) or i < len(first) and lengths[i + 1, j] >= lengths[i, j + 1]:
            children.append([first[i][0], True, *first[i][2:]])
            i += 1
        else:
            children.append([second[j][0], True, *second[j][2:]])
            j += 1
    # Optional elements may now stand beside their like.
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] or b[3], repeated_groups(children)]


def is_beside(name: str, inside_article: bool) -> bool:
    tag, *words = name.split(".")
    if tag in HOLDERS:
        return False
    if tag in BESIDE_TAGS or BESIDE.intersection(words):
        return True
    return not inside_article and (tag in PAGE_EDGES or bool(PAGE_EDGES.intersection(words)))


def article_slots(wrapper: Element) -> list[tuple[str, bool, list[str], bool]]:
    """The wrapper's text slots that can belong to the article.

    Each has its path, whether it lies in an element marked as the article, the
    paths of elements around it that look like parts beside the article but may hold
    the page itself, and whether one of them is for readers' comments. Parts that are
    menus, buttons and the like have no slots.
    """
    slots = {}

    def walk(element: Element, path: tuple[str, ...], inside: bool, held: list[str], readers: bool) -> None:
        tag, *words = element[0].split(".")
        inside = inside or bool(ARTICLE.intersection([tag, *words]))
        if element[0] and is_beside(element[0], inside):
            if tag in BESIDE_TAGS - WRAPPING_TAGS or tag in PAGE_EDGES:
                return
            held, readers = [*held, "/".join(path)], readers or bool(READERS.intersection(words))
        if element[3]:
            slots["/".join(path)] = (inside, held, readers)
        for child in element[4]:
            walk(child, (*path, child[0]), inside, held, readers)

    walk(wrapper, (), False, [], False)
    return [(path, *slot) for path, slot in sorted(slots.items())]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, slots``: where the article's texts stand on the pages of each host, as JSON.

    Takes ``host`` and ``html``. Pages with the same tree count once, so a large
    host costs one alignment per different tree. Parts of a host's trees are
    aligned first, then the results.
    """

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(host, json.dumps(page_tree(page))) for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())}
            yield pa.record_batch({"host": pa.array([h for h, _ in found], pa.string()), "wrapper": pa.array([w for _, w in found], pa.string())})

    def align(frame: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in sorted(frame["wrapper"]):
            wrapper = json.loads(text) if wrapper is None else merge(wrapper, json.loads(text))
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(article_slots(json.loads(w))) for w in batch.column("wrapper").to_pylist()]
            yield pa.record_batch({"host": batch.column("host"), "slots": pa.array(found, pa.string())})

    different = pages.select("host", "html").mapInArrow(trees, "host string, wrapper string").distinct()
    parts = different.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)).alias("salt")).applyInPandas(align, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(align, "host string, wrapper string").mapInArrow(slots, "host string, slots string")


def read_article(page: str | None, slots: dict[str, tuple[bool, list[str], bool]]) -> str:
    """The page's article: its blocks in the wrapper's slots, one per line.

    Slots in an element marked as the article come first; a page without text
    there, such as one with an older template, is read from the others. Parts that look as if
    they stood beside the article are left out, unless most of the page's text is in them.
    """
    found = [(*slots[path], text) for path, text in (("/".join(path), text) for path, text in blocks(page) if text) if path in slots]
    total, sizes = 0, dict.fromkeys((part for _, held, _, _ in found for part in held), 0)
    for _, held, readers, text in found:
        total += 0 if readers else len(text)
        for part in held:
            sizes[part] += 0 if readers else len(text)

    def article(allowed) -> list[str]:
        kept = [(inside, text) for inside, held, readers, text in found if allowed(held, readers)]
        return [text for inside, text in kept if inside] or [text for _, text in kept]

    return "\n".join(article(lambda held, readers: not readers and all(2 * sizes[part] > total for part in held)) or article(lambda held, readers: not readers))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Takes ``page_id``, ``url`` and ``html``. Character references are decoded and
    white space in a block becomes one space. A null or empty page has an empty
    text. Pages without a URL share one wrapper. Repeated pages stay.
    """
    space = Workspace(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = space.save(infer_wrappers(rows), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str | None, dict] = {}
            texts = []
            for page, slots in zip(batch.column("html").to_pylist(), batch.column("slots").to_pylist()):
                if slots not in known:
                    known[slots] = {path: tuple(slot) for path, *slot in json.loads(slots or "[]")}
                texts.append(read_article(page, known[slots]))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return rows.join(wrappers, "host", "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "slots").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
