"""Main text of web pages by wrapper inference.

Pages of a host come from few templates.  A wrapper describes them as a regular
expression without unions: a list of tokens, each a block element or a text, that
may be optional (?) or repeated (+).  It starts as the token stream of one page.
Every further page is aligned with it.  Where texts differ, the text becomes a slot;
tokens that only one side has become optional; runs of equal shape become repeated
groups.  Wrappers align with each other in the same way, so each task forms its own
for its pages and those are merged in rounds, however many pages a host has.

A page carries its content inside the article or main element where it has one, else
in the slots of the wrapper that change from page to page.  A page that has none of
them, the only one of its template, carries it in the texts that not all pages have.
Navigation, forms, adverts, notices and comments never count.
"""

from __future__ import annotations

import difflib
import html
import json
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.host_trust import LOWER, UPPER, url_part
from galeframe.llm.storage import stored
from galeframe.llm.words import small_batches

MERGE_AT_ONCE = 64
LONGEST_REPEAT = 8

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)", re.S)
MARK = re.compile("[>\"']")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements inside a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements that have no end tag, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
RAW = frozenset("script style textarea title xmp".split())
# Elements and words of class, id or role that mark what is not part of the article.
ASIDE = frozenset(
    "nav header footer aside form script style noscript template iframe object button select textarea svg menu dialog head title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent notice menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer masthead comment comments disqus respond share social related newsletter subscribe popup modal".split())
# Parts of a class name that tell how the page is laid out or what state it is in, as in no-sidebar.
STATE_WORDS = frozenset("no not has have with without open closed enabled disabled".split())
# How surely an element is side matter: by a part of a class name, a whole class name, or the element itself.
PART, WHOLE, ELEMENT = 1, 2, 3
# Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class TagEnds:
    """Finds where tags of a page end, past quoted attributes of any length.

    What a search passed is kept, so that many tags without an end take linear time.
    """

    def __init__(self, page: str) -> None:
        self.page = page
        self.gap = (0, -1)
        self.endless: set[int] = set()

    def _mark(self, at: int) -> int:
        """Next quote or ``>`` from ``at`` on, or the length of the page."""
        if not self.gap[0] <= at <= self.gap[1]:
            found = MARK.search(self.page, at)
            self.gap = at, found.start() if found else len(self.page)
        return self.gap[1]

    def after(self, at: int) -> int:
        """Place after the ``>`` that ends a tag whose attributes start at ``at``; -1 if there is none."""
        passed = []
        while True:
            mark = self._mark(at)
            if mark < len(self.page) and self.page[mark] == ">":
                return mark + 1
            passed.append(mark)
            close = -1 if mark == len(self.page) or mark in self.endless else self.page.find(self.page[mark], mark + 1)
            if close < 0:
                self.endless.update(passed)
                return -1
            at = close + 1


def side_matter(name: str, labels: str, main: bool, around: int) -> int:
    """How surely an element is side matter, 0 if it is not; ``main`` and ``around`` are those of the element around it.

    Class names never mark the page, its main element or its articles, and a part of
    a class name does not mark what has an article inside.  Articles inside another
    one are comments or teasers if their class says so.
    """
    if name in ASIDE:
        return ELEMENT
    if name in ("html", "body"):
        return around
    if name in ("main", "article") and not main:
        return around if around > (WHOLE if name == "main" else PART) else 0
    names = labels.split()
    if not ASIDE_WORDS.isdisjoint(names):
        return max(around, WHOLE)
    parts = [set(re.split("[_-]+", x)) for x in names]
    return max(around, PART if any(x & ASIDE_WORDS and not x & STATE_WORDS for x in parts) else 0)


def blocks_of(page: str) -> list[tuple[str, str]]:
    """Tokens of a page outside its side matter, in order: (shape, text).

    The shape of an element is its name, that of a text starts with ``*`` inside
    an article or main element, else with ``#``, followed by a digest of the
    elements around it.  White space in a text is one space.
    """
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            _, path, main, aside = stack[-1]
            if text and not aside:
                out.append((f"{'*' if main else '#'}{path:x}", text))

    at, ends = 0, TagEnds(page)
    while at < len(page):
        m = TAG.search(page, at)
        if not m:
            parts.append(page[at:])
            break
        end = ends.after(m.end()) if m[2] else m.end()
        if end < 0:
            parts.append(page[at:m.end()])
            at = m.end()
            continue
        parts.append(page[at:m.start()])
        at = end
        if not m[2]:
            continue
        name = m[2].lower()
        if name == "br":
            parts.append(" ")
        if name in INLINE or name == "br":
            continue
        flush()
        if m[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        if name in VOID:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(name, ()):
            stack.pop()
        _, path, main, aside = stack[-1]
        labels = " ".join(x for found in NAMES.findall(page, m.end(), end - 1) for x in found if x).lower()
        aside = side_matter(name, labels, main, aside)
        label = f"{name} {re.sub(r'[0-9]+', '0', labels)}"
        stack.append((name, zlib.crc32(label.encode(), path), main or name in ("article", "main"), aside))
        if not aside:
            out.append((f"<{name}>", ""))
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
    flush()
    return out


def fold(tokens: list[list]) -> list[list]:
    """Make each run of equal shapes one repeated group; texts that differ in it become slots."""
    for width in range(1, LONGEST_REPEAT + 1):
        out: list[list] = []
        for token in tokens:
            out.append(token)
            last, before = out[-width:], out[-2 * width:-width]
            if len(before) == width and all(a[0] == b[0] for a, b in zip(before, last)):
                for a, b in zip(before, last):
                    a[1] = a[1] if a[1] == b[1] else None
                    a[2] = "".join(sorted({*a[2], *b[2], "+"}))
                del out[-width:]
        tokens = out
    return tokens


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """Merge two token lists: differing texts become slots, tokens of one side optional.  A slot has no text."""
    a, b = [x[0] for x in wrapper], [x[0] for x in other]
    out = []
    steps = [("equal", 0, len(a), 0, len(b))] if a == b else difflib.SequenceMatcher(None, a, b, False).get_opcodes()
    for step, a1, a2, b1, b2 in steps:
        if step == "equal":
            out += [[x[0], x[1] if x[1] == y[1] else None, "".join(sorted({*x[2], *y[2]}))]
                    for x, y in zip(wrapper[a1:a2], other[b1:b2])]
        else:
            out += [[shape, text, "".join(sorted({*flags, "?"}))] for shape, text, flags in wrapper[a1:a2] + other[b1:b2]]
    return fold(out)


def page_wrapper(page: str) -> list[list]:
    return fold([[shape, zlib.crc32(text.encode()), ""] for shape, text in blocks_of(page)])


def content_slots(wrapper: list[list]) -> list[str]:
    """Shapes of the texts that belong to the main text of a page without article or main element."""
    texts = [x for x in wrapper if x[0][0] == "#"]
    return sorted({x[0] for x in texts if x[1] is None} or {x[0] for x in texts})


def page_text(blocks: list[tuple[str, str]], slots: set[str], optional: set[str]) -> str:
    """Main text of a page from its tokens, the content slots of its host and the texts that not all pages have."""
    texts = [x for x in blocks if x[0][0] in "*#"]
    own = ([text for shape, text in texts if shape[0] == "*"] or [text for shape, text in texts if shape in slots]
           or [text for shape, text in texts if shape in optional])
    return "\n\n".join(own)


def _task_wrappers(batches):
    found: dict[str, list] = {}

    def rows():
        out = pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(x) for x in found.values()], pa.string())], ["host", "wrapper"])
        found.clear()
        return out

    for batch in small_batches(batches, "html"):
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            own = page_wrapper(page or "")
            found[host] = align(found[host], own) if host in found else own
        if len(found) > 10_000:
            yield rows()
    yield rows()


def _merge(table: pa.Table) -> pa.Table:
    merged = None
    for text in sorted(table["wrapper"].to_pylist()):
        merged = align(merged, json.loads(text)) if merged is not None else json.loads(text)
    return pa.table({"host": table["host"].slice(0, 1), "wrapper": pa.array([json.dumps(merged)])})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (host, html), as JSON: a list of [shape, text digest or null, flags]."""
    wrappers = stored(pages.select("host", "html").mapInArrow(_task_wrappers, "host string, wrapper string"), "wrappers")
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        buckets = -(-most // MERGE_AT_ONCE)
        wrappers = stored(wrappers.withColumn("bucket", F.pmod(F.xxhash64("wrapper"), F.lit(buckets))).groupBy(
            "host", "bucket").applyInArrow(_merge, "host string, wrapper string"), "wrappers")
    return wrappers


def _extract(batches):
    for batch in small_batches(batches, "html"):
        texts, known = [], {}
        for page, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist()):
            slots = known.get(wrapper)
            if slots is None:
                tokens = json.loads(wrapper)
                slots = known[wrapper] = set(content_slots(tokens)), {shape for shape, _, flags in tokens if "?" in flags}
            texts.append(page_text(blocks_of(page or ""), *slots))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (code points).  Blocks follow the page
    and are two line ends apart.  Pages without main text, null html too, have an
    empty one; pages without a host are taken as one host.  Other columns are not read.
    """
    rows = pages.select("page_id", "url", "html", F.translate(url_part(F.col("url"), 1), UPPER, LOWER).alias("host"))
    return rows.join(infer_wrappers(rows), "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
