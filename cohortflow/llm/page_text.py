"""The main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass decides the clear ones by stop-word density,
length and link density, and by the container they stand in: menus, page headers, footers,
sidebars, forms, adverts, notices and reader comments are never main text. A class name such as
``content-sidebar-wrap`` may also name the layout around everything, so an ``article`` or ``main``
element in such a wrapper, or text deeper in it that is clear by itself, counts. Blocks that are too
short to tell then take the label of the nearest decided block. An ``article`` or ``main`` element
speaks for the text in it, unless only text elsewhere is clear by itself: then it is a card beside
the story. Neighbours count within one
``article`` or ``main`` element, if the page has any, so a short article isn't judged by the
menu before it.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import STOP_WORDS, map_arrow, table, text_slices

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|<(?P<close2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)

# Text of these runs to their end tag, or to the end of the page without one.
_RAW = frozenset("script style title textarea iframe".split())
# Elements left out with all they hold, if they are closed.
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE)
         for tag in (*_RAW, "noscript", "template", "select", "object", "svg", "button")}
# An unquoted value at the end of a tag: a slash there is part of it.
_UNQUOTED_END = re.compile(r"""=\s*[^\s"'=]+\Z""")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom mfenced menclose msub msup "
    "msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd maction semantics annotation "
    "annotation-xml".split())
_UNNESTED = INLINE | frozenset(
    "p li dt dd tr td th thead tbody tfoot caption option hr input meta link base area col embed param source track "
    "html body h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset head".split())
_MAIN = frozenset(("article", "main"))
# Words in a class, id or role that name a part of the page beside its main text.
_NAME = r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:%s)(?![a-z])"""
_ASIDE = re.compile(
    _NAME % r"ads?|advert\w*|comments?|complementary|consent|contentinfo|cookies?|disqus|gdpr|modal|newsletter|notices?|"
    r"popup|promo|related|sponsor\w*|subscribe", re.IGNORECASE)
# Words that layouts also use for what stands around such a part and the main text.
_AROUND = re.compile(
    _NAME % "banner|breadcrumbs?|footer|masthead|menu|nav|navbar|navigation|share|sharing|sidebar|social|toolbar|widget",
    re.IGNORECASE)
_STOPS = frozenset(" ".join(STOP_WORDS.values()).split())

SHORT = 70
LONG = 200
STOP_HIGH = 0.32
STOP_LOW = 0.30
MAX_LINKS = 0.2


# How surely an element is beside the main text: by a word of layouts, by another word, by its tag.
LAYOUT, NAMED, TAGGED = 1, 2, 3


class Block(NamedTuple):
    """``main``: the number of the article or main element it stands in, 0 outside of any.
    ``wrapper``: the number of the layout wrapper around it, 0 outside of any."""

    text: str
    linked: int
    main: int
    aside: bool
    wrapper: int = 0


def _beside(tag: str, attributes: str, in_main: bool) -> int:
    if tag in _BOILERPLATE or tag == "header" and not in_main:
        return TAGGED
    return NAMED if _ASIDE.search(attributes) else LAYOUT if _AROUND.search(attributes) else 0


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order, white space and character references resolved."""
    out: list[Block] = []
    text: list[str] = []
    linked, links, mains, wrappers, at = 0, 0, 0, 0, 0
    # Of each open element: how surely it and all around it, and it alone, are beside the main
    # text, then its article or main element and its layout wrapper.
    stack: list[tuple[str, int, int, int, int]] = [("", 0, 0, 0, 0)]

    def flush():
        nonlocal linked
        body = " ".join("".join(text).split())
        if body:
            _, aside, own, main, wrapper = stack[-1]
            out.append(Block(body, linked, main, aside > LAYOUT or own > 0, wrapper if aside == LAYOUT else 0))
        text.clear()
        linked = 0

    def add(part):
        nonlocal linked
        if part:
            part = html.unescape(part) if "&" in part else part
            text.append(part)
            if links:
                linked += len(part)

    unclosed: set[str] = set()
    while m := _MARKUP.search(page, at):
        add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        closing = bool(m["close"] or m["close2"])
        attributes = (m["attributes"] if m["tag"] else m["attributes2"]) or ""
        empty = attributes.endswith("/") and not _UNQUOTED_END.search(attributes)
        if tag in _ENDS:
            if not closing and not empty and tag not in unclosed:
                if end := _ENDS[tag].search(page, at):
                    at = end.end()
                elif tag in _RAW:
                    at = len(page)
                else:
                    unclosed.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        links = 0
        if closing:
            if any(name == tag for name, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _UNNESTED and not empty:
            _, aside, _, main, wrapper = stack[-1]
            own = _beside(tag, attributes, main > 0)
            if tag in _MAIN and (not aside or not main and (
                    aside == LAYOUT and not own or tag == "main" and aside < TAGGED)):
                mains += not main
                stack.append((tag, 0, 0, main or mains, 0))
            else:
                if own == LAYOUT and not aside:
                    wrappers += 1
                    wrapper = wrappers
                stack.append((tag, max(aside, own), own, main, wrapper))
    add(page[at:])
    flush()
    return out


def _stop_share(words: list[str]) -> float:
    return sum(w in _STOPS for w in words) / max(len(words), 1)


def decide(block: Block, trusted: bool, known: bool = True) -> bool | None:
    """Whether a block is main text, None if it is too short to tell. ``trusted``: whether the
    element it stands in speaks for it. ``known``: whether any block of the page reads like a
    language with a list of stop words; if none does, length and links decide alone."""
    if block.aside:
        return False
    # Letters outside ASCII say more: a Chinese sentence has few.
    size = len(block.text) if known else len(block.text.encode())
    if block.linked > MAX_LINKS * size:
        return None if trusted else False
    if size < SHORT:
        return None
    if trusted:
        return True
    if not known:
        return True if size > LONG // 2 else None
    stops = _stop_share(block.text.lower().split())
    if stops >= STOP_HIGH:
        return True if size > LONG else None
    return None if stops >= STOP_LOW else False


def main_text(page: str) -> str:
    """The main text of a page, its blocks parted by an empty line."""
    found = blocks(page)
    known = any(len(b.text) >= SHORT and not b.aside and _stop_share(b.text.lower().split()) >= STOP_LOW for b in found)
    labels = [decide(b, False, known) for b in found]
    clear = {b.main for b, label in zip(found, labels) if label}
    trusted = [b.main > 0 and not b.wrapper and (b.main in clear or 0 not in clear) for b in found]
    labels = [decide(b, True, known) if trust else label for b, trust, label in zip(found, trusted, labels)]
    near: list[tuple[int, bool] | None] = [None] * len(found)
    # The nearest decided block on either side; one before wins over one as near after.
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last = None
        for i in order:
            if last is not None and (found[last].main, found[last].wrapper) != (found[i].main, found[i].wrapper):
                last = None
            if labels[i] is not None and not (found[i].aside and found[i].main):
                last = i
            elif last is not None and (near[i] is None or abs(last - i) < near[i][0]):
                near[i] = (abs(last - i), labels[last])
    kept = []
    for block, label, neighbour, trust in zip(found, labels, near, trusted):
        if label is None:
            label = neighbour[1] if neighbour else trust
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the page in column ``source``.

    All rows and the other columns stay; ``source`` goes, and a ``text`` among them is replaced.
    A null or empty page has an empty text.
    """
    kept = [c for c in pages.columns if c not in (source, "text")]
    rows = pages.select(*kept, F.col(source).alias("_page"))

    def run(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "_page"):
                found = [main_text(t.decode("utf-8", "replace")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(found, pa.string())], names=[*part.schema.names[:-1], "text"])

    return map_arrow(rows, run, T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract(table(spark, root, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
