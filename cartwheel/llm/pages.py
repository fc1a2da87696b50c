"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import text_blocks

#: Elements that never hold article text, and those whose tags start a new line of text.
HIDDEN = "script style noscript template head svg iframe object select textarea button".split()
ASIDE = "nav header footer aside form menu dialog".split()
HEADINGS = "h1 h2 h3 h4 h5 h6".split()
BLOCKS = set("""address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that end where another of their kind begins, since their end tags may be left out.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
#: Elements that can hold an article as a whole.
HOLDERS = ("", "body", "div", "td", "main", "article")
#: Words in a class, id or role that mark what stands beside an article. Of ``has-sidebar`` and the like none counts.
BESIDE = re.compile(
    r"(?i)(?<![^\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header"
    r"|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|respond|share|sharing|sidebar|social|sponsor(?:ed)?"
    r"|subscribe|toolbar|widget|complementary|contentinfo|search)(?![^\s_-])")
#: Those of them that name parts of an article too, once inside it.
OWN = re.compile(r"(?i)^(?:header|notice|search)$")
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMED = re.compile(r"(?i)(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
RAW_END = {name: re.compile(rf"(?i)</{name}\b[^>]*>") for name in HIDDEN}


class Element(NamedTuple):
    """An open element: its tag, the place of the one around it, and what marks it as beside the article."""

    name: str
    parent: int
    #: Marked wherever it stands, and marked unless it is part of an article.
    always: bool = False
    outside: bool = False


def marks(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's tag, class, id or role set it beside the article: anywhere, and outside articles.

    Inside an article ids are link targets named after what the text is about,
    and a header holds the headline.
    """
    if name in HEADINGS or name in ("p", "body", "html", "main", "article") or name not in BLOCKS:
        return False, False
    always, outside = name in ASIDE and name != "header", name in ASIDE
    for kind, *values in NAMED.findall(attributes):
        for word in BESIDE.findall("".join(values)):
            outside = True
            always = always or kind.lower() != "id" and not OWN.match(word)
    return always, outside


def lines(page: str) -> tuple[list[tuple[str, int, int]], list[Element]]:
    """(text, element, linked characters) for each line of text, markup stripped, and the elements.

    A line ends at block tags. ``element`` is the place of the innermost element
    around it in the second list, where each stands behind the one around it.
    """
    out: list[tuple[str, int, int]] = []
    elements = [Element("", -1)]
    text: list[str] = []
    linked = links = at = inner = 0

    def close() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            out.append((line, inner, linked))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) if links else 0

    while (tag := TOKEN.search(page, at)) is not None:
        add(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN and not tag[1]:
            if name == "svg" and tag[3].endswith("/"):
                continue
            end = RAW_END[name].search(page, at)
            if end or name not in ("head", "svg"):
                at = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name in BLOCKS:
            close()
        if name in VOID or name not in BLOCKS or name == "p" or name in HEADINGS:
            continue
        if not tag[1]:
            while elements[inner].name in ENDS.get(name, ()):
                inner = elements[inner].parent
            elements.append(Element(name, inner, *marks(name, tag[3])))
            inner = len(elements) - 1
        else:
            around = inner
            while around and elements[around].name != name:
                around = elements[around].parent
            inner = elements[around].parent if around else inner
    add(page[at:])
    close()
    return out, elements


def layout(own: list[tuple[str, int, int]], elements: list[Element]) -> tuple[list[bool], list[int], int]:
    """Which elements stand beside the article, what holds each, and the element that holds the main text.

    An element is held by the outermost article element around it, else by the
    one that holds the main text, else by none (-1).

    The main text is held by the largest article element or, without one, by the
    smallest element with more than half of the page's unlinked text. Names do
    not set an element aside that encloses it or makes up most of it.
    """
    n = len(elements)
    size, within, full = [0] * n, [0] * n, [False] * n
    for t, e, linked in own:
        size[e] += max(0, len(t) - linked)
    apart, named = [False] * n, [False] * n  # in a menu or the like by tag, or by tag or name
    for i, e in enumerate(elements[1:], 1):
        apart[i] = apart[e.parent] or e.name in ASIDE and e.name != "form"
        named[i] = named[e.parent] or e.outside
    whole = sum(s for s, a in zip(size, apart) if not a)
    for i in range(n - 1, 0, -1):
        size[elements[i].parent] += size[i]
        full[elements[i].parent] |= full[i] or elements[i].name == "article"
    for i, e in enumerate(elements[1:], 1):
        within[i] = within[e.parent] or (i if e.name == "article" or e.name == "main" and not full[i] else 0)
    articles = [i for i in range(n) if within[i] == i and i and size[i] and (not named[i] or 2 * size[i] > whole)]
    if articles:
        heart = max(articles, key=size.__getitem__)
    else:
        heart = max(i for i, e in enumerate(elements) if not i or e.name in HOLDERS and not apart[i] and 2 * size[i] > whole)
    around, i = set(), heart
    while i >= 0:
        around.add(i)
        i = elements[i].parent
    beside, inside = [False] * n, [False] * n
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.parent] or e.parent == heart
        marked = e.always if within[i] else e.outside
        most = inside[i] and 2 * size[i] > size[heart]
        beside[i] = beside[e.parent] or marked and i not in around and not most
    return beside, [w or (heart if x or i == heart else -1) for i, (w, x) in enumerate(zip(within, inside))], heart


def article(page: str, reach: int = 3) -> list[str]:
    """The lines of ``page`` that belong to its main text, in order.

    Text lengths are summed over sliding windows of ``reach`` lines. Text rises
    where a window first has some and dives where a window runs dry; a stretch
    between those two points belongs to the article if it holds a good part of
    the page's text, however short its lines. All of such a stretch is kept, and
    so is all that follows in the element that holds it, links included; article
    elements are kept from their start. If text is too scattered for such a
    stretch, all of it is kept. Lines beside the article count as empty and links
    count against a line, so menus make no stretch.
    """
    own, elements = lines(page)
    aside, holders, heart = layout(own, elements)
    beside = np.array([aside[e] for _, e, _ in own], bool)
    holder = np.array([holders[e] for _, e, _ in own], int)
    size = np.array([max(0, len(t) - 2 * linked) for t, _, linked in own], int) * ~beside
    whole = elements[heart].name in ("article", "main")
    if not size.any() and not whole:
        return []
    surge = min(80, int(size.sum()) // 4)
    ahead = np.convolve(np.append(size, np.zeros(reach - 1, int)), np.ones(reach, int), "valid")
    rises = np.flatnonzero(np.diff((ahead > 0).astype(int), prepend=0) == 1)
    dives = np.append(np.flatnonzero(ahead == 0), len(size))
    keep = np.zeros(len(size), bool)
    for rise in rises:
        dive = dives[np.searchsorted(dives, rise)]
        if size[rise:dive].sum() >= surge:
            first = rise + np.flatnonzero(size[rise:dive])[0]
            keep[rise:dive] = (holder[rise:dive] >= 0) | (np.arange(rise, dive) >= first)
    if not keep.any():
        keep = size > 0
    if whole:
        keep |= holder == heart
    for held in set(holder[keep & ~beside].tolist()) - {-1}:
        mine = holder == held
        if elements[held].name not in ("article", "main"):
            mine[: np.flatnonzero(keep & mine)[0]] = False
        keep |= mine
    return [t for (t, _, _), k in zip(own, keep & ~beside) if k]


def extract_articles(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every page with its main text in ``text`` instead of its markup.

    Character references are decoded, white space inside a line of text becomes
    one space, and lines are joined by an empty line. Pages that are null, empty
    or without article give empty text. Repeated rows are each extracted. Only
    ``id_col``, ``url`` and the markup are read.
    """
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary").alias("text"))

    def extract(batches):
        for part in text_blocks(batches):
            found = ["\n\n".join(article(t.decode("utf-8", "replace"))) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return rows.mapInArrow(extract, "page_id long, url string, text string")
