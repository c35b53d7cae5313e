"""Main text of web pages by line-block distribution.

The markup is stripped into lines, one per block. Each line weighs as many characters as it has
outside links; menus, footers, forms, notices, adverts, comments and the like weigh nothing.
Sums of the weights over a sliding window of lines surge where the article begins and dive
where it ends; the text between the two points is kept. Short lines do not end an article inside its
own container, and pieces of one container belong together, whatever stands between them.

Two kinds of markup only give hints. Where a page marks its article, lines outside the mark weigh nothing. A part that is named like an aside but holds most
of the page's text is no aside; comments always are.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.tables import table

WINDOW = 3
SURGE = 80

# Elements whose content is never shown as text, or never belongs to an article.
OPAQUE = "script style noscript template svg math iframe object canvas video audio textarea select title".split()
ASIDE = "nav aside footer form button dialog menu".split()
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
PARTS = set("div section ul ol dl table form header footer nav aside main article".split())

COMMENTS = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|respond)(?![a-z])")
# Words in class, id or role that name a part of the page outside the article.
NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|newsletter|subscri\w*|signup|sidebar\w*|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|contentinfo|complementary|comments?|commentlist|disqus|respond|shar(?:e|ing)|social|related|recommend\w*|popup|modal|overlay|"
    r"notice|alert|widget|toolbar|pagination|pager|login|search)(?![a-z])"
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/>]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<opaque>" + "|".join(OPAQUE) + r""")\b[^>]*>.*?(?:</(?P=opaque)\s*>|(?=<body\b)|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*>""",
    re.I | re.S,
)


class Line(NamedTuple):
    text: str
    weight: int
    #: Number of the innermost part around the line, or of the outermost marked article.
    part: int
    marked: bool
    #: Number of the innermost aside around the line; 0 outside all asides.
    aside: int


def _aside(tag: str, rest: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is an aside, and whether it is one however much text it holds."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True, tag != "form"
    if not rest:
        return False, False
    names = " ".join(ATTRIBUTE.findall(rest)).lower()
    if tag not in ("body", "html") and COMMENTS.search(names) or HIDDEN.search(rest):
        return True, True
    return tag not in ("body", "html", "article", "main") and NAMES.search(names) is not None, False


def page_lines(html: str) -> tuple[list[Line], list[int], list[tuple[int, bool]]]:
    """The lines of a page; the last part inside each part; and of each aside the one around it and
    whether it always is one. Parts and asides are numbered as they open, so what is kept grows with the page."""
    lines: list[Line] = []
    last, asides = [-1], [(0, False)]
    part = aside = mark = linked = 0
    pieces: list[str] = []
    #: Open elements, each with the part, aside and mark around it.
    opened: list[tuple[str, int, int, int]] = []
    depth: dict[str, int] = {}

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            lines.append(Line(text, len(text) if mark else max(0, len(text) - linked), mark or part, mark > 0, aside))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            pieces.append(text)
            if depth.get("a"):
                linked += len(text)

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        found = (False, False)
        opens = not m["end"] and tag not in VOID and not m["rest"].endswith("/")
        if opens:
            found = _aside(tag, m["rest"], mark > 0)
        if tag not in INLINE or found[0] or (m["end"] and opened and opened[-1][0] == tag and opened[-1][2] != aside):
            end_line()
        if opens:
            opened.append((tag, part, aside, mark))
            depth[tag] = depth.get(tag, 0) + 1
            if tag in PARTS:
                last.append(-1)
                part = len(last) - 1
                if tag in ("article", "main") and not mark:
                    mark = part
            if found[0]:
                asides.append((aside, found[1]))
                aside = len(asides) - 1
        elif m["end"] and depth.get(tag):
            name = ""
            while name != tag:
                name, before, aside, mark = opened.pop()
                depth[name] -= 1
                if before != part:
                    last[part] = len(last) - 1
                part = before
    add(html[at:])
    end_line()
    return lines, [len(last) - 1 if x < 0 else x for x in last], asides


def _article_lines(html: str) -> tuple[list[Line], list[int]]:
    """The lines outside asides, weighed, and the last part inside each part."""
    lines, last, asides = page_lines(html)
    held = [0] * len(asides)
    for line in lines:
        held[line.aside] += line.weight
    for number in range(len(asides) - 1, 0, -1):
        held[asides[number][0]] += held[number]
    apart = [False]
    for number, (around, always) in enumerate(asides[1:], 1):
        apart.append(apart[around] or always or 2 * held[number] <= held[0])
    lines = [line for line in lines if not apart[line.aside]]
    if any(line.marked for line in lines):
        lines = [line if line.marked else line._replace(weight=0) for line in lines]
    return lines, last


def main_text(html: str | None) -> str:
    """The article's blocks joined by one space; empty for a page without text or a null."""
    lines, last = _article_lines(html or "")
    weights = [line.weight for line in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    if not sums or not max(sums):
        return ""
    surge = min(SURGE, max(sums))
    dive = (surge + 1) // 2
    within = lambda i, parts: any(part <= lines[i].part <= last[part] for part in parts)
    # Each piece: its lines, and the parts of the page that hold its heavy lines.
    pieces: list[tuple[list[int], set[int]]] = []
    i = 0
    while i < len(sums):
        if sums[i] < surge:
            i += 1
            continue
        start, parts = i, {lines[max(range(i, min(i + WINDOW, len(sums))), key=weights.__getitem__)].part}
        while i < len(sums) and (sums[i] >= dive or (weights[i] and within(i, parts))):
            if weights[i] >= dive and not within(i, parts):
                parts.add(lines[i].part)
            i += 1
        while not weights[start] or not within(start, parts):
            start += 1
        after = pieces[-1][0][-1] if pieces else -1
        # A title or another short line that begins the article's own part stays with it.
        while start - 1 > after and weights[start - 1] and lines[start].part and lines[start - 1].part == lines[start].part:
            start -= 1
        if pieces and pieces[-1][1] & parts:
            between = [k for k in range(after + 1, start) if weights[k] and within(k, parts)]
            pieces[-1] = (pieces[-1][0] + between + list(range(start, i)), pieces[-1][1] | parts)
        else:
            pieces.append((list(range(start, i)), parts))
    best = max(pieces, key=lambda piece: sum(weights[k] for k in piece[0]))[0]
    return " ".join(lines[k].text for k in best if weights[k] or not lines[best[0]].marked)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The rows of ``pages`` with ``html`` replaced by text and n_chars (its code points).

    A null or empty page gives an empty text. Rows are independent, so repeated rows and null or
    repeated keys pass through.
    """

    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    rest = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*rest, F.pandas_udf(texts, "string")(html).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
