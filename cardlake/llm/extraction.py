"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines: every border of a block ends one, so nested markup leaves
empty lines. Elements that never hold an article's text go with their content. So do
those whose class, id or role names something else, unless the article lies in them.

Text lengths are then summed over a sliding window of lines. Link text counts nothing,
and where a page has article or main elements, text outside them counts nothing and any text inside
counts as much as a long line. A sum that reaches ``BODY_TEXT`` is a surge. A window without counted
text is a dive, and so is a menu, a notice or other text that counts nothing. The text between
surges and dives is the article, however many bodies it comes in.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.sources.tables import read_table

#: Paragraphs that each have a wrapper of their own are three empty lines apart.
WINDOW_LINES = 4
#: Characters outside links that make a surge.
BODY_TEXT = 80
#: Short lines that say who owns a page, and headings of boxes that lead elsewhere.
NOTICE = re.compile(
    r"(?:copyright\s*)?(?:©|\(c\)\s*\d{4}|(?<=copyright)\s*\d{4}).*|.*\ball rights reserved\W*", re.I
)
PROMPT = re.compile(
    r"(?:share this(?: article| page| post| story)?|read more|read also|see also|related (?:articles|posts|stories)"
    r"|advertisement|leave a comment)\W*", re.I,
)
WORD = re.compile(r"\w+")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

#: Elements whose content is not markup; they end only at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
DROPPED = {
    "nav", "footer", "aside", "button", "select", "dialog", "menu", "template", "svg", "canvas", "object",
    "audio", "video", "map",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a block of text; all others begin and end one.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
SECTIONS = {"article", "main"}
#: Open elements that end where one of these begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "body": {"head"},
}
#: Words in class, id or role that mark an element as something other than the article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
COMMENT_WORDS = {"comment", "comments", "disqus"}
#: Words of elements whose articles are other ones than the page's own.
OTHERS_WORDS = COMMENT_WORDS | {"related"}


class Element(NamedTuple):
    """An open element. ``aside`` and ``section`` number the innermost ones around its text."""

    tag: str
    dropped: bool
    aside: int
    section: int


class Piece(NamedTuple):
    """Text between two tags, or the end of a line if ``text`` is None."""

    text: str | None
    aside: int = 0
    section: int = 0
    link: bool = False


class Line(NamedTuple):
    text: str
    in_section: bool
    #: Letters and digits outside links.
    size: int
    links: int


def _is_dropped(tag: str, given: dict[str, str], in_section: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_section:
        return True
    if tag in ("html", "head", "body", "main"):
        return False
    return (
        "hidden" in given or given.get("aria-hidden") == "true"
        or "display:none" in given.get("style", "").replace(" ", "")
    )


def _aside_words(tag: str, given: dict[str, str]) -> set[str]:
    """What an element's names say it is, if that is not the article."""
    if tag in ("html", "head", "body", "main"):
        return set()
    words = set(re.split(r"[^a-z]+", " ".join(given.get(name, "") for name in ("class", "id", "role"))))
    return words & (COMMENT_WORDS if tag == "article" else ASIDE_WORDS) | ({"form"} if tag == "form" else set())


class Page:
    """The text of a page in pieces, with the asides and sections that they lie in.

    Number 0 stands for the page itself, and an element's number is above its parent's.
    """

    def __init__(self, page: str):
        self.pieces: list[Piece] = []
        #: Of each aside: the aside and the section around it, and its words.
        self.asides: list[tuple[int, int, set[str]]] = [(0, 0, set())]
        #: Of each section: the section and the aside around it, and whether it is an aside itself.
        self.sections: list[tuple[int, int, bool]] = [(0, 0, False)]
        self.open = [Element("", False, 0, 0)]
        self.count: Counter[str] = Counter()
        self._read(page)

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.count[tag] -= 1
        return tag

    def _begin(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            at = len(self.open) - 1
            while self.count["p"] and self.open[at].tag in INLINE:
                at -= 1
            if self.open[at].tag == "p":
                while len(self.open) > at:
                    self._pop()
            while self.open[-1].tag in ENDED_BY.get(tag, ()):
                self._pop()
        around = self.open[-1]
        given = {}
        if attributes.strip():
            given = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
        dropped = around.dropped or _is_dropped(tag, given, around.section > 0)
        words = set() if dropped else _aside_words(tag, given)
        if tag in INLINE and dropped == around.dropped and not words:
            return
        aside, section = around.aside, around.section
        if words:
            self.asides.append((aside, section, words))
            aside = len(self.asides) - 1
        if tag in SECTIONS and not dropped:
            self.sections.append((section, aside, bool(words)))
            section = len(self.sections) - 1
        self.open.append(Element(tag, dropped, aside, section))
        self.count[tag] += 1

    def _read(self, page: str) -> None:
        at, link = 0, False
        while at < len(page):
            match = TAG.search(page, at)
            stop = match.start() if match else len(page)
            inside = self.open[-1]
            if stop > at and not inside.dropped:
                self.pieces.append(Piece(page[at:stop], inside.aside, inside.section, link))
            if not match:
                break
            at = match.end()
            tag, closes = (match[2] or "").lower(), bool(match[1])
            if not tag:
                continue
            if tag in RAW and not closes:
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag == "a":
                link = not closes
            if tag == "br" and not inside.dropped:
                self.pieces.append(Piece("\n", inside.aside, inside.section, link))
            elif tag not in INLINE and not inside.dropped:
                self.pieces.append(Piece(None))
            if closes:
                while self.count[tag] and self._pop() != tag:
                    pass
            elif tag not in VOID and not match[3].rstrip().endswith("/"):
                self._begin(tag, match[3])

    def _left_out(self) -> list[bool]:
        """Whether each aside goes: it holds neither the article nor most of the text."""
        in_aside, in_section = [0] * len(self.asides), [0] * len(self.sections)
        for text, aside, section, _ in self.pieces:
            size = len(text.strip()) if text else 0
            in_aside[aside] += size
            in_section[section] += size
        for number in range(len(in_aside) - 1, 0, -1):
            in_aside[self.asides[number][0]] += in_aside[number]
        for number in range(len(in_section) - 1, 0, -1):
            in_section[self.sections[number][0]] += in_section[number]
        own = [n for n, (_, _, is_aside) in enumerate(self.sections) if n and in_section[n] and not is_aside]
        largest = max(own, key=lambda n: in_section[n], default=0)
        holds, holds_largest = [False] * len(self.asides), [False] * len(self.asides)
        for number in own:
            holds[self.sections[number][1]] = True
        if largest:
            holds_largest[self.sections[largest][1]] = True
        left_out = [False] * len(self.asides)
        for number in range(len(self.asides) - 1, 0, -1):
            around, section, words = self.asides[number]
            others = bool(words & OTHERS_WORDS)
            rest = in_section[section] - in_aside[number]
            most = rest < (min(BODY_TEXT, in_aside[number]) if others else in_aside[number])
            left_out[number] = not (most or holds_largest[number] or holds[number] and not others)
            holds[around] |= holds[number] and not left_out[number]
            holds_largest[around] |= holds_largest[number]
        for number in range(1, len(self.asides)):
            left_out[number] |= left_out[self.asides[number][0]]
        return left_out

    def lines(self) -> list[Line]:
        """Lines in page order, empty ones included."""
        left_out = self._left_out()
        lines: list[Line] = []
        parts: list[str] = []
        plain: list[str] = []
        in_section, links = False, 0
        for text, aside, section, link in [*self.pieces, Piece(None)]:
            if text is None:
                joined = " ".join(html.unescape("".join(parts)).split())
                size = sum(map(len, WORD.findall(html.unescape("".join(plain))))) if links else len(joined)
                lines.append(Line(joined, in_section, size, links))
                parts.clear()
                plain.clear()
                in_section, links = False, 0
            elif not left_out[aside]:
                parts.append(text)
                in_section |= section > 0
                if link:
                    links += 1
                else:
                    plain.append(text)
        return lines


def _counted(lines: list[Line]) -> list[int | None]:
    """What each line adds to the window, or None for text that ends a body."""
    has_sections = any(line.in_section and line.text for line in lines)
    counted: list[int | None] = []
    prompted = False
    for line in lines:
        prompted = bool(line.text and PROMPT.fullmatch(line.text)) or prompted and not line.size
        if not line.text:
            counted.append(0)
        elif prompted or has_sections and not line.in_section:
            counted.append(None)
        elif has_sections:
            counted.append(max(line.size, BODY_TEXT))
        elif not line.size or len(line.text) < BODY_TEXT and NOTICE.fullmatch(line.text):
            counted.append(None)
        else:
            counted.append(line.size)
    filled = [at for at, line in enumerate(lines) if line.text]
    for before, at, after in zip(filled, filled[1:], filled[2:]):
        if lines[at].links == 1 and not lines[at].size and counted[at] is None and counted[before] and counted[after]:
            counted[at] = 0 if PROMPT.fullmatch(lines[at].text) else 1  # one link between paragraphs is no menu
    return counted


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty without any text.

    A page too short for a surge keeps all text but menus and notices.
    """
    lines = Page(page or "").lines()
    counted = _counted(lines)
    article: list[int] = []
    body: list[int] = []
    surged = False
    for at, count in enumerate([*counted, None]):
        if count:
            body.append(at)
        window = [counted[n] for n in range(max(body[0], at - WINDOW_LINES + 1), at + 1)] if body and count is not None else []
        surged |= sum(window) >= BODY_TEXT
        if not any(window):
            article += body if surged else []
            body, surged = [], False
    if not article:
        article = [at for at, count in enumerate(counted) if count]
    return "\n\n".join(lines[at].text for at in article)


@F.pandas_udf(T.StringType())
def _main_texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in parts:
        yield pages.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add text and n_chars (its code points) to every row; NULL pages have no text.
    Existing columns of these names are replaced, all others pass through."""
    return pages.withColumn("text", _main_texts(F.col(html_col))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
