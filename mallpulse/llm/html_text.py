"""The main text of web pages by tree scoring.

Every block of text earns points for its length and its commas and passes them on to the elements around it,
fewer with each step up. An element loses the share of its points that links make up of its text. The element
with most points, or the article around it, is the main container; it is kept together with those of its siblings
that look like text, however short they are.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 5  # ancestors that a block passes points to
SIBLING_SHARE = 0.2  # of the container's points, which a sibling needs to be kept
LINK_SHARE = 0.33  # of a sibling's text, above which it is a list of links

_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_QUOTE_OR_END = re.compile(r"""=\s*(["'])|>""")
_RAW = frozenset("script style noscript template iframe svg textarea title select object".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                     "span strike strong sub sup time tt u var").split())
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split())
_CLOSES = {"li": ("li", ("ul", "ol")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
           "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
_ASIDE = frozenset("nav footer aside form button dialog menu head".split())
_SAFE = frozenset("html body article main".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscri\w+|sidebar|comments?|disqus|respond|replies|related|recommend\w*|shar(?:e|ing)|social|breadcrumbs?|menu|nav|navbar|navigation|"
    r"pagination|pager|footer|masthead|login|signup|search|hidden)(?:$|[\s_])", re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""", re.I)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _is_aside(tag: str, attributes: str, top: bool) -> bool:
    """Whether an element holds something other than the page's main text."""
    if tag in _SAFE:
        return False
    if tag in _ASIDE or (tag == "header" and top):
        return True
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id") and _ASIDE_NAMES.search(value) or name == "role" and value.lower() in _ASIDE_ROLES \
                or name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _HIDDEN.search(value):
            return True
    return False


class _Page:
    """Elements in page order (parents before children) and the blocks of text between block-level marks."""

    def __init__(self, source: str):
        self.tag, self.parent, self.aside = ["#root"], [-1], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.stack, self.text, self.links, self.in_link = [0], [], 0, 0
        at = 0
        while True:
            mark = source.find("<", at)
            name = _NAME.match(source, mark + 1) if mark >= 0 else None
            if mark < 0:
                break
            if not name and source[mark + 1: mark + 2] not in ("!", "?", "/"):
                self._say(source[at: mark + 1])
                at = mark + 1
                continue
            end = self._tag_end(source, mark, name)
            if end < 0:
                break
            self._say(source[at:mark])
            at = end
            if name:
                tag = name[2].lower()
                if name[1]:
                    self._close(tag)
                elif tag in _RAW:  # its content is no markup and no text
                    closing = re.compile(rf"</{tag}\s*>", re.I).search(source, end)
                    at = closing.end() if closing else len(source)
                else:
                    self._open(tag, source[name.end(): end - 1])
        self._say(source[at:])
        self._end_block()

    @staticmethod
    def _tag_end(source: str, mark: int, name) -> int:
        """Position after a tag, comment or declaration, or -1 if none follows. A quoted > does not end a tag."""
        if source.startswith("<!--", mark):
            return source.find("-->", mark + 4) + 3 if source.find("-->", mark + 4) >= 0 else len(source)
        first = source.find(">", mark)
        end = name.end() if name and not name[1] else -1
        while first >= 0 and end >= 0:
            found = _QUOTE_OR_END.search(source, end)
            if not found:
                break  # a quote that swallows the rest of the page is not taken for one
            if not found[1]:
                return found.end()
            closed = source.find(found[1], found.end())
            end = closed + 1 if closed >= 0 else found.end()
        return first + 1 if first >= 0 else -1

    def _say(self, text: str):
        if text:
            self.text.append(text)
            if self.in_link:
                self.links += len(text)

    def _end_block(self):
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                self.blocks.append((self.stack[-1], text, min(self.links, len(text))))
            self.text, self.links = [], 0

    def _open(self, tag: str, attributes: str):
        if tag == "br":
            self._say(" ")
        if tag in _INLINE and not (attributes and _is_aside(tag, attributes, False)):
            self.in_link += tag == "a"
            return
        if tag in _VOID:
            if tag == "hr":
                self._end_block()
            return
        self._end_block()
        if tag not in _INLINE:
            self.in_link = 0
        if self.tag[self.stack[-1]] == "p" and tag not in _INLINE:
            self.stack.pop()
        ends, within = _CLOSES.get(tag, ("", ()))
        for depth in range(len(self.stack) - 1, 0, -1) if ends else ():
            name = self.tag[self.stack[depth]]
            if name in ends.split():
                del self.stack[depth:]
                break
            if name in within:
                break
        above = self.stack[-1]
        self.tag.append(tag)
        self.parent.append(above)
        self.aside.append(self.aside[above] or _is_aside(tag, attributes, self.tag[above] in ("#root", "html", "body")))
        self.stack.append(len(self.tag) - 1)

    def _close(self, tag: str):
        if tag == "a":
            self.in_link = max(0, self.in_link - 1)
        if tag in _VOID:
            return
        if tag in _INLINE and self.tag[self.stack[-1]] != tag:
            return
        self._end_block()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tag[self.stack[depth]] == tag:
                del self.stack[depth:]
                break


def main_text(source: str) -> str:
    """The blocks of the main text, one to a line; empty if the page has none."""
    page = _Page(source)
    n = len(page.tag)
    points, chars, links = [0.0] * n, [0] * n, [0] * n
    blocks = [b for b in page.blocks if not page.aside[b[0]]]
    for element, text, linked in blocks:
        chars[element] += len(text)
        links[element] += linked
        worth = 1 + text.count(",") + text.count("，") + text.count("、") + len(text) / 100
        above = page.parent[element] if page.tag[element] in _PARAGRAPH else element
        for step in range(REACH):
            if above < 0:
                break
            points[above] += worth / (1, 2, 6, 9, 12)[step]
            above = page.parent[above]
    for k in range(n - 1, 0, -1):
        chars[page.parent[k]] += chars[k]
        links[page.parent[k]] += links[k]
    density = [links[k] / chars[k] if chars[k] else 0.0 for k in range(n)]
    points = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=points.__getitem__)
    most = points[best]
    above = best
    while above > 0:  # one long section does not stand for its article
        above = page.parent[above]
        if page.tag[above] == "article":
            best = above
    prose = [False] * n  # elements that hold a paragraph that is not mostly links
    for element, text, linked in blocks:
        if page.tag[element] in _PARAGRAPH and linked <= LINK_SHARE * len(text):
            while element >= 0 and not prose[element]:
                prose[element] = True
                element = page.parent[element]
    kept = [False] * n
    for k in range(n):
        above = page.parent[k]
        sibling = k and above == page.parent[best] and density[k] <= LINK_SHARE and (
            points[k] >= SIBLING_SHARE * most or prose[k] or page.tag[k] in _PARAGRAPH or page.tag[k] == "header")
        kept[k] = k == best or (k > 0 and kept[above]) or bool(sibling)
    return "\n".join(text for element, text, _ in blocks if kept[element])


def extracted_text(source: str = "html") -> Column:
    """Main text of a column of HTML pages; empty for NULL and for pages without text."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())
    return F.arrow_udf(extract, "string").asNondeterministic()(F.col(source))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page. Columns: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", extracted_text().alias("text")).withColumn("n_chars", F.length("text").cast("long"))
