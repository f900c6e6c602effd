"""The main text of web pages, found by scoring the elements that hold their paragraphs.

Each paragraph gives points for its length and commas to the elements around it, fewer the further
out they are, and fewer the more of it is link text. The element with the most points is the article,
or if it lies inside an article or main element, all of that. Siblings that score well too belong to it,
and so do headings, paragraphs and sections beside it that are text of their own rather than links.
Page furniture is known by its tags and class names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.llm.columns import text_or_empty
from dutyflow.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
BREAKS = frozenset("br hr".split())
FURNITURE = frozenset(
    "applet aside audio button canvas datalist dialog embed footer head iframe input menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# All else ends an open head, whose own end may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A new element of these kinds ends an open one of the same group, up to the element that holds them.
ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_NAMES = (
    "ads?|advert[a-z]*|sponsor[a-z]*|banner|promo[a-z]*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    "comments?|commentlist|disqus|replies|respond|sidebar|side-bar|widgets?|related|recommend[a-z]*|more-?stories|"
    "nav[a-z]*|menu[a-z]*|breadcrumbs?|pagination|pager|toolbar|masthead|footer|site-?header|share|sharing|social|"
    "newsletter|subscri[a-z]*|sign-?up|login|search-?form|skip-?link|hidden"
)
# A whole class name or id: what the element is, perhaps with its place before and its part or number behind.
# Names such as no-sidebar or overflow-hidden say something else.
FURNITURE_NAME = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|post|entry|article|blog|user|js|wp)[_-]+)*"
    rf"(?:{_NAMES})(?:[_-]+(?:{_NAMES}|[0-9]+|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|"
    r"lists?|main|articles|posts|primary|right|secondary|section|slot|stories|text|title|top|bottom|unit|wrap|wrapper))*",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"comment|disqus|replies|respond", re.IGNORECASE)  # can be longer than the article
MOST_PAGE_TEXT = 0.75  # an element with more of the paragraph text is no furniture, whatever its name
ARTICLE_POINTS = {"article": 25.0, "main": 10.0}
MOST_LINK_TEXT = 0.5
SIBLING_SHARE = 0.2
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PASSAGES = frozenset("p section blockquote pre".split())
PASSAGE_CHARS = 80  # a shorter passage beside the article belongs to it only if it ends a sentence
MOST_PASSAGE_LINKS = 0.25
SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)\]]*$")
SPACES = re.compile(r"\s+")


class PageReader(HTMLParser):
    """Reads a page into its elements and text blocks. Elements are numbered in page order, so a
    parent always comes before its children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.furniture = ["#page"], [0], [False]
        self.named = [""]  # the class name or id that calls the element furniture
        self.open = [0]
        self.blocks: list[tuple[str, int, int]] = []  # text, characters in links, element
        self.parts: list[str] = []
        self.in_link, self.link_chars = False, 0

    def _end_block(self) -> None:
        if self.parts:
            text = SPACES.sub(" ", "".join(self.parts)).strip()
            if text and not self.furniture[self.open[-1]]:
                self.blocks.append((text, self.link_chars, self.open[-1]))
            self.parts = []
        self.in_link, self.link_chars = False, 0

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag in BREAKS:
                self._end_block()
        elif tag in BLOCKS or tag in FURNITURE:
            if tag in BLOCKS:
                self._end_block()
                if self.tags[self.open[-1]] == "p":
                    self.open.pop()
                if tag in ENDED_BY_NEXT:
                    self._end_open(*ENDED_BY_NEXT[tag])
            elif self.parts:
                self._end_block()
            parent = self.open[-1]
            self.open.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(parent)
            self.furniture.append(self.furniture[parent] or self._is_furniture(tag))
            name = "" if tag in ("html", "body", "article", "main") else self._furniture_name(attrs)
            self.named.append(name or ("form" if tag == "form" else ""))  # a form can also hold the whole page
        elif tag == "a":
            self.in_link = True

    def _end_head(self) -> None:
        if self.tags[self.open[-1]] == "head":
            self.open.pop()

    def _is_furniture(self, tag: str) -> bool:
        if tag == "header":  # that of the page, not that of an article
            return not any(self.tags[i] in ("article", "main") for i in self.open)
        return tag in FURNITURE

    def _furniture_name(self, attrs: list[tuple[str, str | None]]) -> str:
        given = (word for name, value in attrs if name in ("class", "id", "role") and value for word in value.split())
        found = [word for word in given if FURNITURE_NAME.fullmatch(word)]
        return " ".join(found) or ("hidden" if any(name == "hidden" for name, _ in attrs) else "")

    def drop_comments(self) -> None:
        """Drops the blocks of readers' comments, unless there are no others."""
        self.blocks = self._outside([bool(COMMENTS.search(name)) for name in self.named]) or self.blocks

    def _outside(self, dropped: list[bool]) -> list[tuple[str, int, int]]:
        """The blocks that lie in none of the dropped elements."""
        for i in range(1, len(self.tags)):
            dropped[i] |= dropped[self.parents[i]]
        return [block for block in self.blocks if not dropped[block[2]]]

    def drop_named(self) -> None:
        """Drops the blocks in elements that are furniture by name, unless these hold an article or main
        element or most of the paragraph text."""
        holds, chars = [tag in ("article", "main") for tag in self.tags], [0] * len(self.tags)
        for text, link_chars, element in self.blocks:
            if self.tags[element] == "p":
                chars[element] += len(text) - min(link_chars, len(text))
        for i in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[i]] |= holds[i]
            chars[self.parents[i]] += chars[i]
        most = MOST_PAGE_TEXT * chars[0]
        self.blocks = self._outside([bool(name) and not holds[i] and chars[i] <= most for i, name in enumerate(self.named)])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in FURNITURE:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    self._end_block()
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        self.parts.append(data)
        if self.in_link:
            self.link_chars += len(data)

    def _whole(self, best: int) -> int:
        """The outermost article around an element, else the outermost main element, else itself."""
        around = {}
        at = best
        while at:
            around[self.tags[at]] = at
            at = self.parents[at]
        return around.get("article", around.get("main", best))

    def _passages(self) -> list[bool]:
        """For each element, whether it is a heading or passage that can stand beside the article."""
        chars, links, last = ([0] * len(self.tags) for _ in range(3))
        for at, (text, link_chars, element) in enumerate(self.blocks):
            chars[element] += len(text)
            links[element] += link_chars
            last[element] = at
        for i in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[i]
            chars[parent] += chars[i]
            links[parent] += links[i]
            last[parent] = max(last[parent], last[i])

        def stands(i: int) -> bool:
            if self.tags[i] in HEADINGS:
                return 0 < chars[i] and links[i] <= MOST_LINK_TEXT * chars[i]
            if self.tags[i] not in PASSAGES or not chars[i] or links[i] > MOST_PASSAGE_LINKS * chars[i]:
                return False
            return chars[i] >= PASSAGE_CHARS or bool(SENTENCE_END.search(self.blocks[last[i]][0]))

        return [stands(i) for i in range(len(self.tags))]

    def article(self) -> str:
        """The text of the best element, or the article around it, and of the siblings that belong to it."""
        points = [ARTICLE_POINTS.get(tag, 0.0) for tag in self.tags]
        held = [0.0] * len(self.tags)
        for text, link_chars, element in self.blocks:
            worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(link_chars / len(text), 1))
            if self.tags[element] == "p":
                element = self.parents[element]
            for share in (1, 2, 4, 6):
                points[element] += worth / share
                held[element] += worth
                if not element:
                    break
                element = self.parents[element]
        found = [i for i in range(len(self.tags)) if held[i] > 0]
        if not found:
            return ""
        best = max(found, key=points.__getitem__)
        whole, passages = self._whole(best), self._passages()
        kept = [False] * len(self.tags)
        for i in range(len(self.tags)):
            beside = i and whole and self.parents[i] == self.parents[whole]
            sibling = beside and (passages[i] or held[i] and points[i] >= SIBLING_SHARE * points[best])
            kept[i] = i == whole or bool(sibling) or bool(i) and kept[self.parents[i]]
        # a list of links is no text of its own, unless the author put it into the article
        lists = {"li", "td", "th", "dd", "dt", "div", "#page", "body"}
        written = [False] * len(self.tags)
        for i in range(len(self.tags)):
            written[i] = self.tags[i] == "article" or written[self.parents[i]]
        return " ".join(
            text
            for text, link_chars, element in self.blocks
            if kept[element] and not (self.tags[element] in lists and not written[element] and link_chars > MOST_LINK_TEXT * len(text))
        )


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by spaces; empty if the page has no text.

    If class names rule out most of what is found without them, they are disregarded."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    reader.drop_comments()
    without_names = reader.article()
    reader.drop_named()
    text = reader.article()
    return text if len(text) >= (1 - MOST_PAGE_TEXT) * len(without_names) else without_names


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without its html column, with the main text of each page and its ``n_chars``.

    All rows stay; a null page has an empty text. Columns named like the new ones are replaced."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = [c for c in pages.columns if c not in (html, into, "n_chars")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), text_or_empty(html).alias("html"))
    found = rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return found.select(
        *(F.col("row").getField(c).alias(c) for c in others),
        F.col("text").alias(into),
        F.length("text").cast("long").alias("n_chars"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address and main text."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
