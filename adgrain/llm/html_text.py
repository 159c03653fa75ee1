"""Main text of web pages, from their markup and from what they share with the page of the nearest URL."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.sources.shared import staged

#: Elements that hold no text of the article.
FURNITURE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside button select textarea dialog menu iframe svg".split()
)
#: Names in an element's class, id or role that say the same, alone or with those below.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs header"
    " footer sidebar side widget notice cookie cookies consent gdpr popup modal overlay newsletter subscribe signup login share"
    " sharing social related recommended comment comments replies disqus complementary contentinfo search".split()
)
#: Parts of a name that leave it one of furniture.
NEUTRAL_NAMES = frozenset(
    "site area bar bottom box button buttons container form inner item items left link links list post posts right section slot"
    " thread top unit user users wrap wrapper".split()
)
#: What stands before a header or side of a post may be its title or the post itself.
LAYOUT_NAMES = frozenset("header footer side widget banner".split())
#: Elements that stand within a line; all others end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that can stand in a head; any other ends it.
HEAD_TAGS = frozenset("base link meta title style script noscript template".split())
_CELLS, _TERMS = (("td", "th"), ("tr", "table")), (("dt", "dd"), ("dl",))
#: Elements whose end tag may be left out: the open elements they end, and those they don't look beyond.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": _TERMS, "dd": _TERMS, "td": _CELLS, "th": _CELLS, "tr": (("tr",), ("table",))
}
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
#: Share of a page's text from which on a page that has it too is a copy.
COPIED = 0.9
#: Pages drawn from a folder of a site; its pages are compared with them.
NEAR_PAGES = 6
#: Pages that have to share a line of a marked article for it to be template.
SURE = 3


@lru_cache(maxsize=10_000)
def names_furniture(names: str) -> bool:
    """Whether one of an element's names, like ``user-comments`` or ``ad_300x250``, is made of furniture and neutral parts only.

    Others that merely contain such a word, like ``no-sidebar`` or
    ``comments-open``, describe the layout of what may be the whole page.
    """
    for name in names.lower().split():
        parts = [part for part in re.split("[_-]+", name) if part and not re.fullmatch(r"\d+(x\d+)?", part)]
        found = FURNITURE_NAMES.intersection(parts)
        if found and FURNITURE_NAMES.union(NEUTRAL_NAMES).issuperset(parts):
            if parts[0] in FURNITURE_NAMES or parts[0] == "site" or found - LAYOUT_NAMES:
                return True
    return False


class Shown(IntEnum):
    """Whether an element's text belongs to the page's text."""

    YES = 0
    IF_ONLY = 1  # an article within furniture told by its name: only if no other article is shown
    HEADING_ONLY = 2  # the header of an article
    NOT_BY_NAME = 3
    NEVER = 4


class _Element(NamedTuple):
    tag: str
    shown: Shown
    inside: str  # "article", "main" or neither


class _Blocks(HTMLParser):
    """Collects (text, shown, inside) for each block outside of furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, Shown, str]] = []
        self.text: list[str] = []
        self.place = (Shown.YES, "")
        #: Open elements; those within a line only where one of them hides its text.
        self.open = [_Element("", Shown.YES, "")]
        self.count = Counter()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, *self.place))
        self.text = []

    def innermost(self, tags: tuple[str, ...], stops: Container[str]) -> int:
        """The place of the innermost open element of ``tags``, or 0 if there is none inside of ``stops``."""
        if any(self.count[tag] for tag in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in tags:
                    return k
                if self.open[k].tag in stops:
                    break
        return 0

    def end_elements(self, first: int) -> None:
        """End the open elements from place ``first`` on; 0 ends none."""
        if first:
            self.count.subtract(element.tag for element in self.open[first:])
            del self.open[first:]

    def end_implied(self, tag: str) -> None:
        """End the elements that ``tag`` ends by its start."""
        if tag == "body":
            self.end_elements(self.innermost(("head",), ()))
        elif self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self.end_elements(len(self.open) - 1)
        if tag not in INLINE_TAGS and self.count["p"]:
            k = len(self.open) - 1
            while self.open[k].tag in INLINE_TAGS:
                k -= 1
            self.end_elements(k if self.open[k].tag == "p" else 0)
        if tag in SIBLINGS:
            tags, stops = SIBLINGS[tag]
            self.end_elements(self.innermost(tags, (*stops, *ARTICLE_TAGS)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_startendtag(tag, attrs)
        if tag in VOID_TAGS:
            return
        _, shown, inside = above = self.open[-1]
        if tag in HEADINGS and self.count["header"] and shown == Shown.HEADING_ONLY:
            shown = Shown.YES
        elif tag == "header" and inside and shown == Shown.YES:
            shown = Shown.HEADING_ONLY
        elif shown == Shown.NEVER or tag in FURNITURE_TAGS:
            shown = Shown.NEVER
        elif tag == "main":
            shown, inside = Shown.YES, inside or tag
        elif tag == "article" and inside != tag:
            shown, inside = min(shown, Shown.IF_ONLY), tag
        elif tag not in ("html", "body"):
            said = (value or "" for name, value in attrs if name in ("class", "id", "role"))
            if tag == "form" or any(map(names_furniture, said)):
                shown = Shown.NOT_BY_NAME
        if tag not in INLINE_TAGS or above.tag in INLINE_TAGS or shown != above.shown:
            self.open.append(_Element(tag, shown, inside))
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        self.end_implied(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            if self.open[-1].tag in INLINE_TAGS:
                k = len(self.open) - 1
                while self.open[k].tag in INLINE_TAGS and self.open[k].tag != tag:
                    k -= 1
                self.end_elements(k if self.open[k].tag == tag else 0)
            return
        self.end_block()
        # A stray end tag in an article or a table cell ends nothing around it.
        stops = () if tag in ARTICLE_TAGS else ARTICLE_TAGS if tag in TABLE_TAGS else (*ARTICLE_TAGS, "td", "th")
        self.end_elements(self.innermost((tag,), stops))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.end_elements(len(self.open) - 1)
        _, shown, inside = self.open[-1]
        if shown <= Shown.IF_ONLY:
            self.text.append(data)
            self.place = (shown, inside)


def page_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of the article or else of the page."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    sure = {inside for _, shown, inside in parser.blocks if shown == Shown.YES}
    blocks = [(text, inside) for text, shown, inside in parser.blocks if shown == Shown.YES or "article" not in sure]
    marked = bool(sure - {""})
    return marked, [text for text, inside in blocks if inside or not marked]


def _parsed(pages: pd.Series) -> pd.DataFrame:
    rows = []
    for html in pages:
        marked, blocks = page_blocks(html)
        lines = [(xxhash.xxh64_intdigest(b.encode()) - 2**63, len(b)) for b in blocks]
        rows.append((marked, blocks, [line for line, _ in lines], [size for _, size in lines]))
    return pd.DataFrame(rows, columns=["marked", "blocks", "lines", "sizes"])


def shared_lines(one: list[int], two: list[int]) -> list[int]:
    """Places in ``one`` of a longest common subsequence; repeats of a line are paired in order."""
    places: dict[int, list[int]] = {}
    for k in range(len(two) - 1, -1, -1):
        places.setdefault(two[k], []).append(k)
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int | None] = {}
    for k, line in enumerate(one):
        if places.get(line):
            at = places[line].pop()
            length = bisect_left(ends, at)
            before[k] = last[length - 1] if length else None
            ends[length : length + 1], last[length : length + 1] = [at], [k]
    found, k = [], last[-1] if last else None
    while k is not None:
        found.append(k)
        k = before[k]
    return found[::-1]


def template_lines(marked: bool, lines: list[int], sizes: list[int], others: list[list[int]]) -> list[int]:
    """Places of the lines that most of the near pages share.

    Pages that share nearly all their text are copies; what they share is the
    article, so they have no say. Where the page marks its article, at least
    ``SURE`` pages must agree and none differ, since articles quote one another.
    """
    votes, voters = Counter(), 0
    for other in others:
        shared = shared_lines(lines, other)
        if sum(sizes[k] for k in shared) <= COPIED * sum(sizes):
            voters += 1
            votes.update(shared)
    return [k for k, n in votes.items() if (n == voters >= SURE if marked else 2 * n > voters)]


def _templates(marked: pd.Series, lines: pd.Series, sizes: pd.Series, others: pd.Series) -> pd.Series:
    rows = zip(marked.tolist(), lines, sizes, others, strict=True)
    return pd.Series([template_lines(m, list(own), list(size), [list(o) for o in other]) for m, own, size, other in rows], dtype=object)


def _near_lines(parsed: DataFrame) -> DataFrame:
    """(page_id, others): the lines of pages drawn from the deepest folder with enough others, or else with any."""
    path = F.split(F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://(www\.)?", ""), r"[?#].*$", ""), "/")
    pages = parsed.where("url IS NOT NULL AND size(lines) > 0").select("page_id", "lines", path.alias("path"))
    folders = pages.select("page_id", "lines", F.posexplode(F.expr(
        "transform(sequence(1, size(path)), n -> xxhash64(array_join(slice(path, 1, n), '/')))")).alias("depth", "folder"))
    drawn = [F.struct(F.xxhash64(F.lit(k // 2), "page_id").alias("drawn"), "page_id", "lines") for k in range(NEAR_PAGES)]
    names = [f"page{k}" for k in range(NEAR_PAGES)]
    ends = [(F.max if k % 2 else F.min)(page).alias(name) for k, (page, name) in enumerate(zip(drawn, names, strict=True))]
    samples = folders.groupBy("folder").agg(F.count("*").alias("n"), *ends)
    samples = staged(samples.where("page0.page_id != page1.page_id"), "near-pages")
    best = folders.drop("lines").join(samples.select("folder", "n"), "folder").groupBy("page_id")
    best = best.agg(F.max_by("folder", F.struct(F.col("n") > SURE, "depth")).alias("folder"))
    several = F.array_distinct(F.array(*[F.struct(F.col(c)["page_id"].alias("page_id"), F.col(c)["lines"].alias("lines")) for c in names]))
    others = F.filter(several, lambda p: p["page_id"] != F.col("page_id"))
    return best.join(samples.select("folder", *names), "folder").select("page_id", others["lines"].alias("others"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of each page, its blocks joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are told by their elements and by the class, id or role of
    elements. A ``main`` or an outer ``article`` is never hidden by its own
    name, and the headings in its header stay. One within an element that is
    named like furniture counts too; an ``article`` there only if the page
    shows no other, since comments and teasers are often marked as articles.
    Where a page marks its article (``article`` or ``main``), only that is
    looked at.

    Every page is then compared with up to six pages of the nearest URLs on
    its host. A line in the longest common subsequence with most of them, or
    with all of them in a marked article, is template and goes; what a page
    shares with a copy of itself stays. White space within a block becomes one
    space.

    Null and empty pages have an empty text. Pages without a URL or without
    another page on their host are compared with none. Rows that share a
    page_id are compared alike. Other columns are not read.
    """
    parse = F.pandas_udf(_parsed, "marked boolean, blocks array<string>, lines array<long>, sizes array<int>")
    parsed = pages.select("page_id", "url", parse("html").alias("p")).select("page_id", "url", "p.*")
    parsed = staged(parsed, "pages")
    find = F.pandas_udf(_templates, "array<int>")
    compared = parsed.select("page_id", "marked", "lines", "sizes").join(_near_lines(parsed), "page_id")
    gone = compared.select("page_id", F.xxhash64("lines").alias("page"), find("marked", "lines", "sizes", "others").alias("gone"))
    # Few pages have template lines left, so their texts need not be shuffled for them.
    gone = staged(gone.where("size(gone) > 0").dropDuplicates(["page_id", "page"]), "template-lines")
    found = parsed.withColumn("page", F.xxhash64("lines")).join(gone, ["page_id", "page"], "left")
    kept = F.expr("IF(gone IS NULL, blocks, filter(blocks, (b, k) -> NOT array_contains(gone, k)))")
    return found.select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
