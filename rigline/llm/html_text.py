"""Main text of web pages by text-to-tag ratios (after Weninger, Hsu and Han).

The standard library's parser streams a page as events.  These become blocks,
the lines of the method: the text between two tags that start or end a block.
Blocks in parts that are never article text (menus, forms, adverts, comments
and the like, known by their tags or names) are left out.  Names can mislead,
and a form can span a page: parts known by these alone stay if they hold the
article.  The ratio of text to tags is smoothed over neighbouring blocks with a
Gaussian and split in two clusters.  The blocks of the upper one tell where the
article is.  It reaches as far as the article or main element around them, or
else the smallest part of the page that holds them all and nearly all text
outside links.  All blocks in there belong to it, short ones too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = set("html body main article section div td center".split())
BLOCKS = REGIONS | set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot caption tr th pre blockquote figure figcaption address"
    " header footer nav aside form fieldset details summary hr".split()
)
# Elements whose own text is running text, not a heading, list or control.
PROSE = REGIONS | {"p", "blockquote", "pre"}
IN_HEAD = set("head title style script noscript template meta link base".split())
# Tags, roles and parts of class or id names that mark what is not article text.
NEVER = set(
    "head title script style noscript template svg math iframe object canvas nav footer aside button select textarea dialog menu".split()
)
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup login"
    " comment comments respond replies disqus share sharing social related recommended widget widgets toolbar pagination pager".split()
)
# An opening tag ends these open elements, which authors may leave unclosed.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # where a page breaks off
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    tags: int
    link_size: int  # characters inside links
    holder: str  # innermost element around it that starts a block
    regions: tuple[int, ...]
    part: int  # innermost of the page's parts


class Part(NamedTuple):
    """A main or article element, or one that may have to be left out."""

    tag: str
    parent: int
    doubtful: bool


class PageBlocks(HTMLParser):
    """Collects the blocks of a page, and the parts and regions they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether its content is left out, and its part
        self.regions: list[tuple[int, int]] = [(0, 0)]  # number, and how many elements were open
        self.region_tags = [""]
        self.found_parts = [Part("", -1, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.link_size = 0
        self.tags = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            holder = next((t for t, _, _ in reversed(self.open) if t in BLOCKS), "body")
            part = self.open[-1][2] if self.open else 0
            self.blocks.append(Block(text, self.tags, min(self.link_size, len(text)), holder, tuple(n for n, _ in self.regions), part))
            self.tags = 0
        self.parts = []
        self.link_size = 0

    def left_out(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def unwanted(self, tag: str, given: dict[str, str]) -> bool:
        if tag in NEVER or "hidden" in given or given.get("role", "").lower() in ROLES:
            return True
        return tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open)

    def doubtful(self, tag: str, given: dict[str, str]) -> bool:
        """Whether the element is a form or has a name that marks what is not article text.

        Elements inside a line are part of its sentence, whatever they are called.
        """
        if tag == "form" or given.get("role", "").lower() == "form":
            return True
        if tag not in BLOCKS or tag in ("html", "body", "main") or not ("class" in given or "id" in given):
            return False
        # The page builder Elementor calls every part of a page a widget.
        names = NAME_PART.findall(f"{given.get('class', '')} {given.get('id', '')}".replace("elementor-widget", ""))
        return any(n.lower() in NAMES for n in names)

    def close_head(self) -> None:
        for i, (tag, _, _) in enumerate(self.open):
            if tag == "head":
                self.close_to(i)
                break

    def close_to(self, index: int) -> None:
        del self.open[index:]
        while self.regions[-1][1] > index:
            self.regions.pop()
        if self.links:
            self.links = sum(t == "a" for t, _, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.close_head()
        if tag in BLOCKS:
            self.end_block()
            ends = ENDS.get(tag, set()) | {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self.close_to(i)
                elif self.open[i][0] in BLOCKS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs}
        left_out, part = self.left_out() or self.unwanted(tag, given), self.open[-1][2] if self.open else 0
        if not left_out and ((doubtful := self.doubtful(tag, given)) or tag in ("article", "main")):
            if tag not in BLOCKS:
                self.end_block()
            self.found_parts.append(Part(tag, part, doubtful))
            part = len(self.found_parts) - 1
        self.open.append((tag, left_out, part))
        self.links += tag == "a"
        if tag in REGIONS:
            self.regions.append((len(self.region_tags), len(self.open)))
            self.region_tags.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in BLOCKS and self.open[i][2] != (self.open[i - 1][2] if i else 0):
                    self.end_block()
                self.close_to(i)
                break
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                break

    def close(self) -> None:
        if self.rawdata.startswith("<!--"):  # a comment that never ends
            self.rawdata = ""
        super().close()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_head()
        if not self.left_out():
            self.parts.append(data)
            if self.links:
                self.link_size += len(data)


def parts_left_out(page: PageBlocks) -> set[int]:
    """The doubtful parts that don't hold the article, and all parts inside them.

    A part holds it if the main element, the longest article or most of the
    running text around it is inside.  Later and inner parts are judged first;
    the text of those left out no longer counts for the others.
    """
    parts = page.found_parts
    if not any(p.doubtful for p in parts):
        return set()

    def around(number: int) -> Iterator[int]:
        while number >= 0:
            yield number
            number = parts[number].parent

    prose = [0] * len(parts)
    for block in page.blocks:
        if block.holder in PROSE:
            for n in around(block.part):
                prose[n] += len(block.text) - block.link_size
    mains = [n for n, p in enumerate(parts) if p.tag == "main"]
    articles = [n for n, p in enumerate(parts) if p.tag == "article" and not p.doubtful]
    articles = [n for n in articles if not mains or any(parts[m].tag == "main" for m in around(n))]
    needed = {m for n in [*mains, *sorted(articles, key=lambda n: -prose[n])[:1]] for m in around(n)}
    out = set()
    for number in range(len(parts) - 1, 0, -1):
        if not parts[number].doubtful or number in needed:
            continue
        scope = next(n for n in around(parts[number].parent) if parts[n].tag in ("", "main", "article"))
        if 2 * prose[number] <= prose[scope]:
            out.add(number)
            own = prose[number]
            for n in around(number):
                prose[n] -= own
    for number, part in enumerate(parts):
        if part.parent in out:
            out.add(number)
    return out


def content_blocks(ratios: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """Which blocks have a smoothed text-to-tag ratio in the upper of two clusters."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * spread**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3 : 3 + len(ratios)]
    smooth = np.convolve(ratios, kernel)[3 : 3 + len(ratios)] / weight
    threshold = smooth.mean()
    while True:
        upper = smooth >= threshold
        following = (smooth[upper].mean() + (smooth[~upper].mean() if not upper.all() else smooth.min())) / 2
        if abs(following - threshold) < 1e-6 or not (smooth >= following).any():
            return upper
        threshold = following


def article_regions(page: PageBlocks, blocks: list[Block], share: float) -> set[int]:
    """The region that the article fills, or those of several articles of similar length."""
    sizes = np.array([len(b.text) for b in blocks], dtype=float)
    chosen = content_blocks(sizes / np.array([max(1, b.tags) for b in blocks]))
    upper: dict[int, float] = defaultdict(float)
    plain: dict[int, float] = defaultdict(float)
    for block, size in zip(blocks, sizes * chosen, strict=True):
        for region in block.regions:
            upper[region] += size
            plain[region] += len(block.text) - block.link_size
    core = max(r for r, size in upper.items() if size >= share * upper[0])
    path = next(b.regions for b in blocks if core in b.regions)
    path = path[: path.index(core) + 1]
    article, main = (next((r for r in path if page.region_tags[r] == tag), None) for tag in ("article", "main"))
    if article is None and main is None:
        return {max(r for r, size in upper.items() if size >= upper[0] and plain[r] >= share * plain[0])}
    if article is None:
        return {main}
    # The headline can stand before the article element.
    titles = [b.regions for b in blocks if b.holder == "h1" and main in b.regions]
    if titles and not any(article in regions for regions in titles):
        return {main}
    # The clusters may have picked one of several articles only.
    outermost = {next((r for r in b.regions if page.region_tags[r] == "article"), article) for b in blocks}
    return {r for r in outermost if 2 * plain[r] >= plain[article] and (main is None or any({main, r} <= set(b.regions) for b in blocks))}


def main_text(html: str, region_share: float = 0.9) -> str:
    """The article text of a page: its blocks in order, joined by one space; empty if there is none."""
    page = PageBlocks()
    page.feed(CUT_TAG.sub("", html))
    page.close()
    page.end_block()
    out = parts_left_out(page)
    blocks = [b for b in page.blocks if b.part not in out]
    if not blocks:
        return ""
    regions = article_regions(page, blocks, region_share)
    return " ".join(b.text for b in blocks if not regions.isdisjoint(b.regions))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages``; a null page has an empty text.  An own column ``text`` is replaced."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))
