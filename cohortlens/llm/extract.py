"""Extract the main text of web pages by composite text density (Sun et al., 2011)."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr
ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
NOT_TEXT = frozenset("""aside audio button canvas datalist dialog footer head iframe menu nav noscript object script
select style svg template textarea title video""".split())
#: Words in class, id and role of elements that may not be part of the article. Its text decides, see ``Page.is_beside``.
NOT_ARTICLE = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
contentinfo cookie cookies disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice
notices notification pagination popup promo promotion related search share sharing sidebar social sponsor sponsored
subscribe subscription toolbar widget""".split())
COMMENTS = frozenset("comment comments commentlist discussion disqus replies reply respond responses".split())
#: Those of these words that also name sections of articles.
SUBJECTS = frozenset("""alert banner consent disclaimer discussion menu modal navigation notice notices notification promotion
related replies reply respond responses search share sharing social sponsor subscription""".split())
#: Lists of labels have fewer characters per tag than this, and sentences more.
PROSE = 5
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: What a start tag closes if it is open, and the elements beyond which that doesn't reach.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_CUT_TAG = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The elements of a page in order, without those that can't hold article text.

    Element 0 stands for the page. ``pieces`` holds (element, text), where a text
    of None ends a line.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends = ["page"], [0], [0]
        self.pieces: list[tuple[int, str | None]] = []
        self.doubtful: dict[int, set[str]] = {}
        self.open: list[tuple[str, int, str]] = [("page", 0, "")]  # tag, element, why it is left out
        self.open_tags: Counter[str] = Counter()  # so that no open element is searched for in vain
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self.pop(0)
        if self.doubtful:
            self.drop_beside()

    def pop(self, to: int) -> None:
        while len(self.open) > to:
            tag, element, left_out = self.open.pop()
            self.open_tags[tag] -= 1
            if not left_out:
                self.ends[element] = len(self.tags)
                if tag in BLOCKS:
                    self.pieces.append((element, None))

    def left_out(self, tag: str, hidden: bool) -> str:
        if tag in ("article", "main", "html", "body"):
            return ""  # also after a part that was never closed
        above = self.open[-1][2]
        if above or tag in NOT_TEXT or hidden or tag == "header" and not self.in_article():
            return above or tag
        return ""

    def in_article(self) -> bool:
        return self.open_tags["article"] + self.open_tags["main"] > 0

    def doubts(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words for which an element may not be part of the article."""
        if tag in ("article", "main", "html", "body"):
            return set()
        names = {x.lower() for name, value in attrs if name in ("class", "id", "role") and value
                 for x in _NAME.findall(value)} & (NOT_ARTICLE | COMMENTS)
        if names and (tag in HEADINGS or any(self.open_tags[t] > 0 for t in HEADINGS)):
            return set()
        if "header" in names and self.in_article():
            names.remove("header")
        return names | {"form"} if tag == "form" else names

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_open({"p"}, {"table", "td", "th", "button", "object"})
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag in VOID:
            if not self.open[-1][2]:
                self.pieces.append((self.open[-1][1], None if tag == "hr" else " "))
            return
        left_out = self.left_out(tag, any(name == "hidden" for name, _ in attrs))
        element = self.open[-1][1]
        if not left_out:
            self.tags.append(tag)
            self.parents.append(element)
            self.ends.append(0)
            element = len(self.tags) - 1
            if doubts := self.doubts(tag, attrs):
                self.doubtful[element] = doubts
            if tag in BLOCKS:
                self.pieces.append((element, None))
            elif tag in ("td", "th"):
                self.pieces.append((element, " "))
        self.open.append((tag, element, left_out))
        self.open_tags[tag] += 1

    def close_open(self, tags: set[str], beyond: set[str]) -> None:
        if not any(self.open_tags[tag] > 0 for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return self.pop(at)
            if self.open[at][0] in beyond:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] <= 0:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                return self.pop(at)

    def handle_data(self, data: str) -> None:
        _, element, left_out = self.open[-1]
        if not left_out:
            self.pieces.append((element, data))

    def drop_beside(self) -> None:
        """Drop the doubtful elements whose text doesn't make them part of the article.

        The smallest come first, so that an element around the article is compared
        with what is left of the page, and a list of comments counts without them.
        """
        n = len(self.tags)
        own, links = [0] * n, [0] * n
        in_link, in_article, in_marked, above = [False] * n, [False] * n, [False] * n, [0] * n
        for i in range(1, n):
            up = self.parents[i]
            in_link[i] = in_link[up] or self.tags[i] == "a"
            in_article[i] = in_article[up] or self.tags[up] == "article"
            in_marked[i] = in_marked[up] or self.tags[up] in ("article", "main")
            above[i] = up if up in self.doubtful else above[up]
        for element, text in self.pieces:
            if text:
                (links if in_link[element] else own)[element] += len(text) - text.count(" ")
        text_to, links_to = [0, *accumulate(own)], [0, *accumulate(links)]
        size = {i: text_to[self.ends[i]] - text_to[i] for i in self.doubtful}
        marked = [i for i in range(n) if self.tags[i] in ("article", "main") and text_to[self.ends[i]] > text_to[i]]
        first_end = min((self.ends[i] for i in marked if not above[i]), default=n)
        left, lost, beside = text_to[n], dict.fromkeys([0, *self.doubtful], 0), []
        for i in sorted(self.doubtful, key=lambda i: (size[i], -i)):
            at = bisect_left(marked, i)
            if self.is_beside(
                    self.doubtful[i], size[i] - lost[i], left, links_to[self.ends[i]] - links_to[i], self.ends[i] - i,
                    holds_article=at < len(marked) and marked[at] < self.ends[i],
                    after_article=in_article[i] or first_end <= i, beside_article=bool(marked) and not in_marked[i]):
                beside.append(i)
                left -= size[i] - lost[i]
                lost[i] = size[i]
            lost[above[i]] += lost[i]
        self.drop(beside)

    @staticmethod
    def is_beside(names: set[str], text: int, page_text: int, links: int, tags: int, holds_article: bool,
                  after_article: bool, beside_article: bool) -> bool:
        """Whether a doubtful element is no part of the article, by its characters outside and inside links.

        What holds most of the page's text is the article or stands around it, and
        so does what holds a marked article, unless these are comments on another.
        Beside a marked article, and for comments, most is not enough.
        A name that can be a section's subject needs a text that isn't prose as well.
        """
        subject = names <= SUBJECTS
        if names & COMMENTS and after_article and (holds_article or not subject):
            return True
        share = 0.95 if beside_article else 0.75 if names & COMMENTS else 0.5
        if holds_article or text >= share * page_text:
            return False
        return not (subject and text >= PROSE * tags and text >= 2 * links)

    def drop(self, elements: list[int]) -> None:
        """Remove elements with all that they hold; the ends of their lines stay."""
        kept = bytearray(b"\1" * len(self.tags))
        end = 0
        for i in sorted(elements):
            if i >= end:
                end = self.ends[i]
                kept[i:end] = bytes(end - i)
        number = [0, *accumulate(kept)]
        self.pieces = [(number[i] if kept[i] else 0, text) for i, text in self.pieces if kept[i] or text is None]
        self.ends = [number[x] for x, keep in zip(self.ends, kept) if keep]
        self.parents = [number[x] for x, keep in zip(self.parents, kept) if keep]
        self.tags = [x for x, keep in zip(self.tags, kept) if keep]

    def densities(self) -> list[float]:
        """Characters per tag of each element, less where links hold the text or the tags."""
        n = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        for element, text in self.pieces:
            if text:
                chars[element] += len(text) - text.count(" ")
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            if self.tags[i] == "a":
                link_chars[i], link_tags[i] = chars[i], tags[i]
            chars[up] += chars[i]
            tags[up] += tags[i]
            link_chars[up] += link_chars[i]
            link_tags[up] += link_tags[i]
        share = link_chars[0] / max(chars[0], 1)

        def density(c: int, t: int, lc: int, lt: int) -> float:
            base = 1 + math.log(c * lc / max(c - lc, 1) + share * c + math.e)
            return c / t * math.log(math.e * max(c, 1) / max(lc, 1) * t / max(lt, 1)) / math.log(base)

        return [density(*x) for x in zip(chars, tags, link_chars, link_tags)]

    def main_elements(self) -> list[int]:
        """The elements that hold the article, in page order.

        The one whose children's densities have the highest sum is its core. The
        least density on the way from there to the page is the threshold: what
        stands beside that way and reaches it belongs to the article too, as do
        headings. Where the page marks the article itself, that element counts.
        """
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parents[i]] += density[i]
        core = max(range(len(sums)), key=lambda i: (sums[i], i))
        way = [core]
        while way[-1]:
            way.append(self.parents[way[-1]])
        if marked := [i for i in way if self.tags[i] in ("article", "main")]:
            articles = [i for i in marked if self.tags[i] == "article"]
            return [(articles or marked)[-1]]
        threshold = min(density[i] for i in way)
        on_way, above = set(way), set(way[1:])
        beside = {i for i in range(1, len(density)) if i not in on_way and self.parents[i] in above
                  and (density[i] >= threshold or self.tags[i] in HEADINGS)}
        return sorted({core, *beside})

    def main_text(self) -> str:
        """The article's lines, each with single spaces."""
        wanted = bytearray(len(self.tags))
        for i in self.main_elements():
            wanted[i:self.ends[i]] = b"\1" * (self.ends[i] - i)
        lines, line = [], []
        for element, text in [*self.pieces, (0, None)]:
            if text is None:
                lines.append(" ".join("".join(line).split()))
                line = []
            elif wanted[element]:
                line.append(text)
        return "\n".join(x for x in lines if x)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text`` (the article) and ``n_chars`` (its code points).

    Null, empty and text-less pages give an empty text. Columns named ``text`` or
    ``n_chars`` are replaced; others are kept as they are.
    """
    kept = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(x.as_py()).main_text() if x.is_valid else "" for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*(f.name for f in kept), "text", "n_chars"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "text string, n_chars long"
    return pages.select(*[f.name for f in kept], html).mapInArrow(extract, schema)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
