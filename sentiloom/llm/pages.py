"""Main text of web pages, by a consensus of each host's pages.

Pages of one host share templates.  Every page names the container that holds its whole
article, by its path of tags and classes with numbers masked; a host's pages vote, and all of
them are extracted from the winning path.  One odd page is thereby read like its neighbours.

A page is read once from front to end, into numbered containers that know the one around them,
so the work grows with its length, however broken the markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.tables import map_frames, stored
from sentiloom.llm.urls import host_and_path

# Comments, elements whose content is no markup, and tags.  A quoted value may hold a >, and a tag
# that never ends takes the rest of the page with it.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>|<[!?][^>]*+>|</?[a-zA-Z!?].*\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BLOCKS = CONTAINERS | {"address", "aside", "blockquote", "br", "dd", "dl", "dt", "figcaption", "figure", "footer", "form",
                       "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "nav", "ol", "p", "pre", "table", "tr", "ul"}
NEVER_ARTICLE = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "select"}
# Words in class names, ids and roles of what surrounds an article; layout wrappers bear them as well.
SURROUNDING = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|sidebar|footer|header|masthead|breadcrumbs?"
    r"|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|login|search|share|sharing|social|related"
    r"|recommended|comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
# Names of what may be longer than the article and is never a part of it.
APPENDED = re.compile(
    r"(?:^|\s)(?:[a-z]+[_-])?(?:comments?|replies|respond|disqus|related|recommended)"
    r"(?:[_-](?:area|box|container|list|posts?|section|thread|wrap\w*|\d+))?(?:$|\s)", re.I)
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
          "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
BORDERS = BLOCKS | {"option", "th"}


@dataclass
class Page:
    """Containers and other elements that matter, numbered in page order, and the visible text between them."""

    parent: list[int] = field(default_factory=lambda: [0])
    label: list[str] = field(default_factory=lambda: [""])  # tag and names of a container, else empty
    junk: list[int] = field(default_factory=lambda: [0])  # 2: never part of the article; 1: unless it surrounds it
    in_article: list[bool] = field(default_factory=lambda: [False])
    pieces: list[tuple[int, bool, str]] = field(default_factory=list)  # element, whether in a link, text

    def add(self, parent: int, tag: str, attributes: str) -> int:
        """Number of the element if it matters by itself, else that of the one around."""
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
        junk = 2 if tag in NEVER_ARTICLE or (tag == "header" and not self.in_article[parent]) else tag == "form"
        if names and junk < 2 and tag not in ("html", "body", "article", "main"):
            junk = 2 if APPENDED.search(names) else int(junk or SURROUNDING.search(names) is not None)
        if not junk and tag not in CONTAINERS:
            return parent
        self.parent.append(parent)
        self.junk.append(int(junk))
        self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        self.label.append(".".join([tag, *sorted({re.sub(r"\d+", "#", n) for n in names.lower().split()})])
                          if tag in CONTAINERS else "")
        return len(self.parent) - 1

    def inside(self, own: list[int]) -> list[int]:
        """Sums of ``own`` over everything in each element."""
        total = own[:]
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total

    def weights(self) -> list[int]:
        """Characters of text less those of links, by element."""
        own = [0] * len(self.parent)
        for element, link, text in self.pieces:
            own[element] += -len(text.strip()) if link else len(text.strip())
        return own

    def drop_junk(self) -> None:
        """Remove the text of what surrounds the article.

        A form or an element named like a surrounding part stays if it holds the page's longest
        article or, on a page without one, more than half of its text.
        """
        for i in range(1, len(self.parent)):
            self.junk[i] = max(self.junk[i], 2 * (self.junk[self.parent[i]] == 2))
        self.pieces = [p for p in self.pieces if self.junk[p[0]] < 2]
        total = self.inside([max(0, w) for w in self.weights()])
        articles = [i for i, name in enumerate(self.label) if name.partition(".")[0] in ("article", "main") and total[i]]
        around = max(articles, key=total.__getitem__, default=0)
        while around:
            self.junk[around] = 0
            around = self.parent[around]
        for i in range(1, len(self.parent)):
            self.junk[i] = self.junk[self.parent[i]] or (self.junk[i] and (bool(articles) or 2 * total[i] <= total[0]))
        self.pieces = [p for p in self.pieces if not self.junk[p[0]]]

    def codes(self) -> list[int]:
        """A checksum of each container's path."""
        codes = [0] * len(self.parent)
        for i in range(1, len(codes)):
            codes[i] = _code(codes[self.parent[i]], self.label[i])
        return codes

    def best(self) -> tuple[int, int]:
        """The container that holds the whole article, and its text less that of its links.

        The search starts at the container with most text of its own and climbs as long as more text
        than links is added or nothing changes, so that a title, a lead or further sections beside it
        are kept.  An enclosing article or main is always reached and never left; the body is taken
        only for what it adds.
        """
        own = [0] * len(self.parent)
        for i, weight in enumerate(self.weights()):
            while i and not self.label[i]:
                i = self.parent[i]
            own[i] += weight
        inside = self.inside(own)
        at = max(range(len(own)), key=own.__getitem__)
        above = []
        while at:
            above += [at] if self.label[at] else []
            at = self.parent[at]
        tags = [self.label[i].partition(".")[0] for i in above]
        marked = [i for i, tag in enumerate(tags) if tag in ("article", "main")]
        if marked:
            above, tags = above[marked[0]:marked[-1] + 1], tags[marked[0]:marked[-1] + 1]
        outermost = max(range(len(above)), key=lambda i: (inside[above[i]], tags[i] != "body", i), default=None)
        return (0, 0) if outermost is None else (above[outermost], max(0, inside[above[outermost]]))

    def path(self, element: int) -> str:
        labels = []
        while element:
            labels += [self.label[element]] if self.label[element] else []
            element = self.parent[element]
        return ">".join(reversed(labels))

    def text(self, chosen: list[bool]) -> str:
        """Text inside the chosen elements, white space as one blank."""
        for i in range(1, len(chosen)):
            chosen[i] = chosen[i] or chosen[self.parent[i]]
        return " ".join("".join(text for element, _, text in self.pieces if chosen[element]).split())


def _code(outer: int, label: str) -> int:
    return crc32(label.encode("utf-8", "replace"), outer) if label else outer


def read_page(source: str) -> Page:
    """The page's elements and text, without what surrounds the article.

    A block's border comes as a blank.  Unclosed and stray tags are taken as browsers do, roughly.
    """
    page, opened = Page(), Counter()
    stack = [("", 0, False, 0)]  # tag, element, link, place of the nearest block in the stack
    at = 0

    def close(depth: int) -> None:
        opened.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(source):
        _, element, link, _ = stack[-1]
        if token.start() > at:
            page.pieces.append((element, link, html.unescape(source[at:token.start()])))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in BLOCKS:
            page.pieces.append((element, link, " "))
        if not tag or tag in VOID:
            continue
        if token[2]:
            if opened[tag] > 0:  # closes what is open inside it as well
                depth = len(stack) - 1
                while stack[depth][0] != tag:
                    depth -= 1
                close(depth)
            continue
        border = stack[-1][3]
        if stack[border][0] in CLOSES.get(tag, {"p"} if tag in BLOCKS else ()):  # an open paragraph or item ends here
            close(border)
        _, element, link, border = stack[-1]
        opened[tag] += 1
        stack.append((tag, page.add(element, tag, token[4]), link or tag == "a", len(stack) if tag in BORDERS else border))
    if at < len(source):
        page.pieces.append((stack[-1][1], stack[-1][2], html.unescape(source[at:])))
    page.drop_junk()
    return page


def best_path(source: str) -> tuple[str, float]:
    """Path of the container that holds the whole article, and its text less that of its links."""
    page = read_page(source)
    element, weight = page.best()
    return page.path(element), float(weight)


def extract(source: str, path: str | None) -> str:
    """Text inside the containers at ``path``; if the page has none there, inside its own best one."""
    page, code = read_page(source), 0
    if path:
        for label in path.split(">"):
            code = _code(code, label)
        found = page.text([c == code and bool(name) for c, name in zip(page.codes(), page.label)])
        if found:
            return found
    element, _ = page.best()
    return page.text([i == element for i in range(len(page.parent))])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    White space becomes one blank, also between blocks.  A null or empty page has the empty
    text.  Pages without a host vote together.  Ties go to the path that sorts last.  Repeated
    rows repeat, and other columns are ignored.
    """
    def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([best_path(p) for p in frame["html"]], columns=["path", "score"])
            yield found.assign(host=frame["host"])[["host", "path", "score"]]

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(
                text=[extract(p, w) for p, w in zip(frame["html"], frame["path"].where(frame["path"].notna(), None))])

    host, _ = host_and_path(F.coalesce("url", F.lit("")))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    polled = (map_frames(rows.select("host", "html"), votes, "host string, path string, score double")
              .where("path != ''").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score")))
    first = Window.partitionBy("host").orderBy(F.desc("n"), F.desc("score"), F.desc("path"))
    winners = stored(polled.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path"), "paths")
    # The written table's size is known: Spark sends it to all tasks if small, else it splits hot hosts.
    return (map_frames(rows.join(winners, "host", "left").select("page_id", "url", "html", "path"),
                       extracted, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
