"""The main text of web pages, found by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from moodlens.llm.columns import Own

#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text.
SILENT = frozenset("head script style template noscript svg math iframe object button select datalist textarea title".split())
#: Elements that may stand in a head; the start of any other ends it, as does text.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: An open element that a start of these ends.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
#: What class, id and role of an element hint at, by words in them.
HINTS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc tabs pagination pager",
    "comments": "comment comments disqus replies reply discussion reviews respond",
    "advert": "ad ads advert adverts advertisement banner promo promoted sponsor sponsored teaser offer",
    "bottom": "footer foot bottom contentinfo copyright legal colophon",
    "top": "header masthead top logo search branding",
    "side": "sidebar side aside widget rail column col complementary related recommended more popular trending",
    "notice": "cookie cookies consent notice alert popup modal overlay message gdpr paywall subscribe newsletter signup login",
    "share": "share sharing social follow tags meta byline author date",
    "main": "article content main post entry story body text prose",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
TAG_HINTS = {"nav": "menu", "aside": "side", "footer": "bottom", "header": "top", "article": "main", "main": "main", "form": "form"}


#: The start of a tag. After the last ">" of a page it has no end, and the rest of the page is no text.
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
#: Attributes up to this length have their hints remembered.
SHORT = 200


class Element:
    """An element that isn't part of a line, with a link to the one around it."""

    __slots__ = ("tag", "marks", "parent", "main", "size", "nearest", "unwanted", "in_main")

    def __init__(self, tag: str, marks: str, parent: Element | None, main: bool):
        self.tag, self.marks, self.parent, self.main, self.size = tag, marks, parent, main, 0
        self.nearest = self.unwanted = frozenset()
        self.in_main = False


class Blocks(HTMLParser):
    """Collects the text blocks of a page: (text, characters in links, innermost element around it).

    Takes time and memory in proportion to the page, however deep its elements lie and whatever end tags are missing:
    `where` has the places of the open elements by tag, `firm` those of the elements that end the search for a
    paragraph to close, and `lines` those of all that aren't part of a line.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, Element]] = []
        self.elements = [Element("none", "", None, False)]
        self.open: list[tuple[str, Element]] = []
        self.where: dict[str, list[int]] = defaultdict(list)
        self.firm: list[int] = []
        self.lines: list[int] = []
        self.text: list[str] = []
        self.linked = self.silent = self.links = 0

    def inner(self) -> Element:
        return self.open[-1][1] if self.open else self.elements[0]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.linked, self.inner()))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in IN_HEAD and self.in_head():
            self.handle_endtag("head")
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.close_before(tag)
        if tag in VOID:
            return
        element, at = self.inner(), len(self.open)
        if tag not in INLINE:
            marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            label = [k == "main" for k, _ in attrs if k in ("main", "off")]
            element = Element(tag, marks, element, label[-1] if label else element.main)
            self.elements.append(element)
            self.lines.append(at)
            if tag != "p":
                self.firm.append(at)
        self.where[tag].append(at)
        self.open.append((tag, element))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def close_before(self, tag: str) -> None:
        """Close the open elements that the start of this one ends."""
        shut = CLOSES.get(tag, ()) + (("p",) if tag in ENDS_P else ())
        first, barrier = len(self.open), -1
        for at in reversed(self.firm):
            if self.open[at][0] not in shut:
                barrier = at
                break
            first = at
        if "p" in shut:
            for at in reversed(self.where["p"]):
                if at < barrier:
                    break
                first = min(first, at)
        self.cut(first)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        places = self.where.get(tag)
        if places and (tag not in INLINE or not self.lines or places[-1] > self.lines[-1]):
            self.cut(places[-1])

    def cut(self, at: int) -> None:
        while len(self.open) > at:
            tag, _ = self.open.pop()
            self.where[tag].pop()
            for places in (self.firm, self.lines):
                if places and places[-1] == len(self.open):
                    places.pop()
            self.silent -= tag in SILENT
            self.links -= tag == "a"

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page, as in browsers."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as <![if ...]> are comments up to the next ">", whatever their keyword."""
        return self.parse_bogus_comment(i, False)

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if self.silent:
            return
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def blocks(html: str) -> list[tuple[str, int, Element]]:
    """The text blocks of a page, with what the elements around them hint at.

    A form that holds most of a page's text is the frame of the page, as some web frameworks write it, and nothing to
    fill in; it counts as the element around it.
    """
    parser = Blocks()
    unfinished = UNFINISHED.search(html, html.rfind(">") + 1)
    parser.feed(html[: unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_block()
    for text, _, element in parser.found:
        element.size += len(text)
    for element in reversed(parser.elements[1:]):  # inner elements come after those around them
        element.parent.size += element.size
    for element in parser.elements[1:]:
        around = element.parent
        element.nearest, element.unwanted, element.in_main = around.nearest, around.unwanted, around.in_main
        if element.tag == "form" and 2 * element.size > parser.elements[0].size:
            element.tag = around.tag
            continue
        found = (hints if len(element.marks) <= SHORT else hints.__wrapped__)(element.tag, element.marks)
        if found:
            element.nearest = found
            element.unwanted = element.unwanted | found - {"main"}
            element.in_main = element.in_main or "main" in found
    return parser.found


@lru_cache(maxsize=10_000)
def hints(tag: str, marks: str) -> frozenset:
    words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower())
    known = [HINT_OF[w] for w in words if w in HINT_OF]
    parts = [HINT_OF[k] for w in words if w not in HINT_OF for k in HINT_OF if len(k) > 4 and k in w]  # as in commentlist
    return frozenset(known + parts + [h for t, h in TAG_HINTS.items() if t == tag])


def features(block: tuple[str, int, Element]) -> list[str]:
    """What the field sees of a block: the tag around it, the nearest hint, each unwanted hint, and the form of its text."""
    text, linked, element = block
    words = text.count(" ") + 1
    size = "1" if words < 2 else "few" if words < 10 else "some" if words < 30 else "many"
    share = "all" if 2 * linked > len(text) else "part" if linked else "none"
    found = [f"tag {element.tag}", f"words {size}", f"links {share}", "sentence" if text[-1] in ".!?:\"'”»" else "no sentence"]
    found += [f"nearest {h}" for h in sorted(element.nearest)] or ["nearest none"]
    found += [f"inside {h}" for h in sorted(element.unwanted)]
    if element.in_main and element.tag in ("h1", "h2"):
        found.append("heading in main")
    return [*found, "unwanted" if element.unwanted else "wanted"]


class Field:
    """A linear-chain conditional random field with two labels, other (0) and main text (1)."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 300, decay: float = 0.01):
        names = sorted({f for page, _ in pages for block in page for f in block})
        self.at = {f: i for i, f in enumerate(names)}
        self.weights, self.moves = np.zeros((len(names), 2)), np.zeros((2, 2))
        square = [np.full(x.shape, 1e-6) for x in (self.weights, self.moves)]
        for _ in range(rounds):
            slopes = [-decay * self.weights, -decay * self.moves]
            for page, labels in pages:
                nodes, pairs = self.chances(page)
                for k, (block, label) in enumerate(zip(page, labels)):
                    rows = [self.at[f] for f in block]
                    slopes[0][rows, label] += 1
                    slopes[0][rows] -= nodes[k]
                    if k:
                        slopes[1][labels[k - 1], label] += 1
                slopes[1] -= pairs
            for weights, slope, total in zip((self.weights, self.moves), slopes, square):
                total += slope**2
                weights += 0.3 * slope / np.sqrt(total)
        self.score = {f: self.weights[i].tolist() for f, i in self.at.items()}

    def chances(self, page: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each block, and expected moves between labels, by forward and backward sums."""
        nodes = np.exp([self.weights[[self.at[f] for f in block]].sum(axis=0) for block in page])
        moves, n = np.exp(self.moves), len(page)
        ahead, back = np.ones((n, 2)), np.ones((n, 2))
        for k in range(n):
            ahead[k] = nodes[k] * (ahead[k - 1] @ moves if k else 1)
            ahead[k] /= ahead[k].sum()
        for k in range(n - 2, -1, -1):
            back[k] = moves @ (nodes[k + 1] * back[k + 1])
            back[k] /= back[k].sum()
        pairs = np.zeros((2, 2))
        for k in range(1, n):
            pair = ahead[k - 1][:, None] * moves * nodes[k] * back[k]
            pairs += pair / pair.sum()
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True), pairs

    def best(self, page: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (a, b), (c, d) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        for k, block in enumerate(page):
            scores = [self.score[f] for f in block if f in self.score]
            from_main = (k > 0 and main + c > other + a, k > 0 and main + d > other + b)
            if k:
                other, main = max(main + c, other + a), max(main + d, other + b)
            other += sum(s[0] for s in scores)
            main += sum(s[1] for s in scores)
            back.append(from_main)
        label, out = int(main > other), []
        for from_main in reversed(back):
            out.append(label)
            label = int(from_main[label])
        return out[::-1]


def labelled(html: str) -> tuple[list[list[str]], list[int]]:
    """Features and labels of a page whose elements are marked main or off; the innermost mark holds."""
    found = blocks(html)
    return [features(block) for block in found], [int(element.main) for _, _, element in found]


def example_pages() -> list[str]:
    """The labelled pages that come with the library."""
    return re.findall(r"<page>(.*?)</page>", files("moodlens.llm").joinpath("labelled_pages.html").read_text("utf-8"), re.S)


def main_text(html: str, field: Field) -> str:
    found = blocks(html)
    return "\n".join(block[0] for block, label in zip(found, field.best([features(b) for b in found])) if label)


def extract(pages: DataFrame, html: str = "html", examples: list[str] | None = None) -> DataFrame:
    """Adds the main text of each page as `text`, replacing a column of that name.

    Menus, headers, footers, sidebars, notices, adverts, scripts, styles and reader comments go, and so do forms to fill
    in, but not a text that a form only surrounds. Blocks of
    text keep their order, one to a line, with character references decoded and white space inside a block made one
    space. Null and empty pages have an empty text. The field learns from `examples`, pages whose elements are
    marked `main` or `off`, by default those in labelled_pages.html; it decides by the elements around a block and
    by the form of its text. Repeated rows are read alike, and an empty table gives an empty one.
    """
    field = Field([labelled(x) for x in examples or example_pages()])
    own = Own(pages)
    names = [c for c in pages.columns if c != "text"]
    table = own.df.select(own[html].cast("string").alias("html"), *[own[c].alias(f"k{i}") for i, c in enumerate(names)])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py() or "", field) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string())], [*batch.schema.names[1:], "text"])

    return table.mapInArrow(texts, T.StructType([*table.schema.fields[1:], T.StructField("text", T.StringType())])).toDF(*names, "text")
