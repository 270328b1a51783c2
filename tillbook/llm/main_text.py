"""Main text of web pages by a probabilistic model over the element tree.

Every block element either belongs to the main text or not. How an element looks speaks
for one or the other, and an element tends to be like the one above it. Messages passed
up and down the tree combine all of this into each element's chance of being main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.page_samples import sample_pages, varied_pages

TRAINING_PAGES = 1000  # made-up pages of either kind that the default model learns from

# Elements inside a line of text; every other element is a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# Elements whose text is never shown as text of the page.
SILENT = frozenset("script style noscript noframes template title svg math iframe object select textarea button canvas audio video".split())
# Elements that can stand in a page's head; any other one ends it.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks that end a silent element without an end tag of its own.
FLOW = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                 "header hr li main nav ol p pre section table tbody td th tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that end an open element of these kinds before they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Parts of a page that say what the elements inside them are for.
PARTS = frozenset("article main nav aside header footer form table".split())
# Elements that hold running text; what a block has of them tells a text from a frame around one.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt".split())
SCOPES = frozenset("html body div section article main aside nav header footer ul ol dl table blockquote form figure td th".split())


class Element:
    __slots__ = ("tag", "parent", "names", "label", "part", "chars", "linked", "prose", "share", "framed")

    def __init__(self, tag: str, parent: int, names: tuple[str, ...], label: str | None, part: str = ""):
        self.tag, self.parent, self.names, self.label = tag, parent, names, label
        self.part = part  # the closest of PARTS around it
        self.chars = self.linked = 0  # characters of text below, and those within links
        self.prose = 0  # characters outside links in the element and in running text directly below
        self.share = 0.0  # prose as a share of the page's text outside links
        self.framed = 0  # blocks directly below that hold text of their own


class Page(HTMLParser):
    """Block elements in page order and the runs of text directly inside them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", -1, (), None)]
        self.texts: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("#page", 0)]  # tag and number of each open block
        self.links = 0
        self.new_run = True
        self.in_head = False
        self.silent: list[str] | None = None  # inline elements opened since a silent element without an end tag
        self.parts: list[tuple[str, str, list]] = []  # kind, tag or text, attributes
        self.feed(html)
        self.close()
        ends, i = self._silent_ends(), 0
        while i < len(self.parts):
            kind, value, attrs = self.parts[i]
            if i in ends:
                self.in_head &= value in HEAD
                i = ends[i]
            elif kind == "start":
                self._start(value, attrs)
            elif kind == "end":
                self._close(value)
            else:
                self._text(value)
            i += 1
        del self.parts
        for element in reversed(self.elements[1:]):
            above = self.elements[element.parent]
            above.chars += element.chars
            above.linked += element.linked
            if element.tag in PROSE:
                above.prose += element.chars - element.linked
            elif element.prose:
                above.framed += 1
        whole = max(self.elements[0].chars - self.elements[0].linked, 1)
        for element in self.elements:
            element.share = element.prose / whole

    def handle_starttag(self, tag, attrs):
        self.parts.append(("start", tag, attrs))

    def handle_startendtag(self, tag, attrs):
        if tag not in ("svg", "math"):  # only there does the slash mean an empty element
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.parts.append(("end", tag, []))

    def handle_data(self, data):
        self.parts.append(("text", data, []))

    def _silent_ends(self) -> dict[int, int]:
        """Where each silent element ends that has its end tag before an enclosing block ends."""
        ends: dict[int, int] = {}
        opened: list[tuple[str, int]] = []
        count: Counter[str] = Counter()
        for i, (kind, tag, _) in enumerate(self.parts):
            if kind == "text" or tag in INLINE or tag in VOID:
                continue
            if kind == "start":
                opened.append((tag, i))
                count[tag] += 1
            elif count[tag]:
                last = ""
                while last != tag:
                    last, start = opened.pop()
                    count[last] -= 1
                if tag in SILENT:
                    ends[start] = i
        return ends

    def _end(self, tags: set[str], scopes: frozenset[str]) -> bool:
        """Close the innermost open block of these tags, unless a scope lies between; tells whether there was one."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                self.new_run = True
                return True
            if self.open[k][0] in scopes:
                break
        return False

    def _start(self, tag: str, attrs: list) -> None:
        if tag == "head":
            self.in_head = True
            return
        self.in_head &= tag in HEAD
        if tag in SILENT:
            self.silent = []
            return
        if self.silent is not None:
            if tag not in FLOW:
                if tag in INLINE and tag not in VOID:
                    self.silent.append(tag)
                return
            self.silent = None
        if self.in_head:
            return
        if tag == "a":
            self.links = 1
        if tag == "br":
            self._text(" ")
        if tag in INLINE and not (tag == "ins" and attrs):
            return
        self._end({"p"}, SCOPES)
        if tag in ENDS:
            self._end(ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        self.links, self.new_run = 0, True
        names, label = [], None
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
            elif key == "data-main":
                label = value
        above = self.elements[self.open[-1][1]]
        part = above.tag if above.tag in PARTS else above.part
        self.elements.append(Element(tag, self.open[-1][1], tuple(sorted(set(names))), label, part))
        if tag not in VOID:
            self.open.append((tag, len(self.elements) - 1))

    def _close(self, tag: str) -> None:
        if tag == "head":
            self.in_head, self.silent = False, None
        if self.silent and tag in self.silent:
            self.silent.remove(tag)
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE and tag != "ins" or self._end({tag}, frozenset()):
            self.silent = None

    def _text(self, data: str) -> None:
        if self.in_head and self.silent is None and data.strip():
            self.in_head = False
        if self.in_head or self.silent is not None:
            return
        number = self.open[-1][1]
        if self.new_run or not self.texts or self.texts[-1][0] != number:
            self.texts.append((number, []))
            self.new_run = False
        self.texts[-1][1].append(data)
        self.elements[number].chars += len(data)
        self.elements[number].linked += len(data) * self.links
        self.elements[number].prose += len(data) * (1 - self.links)


def traits(element: Element) -> tuple:
    """What an element shows of itself.

    Its tag with the part of the page it is in and how much of its text is links, how much
    running text it holds, alone and against the whole page, how many blocks with text it
    frames, and its names.
    """
    length = min(int(math.log2(element.prose + 1)) // 2, 5)
    linked = int(3 * element.linked / element.chars + 0.5) if element.chars else 0
    return (("tag", element.tag, element.part, linked), ("text", element.tag in PROSE, length, min(int(5 * element.share), 3)),
            ("frame", element.tag in PROSE, min(element.framed, 3)), *(("name", n) for n in element.names))


def training_pages() -> list[str]:
    """The made-up pages that the default model learns from."""
    return sample_pages(TRAINING_PAGES) + varied_pages(TRAINING_PAGES)


class MainTextModel:
    """Chances learned from pages whose elements are marked with ``data-main``."""

    def __init__(self, pages: Iterable[str]):
        seen: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
        moves = [[1.0, 1.0], [1.0, 1.0]]
        totals: Counter[tuple[str, int]] = Counter()
        for html in pages:
            labels = [0]
            elements = Page(html).elements
            for element in elements[1:]:
                label = labels[element.parent] if element.label is None else int(element.label == "1")
                labels.append(label)
                moves[labels[element.parent]][label] += 1
                for trait in traits(element):
                    seen[trait][label] += 1
                    totals[trait[0], label] += 1
                totals["all", label] += 1
        self.moves = [[n / sum(row) for n in row] for row in moves]
        # How much likelier a trait is in the main text than outside; names count by presence only.
        self.odds = {trait: (n[1] / (totals["all", 1] + 1)) / (n[0] / (totals["all", 0] + 1)) for trait, n in seen.items()}

    def chances(self, elements: list[Element]) -> list[float]:
        """Chance of each element to be main text, given the whole page.

        Going up, each element tells the one above how well both of its states fit
        everything below; going down, each hears the same about all the rest.
        """
        count = len(elements)
        (stay_out, enter), (leave, stay_in) = self.moves
        own = [1.0] * count  # odds from the element and what is below it
        up_out, up_in = [1.0] * count, [1.0] * count  # its message for each state of the element above
        for i in range(count - 1, 0, -1):
            element = elements[i]
            odds = own[i]
            for trait in traits(element):
                odds *= self.odds.get(trait, 1.0)
            own[i] = odds = min(max(odds, 1e-60), 1e60)
            up_out[i], up_in[i] = stay_out + enter * odds, leave + stay_in * odds
            own[element.parent] = min(max(own[element.parent] * up_in[i] / up_out[i], 1e-60), 1e60)
        result, above = [0.0] * count, [0.0] * count  # the page itself is not main text
        for i in range(1, count):
            parent = elements[i].parent
            rest = above[parent] * up_out[i] / up_in[i]
            prior = (enter + stay_in * rest) / (stay_out + leave * rest)
            above[i] = min(prior * own[i], 1e60)
            result[i] = above[i] / (1 + above[i])
        return result

    def extract(self, html: str | None) -> str:
        """Blocks of the main text in page order, joined by an empty line."""
        if not html:
            return ""
        page = Page(html)
        chances = self.chances(page.elements)
        blocks = (" ".join("".join(parts).split()) for number, parts in page.texts if chances[number] > 0.5)
        return "\n\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      labelled: Iterable[str] | None = None) -> DataFrame:
    """The main text of every page, from its whole source.

    Returns the ``keep`` columns and ``text``: the article without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments. Character
    references are decoded and white space within a block becomes one space. ``text`` is
    empty for a null or empty page and where nothing looks like main text. The model learns from
    ``labelled`` pages (see ``page_samples``), by default from made-up ones. Other
    columns are not read; an empty input gives an empty result.
    """
    model = MainTextModel(training_pages() if labelled is None else labelled)
    kept = pages.select(F.col(html_column).alias("_html"), *keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([model.extract(html.as_py()) for html in part.column(0)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], texts], names=[*keep, "text"])

    return kept.mapInArrow(extract, StructType(kept.schema.fields[1:] + StructType.fromDDL("text string").fields))
