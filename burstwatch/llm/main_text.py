"""Main text of web pages, found by the text and punctuation of their tag paths.

A page is read into blocks of text, each with the path of elements that holds it.  Text
length and punctuation are summed per path and divided by the path's blocks.  The
product of both, less the share of link text, is the weight of a path.  Weights are
smoothed over neighbouring paths by adding them up along the tree: the content root is
the deepest element that still holds nearly all of the page's weight.  All text of its
article elements, or of its main element if it has none, is kept, links included.  Other
paths below it are kept whole when enough of their text is not link text, so short
paragraphs and headings stay.  Without an article element, sentences beside the content
root stay too, such as a lead paragraph in an element of its own, with the headings,
paragraphs and lists next to them.  Menus, notices, adverts, forms and comments, known
by element or by class and id, weigh nothing.  A class or id does not count on an
element that holds the article itself, such as a wrapper named ``has-sidebar``.

One page is one row of work: the job is a single pass without a shuffle.  Paths
form a tree, so the time for a page grows with its length, however deep its
elements nest.

Defined cases: null or empty markup gives an empty text, as does a page of
boilerplate only.  Markup cut off inside a tag loses that tag alone.  Repeated
rows are read row by row and further columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.tables import read

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template svg math iframe object canvas audio video title".split())
CONTROLS = set("form button select textarea input label fieldset".split())
BOILERPLATE = set("nav footer aside dialog menu".split()) | UNSEEN | CONTROLS
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTENT = {"article", "main"}
# Elements that share one path with their like in the same parent.
SHARED = HEADINGS | {"p", "li"}
# Elements that are part of a text, however much of it they hold.
PARTS = set("blockquote ul ol dl pre figure details".split())
# Words in a class or id that mark an element as something else than the article.
LABELS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs footer sidebar widget widgets related recommended share sharing social comment comments "
    "disqus reply replies cookie cookies consent notice notices alert popup modal newsletter subscribe signup login "
    "search pagination pager copyright".split()
)
HEADER_LABELS = {"header", "masthead", "topbar"}
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
OPEN_TAG_AT_END = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
ROOT_SHARE = 0.9
# So many times the text outside labelled elements must a single path within one weigh to be the article.
ARTICLE_RATIO, ARTICLE_CHARS = 4, 250
MAX_LINK_SHARE = 0.5


class Block(NamedTuple):
    """One line of text: its path, the characters of it in links, and the innermost labelled element around it."""

    path: int
    text: str
    links: int
    label: int


class Paths:
    """Tree of tag paths, numbered in page order, so that a deep page costs no more than a flat one."""

    def __init__(self) -> None:
        self.names, self.parents = [""], [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, parent: int, tag: str) -> int:
        """Path of an element in ``parent``. Paragraphs, list items and headings share one; others have their own."""
        shared = tag in SHARED
        if shared and (parent, tag) in self._numbers:
            return self._numbers[parent, tag]
        self.names.append(tag)
        self.parents.append(parent)
        if shared:
            self._numbers[parent, tag] = len(self.names) - 1
        return len(self.names) - 1

    def within(self, marked: Callable[[int], bool]) -> list[bool]:
        """For each path, whether it or one around it is marked."""
        found = [marked(0)]
        for path in range(1, len(self.names)):
            found.append(found[self.parents[path]] or marked(path))
        return found


class Element(NamedTuple):
    tag: str
    path: int
    boilerplate: bool
    label: int  # innermost labelled element, this one included


class BlockReader(HTMLParser):
    """Collects each block outside boilerplate elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.paths = Paths()
        self.label_parents = [0]
        self._open = [Element("", 0, False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self._text: list[str] = []
        self._links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(self._open[-1].path, text, self._links, self._open[-1].label))
        self._text, self._links = [], 0

    def _last(self, tag: str) -> int:
        """Place of the innermost open ``tag``; 0 if none is open."""
        return self._places[tag][-1] if self._places[tag] else 0

    def _in_article(self) -> bool:
        return any(self._last(tag) for tag in CONTENT)

    def _is_boilerplate(self, tag: str) -> bool:
        return self._open[-1].boilerplate or tag in BOILERPLATE or (tag == "header" and not self._in_article())

    def _is_labelled(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body"):
            return False
        labels = {w for key, value in attrs if key in ("class", "id", "role") for w in re.findall("[a-z]+", (value or "").lower())}
        if tag in CONTENT:
            return bool(labels & {"comment", "comments"})
        return bool(labels & LABELS) or (bool(labels & HEADER_LABELS) and not self._in_article())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            self._close(self._last("p"))  # a block ends the paragraph before it
            if tag == "li" and self._last("li") > max(self._last("ul"), self._last("ol")):
                self._close(self._last("li"))
        around = self._open[-1]
        boilerplate = self._is_boilerplate(tag)
        labelled = not boilerplate and self._is_labelled(tag, attrs)
        if labelled or (boilerplate and not around.boilerplate):
            self._end_block()
        label = around.label
        if labelled:
            self.label_parents.append(label)
            label = len(self.label_parents) - 1
        path = around.path if tag in INLINE else self.paths.below(around.path, tag)
        self._places[tag].append(len(self._open))
        self._open.append(Element(tag, path, boilerplate, label))

    def _close(self, place: int) -> None:
        """Close the element at ``place`` and all in it; 0 closes none."""
        while place and len(self._open) > place:
            self._places[self._open.pop().tag].pop()

    def handle_endtag(self, tag: str) -> None:
        place = self._last(tag)
        if not place:
            return
        if tag not in INLINE or self._open[-1].label != self._open[place - 1].label:
            self._end_block()
        self._close(place)

    def handle_data(self, data: str) -> None:
        if self._open[-1].boilerplate:
            return
        self._text.append(data)
        if self._last("a"):
            self._links += len(data.strip())

    def finish(self) -> tuple[list[Block], Paths]:
        self.close()
        self._end_block()
        return outside_labels(self.blocks, self.paths, self.label_parents), self.paths


class PathWeights:
    """Text length, punctuation, link characters and blocks of every tag path, and the weight they give."""

    def __init__(self, blocks: Iterable[Block] = ()) -> None:
        self.sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        self.total = 0.0
        for block in blocks:
            self.add(block)

    def add(self, block: Block) -> None:
        self.total -= self.weight(block.path)
        sums = self.sums[block.path]
        for k, value in enumerate((len(block.text), len(PUNCTUATION.findall(block.text)), block.links, 1)):
            sums[k] += value
        self.total += self.weight(block.path)

    def link_share(self, path: int) -> float:
        return self.sums[path][2] / self.sums[path][0]

    def weight(self, path: int) -> float:
        if path not in self.sums:
            return 0.0
        length, punctuation, _, count = self.sums[path]
        return length * (1 + punctuation / count) * max(0.0, 1 - self.link_share(path))

    def is_prose(self, path: int) -> bool:
        """Whether the blocks of ``path`` hold one punctuation mark or more on average."""
        return self.sums[path][1] >= self.sums[path][3]


def outside_labels(blocks: list[Block], paths: Paths, label_parents: list[int]) -> list[Block]:
    """Blocks outside labelled elements, where those around the article do not count as labelled."""
    by_label: dict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        by_label[block.label].append(block)
    if by_label.keys() <= {0}:
        return blocks
    weights = PathWeights(blocks)
    best = max(weights.sums, key=weights.weight)
    opened = {0}
    if weights.sums[best][0] >= ARTICLE_CHARS or paths.within(lambda path: paths.names[path] in CONTENT)[best]:
        around = [next(block.label for block in blocks if block.path == best)]
        while around[-1]:
            around.append(label_parents[around[-1]])
        left = PathWeights(by_label[0])
        for label in reversed(around[:-1]):  # from the outermost on
            if weights.weight(best) < ARTICLE_RATIO * left.total:
                break
            opened.add(label)
            for block in by_label[label]:
                left.add(block)
    return [block for block in blocks if block.label in opened]


def content_root(weights: PathWeights, paths: Paths) -> int:
    """Deepest element that holds ``ROOT_SHARE`` of all weight; an article is not entered, nor is a part of a text."""
    held = {path: weights.weight(path) for path in weights.sums}
    inner: dict[int, list[int]] = defaultdict(list)
    for path in range(len(paths.names) - 1, 0, -1):
        if path in held:
            parent = paths.parents[path]
            held[parent] = held.get(parent, 0.0) + held[path]
            if paths.names[path] not in SHARED | PARTS:
                inner[parent].append(path)
    root = 0
    while paths.names[root] not in CONTENT:
        best = max(reversed(inner[root]), key=held.__getitem__, default=0)
        if not best or held[best] < ROOT_SHARE * held[0]:
            break
        root = best
    return root


def beside_root(weights: PathWeights, paths: Paths, root: int) -> set[int]:
    """Paths outside ``root`` that belong to the text: those of sentences, and of all paragraphs, headings and lists next to them or to the root."""
    names, parents = paths.names, paths.parents
    if names[root] in CONTENT:
        return set()
    prose = {path for path in weights.sums if weights.is_prose(path)}
    holders = {parents[path] for path in prose if names[path] == "p"}
    while root:
        root = parents[root]
        holders.add(root)
    beside = {path for path in weights.sums if names[path] in HEADINGS | {"p"} and parents[path] in holders}
    return prose | beside | {path for path in weights.sums if names[path] == "li" and parents[parents[path]] in holders}


def extract(html: str) -> str:
    """Main text of one page, one line per block."""
    reader = BlockReader()
    reader.feed(OPEN_TAG_AT_END.sub("", html))
    blocks, paths = reader.finish()
    if not blocks:
        return ""
    weights = PathWeights(blocks)
    root = content_root(weights, paths)
    in_root = paths.within(lambda path: path == root)
    beside = beside_root(weights, paths, root)
    in_article = paths.within(lambda path: in_root[path] and paths.names[path] == "article")
    if not any(in_article[path] for path in weights.sums):
        in_article = paths.within(lambda path: in_root[path] and paths.names[path] == "main")
    kept = {
        path
        for path in weights.sums
        if in_article[path]
        or ((in_root[path] or paths.names[path] == "h1" or path in beside) and weights.link_share(path) <= MAX_LINK_SHARE)
    }
    return "\n".join(block.text for block in blocks if block.path in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([extract(html.as_py() or "") for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = rows.mapInArrow(_extract, "page_id BIGINT, url STRING, text STRING")
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read(spark, root, "pages"))
