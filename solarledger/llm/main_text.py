"""Extracts the main text of web pages with the help of a style tree per site."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.llm.common import read
from solarledger.sources.storage import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
MAIN = frozenset(("article", "main"))
# Elements whose text is never main text, and words in class, id or role that say the same of any element.
ASIDE = frozenset("aside button dialog footer head menu nav script select style svg template".split())
# Of these, the ones whose text may stand amid a sentence of the page or is never shown.
SILENT = frozenset("button head script select style svg template".split())
REPLY_WORDS = frozenset("comment comments disqus replies respond".split())
ASIDE_WORDS = REPLY_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies menu modal nav navbar "
    "navigation newsletter notice notices popup promo promoted share sharing sidebar social sponsor sponsored subscribe".split())
# Also page furniture, unless inside an article, where they hold its own title.
PAGE_WORDS = frozenset(("header", "masthead", "footer"))
WORD_BREAK = re.compile(r"[^a-z0-9]+")
# Elements whose end tag may be left out: what their start tag ends, and the elements around them beyond which it doesn't reach.
LISTS, TABLES = ("ul", "ol", "menu"), ("table",)
ENDS = {
    "li": (("li",), LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), TABLES), "th": (("td", "th"), TABLES), "tr": (("tr", "caption"), TABLES),
    "thead": (("thead", "tbody", "tfoot", "caption"), TABLES), "tbody": (("thead", "tbody", "tfoot", "caption"), TABLES),
    "tfoot": (("thead", "tbody", "tfoot", "caption"), TABLES), "option": (("option",), ("select",))}
# Blocks that head the text after them.  First-level headings that a site repeats hold its name.
HEADINGS = frozenset("h2 h3 h4 h5 h6 dt th legend summary caption".split())
MIN_PAGES = 4
MIN_IMPORTANCE = 0.3

BRANCH_SCHEMA = "host string, page_hash long, branch long, style long, content long"


class Element(NamedTuple):
    tag: str = ""
    node: int = 0  # its place in the page's tree
    hidden: bool = False
    silent: bool = False  # its text isn't part of the page's text at all
    inside: bool = False  # an article
    mark: int = 0  # the innermost element around it, itself included, that a word or a form marks as furniture
    reply: bool = False
    furniture: bool = False


class Node(NamedTuple):
    parent: int
    branch: int  # hash of the tags and classes from the root down to it


class Block(NamedTuple):
    node: int
    tag: str
    text: str
    inside: bool  # an article
    furniture: bool  # as tags or class words say


class Stack:
    """The open elements of a page, with the places of each tag."""

    def __init__(self) -> None:
        self.elements = [Element()]
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.elements))
        if element.tag in BLOCKS:
            self.blocks.append(len(self.elements))
        self.elements.append(element)

    def last(self, *tags: str) -> int:
        """The place of the innermost open element of these tags, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, place: int) -> None:
        """End the element at `place` and all inside it."""
        while place and len(self.elements) > place:
            tag = self.elements.pop().tag
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()

    def close_before(self, tag: str) -> None:
        """End the elements that the start of `tag` ends."""
        if tag in BLOCKS and self.blocks and self.elements[self.blocks[-1]].tag in ("p", "head"):
            self.close(self.blocks[-1])
        if tag in ENDS:
            ended, around = ENDS[tag]
            outermost = min((self.places[t][-1] for t in ended if self.places.get(t) and self.places[t][-1] > self.last(*around)), default=0)
            self.close(outermost)


def holder_marks(found: list[tuple[str, Element]], marks: dict[int, tuple[int, int]]) -> set[int]:
    """The marks to ignore, as the elements that bear them hold the page's main part.

    That is its articles, those among replies last, else its main element, else its first-level headings; of
    several, the ones with the fewest marks count.  `marks` gives each mark's next outer one and its depth.
    """
    ranks = (
        [e.mark for tag, e in found if tag == "article" and not e.reply],
        [e.mark for tag, e in found if tag == "main"],
        [e.mark for tag, e in found if tag == "article"],
        [e.mark for tag, e in found if tag == "h1" and not e.furniture and not e.reply])
    held = next((r for r in ranks if r), [])
    fewest = min((marks[m][1] for m in held), default=0)
    ignored = {0}
    for mark in held:
        while marks[mark][1] <= fewest and mark not in ignored:
            ignored.add(mark)
            mark = marks[mark][0]
    return ignored


def stable_hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def page_tree(page: str) -> tuple[list[Node], list[Block]]:
    """A page's elements merged by path, parents first, and its blocks of text in page order, furniture included.

    A path names the open elements with their classes, but for words with digits and the classes of
    the page and its article, which often differ from page to page.  Class words never mark the whole page or an
    element that holds its article as furniture.  Elements may leave out their end tags where HTML allows it; others
    end with their parent, and a tag cut off by the end of the page is dropped.  Time grows with the length of the page.
    """
    stack = Stack()
    nodes = [Node(0, 0)]
    places: dict[tuple[int, str], int] = {}
    marks = {0: (0, 0)}
    parts: list[str] = []
    found: list[tuple[Element, str]] = []
    holders: list[tuple[str, Element]] = []
    at = 0
    while True:
        tag = MARKUP.search(page, at)
        now = stack.elements[-1]
        if not now.silent:
            parts.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        name = (tag[2] or "").lower() if tag else ""
        if (not tag or name in BLOCKS) and parts:
            if text := " ".join("".join(parts).split()):
                found.append((now, text))
            parts = []
        if not tag:
            break
        at = tag.end()
        if name == "br" and not now.silent:
            parts.append(" ")
        if not name or name in VOID:
            continue
        if tag[1]:
            stack.close(stack.last(name))
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        stack.close_before(name)
        now = stack.elements[-1]
        labels = " ".join(NAMES.findall(tag[3])).lower() if tag[3] and name not in ("html", "body") else ""
        words = set(WORD_BREAK.split(labels)) if labels else set()
        furniture = not now.inside and not words.isdisjoint(PAGE_WORDS)
        marked = furniture or name == "form" or not words.isdisjoint(ASIDE_WORDS)
        if marked:
            marks[at] = (now.mark, marks[now.mark][1] + 1)
        step = name if name in MAIN else name + "".join(f".{w}" for w in sorted(words) if w.isalpha())
        node = places.setdefault((now.node, step), len(nodes))
        if node == len(nodes):
            nodes.append(Node(now.node, stable_hash(encoded(f"{nodes[now.node].branch}/{step}"))))
        element = Element(
            name, node, now.hidden or name in ASIDE or (name == "header" and not now.inside), now.silent or name in SILENT, now.inside or name in MAIN,
            at if marked else now.mark, now.reply or not words.isdisjoint(REPLY_WORDS), now.furniture or furniture)
        stack.push(element)
        if not element.hidden and (name in MAIN or name == "h1"):
            holders.append((name, element))
    ignored = holder_marks(holders, marks)
    return nodes, [Block(e.node, e.tag, text, e.inside, e.hidden or e.mark not in ignored) for e, text in found]


def marked_main(found: list[Block]) -> list[Block]:
    """The blocks inside the page's article, or all blocks if it marks none, without what is marked as furniture."""
    shown = [b for b in found if not b.furniture]
    return [b for b in shown if b.inside] or shown


def leaf(node: Node, text: str) -> int:
    return stable_hash(encoded(f"{node.branch}\n{text}"))


def branch_hashes(nodes: list[Node], found: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Each branch that holds text, with hashes of its presentation (the elements below it) and of its content."""
    style: list[list[bytes]] = [[] for _ in nodes]
    content: list[list[bytes]] = [[] for _ in nodes]
    for block in found:
        style[block.node].append(b".")
        content[block.node].append(xxhash.xxh64_digest(encoded(block.text)))
    for place in range(len(nodes) - 1, -1, -1):
        if content[place]:
            node, looks, reads = nodes[place], b"".join(style[place]), b"".join(content[place])
            yield node.branch, stable_hash(looks), stable_hash(reads)
            if place:
                style[node.parent].append(node.branch.to_bytes(8, "big", signed=True) + xxhash.xxh64_digest(looks))
                content[node.parent].append(xxhash.xxh64_digest(reads))


def site_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and branch: hashes of its presentation and of its content.

    Each block is a leaf of its own besides, with the branch it stands in and no presentation.
    """
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            nodes, found = page_tree(page or "")
            own = stable_hash(encoded("\n".join(b.text for b in marked_main(found))))
            rows += [(host, own, nodes[b.node].branch, None, leaf(nodes[b.node], b.text)) for b in found]
            rows += [(host, own, *hashes) for hashes in branch_hashes(nodes, found)]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page_hash", "branch", "style", "content"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches and leaves of each host's style tree that look and read the same on its pages: host, plain (array of hashes).

    The importance of a branch is the greater of two entropies over the host's distinct pages, that of its
    presentations and that of its contents, as a share of the greatest possible.  A leaf's importance is
    the share of the pages with its branch that lack it.  What is seen on fewer than MIN_PAGES distinct pages is important.
    """
    tree = materialize(pages.select("host", "html").mapInArrow(site_branches, BRANCH_SCHEMA).distinct(), "site-branches")
    branches = tree.where("style is not null")
    entropies = None
    for feature in ("style", "content"):
        counts = branches.groupBy("host", "branch", feature).agg(F.count(F.lit(1)).alias("n"))
        sums = counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted"))
        own = sums.where(F.col("pages") >= MIN_PAGES).select(
            "host", "branch", *(["pages"] if entropies is None else []),
            ((F.log("pages") - F.col("weighted") / F.col("pages")) / F.log("pages")).alias(feature))
        entropies = own if entropies is None else entropies.join(own, ["host", "branch"])
    entropies = materialize(entropies, "branch-importance")
    leaves = (tree.where("style is null").groupBy("host", "branch", "content").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES)
              .join(entropies.select("host", "branch", "pages"), ["host", "branch"]).where(1 - F.col("n") / F.col("pages") < MIN_IMPORTANCE))
    low = entropies.where(F.greatest("style", "content") < MIN_IMPORTANCE).select("host", F.col("branch").alias("plain")).union(leaves.select("host", "content"))
    return materialize(low.groupBy("host").agg(F.collect_list("plain").alias("plain")), "plain-branches")


def main_blocks(page: str, plain: frozenset[int] = frozenset()) -> list[str]:
    """The blocks of the page's main text: neither marked as furniture nor in the `plain` branches and leaves of its site.

    A plain heading stays if the block after it does, as many pages head their own text alike.
    """
    nodes, found = page_tree(page)
    low = [False] * len(nodes)
    for place, node in enumerate(nodes):
        low[place] = low[node.parent] or node.branch in plain
    texts: list[str] = []
    heads = False
    for block in reversed(marked_main(found)):
        own = not low[block.node] and leaf(nodes[block.node], block.text) not in plain
        heads = own or (heads and block.tag in HEADINGS)
        if heads:
            texts.append(block.text)
    return texts[::-1]


def main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("plain").to_pylist(), strict=True)
        texts = ["\n".join(main_blocks(page or "", frozenset(low or ()))) for page, low in pages]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, its main text with one line per block.

    All pages of a host are merged whole into a style tree, and branches and blocks that hardly differ between
    them are removed, inside articles too, but for headings of a page's own text.  Besides, elements that say so themselves (menus, footers, forms,
    adverts, comments and the like) are left out, and so is what stands outside the article of a page that marks one.
    Null pages have an empty text; pages without a url share one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    low = unimportant_branches(hosted)
    joined = hosted.join(broadcast_within(low, low.select(F.sum(F.size("plain"))).first()[0] or 0), "host", "left")
    return joined.select("page_id", "url", "html", "plain").mapInArrow(main_texts, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    return extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
