"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is a row of text blocks. Markup, link density and length give each
block a cost for calling it content and one for calling it boilerplate; these
become edges to the two terminals of a flow network. Blocks that are
neighbours on the page or in its element tree are joined by edges that a cut
between them has to pay for. The cheapest cut labels all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
NOT_PARAGRAPHS = BLOCK_TAGS - {"p"}
#: Elements that end an open one of their kind, unless one of these lies between.
BETWEEN = {
    **dict.fromkeys(("li", "dt", "dd"), BLOCK_TAGS - frozenset("address div p li dt dd".split())),
    **dict.fromkeys(("tr", "td", "th"), frozenset(["table"])),
}
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
SILENT_TAGS = frozenset(
    "script style head title noscript template svg math iframe object select option button textarea canvas audio video".split()
)
#: Elements, and words in class, id or role, that hold something other than the article.
ASIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "dialog disqus discussion footer form login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination pager popup promo promoted promotion related replies reply responses search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar topbar widget alert complementary contentinfo".split()
)
#: Of these, words that also name parts of an article, such as a paper's discussion.
AMBIGUOUS_WORDS = frozenset("discussion form notice notices related replies reply responses search share sharing".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content post entry story main body text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[int, ...]  # numbers of the enclosing elements, outermost first
    linked: int  # characters inside links
    heading: bool
    in_article: bool
    in_aside: bool
    doubtful: bool  # in a part of the article with an ambiguous name


class BlockReader(HTMLParser):
    """Cuts a page into blocks; tolerates elements that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool, bool, bool]] = []  # tag, number, in article, in aside, doubtful
        self.elements = 0
        self.parts: list[str] = []
        self.linked = self.silent = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            marks = self.open[-1][2:] if self.open else (False, False, False)
            around = [x for x in self.open if x[0] in BLOCK_TAGS]
            heading = bool(around) and around[-1][0] in HEADINGS
            self.blocks.append(Block(text, tuple(x[1] for x in around), self.linked, heading, *marks))
        self.parts, self.linked = [], 0

    def finish(self) -> None:
        """Handle what is left at the end of a page that stops early."""
        self.close()
        self.flush()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            self.leave("p", within=NOT_PARAGRAPHS)  # a paragraph ends where any block starts
            if tag in BETWEEN:
                self.leave(tag, within=BETWEEN[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        in_article, in_aside, doubtful = self.open[-1][2:] if self.open else (False, False, False)
        if tag in BLOCK_TAGS and tag not in ("html", "body"):
            words = {w for k, v in attrs if v and k in ("class", "id", "role") for w in WORD.findall(v.lower())} if attrs else ()
            aside = ASIDE_WORDS.intersection(words)
            if in_article:
                if tag in HEADINGS:  # named after their own text
                    aside = frozenset()
                doubtful = doubtful or not AMBIGUOUS_WORDS.isdisjoint(aside)
                aside -= AMBIGUOUS_WORDS
            in_aside = in_aside or tag in ASIDE_TAGS or tag == "header" and not in_article or bool(aside)
            in_article = in_article or tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(words)
        self.elements += 1
        self.open.append((tag, self.elements, in_article, in_aside, doubtful))
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                for gone in self.open[i:]:
                    self.silent -= gone[0] in SILENT_TAGS
                    self.links -= gone[0] == "a"
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def content_evidence(block: Block, longest: int = 0) -> float:
    """How much dearer it is to call the block boilerplate than content; negative for boilerplate.

    Where nothing names the article and the page has long texts, short ones tell little: they go with their neighbours.
    """
    score = 0.3 - min(longest, 400) / 267 + min(len(block.text), 400) / 133 - 4 * min(1.0, block.linked / len(block.text))
    score += 1.0 if block.heading else 0.0
    score += 0.5 if block.text[-1] in ".!?:;\"'”»)" else 0.0
    return score + 6 * block.in_article - 14 * block.in_aside - 5.5 * block.doubtful


def smoothness(a: Block, b: Block) -> float:
    """Price of labelling two blocks differently: high where they hang close together in the tree."""
    shared = next((i for i, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))
    return 18.0 / (len(a.path) + len(b.path) - 2 * shared + 1) ** 2


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the cheapest cut.

    A node's evidence is its capacity from the source or, if negative, to the
    sink. Each node in turn pushes its flow along shortest augmenting paths.
    Once it reaches no node with room to the sink, neither will any node that
    it does reach: they are all kept and never searched again, so that the
    time grows with the page and not with its square.
    """
    n = len(evidence)
    supply, demand = [max(e, 0.0) for e in evidence], [max(-e, 0.0) for e in evidence]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, price in edges:
        room[a][b] = room[a].get(b, 0.0) + price
        room[b][a] = room[b].get(a, 0.0) + price
    kept = [False] * n
    for start in range(n):
        while supply[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: -1}, deque([start]), None
            while queue and end is None:
                i = queue.popleft()
                for j, r in room[i].items():
                    if r > 1e-9 and j not in came and not kept[j]:
                        came[j] = i
                        queue.append(j)
                        if demand[j] > 1e-9:
                            end = j
                            break
            if end is None:
                for i in came:
                    kept[i] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(supply[start], demand[end], *(room[a][b] for b, a in zip(path, path[1:])))
            supply[start] -= flow
            demand[end] -= flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(html: str | None) -> str:
    """The page's article, its blocks joined by empty lines; empty if it has none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.finish()
    blocks = reader.blocks
    edges, last_of_parent = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, smoothness(blocks[i - 1], block)))
        parent = block.path[-2:-1]
        before = last_of_parent.get(parent)
        if before is not None and before < i - 1:  # siblings with something else between them
            edges.append((before, i, smoothness(blocks[before], block)))
        last_of_parent[parent] = i
    longest = max((len(b.text) - b.linked for b in blocks), default=0)
    kept = minimum_cut([content_evidence(b, longest) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages``: ``page_id, url, text, n_chars``.

    Null or empty html gives an empty text. Other columns are not read.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("html").map(main_text, na_action=None)
            yield batch.assign(text=texts, n_chars=texts.map(len).astype("int64"))

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )


def page_texts(spark, warehouse):
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{warehouse}/pages.parquet"))
