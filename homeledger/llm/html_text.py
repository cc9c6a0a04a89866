"""Main text of web pages by minimum cut over their text blocks.

A page is read once into text blocks. Each block gets two integer costs from a small linear
classifier: the price of calling it boilerplate and the price of calling it content. They become
capacities from the source and to the sink of a flow network. Neighbouring blocks, and blocks with
the same parent element, are tied by edges that cost something to cut, so a short sentence between
paragraphs stays with them and a long notice between menus stays out. The minimum cut, found by
maximum flow, is the cheapest labelling of the whole page.

Edge cases: a null or empty page has an empty text; unclosed and stray tags, truncated pages and
broken character references are read as far as they go; the content of a button, drawing or other
element that is not page text is left out only if the element has an end tag, so a missing one never
hides what follows; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.rows import slices
from homeledger.session import ship_python_code

# Elements whose content is characters up to their end tag, never markup.
RAW = {"script", "style", "textarea", "title", "iframe"}
# Elements whose content is markup, but not text of the page.
UNSEEN = {"noscript", "template", "svg", "math", "select", "datalist", "option", "button", "object", "canvas", "audio", "video"}
# Elements that a slash ends at once, as it does all elements inside them.
FOREIGN = {"svg", "math"}
# Elements that stand inside a line of text; all others start and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins",
    "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "br",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements an opening tag closes if they are still open, as HTML implies.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
MAIN = {"article", "main"}
_FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|footer|header|masthead|sidebar|side|aside|related|"
    r"share|sharing|social|comments?|replies|respond|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|widget|"
    r"copyright|legal|disclaimer|pagination|pager|tags|toolbar|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.IGNORECASE)
_TAG = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

# Weights of the block classifier; a positive sum speaks for content.
WEIGHTS = {"bias": -0.6, "main": 3.0, "frame": -6.0, "main_name": 1.0, "heading": 0.5, "paragraph": 1.0, "list": -0.8, "words": 0.9, "links": -4.0, "sentence": 0.7}
NEXT_TIE, PARENT_TIE = 0.6, 0.5
_UNIT = 100


@dataclass
class Block:
    text: str
    linked: int
    tag: str
    parent: int
    frame: bool
    main: bool
    main_name: bool


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in page order."""
    # Open elements: (tag, number, in a frame part, in a main part, in a part named as main).
    stack = [("", 0, False, False, False)]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = number = at = 0
    # Open elements of UNSEEN: (depth, blocks, parts, number of parts, linked) as they were before each.
    unseen: list[tuple[int, int, list[str], int, int]] = []

    def close_block() -> None:
        nonlocal linked, parts
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            block = next(e for e in reversed(stack) if e[0] not in INLINE)
            parent = stack[-2][1] if len(stack) > 1 and block is stack[-1] else block[1]
            blocks.append(Block(text, min(linked, len(text)), block[0], parent, *stack[-1][2:]))
        parts = []
        linked = 0

    def leave(depth: int, at_end_tag: bool = False) -> None:
        """End the open elements from ``depth`` on; an unseen one that has its end tag takes its text along."""
        nonlocal linked, links, parts
        links -= sum(e[0] == "a" for e in stack[depth:])
        del stack[depth:]
        while unseen and unseen[-1][0] >= depth:
            place, kept, before, size, linked_before = unseen.pop()
            if at_end_tag and place == depth:
                parts, linked = before, linked_before
                del blocks[kept:], parts[size:]

    while at < len(page):
        found = _TAG.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at:
            parts.append(page[at:stop])
            linked += (stop - at) * (links > 0)
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if tag not in INLINE:
                close_block()
            elif depth and any(e[0] not in INLINE for e in stack[depth + 1 :]):
                depth = 0
            if depth:
                leave(depth, at_end_tag=True)
            continue
        if found[0].endswith("/>") and (tag in FOREIGN or any(stack[e[0]][0] in FOREIGN for e in unseen[-1:])):
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?:[\\s/][^>]*)?>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in UNSEEN:
            if tag == "option" and stack[-1][0] == "option":
                leave(len(stack) - 1)
            unseen.append((len(stack), len(blocks), parts, len(parts), linked))
        elif tag not in INLINE:
            close_block()
            ends = IMPLIED_ENDS.get(tag, set())
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == "p" or stack[i][0] in ends or stack[i][0] not in INLINE), 0)
            if depth and (stack[depth][0] == "p" or stack[depth][0] in ends):
                leave(depth)
        if tag in VOID:
            continue
        number += 1
        _, _, frame, main, named = stack[-1]
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
        in_page_part = tag == "header" and main
        frame = frame or (tag in FRAME and not in_page_part) or bool(found[3] and _HIDDEN.search(found[3]))
        frame = frame or bool(names and tag not in ("html", "body", "article", "main") and _FRAME_NAMES.search(names))
        stack.append((tag, number, frame, main or tag in MAIN, named or bool(names and _MAIN_NAMES.search(names))))
        links += tag == "a"
    close_block()
    return blocks


def content_score(block: Block) -> float:
    """The classifier's evidence that a block is content, in log odds."""
    words = block.text.count(" ") + 1
    w = WEIGHTS
    score = w["bias"] + w["words"] * min(math.log(words), 4.0) + w["links"] * block.linked / len(block.text)
    score += w["main"] * block.main + w["frame"] * block.frame + w["main_name"] * block.main_name
    score += w["heading"] * (block.tag in ("h1", "h2", "h3")) + w["paragraph"] * (block.tag == "p") + w["list"] * (block.tag == "li")
    return score + w["sentence"] * (block.text[-1] in ".!?…\"”»")


class FlowNetwork:
    """Maximum flow by shortest augmenting paths (Dinic), for small integer networks."""

    def __init__(self, nodes: int) -> None:
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.left: list[int] = []

    def add(self, a: int, b: int, forward: int, back: int = 0) -> None:
        self.edges[a].append(len(self.to))
        self.to.append(b)
        self.left.append(forward)
        self.edges[b].append(len(self.to))
        self.to.append(a)
        self.left.append(back)

    def levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source], todo = 0, deque([source])
        while todo:
            node = todo.popleft()
            for e in self.edges[node]:
                if self.left[e] and level[self.to[e]] < 0:
                    level[self.to[e]] = level[node] + 1
                    todo.append(self.to[e])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Send the maximum flow; True for nodes on the source's side of the minimum cut."""
        while (level := self.levels(source))[sink] >= 0:
            following, path, node = [0] * len(self.edges), [], source
            while True:
                if node == sink:
                    sent = min(self.left[e] for e in path)
                    for e in path:
                        self.left[e] -= sent
                        self.left[e ^ 1] += sent
                    full = next(i for i, e in enumerate(path) if not self.left[e])
                    node = self.to[path[full] ^ 1]
                    del path[full:]
                    continue
                while following[node] < len(self.edges[node]):
                    e = self.edges[node][following[node]]
                    if self.left[e] and level[self.to[e]] == level[node] + 1:
                        break
                    following[node] += 1
                else:
                    if node == source:
                        break
                    node = self.to[path.pop() ^ 1]
                    following[node] += 1
                    continue
                path.append(e)
                node = self.to[e]
        return [d >= 0 for d in level]


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Whether each block is content, by the minimum cut of the page's network."""
    source, sink = len(blocks), len(blocks) + 1
    network = FlowNetwork(len(blocks) + 2)
    last_of_parent: dict[int, int] = {}
    for i, block in enumerate(blocks):
        cost = round(_UNIT * content_score(block))
        if cost > 0:
            network.add(source, i, cost)
        elif cost < 0:
            network.add(i, sink, -cost)
        if i and blocks[i - 1].frame == block.frame:
            network.add(i - 1, i, round(_UNIT * NEXT_TIE), round(_UNIT * NEXT_TIE))
        sibling = last_of_parent.get(block.parent)
        if sibling is not None:
            network.add(sibling, i, round(_UNIT * PARENT_TIE), round(_UNIT * PARENT_TIE))
        last_of_parent[block.parent] = i
    return network.source_side(source, sink)[: len(blocks)]


def main_text(page: str) -> str:
    """The content blocks of a page, joined by empty lines."""
    blocks = read_blocks(page)
    return "\n\n".join(b.text for b, content in zip(blocks, label_blocks(blocks)) if content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    ship_python_code()
    narrow = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    found = narrow.mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
