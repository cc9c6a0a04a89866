"""One Arrow pass over fetched pages that collects the raw parts of each listing.

Spark has no HTML parser, so this is the one place where page bytes are read in Python: the
standard library's tolerant ``html.parser`` builds a small element tree per page inside
``mapInArrow``, and the pass returns only raw strings and string lists (card fields, image
``srcset`` values, the price text, feature items, the tenure text, readable text). Everything
after that (first URLs, size filters, repeats, room classification, tenure patterns) is done
by Spark expressions in :mod:`homeledger.operators.extract`.

Where the parts sit is configuration: each (page kind, part) has a tag and a match rule, read
from a selector table. Match rules: ``attr_equals`` (attribute equals value), ``class_token``
(class list holds value), ``class_contains`` (class attribute contains value) and ``tag`` (any
element with that tag).

Text is read as a browser shows it: entities decoded, nothing from comments, scripts or styles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from homeledger.session import ship_python_code

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not page text.
NO_TEXT_TAGS = frozenset({"script", "style", "template"})
# Elements left out of the readable text of a listing: controls, links and dialogs.
DROPPED_FROM_TEXT = frozenset({"button", "svg", "a", "dialog"})

# Elements whose start ends an open paragraph, and elements a paragraph's or list item's end is
# not looked for beyond.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)
PARAGRAPH_SCOPE = frozenset("#document button caption object table td template th".split())
LIST_SCOPE = PARAGRAPH_SCOPE | {"ul", "ol", "menu"}

# Pages are read and returned in groups of this size, whatever the size of Spark's batches.
READ_BYTES = 1 << 20

Selector = dict  # keys: tag, match_kind, attribute, value


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """Builds an element tree; an end tag closes the nearest open element of its name.

    Elements do not know their parents, so a page's tree is freed as soon as it has been read.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]

    def _open(self, tag, attrs, has_content):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(el)
        if has_content:
            self.open.append(el)

    def _end_implied(self, tag, scope):
        """Close the nearest open ``tag``, unless an element of ``scope`` lies between."""
        at = len(self.open) - 1
        while self.open[at].tag not in scope and self.open[at].tag != tag:
            at -= 1
        if self.open[at].tag == tag:
            del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._end_implied("li", LIST_SCOPE)
        if tag in ENDS_PARAGRAPH:
            self._end_implied("p", PARAGRAPH_SCOPE)
        self._open(tag, attrs, tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        at = len(self.open) - 1
        while at and self.open[at].tag != tag:
            at -= 1
        if at:
            del self.open[at:]

    def handle_data(self, data):
        if self.open[-1].tag not in NO_TEXT_TAGS:
            self.open[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _elements(node: Element) -> Iterator[Element]:
    """Descendant elements in document order."""
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, Element):
            yield item
            stack.extend(reversed(item.children))


def _strings(node: Element, skip: frozenset = frozenset()) -> Iterator[str]:
    """Descendant text nodes in document order, leaving out subtrees whose tag is in ``skip``."""
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        elif item.tag not in skip:
            stack.extend(reversed(item.children))


def raw_text(node: Element, separator: str = "") -> str:
    """Text nodes concatenated unchanged, with ``separator`` between them (none by default)."""
    return separator.join(_strings(node))


def packed_text(node: Element) -> str:
    """Each text node stripped, joined with nothing."""
    return "".join(s.strip() for s in _strings(node))


def spaced_text(node: Element, skip: frozenset = DROPPED_FROM_TEXT) -> str:
    """Non-empty stripped text nodes joined by one space, without the ``skip`` subtrees."""
    return " ".join(t for t in (s.strip() for s in _strings(node, skip)) if t)


def matcher(sel: Selector) -> Callable[[Element], bool]:
    tag, kind, attr, value = sel["tag"], sel["match_kind"], sel.get("attribute"), sel.get("value")
    if kind == "attr_equals":
        return lambda el: el.tag == tag and el.attrs.get(attr) == value
    if kind == "class_token":
        return lambda el: el.tag == tag and value in el.attrs.get(attr or "class", "").split()
    if kind == "class_contains":
        return lambda el: el.tag == tag and value in el.attrs.get(attr or "class", "")
    if kind == "tag":
        return lambda el: el.tag == tag
    raise ValueError(f"unknown match kind {kind!r}")


def find_first(node: Element | None, match) -> Element | None:
    if node is None:
        return None
    return next((el for el in _elements(node) if match(el)), None)


def find_all(node: Element | None, match) -> list[Element]:
    return [] if node is None else [el for el in _elements(node) if match(el)]


def child_elements(node: Element, tag: str) -> list[Element]:
    return [c for c in node.children if isinstance(c, Element) and c.tag == tag]


def _srcsets(picture: Element | None) -> list[str]:
    if picture is None:
        return []
    return [el.attrs["srcset"] for el in _elements(picture) if el.tag == "source" and "srcset" in el.attrs]


class PageReader:
    """Reads the raw parts of results and detail pages under a selector configuration."""

    def __init__(
        self,
        selectors: dict[tuple[str, str], Selector],
        tenure_separator: str = "",
        dropped_from_text: frozenset = DROPPED_FROM_TEXT,
    ):
        """``tenure_separator`` goes between the text nodes of the tenure list; the default
        (none) keeps minified pages' glued text, which the tenure patterns expect.
        ``dropped_from_text`` names the elements left out of the readable text."""
        self.sel = selectors
        self.m = {key: matcher(s) for key, s in selectors.items()}
        self.tenure_separator = tenure_separator
        self.dropped_from_text = dropped_from_text

    def results(self, root: Element) -> dict:
        container = find_first(root, self.m[("results", "container")])
        if container is None:
            return {"has_container": False, "cards": None}
        link_attr = self.sel[("results", "link")].get("attribute") or "href"
        cards = []
        for card in find_all(container, self.m[("results", "card")]):
            address = find_first(card, self.m[("results", "address")])
            summary = find_first(card, self.m[("results", "description")])
            anchor = find_first(card, self.m[("results", "link")])
            cards.append(
                {
                    "address": None if address is None else raw_text(address),
                    "description": None if summary is None else raw_text(summary),
                    "href": None if anchor is None else anchor.attrs.get(link_attr),
                }
            )
        return {"has_container": True, "cards": cards}

    def detail(self, root: Element) -> dict:
        out = {
            "has_container": False, "gallery": None, "price_text": None, "room_items": None,
            "tenure_text": None, "floor_plan_srcsets": None, "clean_parts": None,
        }
        plans = find_first(root, self.m[("detail", "floor_plan_container")])
        if plans is not None:
            out["floor_plan_srcsets"] = [
                s for pic in find_all(plans, self.m[("detail", "floor_plan")]) for s in _srcsets(pic)
            ]
        container = find_first(root, self.m[("detail", "container")])
        if container is None:
            return out
        out["has_container"] = True
        gallery = find_first(container, self.m[("detail", "gallery")])
        if gallery is not None:
            out["gallery"] = [
                s
                for item in child_elements(gallery, "li")
                for s in _srcsets(find_first(item, lambda el: el.tag == "picture"))
            ]
        price = find_first(container, self.m[("detail", "price")])
        if price is not None:
            out["price_text"] = raw_text(price)
        rooms = find_first(container, self.m[("detail", "rooms")])
        if rooms is not None:
            out["room_items"] = [packed_text(li) for li in child_elements(rooms, "li")]
        tenure = find_first(container, self.m[("detail", "tenure_block")])
        if tenure is not None:
            out["tenure_text"] = raw_text(tenure, self.tenure_separator)
        out["clean_parts"] = spaced_text(container, self.dropped_from_text)
        return out


CARD_TYPE = pa.struct([("address", pa.string()), ("description", pa.string()), ("href", pa.string())])
PARSED_FIELDS = [
    ("has_container", pa.bool_(), "boolean"),
    ("cards", pa.list_(CARD_TYPE), "array<struct<address:string,description:string,href:string>>"),
    ("gallery", pa.list_(pa.string()), "array<string>"),
    ("price_text", pa.string(), "string"),
    ("room_items", pa.list_(pa.string()), "array<string>"),
    ("tenure_text", pa.string(), "string"),
    ("floor_plan_srcsets", pa.list_(pa.string()), "array<string>"),
    ("clean_parts", pa.string(), "string"),
]


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages in batches of about ``READ_BYTES`` of HTML, or of a single larger page."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and total + size > READ_BYTES:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        yield batch.slice(start)


def _read_batches(reader: PageReader, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_pages(batches):
            kinds = batch.column("kind").to_pylist()
            htmls = batch.column("html").to_pylist()
            cols = {name: [] for name, _, _ in PARSED_FIELDS}
            for kind, html in zip(kinds, htmls):
                root = parse_html(html or "")
                parts = reader.results(root) if kind == "results" else reader.detail(root)
                for name, _, _ in PARSED_FIELDS:
                    cols[name].append(parts.get(name))
            arrays = [batch.column(k) for k in keep] + [
                pa.array(cols[name], type=t) for name, t, _ in PARSED_FIELDS
            ]
            names = keep + [name for name, _, _ in PARSED_FIELDS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def read_selectors(selector_table: DataFrame, max_rows: int = 1000) -> dict[tuple[str, str], Selector]:
    """The selector configuration as a dict keyed by (page kind, part).

    It is a small configuration table; its size is checked before it is brought to the Spark driver.
    """
    n = selector_table.count()
    if n > max_rows:
        raise ValueError(f"selector table has {n} rows; a configuration of at most {max_rows} is expected")
    rows = selector_table.select("page_kind", "part", "tag", "match_kind", "attribute", "value").collect()
    return {(r["page_kind"], r["part"]): r.asDict() for r in rows}


def read_page_parts(
    pages: DataFrame,
    selectors: dict[tuple[str, str], Selector],
    min_partitions: int | None = None,
    reader: PageReader | None = None,
) -> DataFrame:
    """Raw parts of each page; the ``html`` column is consumed and not returned.

    Filter pages (kind, location) before calling, so the filter reaches the Parquet scan.
    ``min_partitions`` spreads an input held in few files over more Python workers; ``reader``
    replaces the default reading options of :class:`PageReader`.
    """
    ship_python_code()
    keep = [c for c in pages.columns if c != "html"]
    if min_partitions and pages.rdd.getNumPartitions() < min_partitions:
        pages = pages.repartition(min_partitions)
    fields = ", ".join(f"{name} {ddl}" for name, _, ddl in PARSED_FIELDS)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")
    reader = reader or PageReader(selectors)
    return pages.mapInArrow(_read_batches(reader, keep), f"{schema}, {fields}")

