"""Fetched forum pages to rows: parsed once per page, on the executors.

The pages are HTML, not well-formed XML, so Spark's XML functions do not
apply.  Each page is tokenised with the standard library's ``html.parser``
in Python tasks and reduced to the raw pieces the jobs need (title,
post blocks with their attributes and texts, topic links).  Everything that
decides validity, ids and stickers is a column expression applied afterwards
in Spark.

Tree rules, as forum scrapers built on ``html.parser`` see a page: an end tag
closes the nearest open element of that name and is ignored when none is
open; void elements (``img``, ``br``...) close at once; nothing else closes
implicitly.  Entities are decoded; comments and the text of ``script`` and
``style`` are not content; a text run made only of ASCII white space reads as
one newline if it holds one, else one space.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babillard.session import ship_package

# Elements that never hold children.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not page content.
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style"])
# Elements inside which white space is kept as written.
PRESERVE_SPACE_ELEMENTS = frozenset(["pre", "textarea"])
_ASCII_SPACE = " \n\t\x0c\r"

# Markup of a forum topic page.
TITLE_SPAN_ID = "bloc-title-forum"
POST_BLOCK_CLASS = "bloc-message-forum mx-2 mx-lg-0"
POST_BODY_CLASS = "txt-msg text-enrichi-forum"
POST_DATE_CLASS = "bloc-date-msg"
# Markup of a forum index page: links to topics sit directly in this span.
TOPIC_LINK_SPAN_CLASS = "topic-date"


class _Hidden(str):
    """Text that is not page content (script or style)."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        """Descendant elements in document order (not ``self``)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        for node in self.elements():
            if node.tag == tag and (cls is None or node.has_class(cls)):
                return node
        return None

    def find_all(self, tag: str) -> list[Element]:
        return [node for node in self.elements() if node.tag == tag]

    def has_class(self, wanted: str) -> bool:
        """Class test of scrapers: one class name matches any of the
        element's classes; a name with spaces must equal the attribute as written."""
        classes = self.attrs.get("class", "")
        return wanted == classes or wanted in classes.split()

    def text(self) -> str:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif not isinstance(node, _Hidden):
                out.append(node)
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root
        self.pending: list[str] = []

    def _flush(self):
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if data.strip(_ASCII_SPACE) == "" and not self._inside(PRESERVE_SPACE_ELEMENTS):
            data = "\n" if "\n" in data else " "
        if self.current.tag in HIDDEN_TEXT_ELEMENTS:
            data = _Hidden(data)
        self.current.children.append(data)

    def _inside(self, tags) -> bool:
        node = self.current
        while node is not None:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {k: ("" if v is None else v) for k, v in attrs}
        node = Element(tag, values, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self._flush()
        values = {k: ("" if v is None else v) for k, v in attrs}
        self.current.children.append(Element(tag, values, self.current))

    def handle_endtag(self, tag):
        self._flush()
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._flush()
    return builder.root


# ---------------------------------------------------------------------------
# Topic pages


BODY_IMAGE = T.StructType([T.StructField("alt", T.StringType()), T.StructField("src", T.StringType())])
RAW_BLOCK = T.StructType(
    [
        T.StructField("data_id", T.StringType()),
        T.StructField("has_body", T.BooleanType()),
        T.StructField("paragraphs", T.ArrayType(T.StringType())),
        T.StructField("has_image", T.BooleanType()),
        T.StructField("image_alt", T.StringType()),
        T.StructField("has_date", T.BooleanType()),
        T.StructField("hour", T.StringType()),
        T.StructField("body_images", T.ArrayType(BODY_IMAGE)),
    ]
)


def topic_page_pieces(html: str) -> tuple[str | None, list[dict]]:
    """(title or None, raw post blocks in page order) of one topic page."""
    root = parse_html(html)
    title_span = next(
        (e for e in root.elements() if e.tag == "span" and e.attrs.get("id") == TITLE_SPAN_ID), None
    )
    title = title_span.text() if title_span is not None else None
    blocks = []
    for div in root.elements():
        if div.tag != "div" or not div.has_class(POST_BLOCK_CLASS):
            continue
        body = div.find("div", POST_BODY_CLASS)
        image = div.find("img")
        date_div = div.find("div", POST_DATE_CLASS)
        date_span = date_div.find("span") if date_div is not None else None
        blocks.append(
            {
                "data_id": div.attrs.get("data-id"),
                "has_body": body is not None,
                "paragraphs": [
                    c.text() for c in body.children if isinstance(c, Element) and c.tag == "p"
                ]
                if body is not None
                else None,
                "has_image": image is not None,
                "image_alt": image.attrs.get("alt") if image is not None else None,
                "has_date": date_span is not None,
                "hour": date_span.text() if date_span is not None else None,
                "body_images": [
                    {"alt": i.attrs.get("alt"), "src": i.attrs.get("src")} for i in body.find_all("img")
                ]
                if body is not None
                else None,
            }
        )
    return title, blocks


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported type {dt}")


#: So many pages are parsed before their rows are handed on.  Parsed pages take
#: many times the room of their text, so a whole batch of them is never held.
PAGES_AT_ONCE = 32


def _make_mapper(parse_one, out_fields: list[T.StructField]):
    """A ``mapInArrow`` function: every input column but ``html`` passes
    through unchanged; ``parse_one(html)`` gives the values of ``out_fields``."""
    out_types = [_arrow_type(f.dataType) for f in out_fields]

    def run(batches):
        for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
            names = [n for n in batch.schema.names if n != "html"]
            parsed = [parse_one(h or "") for h in batch.column("html").to_pylist()]
            arrays = [batch.column(n) for n in names]
            for i, t in enumerate(out_types):
                arrays.append(pa.array([row[i] for row in parsed], t))
            yield pa.RecordBatch.from_arrays(arrays, names=names + [f.name for f in out_fields])

    return run


def _topic_page_row(html: str | None):
    title, blocks = topic_page_pieces(html or "")
    return (title is not None, title, blocks)


TOPIC_PAGE_FIELDS = [
    T.StructField("has_title", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("blocks", T.ArrayType(RAW_BLOCK)),
]


def spread(pages: DataFrame) -> DataFrame:
    """Parsing is CPU-bound Python: when a table arrives in fewer partitions
    than the cluster has cores (one large file, one row group), deal its rows
    round-robin over all cores first.  Large inputs already have many more
    partitions than cores and are left as they are; streams are always dealt
    out, since a micro-batch's size is not known in advance."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming:
        # A micro-batch may come from a single file; parsing costs far more
        # than moving the page, so every micro-batch is dealt over all cores.
        return pages.repartition(cores)
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def parse_topic_pages(pages: DataFrame) -> DataFrame:
    """Each topic page parsed once: its columns other than ``html`` (select
    only those needed first), plus ``has_title``, ``title`` and ``blocks``.

    Topic pages are long, so they go through a plain function: its process holds a
    hundred of them at a time, where an Arrow batch holds thousands.  As Spark takes
    it for nondeterministic, a filter on its results does not parse pages again."""
    ship_package(pages.sparkSession)
    parse = F.udf(_topic_page_row, T.StructType(TOPIC_PAGE_FIELDS), useArrow=False).asNondeterministic()
    kept = [name for name in pages.columns if name != "html"]
    return spread(pages).select(*kept, parse("html").alias("html")).select(*kept, "html.*")


# ---------------------------------------------------------------------------
# Index pages


def index_page_hrefs(html: str) -> list[str]:
    """``href`` of every ``a`` that is a direct child of a ``span`` whose class
    attribute is exactly ``topic-date``, in document order."""
    out = []
    for a in parse_html(html).elements():
        parent = a.parent
        if (
            a.tag == "a"
            and "href" in a.attrs
            and parent is not None
            and parent.tag == "span"
            and parent.attrs.get("class") == TOPIC_LINK_SPAN_CLASS
        ):
            out.append(a.attrs["href"])
    return out


INDEX_PAGE_FIELDS = [T.StructField("hrefs", T.ArrayType(T.StringType()))]


def parse_index_pages(pages: DataFrame) -> DataFrame:
    """Each index page parsed once: its columns other than ``html`` plus
    ``hrefs``, the topic links in document order."""
    ship_package(pages.sparkSession)
    pages = spread(pages)
    out = T.StructType([f for f in pages.schema.fields if f.name != "html"] + INDEX_PAGE_FIELDS)
    return pages.mapInArrow(_make_mapper(lambda h: (index_page_hrefs(h),), INDEX_PAGE_FIELDS), out)
