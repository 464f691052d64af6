"""Statistics tables extracted from stored HTML pages.

Each page is parsed on an executor with the standard library's ``html.parser``
inside ``mapInPandas`` (Arrow batches of pages, one output row per table row); the
rest of the work is ordinary Spark columns.

The records table of a page is the last ``table.engineTable`` without a ``style``
attribute inside the first ``div.pnl650M`` of ``div#ciHomeContentlhs``.  Headers
come from ``thead th`` (a header's link text when it has a link); rows are
``tbody tr.data1``.  A cell is its text when it has no child element, else the text
of its first link (unless the link holds an image), else the text of its first
bold element, else it is left out.  An empty cell is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

EXTRACT_SCHEMA = "page_id long, row_no int, headers array<string>, cells array<string>, width_ok boolean"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def descendants(self, tag: str | None = None) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if tag is None or child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def first(self, tag: str) -> "Node | None":
        return next(self.descendants(tag), None)

    def first_text(self) -> str | None:
        for child in self.children:
            if isinstance(child, str):
                return child
            found = child.first_text()
            if found is not None:
                return found
        return None

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)


class TreeBuilder(HTMLParser):
    """A forgiving element tree: void tags never open, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def records_table(root: Node) -> Node | None:
    container = next((d for d in root.descendants("div") if d.attrs.get("id") == "ciHomeContentlhs"), None)
    if container is None:
        return None
    panel = next((d for d in container.descendants("div") if "pnl650M" in d.classes()), None)
    if panel is None:
        return None
    tables = [t for t in panel.descendants("table") if "engineTable" in t.classes() and "style" not in t.attrs]
    return tables[-1] if tables else None


def header_names(table: Node) -> list[str]:
    names = []
    thead = table.first("thead")
    for th in (thead.descendants("th") if thead is not None else []):
        link = th.first("a")
        text = link.first_text() if link is not None else None
        if text is None:
            text = th.first_text()
        if text is None:
            continue
        names.append(text)
    return names


def cell_value(td: Node) -> tuple[bool, str | None]:
    """``(kept, value)`` for one cell under the cell rules."""
    if not td.elements():
        text = td.text()
        return True, (text if text != "" else None)
    link = td.first("a")
    if link is not None and link.first("img") is None:
        return True, link.first_text()
    bold = td.first("b")
    if bold is not None:
        return True, bold.first_text()
    return False, None


def page_rows(page_id: int, html: str) -> list[tuple]:
    table = records_table(parse(html or ""))
    if table is None:
        return []
    headers = header_names(table)
    rows, row_no = [], 0
    for tbody in table.descendants("tbody"):
        for tr in tbody.descendants("tr"):
            if "data1" not in tr.classes():
                continue
            row_no += 1
            cells = [v for kept, v in (cell_value(td) for td in tr.descendants("td")) if kept]
            rows.append((page_id, row_no, headers, cells, len(cells) == len(headers)))
    return rows


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            out.extend(page_rows(int(page_id), html))
        yield pd.DataFrame(out, columns=["page_id", "row_no", "headers", "cells", "width_ok"])


def _ship_by_value() -> None:
    """Serialize this module's parser with the task, so executors need not have the
    package installed to run it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_tables(pages: DataFrame) -> DataFrame:
    """One row per records-table row of every page: headers, cells and a width check.

    Parsing is CPU-bound and a page table often arrives as a few large splits, so the
    pages are spread over at least the cluster's default parallelism first.
    """
    _ship_by_value()
    rows = pages.select("page_id", "html")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInPandas(_extract_batches, EXTRACT_SCHEMA)


# Column names of the typed records table, by page header.
TEXT_FIELDS = {"Player": "player", "Span": "span"}
INT_FIELDS = {"Mat": "matches", "Inns": "innings", "NO": "not_outs", "Runs": "runs",
              "BF": "balls_faced", "100": "hundreds", "50": "fifties", "0": "ducks",
              "4s": "fours", "6s": "sixes"}
DOUBLE_FIELDS = {"Ave": "average", "SR": "strike_rate"}


def _cell(header: str):
    pos = F.array_position("headers", F.lit(header))
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def typed_records(extracted: DataFrame) -> DataFrame:
    """Bind cells to columns by header name and type them; '-' or unreadable gives NULL."""
    rows = extracted.where(F.col("width_ok"))
    ints = {name: F.when(_cell(h) != "-", _cell(h).try_cast("int")).alias(name) for h, name in INT_FIELDS.items()}
    dbls = {name: F.when(_cell(h) != "-", _cell(h).try_cast("double")).alias(name) for h, name in DOUBLE_FIELDS.items()}
    hs = _cell("HS")
    stripped = F.regexp_replace(hs, r"\*", "")
    return rows.select(
        "page_id", "row_no", _cell("Player").alias("player"), _cell("Span").alias("span"),
        ints["matches"], ints["innings"], ints["not_outs"], ints["runs"], ints["balls_faced"],
        ints["hundreds"], ints["fifties"], ints["ducks"], ints["fours"], ints["sixes"],
        F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("int")).alias("highest_score"),
        hs.contains("*").alias("not_out"),
        dbls["average"], dbls["strike_rate"])
