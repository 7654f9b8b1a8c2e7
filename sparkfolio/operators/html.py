"""Elements and records from stored HTML pages, parsed inside Spark tasks.

Each page is one row; ``mapInPandas`` hands Arrow batches of pages to the
standard library's ``html.parser`` and yields one output row per matching
element.  Pages are independent, so the work spreads over as many tasks as
the page table has partitions.  Classes match as whole tokens, tag names
ignore case, script and style content is never parsed as markup, and
entities are decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}

# Listing card fields: output column -> (tag, class token).
CARD_FIELDS = {
    "Job_Title": ("h3", "card-title"),
    "Company": ("h4", "card-company"),
    "Location": ("span", "card-location"),
    "Job_Recency": ("time", "posted"),
}
CARD_CLASS = "job-card"
NEW_CLASS = "posted--new"


def _classes(attrs) -> set[str]:
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


class _Capture:
    __slots__ = ("parts",)

    def __init__(self):
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts).strip()


class _Tree(HTMLParser):
    """Tracks open elements; every open capture receives the text of its descendants."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, list]] = []  # (tag, callbacks to run on close)
        self.captures: list[_Capture] = []

    def opened(self, tag: str, attrs) -> list:
        return []

    def handle_starttag(self, tag, attrs):
        closers = self.opened(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append((tag, closers))
        else:
            for done in closers:
                done()

    def handle_startendtag(self, tag, attrs):
        for done in self.opened(tag, attrs):
            done()

    def handle_endtag(self, tag):
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            t, closers = self.stack.pop()
            for done in closers:
                done()
            if t == tag:
                break

    def handle_data(self, data):
        for c in self.captures:
            c.parts.append(data)

    def capture(self) -> tuple[_Capture, callable]:
        cap = _Capture()
        self.captures.append(cap)

        def stop():
            if cap in self.captures:
                self.captures.remove(cap)

        return cap, stop

    def finish(self):
        self.close()
        while self.stack:
            _, closers = self.stack.pop()
            for done in closers:
                done()


class _ElementText(_Tree):
    def __init__(self, tag: str, css_class: str):
        super().__init__()
        self.tag, self.css_class = tag.lower(), css_class
        self.found: list[_Capture] = []

    def opened(self, tag, attrs):
        if tag == self.tag and self.css_class in _classes(attrs):
            cap, stop = self.capture()
            self.found.append(cap)
            return [stop]
        return []


class _Cards(_Tree):
    def __init__(self):
        super().__init__()
        self.cards: list[dict] = []
        self.open_cards: list[dict] = []

    def opened(self, tag, attrs):
        classes = _classes(attrs)
        closers = []
        if CARD_CLASS in classes:
            job_id = dict(attrs).get("data-job-id")
            card = {"job_id": job_id, "fields": {}, "is_new": None}
            self.cards.append(card)
            self.open_cards.append(card)
            closers.append(lambda c=card: self.open_cards.remove(c))
        if self.open_cards:
            card = self.open_cards[-1]
            for name, (ftag, fclass) in CARD_FIELDS.items():
                if tag == ftag and fclass in classes and name not in card["fields"]:
                    cap, stop = self.capture()
                    card["fields"][name] = cap
                    closers.append(stop)
                    if name == "Job_Recency":
                        card["is_new"] = NEW_CLASS in classes
        return closers


def _to_long(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


ELEMENT_SCHEMA = StructType(
    [StructField("page_id", LongType()), StructField("position", IntegerType()), StructField("text", StringType())]
)

CARD_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("position", IntegerType()),
        StructField("job_id", LongType()),
        *[StructField(name, StringType()) for name in CARD_FIELDS],
        StructField("is_new", BooleanType()),
    ]
)


def element_texts(html: str, tag: str, css_class: str) -> list[str]:
    """Stripped descendant text of each ``tag`` element carrying ``css_class``, in document order."""
    p = _ElementText(tag, css_class)
    p.feed(html or "")
    p.finish()
    return [c.text() for c in p.found]


def card_records(html: str) -> list[dict]:
    """One record per listing card in document order; a missing field is None."""
    p = _Cards()
    p.feed(html or "")
    p.finish()
    out = []
    for card in p.cards:
        rec = {"job_id": _to_long(card["job_id"]), "is_new": card["is_new"]}
        for name in CARD_FIELDS:
            cap = card["fields"].get(name)
            rec[name] = cap.text() if cap is not None else None
        out.append(rec)
    return out


def select_text(pages: DataFrame, tag: str = "span", css_class: str = "card-location",
                page_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """For every page, the 1-based position and stripped text of each matching element."""

    def run(batches):
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf[page_col], pdf[html_col]):
                for i, text in enumerate(element_texts(html, tag, css_class)):
                    rows.append((pid, i + 1, text))
            yield pd.DataFrame(rows, columns=["page_id", "position", "text"])

    return pages.select(page_col, html_col).mapInPandas(run, ELEMENT_SCHEMA)


def extract_cards(pages: DataFrame, keep: tuple[str, ...] = (), page_col: str = "page_id",
                  html_col: str = "html") -> DataFrame:
    """One row per listing card per page: position, job id, title, company, location, recency, new flag.

    ``keep`` names page columns to carry onto every card row.
    """
    extra = [pages.schema[c] for c in keep]
    schema = StructType(CARD_SCHEMA.fields + extra)
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for rec_page in pdf.itertuples(index=False):
                page = rec_page._asdict()
                for i, rec in enumerate(card_records(page[html_col])):
                    rows.append(
                        (page[page_col], i + 1, rec["job_id"], *[rec[n] for n in CARD_FIELDS], rec["is_new"],
                         *[page[c] for c in keep])
                    )
            out = pd.DataFrame(rows, columns=names)
            # Made from the rows: a column that has been float can't tell large ids apart any more.
            out["job_id"] = pd.array([row[names.index("job_id")] for row in rows], "Int64")
            yield out.astype({"position": "int32", "is_new": "boolean"}) if len(out) else out

    return pages.select(page_col, html_col, *keep).mapInPandas(run, schema)
