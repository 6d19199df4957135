"""Article extraction from crawled HTML pages.

HTML with unclosed tags, entities and `</p>` inside scripts is not a regular
language, so this is the one job that runs Python on the executors: an
Arrow-batched `mapInPandas` whose per-page helper is the standard library's
`html.parser` driving a small element stack.  Selectors are data (a tag and a
class per field), so one job serves other page layouts too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN_TAGS = {"script", "style"}


@dataclass(frozen=True)
class ArticleRules:
    """Where each field lives: (tag, class) selectors of the article layout."""

    title: tuple[str, str] = ("h1", "news-article-title")
    text: tuple[str, str] = ("div", "news-article-single-content")
    tag: tuple[str, str] = ("a", "news-article-tag")
    summary: tuple[str, str] = ("div", "summary")
    source: tuple[str, str] = ("div", "news-article-source")
    time: tuple[str, str] = ("div", "article-time")
    link: tuple[str, str] = ("div", "article-short-link-item")
    link_attr: str = "data-clipboard-text"


EXTRACT_SCHEMA = (
    "page_id bigint, code string, title string, text string, category string, summary string, "
    "writer string, time string, tags array<string>, link string, reason string"
)


@dataclass
class _Capture:
    depth: int
    parts: list[str] = field(default_factory=list)


class _ArticleParser(HTMLParser):
    def __init__(self, rules: ArticleRules):
        super().__init__(convert_charrefs=True)
        self.r = rules
        self.stack: list[str] = []
        self.hidden = 0
        self.open: dict[str, _Capture] = {}
        self.done: dict[str, str] = {}
        self.title_href: str | None = None
        self.source_seen = False
        self.met: set[str] = set()  # elements whose first match has come, with or without the attribute
        self.writer: str | None = None
        self.link: str | None = None
        self.tags: list[str] = []

    @staticmethod
    def _has(attrs, tag, want) -> bool:
        cls = dict(attrs).get("class") or ""
        return tag == want[0] and want[1] in cls.split()

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        depth = len(self.stack)
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        a = dict(attrs)
        for name, sel in (("title_h1", self.r.title), ("text", self.r.text), ("summary", self.r.summary),
                          ("source", self.r.source), ("time", self.r.time)):
            if name not in self.done and name not in self.open and self._has(attrs, tag, sel):
                self.open[name] = _Capture(depth)
                if name == "source":
                    self.source_seen = True
        if self._has(attrs, tag, self.r.tag):
            self.open[f"tag{len(self.tags)}:{depth}"] = _Capture(depth)
            self.tags.append("")
        if tag == "a" and "title_h1" in self.open and "title_link" not in self.met:
            self.met.add("title_link")
            self.title_href = a.get("href")
        if tag == "a" and "source" in self.open and "writer" not in self.open and self.writer is None:
            self.open["writer"] = _Capture(depth)
        if "link" not in self.met and self._has(attrs, tag, self.r.link):
            self.met.add("link")
            self.link = a.get(self.r.link_attr)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in HIDDEN_TAGS:
                self.hidden -= 1
            self._close(len(self.stack) + 1)
            if top == tag:
                break

    def _close(self, depth: int):
        for name in [n for n, c in self.open.items() if c.depth == depth]:
            cap = self.open.pop(name)
            value = "".join(cap.parts)
            if name.startswith("tag"):
                self.tags[int(name[3:].split(":")[0])] = value
            elif name == "writer":
                self.writer = value
            else:
                self.done[name] = value

    def handle_data(self, data):
        if self.hidden:
            return
        for cap in self.open.values():
            cap.parts.append(data)

    def finish(self):
        self.close()
        while self.stack:
            self.stack.pop()
            self._close(len(self.stack) + 1)


def _no_newlines(s: str) -> str:
    return s.replace("\n", "").replace("\r", "").strip()


def _last_segment(url: str) -> str:
    return url.rsplit("/", 1)[-1]


def extract_page(page_id: int, html: str, rules: ArticleRules = ArticleRules()) -> dict:
    """Fields of one page, or a row with a `reason` when a required element is missing."""
    p = _ArticleParser(rules)
    try:
        p.feed(html or "")
        p.finish()
    except Exception as exc:  # malformed beyond the parser's recovery
        return {"page_id": page_id, "reason": f"unparsable html: {type(exc).__name__}"}
    reason = None
    if "title_h1" not in p.done or p.title_href is None:
        reason = "missing title"
    elif "text" not in p.done:
        reason = "missing text"
    elif not p.tags:
        reason = "missing category"
    elif not p.source_seen:
        reason = "missing source"
    elif p.link is None:
        reason = "missing link"
    if reason:
        return {"page_id": page_id, "reason": reason}
    tags = [_no_newlines(t) for t in p.tags]
    return {
        "page_id": page_id,
        "code": _last_segment(p.link),
        "title": _last_segment(p.title_href).replace("-", " "),
        "text": re.sub(r"\s+", " ", p.done["text"]).strip(),
        "category": tags[0],
        "summary": _no_newlines(p.done.get("summary", "")),
        "writer": p.writer or "",
        "time": p.done.get("time", "").strip(),
        "tags": tags,
        "link": p.link,
        "reason": None,
    }


def _extract_batches(rules: ArticleRules, carry: list[str]):
    columns = [f.split()[0] for f in EXTRACT_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [extract_page(int(i), h, rules) for i, h in zip(pdf["page_id"], pdf["html"])]
            found = {c: [r.get(c) for r in rows] for c in columns}
            yield pd.DataFrame(found | {c: pdf[c].to_numpy() for c in carry}, columns=[*columns, *carry])

    return run


def extract_articles(pages: DataFrame, rules: ArticleRules = ArticleRules(), carry: tuple[str, ...] = ()) -> DataFrame:
    """All pages parsed: article fields with reason null, or a reason for rejected pages.

    Columns of the pages named in `carry` follow the fields unchanged.
    """
    schema = ", ".join([EXTRACT_SCHEMA, *[f"{c} {pages.schema[c].dataType.simpleString()}" for c in carry]])
    return pages.select("page_id", "html", *carry).mapInPandas(_extract_batches(rules, list(carry)), schema)


def filter_article_urls(pages: DataFrame, pattern: str = r"/news/[0-9]+/") -> DataFrame:
    """Pages whose URL contains the article pattern (case-sensitive, ASCII digits)."""
    return pages.filter(F.col("url").rlike(pattern))


def write_run_snapshots(articles: DataFrame, pages: DataFrame, path: str) -> None:
    """`write_runs` for articles extracted without their pages' fetched_at."""
    write_runs(articles.join(pages.select("page_id", "fetched_at"), "page_id"), path)


def write_runs(articles: DataFrame, path: str, new: bool = False) -> None:
    """Write extracted articles as one snapshot per crawl run (fetched_at), partitioned by run date and run.

    Runs of an earlier write stay unless they are written again; if the folder is `new`,
    there are none to look for.  The articles are dealt by time, so there are fewer files
    than runs and tasks together, and most days are moved into place as a whole.
    """
    tasks = 4 * articles.sparkSession.sparkContext.defaultParallelism
    (
        articles.withColumns(
            {"run_date": F.to_date("fetched_at"), "run_id": F.date_format("fetched_at", "yyyy-MM-dd_HH-mm-ss")}
        )
        .repartitionByRange(tasks, "fetched_at", "page_id")
        .drop("fetched_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if new else "dynamic")
        .partitionBy("run_date", "run_id")
        .parquet(path)
    )
