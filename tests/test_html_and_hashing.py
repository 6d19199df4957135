"""Article extraction on hand-written pages and hashed term counts against MurmurHash3."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from feedweave.operators import html_extract as hx
from feedweave.operators import text as tx

# A made-up article page for the test: unclosed <p>, an entity, '</p>' inside a
# script, a newline inside a tag, and two tags.
PAGE = """<html><head><script>var s = "</p>";</script></head><body>
<h1 class="news-article-title"><a href="https://x.test/news/42/gold-price-up">Gold</a></h1>
<div class="article-time"> پنجشنبه 2 تیر 1401 - 12:30 </div>
<div class="news-article-source">منبع: <a href="/w">Writer A</a></div>
<div class="summary">Short
summary</div>
<div class="news-article-single-content"><p>First &amp; second<p>Third   part
<script>ignored()</script><style>.x{}</style></div>
<a class="news-article-tag" href="/t/1">
Market</a><a class="news-article-tag other" href="/t/2">Gold</a>
<div class="article-short-link-item" data-clipboard-text="https://s.test/n/42">link</div>
</body></html>"""


def test_extract_article_fields():
    r = hx.extract_page(1, PAGE)
    assert r["reason"] is None
    assert r["title"] == "gold price up"
    assert r["code"] == "42" and r["link"] == "https://s.test/n/42"
    assert r["text"] == "First & secondThird part"
    assert r["category"] == "Market" and r["tags"] == ["Market", "Gold"]
    assert r["summary"] == "Shortsummary"
    assert r["writer"] == "Writer A"
    assert r["time"] == "پنجشنبه 2 تیر 1401 - 12:30"


def test_missing_required_elements_are_rejected():
    assert hx.extract_page(1, PAGE.replace("news-article-single-content", "x"))["reason"] == "missing text"
    assert hx.extract_page(1, PAGE.replace("article-short-link-item", "x"))["reason"] == "missing link"
    assert hx.extract_page(1, PAGE.replace("news-article-source", "x"))["reason"] == "missing source"
    no_writer = PAGE.replace('<a href="/w">Writer A</a>', "")
    assert hx.extract_page(1, no_writer)["writer"] == ""


def test_extract_on_spark_keeps_rejects_with_reason(spark):
    pages = spark.createDataFrame(
        [(1, "https://x.test/news/42/a", PAGE), (2, "https://x.test/news/43/b", "<html>no article</html>")],
        "page_id long, url string, html string",
    )
    out = {r.page_id: r.reason for r in hx.extract_articles(pages).collect()}
    assert out == {1: None, 2: "missing title"}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_counts_use_murmur3_buckets(spark):
    words = ["gold", "price", "rose", "gold", "market", "naïve", "x"]
    df = spark.createDataFrame([(1, 0, "s", words)], "line_id long, pos int, sentence string, words array<string>")
    got = {r.bucket: r.value for r in tx.hashed_term_counts(df, 1 << 18).collect()}
    want: dict[int, float] = {}
    for w in words:
        b = murmur3_32(w.encode("utf-8")) % (1 << 18)
        want[b] = want.get(b, 0.0) + 1.0
    assert got == want
    assert sum(got.values()) == len(words)
