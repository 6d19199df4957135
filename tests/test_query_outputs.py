"""What queries write beside their result, and that a rerun adds nothing."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import pytest

from feedweave.operators import graph as g
from feedweave.plans import feeds, graph, news, recipes, streams
from feedweave.sources.tables import read_table
from feedweave.sources.topics import MESSAGE_SCHEMA, dropped_messages, news_events, quote_events

WRITES = [
    (graph.web_edges_load, ["edges", "set_aside"]),
    (feeds.news_page_extract, ["snapshots", "rejects"]),
    (feeds.quote_poll_flatten, ["rejects"]),
    (feeds.quote_freshness_filter, ["snapshots", "rejects"]),
    (feeds.news_daily_merge, ["archive", "merged"]),
    (feeds.quote_daily_merge, ["archive"]),
    (news.news_term_index, ["index"]),
    (news.stat_topic_table, ["dropped"]),
    (recipes.recipe_class_select, ["rejects"]),
    (streams.quote_stream_hourly_stats, ["out/parts"]),
]


@pytest.mark.parametrize("query, folders", WRITES, ids=lambda x: getattr(x, "__name__", ""))
def test_a_rerun_replaces_what_it_wrote(spark, scratch, odd_dir, query, folders):
    out = os.path.join(scratch, uuid.uuid4().hex[:8])
    n = query(spark, odd_dir, out_dir=out).count()
    written = [spark.read.parquet(f"{out}/{f}").count() for f in folders]
    assert query(spark, odd_dir, out_dir=out).count() == n
    assert [spark.read.parquet(f"{out}/{f}").count() for f in folders] == written


def test_edges_and_set_aside_rows_are_all_rows(spark, scratch, odd_dir):
    out = os.path.join(scratch, uuid.uuid4().hex[:8])
    n = graph.web_edges_load(spark, odd_dir, out).count()
    assert n + spark.read.parquet(f"{out}/set_aside").count() == read_table(spark, odd_dir, "web_links").count()


def test_wrongly_typed_fields_are_null_and_junk_is_dropped(spark):
    # Messages made up for the test, with faults put in on purpose.
    values = [
        '{"code": 12, "title": "a", "text": ["b"], "@timestamp": "2022"}',
        '{"code": "12", "@timestamp": "2022-06-01T10:00:00"} junk',
        '{"code": "13"}, {"code": "14"}',
        '{"code": "15", "@timestamp": "2022-06-01T10:00:00"}',
        "", None,
    ]
    rows = [("news_statistics", 0, i, None, v) for i, v in enumerate(values)]
    rows.append(("crypto_statistics", 0, 9, None, '{"symbol": 5, "price_irr": "7", "price_usd": 2}'))
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.msg_offset: r for r in news_events(messages).collect()}
    assert sorted(got) == [0, 3]
    assert (got[0].code, got[0].title, got[0].text, got[0].ts) == (None, "a", None, None)
    assert got[3].code == "15" and got[3].ts.hour == 10
    quote = quote_events(messages).first()
    assert (quote.symbol, quote.price_irr, quote.price_usd) == (None, None, 2.0)
    assert dropped_messages(messages).first().n == 4


def test_triangles_match_brute_force(spark):
    random.seed(3)
    edges = [(str(random.choice([0, 1, random.randrange(12)])), str(random.randrange(12))) for _ in range(90)]
    table = spark.createDataFrame(edges, "src string, dst string")
    want = Counter((u, v, w) for u, v in edges for x, w in edges if x == v and u != w for y, z in edges if (y, z) == (w, u))
    assert Counter(tuple(r) for r in g.directed_triangles(table).collect()) == want
    simple = {(u, v, w) for u, v, w in want if len({u, v, w}) == 3 and u == min(u, v, w)}
    assert sorted(tuple(r) for r in g.canonical_triangles(table).collect()) == sorted(simple)
