"""Small hand-checked cases for the operators, built from rows in the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedweave.functions.english import clean_text
from feedweave.functions.jalali import (
    add_news_event_time,
    add_quote_event_time,
    gregorian_to_jalali,
    news_event_time,
    quote_event_time,
)
from feedweave.functions.numbers import delta_percentage, price_irr, price_usd
from feedweave.functions.persian import normalize_persian
from feedweave.operators import graph as g
from feedweave.operators import ml
from feedweave.operators import news_analytics as na
from feedweave.operators import text as tx
from feedweave.operators import traversal as tr

EXAMPLE_EDGES = [("0", "1"), ("1", "2"), ("2", "0"), ("2", "3"), ("3", "2"), ("3", "4"), ("5", "0"), ("6", "7")]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EXAMPLE_EDGES, "src string, dst string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_total_degrees_inner_drops_pure_sources_and_sinks(edges):
    got = rows(g.total_degrees(edges), "node", "in_degree", "out_degree")
    assert got == [("0", 2, 1), ("1", 1, 1), ("2", 2, 2), ("3", 1, 2)]


def test_total_degrees_full_counts_missing_side_as_zero(edges):
    got = dict((r.node, (r.in_degree, r.out_degree)) for r in g.total_degrees(edges, "full").collect())
    assert got["5"] == (0, 1) and got["4"] == (1, 0) and len(got) == 8


def test_mean_degrees(edges):
    r = g.mean_degrees(edges).first()
    assert math.isclose(r.avg_out, 8 / 6) and math.isclose(r.avg_in, 8 / 6) and math.isclose(r.avg_total, 3.0)


def test_euler_counts(edges):
    assert g.odd_degree_count(edges).first().n == 2
    r = g.degree_balance(edges).first()
    assert (r.balanced, r.unbalanced) == (2, 2)


def test_triangles_and_reciprocal_paths(edges):
    assert rows(g.directed_triangles(edges), "u", "v", "w") == [("0", "1", "2"), ("1", "2", "0"), ("2", "0", "1")]
    assert rows(g.canonical_triangles(edges), "u", "v", "w") == [("0", "1", "2")]
    assert rows(g.reciprocal_paths(edges), "u", "v", "w") == [("1", "2", "3")]


def test_two_hop_paths_count_law(edges):
    ins = {}
    outs = {}
    for s, d in EXAMPLE_EDGES:
        outs[s] = outs.get(s, 0) + 1
        ins[d] = ins.get(d, 0) + 1
    same_ends = sum(1 for a in EXAMPLE_EDGES for b in EXAMPLE_EDGES if a[1] == b[0] and a[0] == b[1])
    expected = sum(ins.get(v, 0) * outs.get(v, 0) for v in set(ins) | set(outs)) - same_ends
    assert g.two_hop_paths(edges).count() == expected


def test_reachability_and_unreached(edges):
    assert rows(tr.reachable(edges, "0"), "node") == [("0",), ("1",), ("2",), ("3",), ("4",)]
    assert rows(tr.unreached(edges, g.vertices(edges), "0"), "node") == [("5",), ("6",), ("7",)]


def test_components_sizes_and_diameter(edges):
    comps = tr.connected_components(edges)
    labels = dict((r.node, r.component) for r in comps.collect())
    assert labels == {"0": "0", "1": "0", "2": "0", "3": "0", "4": "0", "5": "0", "6": "6", "7": "6"}
    sizes = rows(tr.component_sizes(comps, 2), "rank", "component", "size")
    assert sizes == [(1, "0", 6), (2, "6", 2)]
    giant = tr.giant_component_edges(edges, comps)
    assert giant.count() == 7
    assert tr.diameter(giant) == 4


def test_top_nodes_tie_break_in_code_point_order(spark):
    e = spark.createDataFrame([("9", "a"), ("10", "a")], "src string, dst string")
    got = rows(g.top_degree_nodes(e, 2).filter("by = 'out'"), "rank", "node", "degree")
    assert got == [(1, "10", 1), (2, "9", 1)]


JALALI_QUOTES = [
    ("1401/04/02 12:30:45", dt.datetime(2022, 6, 23, 12, 30)),
    ("۱۴۰۱/۰۱/۰۱ ۰۰:۰۰", dt.datetime(2022, 3, 21, 0, 0)),
    ("1399/12/30 08:00", dt.datetime(2021, 3, 20, 8, 0)),
    ("1402/10/11 00:00", dt.datetime(2024, 1, 1, 0, 0)),
    ("1401/12/30 08:00", None),
    ("1401/04/02 24:00", None),
    ("", None),
    (None, None),
]

JALALI_NEWS = [
    ("پنجشنبه 2 تیر 1401 - 12:30", dt.datetime(2022, 6, 23, 12, 30)),
    ("سه شنبه 31 خرداد 1401 - 09:05", dt.datetime(2022, 6, 21, 9, 5)),
    ("پنجشنبه ۲ تیر ۱۴۰۱ - ۱۲:۳۰", dt.datetime(2022, 6, 23, 12, 30)),
    ("پنجشنبه 2 تیر 1401 12:30", None),
    ("پنجشنبه 2 ماه 1401 - 12:30", None),
    ("", None),
]


def test_jalali_quote_time(spark):
    df = spark.createDataFrame(JALALI_QUOTES, "t string, want timestamp_ntz")
    staged = add_quote_event_time(df, "t", "staged")
    for r in staged.select("want", "staged", quote_event_time(F.col("t")).alias("got")).collect():
        assert r.got == r.want and r.staged == r.want


def test_jalali_news_time(spark):
    df = spark.createDataFrame(JALALI_NEWS, "t string, want timestamp_ntz")
    staged = add_news_event_time(df, "t", "staged")
    for r in staged.select("want", "staged", news_event_time(F.col("t")).alias("got")).collect():
        assert r.got == r.want and r.staged == r.want


def test_gregorian_to_jalali_round_trip(spark):
    days = spark.range(0, 40000).select(F.date_add(F.lit(dt.date(1950, 1, 1)), F.col("id").cast("int")).alias("d"))
    y, m, d = gregorian_to_jalali(F.col("d"))
    text = F.format_string("%d/%d/%d 00:00", y, m, d)
    bad = days.filter(quote_event_time(text).cast("date") != F.col("d")).count()
    assert bad == 0


def test_english_clean_up(spark):
    df = spark.createDataFrame([("Mr. Lee's dog, Rex, ran. It hid!",), ("Mrs Lee paid (3) ~x",)], "v string")
    got = [r.c for r in df.select(clean_text(F.col("v")).alias("c")).collect()]
    assert got == ["mr lee dog rex ran.it hid!", "mr lee paid (3) "]


def test_tf_idf_example(spark):
    docs = spark.createDataFrame(
        [(1, 0, ["a", "b", "a"]), (2, 0, ["a"]), (3, 0, [])], "line_id long, pos int, terms array<string>"
    )
    out = tx.tf_idf(tx.term_frequencies(docs), docs.count())
    w = dict((r.term, r.weight) for r in out.filter("line_id = 1").collect())
    assert math.isclose(w["a"], 2 * math.log(4 / 3), rel_tol=1e-9) and math.isclose(w["b"], math.log(2), rel_tol=1e-9)


def test_persian_normalize_example_and_idempotence(spark):
    text = "کی‌۱۲"
    df = spark.createDataFrame([(text,), ("و کتاب‌ها از آن",), (None,)], "t string")
    once = df.select(normalize_persian(F.col("t")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got[0] == "كي 12"
    assert got[1] == "كتاب ها"
    assert got[2] is None
    twice = [r.n for r in once.select(normalize_persian(F.col("n")).alias("n")).collect()]
    assert twice == got


def test_keyword_mentions_do_not_overlap(spark):
    df = spark.createDataFrame([(1, 1, "c", None, "aaa")], "kafka_partition int, msg_offset long, code string, ts timestamp_ntz, text string")
    assert na.keyword_mentions(df, ["aa"]).first().n == 1


@pytest.mark.parametrize("counts,threshold,above", [([0, 1, 2, 3], 0, 3), ([2, 2, 2, 5], 2, 1)])
def test_quartile_threshold(spark, counts, threshold, above):
    m = spark.createDataFrame(
        [("k", 0, i, "c", None, n) for i, n in enumerate(counts)],
        "keyword string, kafka_partition int, msg_offset long, code string, ts timestamp_ntz, n long",
    )
    q = na.keyword_quartiles(m)
    assert q.first().threshold == threshold
    assert na.above_quartile(m, q).count() == above


def test_quote_numbers(spark):
    df = spark.createDataFrame([("20500.5", "6,560,160,000", "-1.25%"), ("1,000", "N/A", "-")], "u string, i string, d string")
    r = df.select(price_usd(F.col("u")).alias("u"), price_irr(F.col("i")).alias("i"), delta_percentage(F.col("d")).alias("d")).collect()
    assert (r[0].u, r[0].i, r[0].d) == (20500.5, 6560160000.0, -1.25)
    assert (r[1].u, r[1].i, r[1].d) == (None, None, None)


def test_time_range_is_inclusive(spark):
    ts = [dt.datetime(2022, 6, 23, 0, 0), dt.datetime(2022, 6, 23, 23, 0), dt.datetime(2022, 6, 23, 23, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    assert na.filter_time_range(df).count() == 2


def test_weekday_average_ignores_days_without_events(spark):
    thursdays = [dt.datetime(2022, 6, 2, 10), dt.datetime(2022, 6, 9, 10)]
    rows_ = [(thursdays[0],)] * 3 + [(thursdays[1],)] * 4
    df = spark.createDataFrame(rows_, "ts timestamp_ntz")
    r = na.weekday_average(df).collect()
    assert [(x.week_day, x.avg) for x in r] == [("Thu", 3)]


def test_trigram_length_labels(spark):
    lines = spark.createDataFrame([(1, "a house of"), (2, "a the house")], "line_id long, value string")
    got = rows(tx.trigram_lengths(lines), "line_id", "label")
    assert got == [(1, 1), (2, 0)]


def test_label_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "RecipeCategory string")
    got = rows(ml.label_index(df), "RecipeCategory", "label")
    assert got == [("a", 1), ("b", 2), ("c", 0)]


def test_accuracy_and_weighted_f1(spark):
    p = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    assert ml.accuracy(p).first().accuracy == 0.75
    total = ml.class_metrics(p).filter("label is null").first()
    assert math.isclose(total.f1, 11 / 15) and total.support == 4


def test_weekly_trend_by_iso_week_year(spark):
    above = spark.createDataFrame(
        [
            ("k", dt.datetime(2021, 1, 1, 10)),
            ("k", dt.datetime(2021, 12, 31, 10)),
            ("k", dt.datetime(2022, 1, 3, 10)),
            ("k", None),
        ],
        "keyword string, ts timestamp_ntz",
    )
    merged = rows(na.keyword_trend(above, "week"), "keyword", "week", "n")
    assert merged == [("k", 1, 1), ("k", 52, 1), ("k", 53, 1)]
    split = rows(na.keyword_trend(above, "week", by_year=True), "week", "year", "n")
    assert split == [(1, 2022, 1), (52, 2021, 1), (53, 2020, 1)]
    daily = rows(na.keyword_trend(above, "day", by_year=True), "day", "year")
    assert daily == [(1, 2021), (3, 2022), (365, 2021)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartile_is_an_observed_count_near_the_quartile_rank(spark, data_root, folder):
    import os

    from feedweave.plans import news

    d = os.path.join(data_root, folder)
    mentions = na.keyword_mentions(news.news_events(spark, d)).filter(F.col("n").isNotNull())
    counts: dict[str, list[int]] = {}
    for r in mentions.select("keyword", "n").collect():
        counts.setdefault(r.keyword, []).append(r.n)
    for r in news.keyword_quartiles_approx(spark, d).collect():
        values = sorted(counts[r.keyword])
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r.threshold]
        assert positions, (r.keyword, r.threshold)
        assert any(abs(p - 0.25 * n) <= 0.01 * n + 1 for p in positions)
