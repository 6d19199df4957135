"""Bow tie and page rank against brute force on small graphs with hubs, dead ends and chains."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedweave.operators import traversal as tr
from feedweave.operators import web_structure as ws
from feedweave.session import cut_lineage


def reach(edges, start):
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    seen, todo = {start}, [start]
    while todo:
        for v in out.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def regions(edges):
    """Region of each node, from everyone's reach."""
    nodes = sorted({x for e in edges for x in e})
    ahead = {v: reach(edges, v) for v in nodes}
    behind = {v: {u for u in nodes if v in ahead[u]} for v in nodes}
    sets = {frozenset(ahead[v] & behind[v]) for v in nodes}
    core = min(sets, key=lambda s: (-len(s), min(s)))
    one = min(core)
    tied = reach(edges + [(d, s) for s, d in edges], one)
    order = [("core", core), ("in", behind[one]), ("out", ahead[one]), ("tendril", tied), ("island", nodes)]
    return {v: next(name for name, members in order if v in members) for v in nodes}


def graph(seed):
    """A random graph with a hub, a long chain into and out of it, two small circles and repeated edges."""
    rnd = random.Random(seed)
    n = 14
    edges = [(str(rnd.randrange(n)), str(rnd.randrange(n))) for _ in range(rnd.choice([8, 16, 24]))]
    edges += [("hub", str(i)) for i in range(n)] + [(str(i), "hub") for i in range(0, n, 5 if seed % 2 else 50)]
    chain = [f"c{i}" for i in range(9)]
    edges += [*zip(chain, chain[1:]), ("c8", "3"), ("5", "t0"), ("t0", "t1"), ("x", "t1")]
    edges += [("y0", "y1"), ("y1", "y0"), ("z0", "z1"), ("z1", "z0"), ("alone", "alone")]
    return edges + edges[:4]


EXAMPLE = [("0", "1"), ("1", "2"), ("2", "0"), ("2", "3"), ("3", "2"), ("3", "4"), ("5", "0"), ("6", "7"), ("5", "8")]
PATH = [("b", "c"), ("c", "d"), ("a", "c")]
#: The node with most ways through it lies in the smaller circle.
TWO_CIRCLES = [("h", "i"), ("i", "h"), *[(f"p{i}", "h") for i in range(6)], *[("h", f"q{i}") for i in range(6)], ("q0", "r1"), ("r1", "r2"), ("r2", "r3"), ("r3", "r1")]


@pytest.mark.parametrize("edges", [EXAMPLE, PATH, TWO_CIRCLES, graph(1)], ids=["example", "path", "two circles", "random"])
def test_bow_tie_equals_brute_force(spark, edges):
    table = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.region for r in ws.bow_tie(table).collect()} == regions(edges)


def test_reversal_swaps_in_and_out(spark):
    table = spark.createDataFrame(EXAMPLE, "src string, dst string")
    there, back = ({r.node: r.region for r in ws.bow_tie(t).collect()} for t in (table, ws.turned(table)))
    assert back == {v: {"in": "out", "out": "in"}.get(r, r) for v, r in there.items()}


def test_bow_tie_labels_only_what_its_searches_left(spark, monkeypatch):
    label, seen = tr.connected_components, []
    monkeypatch.setattr(tr, "connected_components", lambda links: seen.append({tuple(r) for r in links.collect()}) or label(links))
    edges = [*EXAMPLE, ("9", "8"), ("9", "10"), ("11", "10")]
    table = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.region for r in ws.bow_tie(table).collect()} == regions(edges)
    assert seen == [{("6", "7"), ("9", "8"), ("9", "10"), ("11", "10")}]


def solved(edges, damping):
    """Ranks as the exact solution of the linear equations."""
    nodes = sorted({x for e in edges for x in e})
    place, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    move = np.zeros((n, n))
    for s, d in set(edges):
        move[place[d], place[s]] = 1
    out = move.sum(0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * move, np.full(n, (1 - damping) / n)), strict=True))


@pytest.mark.parametrize("edges", [[("0", "1"), ("0", "2")], graph(1)])
def test_page_rank_equals_exact_solution(spark, edges):
    want = solved(edges, 0.85)
    got = {r.node: r.rank for r in ws.page_rank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - want[v]) < 0.001 * want[v] for v in want)


def test_empty_graph(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert ws.page_rank(none).count() == ws.bow_tie(none).count() == 0


@pytest.mark.parametrize("threshold", [None, 1], ids=["even", "with hubs"])
def test_a_step_shuffles_no_links(spark, threshold):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if the tables were too long to be broadcast
    adjacency = tr.prepare_adjacency(spark.createDataFrame(EXAMPLE, "src string, dst string"), threshold=threshold)
    try:
        start = cut_lineage(spark.createDataFrame([("x", "2"), ("y", "5")], "source string, node string"))
        step = tr.neighbours(start, adjacency)
        assert sorted(map(tuple, step.collect())) == [("x", "0"), ("x", "3"), ("y", "0"), ("y", "8")]
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.split("InMemoryRelation")[0].count("Exchange") == 1
    finally:
        tr.release(adjacency)
        spark.conf.set(name, before)
