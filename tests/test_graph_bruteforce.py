"""Traversal operators against brute-force search on random small graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest

from feedweave.operators import traversal as tr


def bfs(adj, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def random_graph(seed: int, n: int, m: int, chain: int = 0):
    rnd = random.Random(seed)
    edges = [(str(rnd.randrange(n)), str(rnd.randrange(n))) for _ in range(m)]
    edges += [(str(n + i), str(n + i + 1)) for i in range(chain)]
    if chain:
        edges.append((str(rnd.randrange(n)), str(n)))
    edges += edges[:3]
    return edges


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reachable_components_diameter(spark, seed):
    edges = random_graph(seed, 40, 45, chain=6 if seed == 2 else 0)
    df = spark.createDataFrame(edges, "src string, dst string")
    out, und = {}, {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
        if s != d:
            und.setdefault(s, set()).add(d)
            und.setdefault(d, set()).add(s)
    nodes = {x for e in edges for x in e}

    want_reach = set(bfs(out, "0")) if "0" in nodes else set()
    assert {r.node for r in tr.reachable(df, "0").collect()} == want_reach

    want_label = {v: min(bfs(und, v)) for v in nodes}
    got_label = {r.node: r.component for r in tr.connected_components(df).collect()}
    assert got_label == want_label

    sizes = {}
    for v, c in want_label.items():
        sizes[c] = sizes.get(c, 0) + 1
    giant = sorted(sizes, key=lambda c: (-sizes[c], c))[0]
    members = [v for v, c in want_label.items() if c == giant]
    want_diam = max(max(bfs(und, v).values()) for v in members)
    comps = tr.connected_components(df)
    assert tr.diameter(tr.giant_component_edges(df, comps), batch=4) == want_diam


def test_diameter_of_single_vertex_is_zero(spark):
    df = spark.createDataFrame([("a", "a")], "src string, dst string")
    assert tr.diameter(df) == 0


def test_diameter_raises_when_not_proven(spark):
    chain = [(str(i), str(i + 1)) for i in range(12)]
    df = spark.createDataFrame(chain, "src string, dst string")
    with pytest.raises(RuntimeError):
        tr.diameter(df, batch=1, max_passes=1)


def test_diameter_tries_only_the_end_of_a_long_tail(spark):
    """A hub with 20 leaves and a tail of 12 nodes: searches from the hub and the tail's end prove 13."""
    links = [("h", f"leaf{i}") for i in range(20)] + [("h", "t0")] + [(f"t{i}", f"t{i + 1}") for i in range(11)]
    df = spark.createDataFrame(links, "src string, dst string")
    assert tr.diameter(df, batch=1, max_passes=3) == 13


def test_salted_hub_gives_same_levels(spark):
    hub_edges = [("h", str(i)) for i in range(40)] + [(str(i), "h") for i in range(0, 40, 3)]
    rnd = random.Random(7)
    edges = hub_edges + [(str(rnd.randrange(40)), str(rnd.randrange(40))) for _ in range(30)] + [("39", "x"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    adj = tr.prepare_adjacency(df, salts=4, threshold=2)
    assert len(adj.hot) >= 1
    assert adj.edges.select("salt").distinct().count() > 1
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    sources = spark.createDataFrame([("h", "h"), ("5", "5")], "source string, node string")
    got = {(r.source, r.node): r.dist for r in tr.bfs(adj, sources).collect()}
    want = {("h", n): d for n, d in bfs(out, "h").items()}
    want.update({("5", n): d for n, d in bfs(out, "5").items()})
    assert got == want


def test_distances_over_chains_rings_and_loops(spark):
    """Two hubs joined by chains of several lengths, a chain back to its own start, and a long tail."""
    def chain(name, a, b, n):
        inside = [f"{name}{i}" for i in range(n)]
        return list(zip([a, *inside], [*inside, b], strict=True))

    hubs = chain("p", "A", "B", 3) + chain("q", "A", "B", 6) + chain("loop", "B", "B", 5) + chain("tail", "A", "end", 8) + [("A", "x"), ("B", "y")]
    for edges in (hubs, chain("ring", "r", "r", 8)):
        und = {}
        for a, b in edges:
            und.setdefault(a, set()).add(b)
            und.setdefault(b, set()).add(a)
        want = {(s, v): d for s in und for v, d in bfs(und, s).items()}
        chains = tr.contract_chains(tr.undirected_simple(spark.createDataFrame(edges, "src string, dst string")))
        got = tr.distances(chains, spark.createDataFrame([(s,) for s in und], "source string"))
        assert {(r.source, r.node): r.dist for r in got.collect()} == want
