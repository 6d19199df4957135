"""Distributed graph traversal: reachability, weakly connected components, diameter.

Nothing here collects the graph.  Each algorithm is a loop of DataFrame joins
and aggregations whose state is checkpointed in the shared checkpoint folder, so
plans stay short and a lost executor recomputes one round at most.  The driver
only sees per-round scalars (row counts, a handful of chosen source ids).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.operators.frequent import join_values
from feedweave.operators.graph import top_nodes, vertices
from feedweave.session import cut_lineage

MERGE_EVERY = 8
HOT_SALTS = 32


def undirected_simple(edges: DataFrame) -> DataFrame:
    """(src, dst) in both directions, without self-loops or duplicates."""
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    return e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


@dataclass(frozen=True)
class Adjacency:
    """Distinct (src, salt, dst) edges, kept hash-partitioned by src, or by (src, salt) if a source is hot.

    Sources with more than `threshold` out-edges are "hot": their edges are
    spread over `salts` buckets so that no single task holds a hub's whole
    neighbour list.  `hot` lists those sources; the threshold guarantees at
    most 1000 of them, so the list is a bounded literal.
    """

    edges: DataFrame
    hot: tuple[str | int, ...]
    salts: int


def prepare_adjacency(
    edges: DataFrame, salts: int = HOT_SALTS, threshold: int | None = None, min_threshold: int = 1000
) -> Adjacency:
    """Shuffle the adjacency once for every BFS round that follows.

    Every round joins its frontier to it; only the frontier is shuffled.  For that the
    adjacency is kept in executor memory (spilling to disk) just as it was dealt: read
    back from a checkpoint, it would be shuffled again in every round.  A lost block is
    dealt anew from the checkpointed edges.  Call `release` when done.  It has as many
    partitions as any shuffle, since Spark would deal a table with fewer again.
    The default threshold is
    max(min_threshold, edges / 1000), so at most 1000 sources are hot.
    """
    spark = edges.sparkSession
    adj = cut_lineage(edges.select("src", "dst").distinct())
    n_edges = adj.count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if threshold is None:
        threshold = max(min_threshold, n_edges // 1000)
    hot = cut_lineage(
        adj.groupBy("src").agg(F.count(F.lit(1)).alias("out")).filter(F.col("out") > threshold).select(
            F.col("src").alias("hot_src")
        )
    )
    salted = (
        adj.join(F.broadcast(hot), adj["src"] == hot["hot_src"], "left")
        .withColumn(
            "salt",
            F.when(F.col("hot_src").isNotNull(), F.pmod(F.xxhash64("dst"), F.lit(salts)).cast("int")).otherwise(0),
        )
        .select("src", "salt", "dst")
    )
    hot_ids = tuple(r.hot_src for r in hot.collect())
    stored = salted.repartition(parts, *(("src", "salt") if hot_ids else ("src",))).persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return Adjacency(stored, hot_ids, salts)


def release(adjacency: Adjacency) -> None:
    """Drop the in-memory copy of a prepared adjacency."""
    adjacency.edges.unpersist()


def neighbours(frontier: DataFrame, adjacency: Adjacency) -> DataFrame:
    """(source, node) one step from the frontier: what stands in `source` goes along each edge.

    Frontier rows of hot nodes go to every salt.
    """
    keyed, keys = frontier.select("source", F.col("node").alias("src")), ["src"]
    if adjacency.hot:
        every_salt = F.sequence(F.lit(0), F.lit(adjacency.salts - 1))
        salt = F.explode(F.when(F.col("src").isin(*adjacency.hot), every_salt).otherwise(F.array(F.lit(0))))
        keyed, keys = keyed.select("source", "src", salt.alias("salt")), ["src", "salt"]
    return keyed.join(adjacency.edges, keys).select("source", F.col("dst").alias("node"))


def bfs(adjacency: Adjacency, sources: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Level-synchronous BFS from many sources at once.

    `sources` has columns (source, node): each source starts at its node.
    Returns (source, node, dist) for every node reachable from each source.

    Every new level is checkpointed to the shared folder, so no plan grows with
    the number of rounds and a lost executor recomputes one level at most; the
    visited levels are merged into one checkpoint every MERGE_EVERY rounds.
    Raises if `max_rounds` levels are not enough to finish.
    """
    state = cut_lineage(sources.select("source", "node", F.lit(0).alias("dist")).distinct())
    pieces: list[DataFrame] = []
    frontier = state
    level = 0
    while True:
        if max_rounds is not None and level >= max_rounds:
            raise RuntimeError(f"BFS did not finish within {max_rounds} rounds")
        reached = neighbours(frontier, adjacency)
        seen = state.select("source", "node")
        for p in pieces:
            seen = seen.union(p.select("source", "node"))
        fresh = cut_lineage(
            reached.distinct().join(seen, ["source", "node"], "left_anti").withColumn("dist", F.lit(level + 1))
        )
        if fresh.isEmpty():
            break
        level += 1
        pieces.append(fresh)
        frontier = fresh
        if len(pieces) >= MERGE_EVERY:
            merged = state
            for p in pieces:
                merged = merged.unionByName(p)
            state = cut_lineage(merged)
            pieces = []
    result = state
    for p in pieces:
        result = result.unionByName(p)
    return cut_lineage(result)


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """(node, up, hops): each node's last ancestor, where (node, up, hops) names the next one above and its distance.

    Every round doubles the distance that the pointers span, so a chain of n nodes
    takes log2(n) rounds.  Nodes that run in a circle have no last ancestor; once only
    they are left, their number stays the same from round to round, and they are dropped.
    Here and below, results made of many unions are dealt anew, as their partitions
    would pile up over the rounds of a search.
    """
    open_, done = cut_lineage(pointers.select("node", "up", "hops")), []
    left = None
    while True:
        above = open_.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        for d in done:
            above = above.unionByName(d.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more")))
        moved = cut_lineage(open_.join(above, "up", "left"))
        done.append(moved.filter("next is null").select("node", "up", "hops"))
        open_ = moved.filter("next is not null").select("node", F.col("next").alias("up"), (F.col("hops") + F.col("more")).alias("hops"))
        n = open_.count()
        if n in (0, left):
            return cut_lineage(reduce(DataFrame.unionByName, done).repartition("node"))
        left = n


def reachable_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node): everything reachable along edge direction from the nodes of `sources`, these included.

    A node that only one other links to is reached exactly if that one is.  Such nodes
    are first merged into their last ancestor that several link to (or none, or that is
    a source), found by pointer jumping.  So the search takes as many rounds as there
    are places on the way where links meet, however long the chains between them.
    """
    simple = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    sources = cut_lineage(sources.select("node").distinct())
    parents = simple.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("up")).filter("n = 1")
    single = cut_lineage(parents.join(sources, "node", "left_anti").select("node", "up", F.lit(1).cast("long").alias("hops")))
    merged = follow_pointers(single)
    met = simple.join(single.select(F.col("node").alias("dst")), "dst", "left_anti")
    met = met.join(merged.select(F.col("node").alias("src"), "up"), "src", "left").select(F.coalesce("up", "src").alias("src"), "dst")
    adjacency = prepare_adjacency(met.filter(F.col("src") != F.col("dst")))
    try:
        found = bfs(adjacency, sources.select(F.lit("").alias("source"), "node")).select("node")
    finally:
        release(adjacency)
    below = merged.join(found.select(F.col("node").alias("up")), "up", "left_semi").select("node")
    return found.union(below).repartition("node")


def reachable(edges: DataFrame, source: str = "0") -> DataFrame:
    """(node): nodes reachable from `source` along edge direction, source included.

    The source appears only if it is a vertex of the graph.
    """
    return reachable_from(edges, vertices(edges).filter(F.col("node") == source))


def unreached(edges: DataFrame, vertices: DataFrame, source: str = "0") -> DataFrame:
    """(node): vertices the traversal from `source` misses."""
    return vertices.join(reachable(edges, source), "node", "left_anti")


def _large_star(pairs: DataFrame, n: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours; there are `n` pairs."""
    both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    both = both.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return (
        join_values(both.filter(F.col("v") > F.col("u")), m, "u", "n", 2 * n, "v")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(pairs: DataFrame, n: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; there are `n` pairs."""
    m = pairs.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    joined = join_values(pairs, m, "hi", "n", n, "lo")
    to_min = joined.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = m.select("hi", F.col("m").alias("lo"))
    return to_min.union(own).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every pair points to a root and every node has one root (one Spark job)."""
    his = pairs.select(F.col("hi").alias("lo")).distinct()
    lo_not_root = pairs.select("lo").distinct().join(his, "lo", "left_semi").select(F.lit(1).alias("v"))
    two_roots = pairs.groupBy("hi").count().filter(F.col("count") > 1).select(F.lit(1).alias("v"))
    return lo_not_root.union(two_roots).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): weakly connected components labelled by their smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    turn every component into a star around its smallest node in O(log^2 n)
    rounds, independent of the component's diameter.  The links of a node with very many
    neighbours, as the root of a large component has, are dealt over all tasks.
    """
    simple = edges.filter(F.col("src") != F.col("dst"))
    pairs = cut_lineage(
        simple.select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        ).distinct()
    )
    for _ in range(max_rounds):
        large = cut_lineage(_large_star(pairs, pairs.count()))
        pairs = cut_lineage(_small_star(large, large.count()))
        if _is_star_forest(pairs):
            break
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    all_nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    labels = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return all_nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def component_sizes(components: DataFrame, k: int = 2) -> DataFrame:
    """(rank, component, size) of the k largest components, ties by label."""
    sizes = components.groupBy(F.col("component").alias("node")).agg(F.count(F.lit(1)).alias("size"))
    return top_nodes(sizes, "size", k).select(
        F.col("rank").cast("int"), F.col("node").alias("component"), F.col("degree").alias("size")
    )


def giant_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Edge rows whose source lies in the largest component (ties to the smallest label)."""
    giant = component_sizes(components, 1).select("component")
    members = components.join(F.broadcast(giant), "component", "left_semi").select(F.col("node").alias("src"))
    return edges.join(members, "src", "left_semi")


@dataclass(frozen=True)
class Chains:
    """A connected undirected graph without the inner nodes of its chains.

    An inner node has two neighbours.  `ways` links the others, with the length of the
    chain between them.  `inner` has two rows (node, end, last, hops) per inner node:
    the node at either end of its chain, the chain's last link there, and the distance.
    """

    ways: Adjacency
    inner: DataFrame


def contract_chains(edges: DataFrame) -> Chains:
    """Contract the chains of `undirected_simple` edges by pointer jumping along their links."""
    ends = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("a"), F.max("dst").alias("b"))
    ends = cut_lineage(ends)
    two = ends.filter("n = 2")
    if ends.filter("n != 2").isEmpty():  # a ring: one node has to stay
        two = two.join(F.broadcast(ends.agg(F.min("node").alias("node"))), "node", "left_anti")
    two = cut_lineage(two)

    def link(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("from"), F.col(b).alias("to"))

    turns = F.array(F.struct(link("a", "node").alias("node"), link("node", "b").alias("up")), F.struct(link("b", "node").alias("node"), link("node", "a").alias("up")))
    steps = two.select(F.explode(turns).alias("t")).select("t.*", F.lit(1).cast("long").alias("hops"))
    inner = follow_pointers(steps).select(F.col("node.from").alias("before"), F.col("node.to").alias("node"), F.col("up.to").alias("end"), F.col("up").alias("last"), "hops")
    inner = cut_lineage(inner)
    gone = two.select("node")
    direct = edges.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti")
    along = inner.join(gone.withColumnRenamed("node", "before"), "before", "left_anti").select(F.col("before").alias("src"), F.col("end").alias("dst"), F.col("hops") + 1)
    ways = direct.select("src", "dst", F.lit(1).cast("long").alias("length")).union(along).filter("src != dst")
    ways = ways.groupBy("src", "dst").agg(F.min("length").alias("length"))
    return Chains(prepare_adjacency(ways.select("src", F.struct("dst", "length").alias("dst"))), inner)


def distances(chains: Chains, sources: DataFrame) -> DataFrame:
    """(source, node, dist) from each node of `sources` (source) to every node of the graph.

    Each round passes shorter distances on along the contracted chains, so the number of
    rounds doesn't depend on their lengths.  Inner nodes get theirs from both ends at last.
    """
    start = sources.join(chains.inner, F.col("source") == F.col("node"), "left").select("source", F.coalesce("end", "source").alias("node"), F.coalesce("hops", F.lit(0).cast("long")).alias("dist"), "last", "hops")
    start = cut_lineage(start)
    known = start.groupBy("source", "node").agg(F.min("dist").alias("dist")).withColumn("old", F.lit(None).cast("long"))
    known = cut_lineage(known)
    while True:
        moved = known.filter("old is null or dist < old")
        if moved.isEmpty():
            break
        sent = neighbours(moved.select(F.struct("source", "dist").alias("source"), "node"), chains.ways)
        reached = sent.select("source.source", "node.dst", (F.col("source.dist") + F.col("node.length")).alias("dist"), F.lit(None).cast("long"))
        every = known.select("source", "node", "dist", F.col("dist").alias("old")).union(reached)
        known = cut_lineage(every.groupBy("source", "node").agg(F.min("dist").alias("dist"), F.min("old").alias("old")))
    over = known.select("source", F.col("node").alias("end"), "dist").join(chains.inner, "end").select("source", "node", (F.col("dist") + F.col("hops")).alias("dist"))
    beside = start.filter("last is not null").select("source", "last", F.col("hops").alias("from")).join(chains.inner, "last").select("source", "node", F.abs(F.col("hops") - F.col("from")))
    return cut_lineage(known.select("source", "node", "dist").union(over).union(beside).groupBy("source", "node").agg(F.min("dist").cast("int").alias("dist")))


def _inside(links: DataFrame, chains: Chains, nodes: DataFrame) -> DataFrame:
    """(node): those between a leaf and the rest of the graph: a leaf's neighbour and the chain that ends in a leaf."""
    leaves = nodes.filter("deg = 1").select(F.col("node").alias("leaf"))
    beside = links.select(F.col("src").alias("node"), F.col("dst").alias("leaf")).union(chains.inner.select("node", "end"))
    return beside.join(leaves, "leaf", "left_semi").join(nodes.filter("deg > 1"), "node", "left_semi").select("node").distinct()


def diameter(edges: DataFrame, batch: int = 16, max_passes: int = 64) -> int:
    """Exact diameter (in hops) of the undirected simple view of a connected graph.

    The first search starts at the node with most links, the root.  Two nodes are never
    further apart than their distances from the root together, so of a pair at more than the
    best distance found, one lies more than half of that from the root.  Only such nodes
    have to be tried (as in iFUB, Crescenzi et al., 2013).  Nodes between a leaf and
    the rest are left out, as the leaf lies further from everything beyond them.

    Every further pass finds the distances from `batch` of those left, over contracted
    chains, and narrows the bounds of the others (Takes and Kosters, CIKM 2011):
        lb(v) >= max(d(s, v), ecc(s) - d(s, v)),   ub(v) <= ecc(s) + d(s, v).
    The diameter is proven once no node's upper bound exceeds the best distance.
    Sources alternate between the largest upper bounds (likely peripheral) and the
    smallest lower bounds (central, tightening everyone).
    Raises instead of returning a bound if `max_passes` is not enough.
    """
    und = cut_lineage(undirected_simple(edges))
    chains = contract_chains(und)
    try:
        nodes = cut_lineage(und.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg")))
        root = nodes.orderBy(F.desc("deg"), F.asc("node")).limit(1)
        if root.isEmpty():
            return 0
        dist = distances(chains, root.select(F.col("node").alias("source")))
        best = dist.agg(F.max("dist")).first()[0]
        outer = nodes.join(_inside(und, chains, nodes), "node", "left_anti")
        far = dist.select("node", F.col("dist").alias("from_root"), F.col("dist").alias("lb"), (F.col("dist") + best).alias("ub"))
        left = outer.join(far, "node")
        for _ in range(1, max_passes):
            left = cut_lineage(left.filter((2 * F.col("from_root") > best) & (F.col("ub") > best)))
            if left.isEmpty():
                return best
            half = max(1, batch // 2)
            high = left.orderBy(F.desc("ub"), F.desc("deg"), F.asc("node")).limit(half)
            low = left.orderBy(F.asc("lb"), F.desc("deg"), F.asc("node")).limit(batch - half)
            dist = distances(chains, high.union(low).select(F.col("node").alias("source")).distinct())
            ecc = cut_lineage(dist.groupBy("source").agg(F.max("dist").alias("ecc")))
            best = max(best, ecc.agg(F.max("ecc")).first()[0])
            per_node = (
                dist.join(left.select("node"), "node", "left_semi")
                .join(F.broadcast(ecc), "source")
                .groupBy("node")
                .agg(
                    F.max(F.greatest(F.col("dist"), F.col("ecc") - F.col("dist"))).alias("lb_new"),
                    F.min(F.col("ecc") + F.col("dist")).alias("ub_new"),
                )
            )
            left = left.join(per_node, "node").select(
                "node", "deg", "from_root", F.greatest("lb", "lb_new").alias("lb"), F.least("ub", "ub_new").alias("ub")
            )
        raise RuntimeError(f"diameter not proven within {max_passes} passes")
    finally:
        release(chains.ways)
