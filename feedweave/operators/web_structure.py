"""How a link graph hangs together, and which of its nodes matter: bow tie and page rank.

Both work on the distinct links of an edge list (src, dst) and keep their state in
checkpointed tables; the driver sees counts and a few node ids only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators import traversal as tr
from feedweave.operators.frequent import join_values
from feedweave.operators.graph import vertices
from feedweave.session import cut_lineage, store


def turned(edges: DataFrame) -> DataFrame:
    """Every edge the other way round."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _pivots(links: DataFrame) -> DataFrame:
    """(part, node): of each part the node with the most ways through it, the smallest of equal ones.

    Nodes that no link enters or none leaves are on no circle and can't be chosen.
    """
    ends = links.select("part", F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("out")))).alias("e"))
    ways = ends.groupBy("part", "e.node").agg((F.sum("e.out") * F.sum(1 - F.col("e.out"))).alias("ways")).filter("ways > 0")
    return ways.groupBy("part").agg(F.min(F.struct((-F.col("ways")).alias("ways"), "node"))["node"].alias("node"))


def largest_core(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(core, after, before): the largest strongly connected set, what it leads to, and what leads to it.

    All three have a column `node` and hold the core; of equally large sets the one with
    the smallest node counts.  From a pivot the graph is searched forwards and backwards;
    what both searches reach is the pivot's own set.  Every other set lies wholly in what
    only the first reached, only the second, or neither.  Those parts that could hold a
    larger set (or an equal one with a smaller node) are searched at the same time in the
    next round, each from a pivot of its own.  A web graph's core mostly is the first found.
    """
    simple = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    nodes = vertices(edges)
    first = nodes.agg(F.min("node")).first()[0]
    best, size, core = first, 1 if first is not None else 0, cut_lineage(nodes.filter(F.col("node") == first))
    around: tuple[DataFrame, DataFrame] | None = None
    parts = cut_lineage(nodes.select("node", F.lit("").alias("part")))
    links, whole = simple.withColumn("part", F.lit("")), True
    while True:
        pivots = cut_lineage(_pivots(links))
        if pivots.isEmpty():
            break
        after, before = (cut_lineage(tr.reachable_from(e, pivots)) for e in (links, turned(links)))
        flags = after.select("node", F.lit(1).alias("f"), F.lit(0).alias("b")).union(before.select("node", F.lit(0).alias("f"), F.lit(1).alias("b")))
        flags = flags.groupBy("node").agg(F.max("f").alias("f"), F.max("b").alias("b"))
        split = parts.join(flags, "node", "left").select("node", F.concat_ws("/", "part", F.coalesce("f", F.lit(0)), F.coalesce("b", F.lit(0))).alias("part"), (F.col("f") + F.col("b") == 2).alias("both"))
        split = cut_lineage(split)
        groups = split.groupBy("part", F.coalesce("both", F.lit(False)).alias("both")).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"))
        groups = cut_lineage(groups)
        found = groups.filter("both").orderBy(F.desc("n"), "least").first()
        if found.n > size or (found.n == size and found.least < best):
            best, size = found.least, found.n
            core = cut_lineage(split.filter(F.col("part") == found.part).select("node"))
            around = (after, before) if whole else None
        worth = groups.filter(~F.col("both") & ((F.col("n") > size) | ((F.col("n") == size) & (F.col("least") < best)))).select("part")
        parts = store(split.join(worth, "part", "left_semi").select("node", "part"), "parts")
        ends = [parts.select(F.col("node").alias(end), F.col("part").alias(f"{end}_part")) for end in ("src", "dst")]
        inside = links.drop("part").join(ends[0], "src").join(ends[1], "dst").filter("src_part = dst_part")
        links, whole = store(inside.select("src", "dst", F.col("src_part").alias("part")), "links"), False
    if around is None:
        around = tuple(tr.reachable_from(e, core.limit(1)) for e in (simple, turned(simple)))
    return core, *around


def _tied(edges: DataFrame, known: DataFrame) -> DataFrame:
    """(node): the nodes outside of `known`, a connected set, that are joined to it if direction is ignored.

    Only links of the other nodes have to be followed: those between two of them make
    components, and a single link to a known node ties a whole component.
    """
    known = cut_lineage(known.select("node").distinct())
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    for end in ("src", "dst"):
        marked = known.select(F.col("node").alias(end), F.lit(True).alias(f"{end}_known"))
        links = links.join(marked, end, "left")
    links = cut_lineage(links.filter("src_known is null or dst_known is null"))
    components = cut_lineage(tr.connected_components(links.filter("src_known is null and dst_known is null").select("src", "dst")))
    beside = links.filter("src_known or dst_known").select(F.when(F.col("src_known"), F.col("dst")).otherwise(F.col("src")).alias("node")).distinct()
    beside = cut_lineage(beside)
    homes = components.join(beside, "node", "left_semi").select("component").distinct()
    return components.join(homes, "component", "left_semi").select("node").union(beside)


def bow_tie(edges: DataFrame) -> DataFrame:
    """(node, region): core, in (leads to it), out (reached from it), tendril (tied to it otherwise) or island."""
    core, after, before = largest_core(edges)
    marks = [core, before, after, _tied(edges, after.union(before)), vertices(edges)]
    ranked = marks[0].select("node", F.lit(0).alias("rank"))
    for i, mark in enumerate(marks[1:], 1):
        ranked = ranked.union(mark.select("node", F.lit(i)))
    names = F.array(*map(F.lit, ("core", "in", "out", "tendril", "island")))
    return ranked.groupBy("node").agg(F.min("rank").alias("rank")).select("node", F.get(names, F.col("rank")).alias("region"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 3, max_rounds: int = 200) -> DataFrame:
    """(node, rank): the share of time a random surfer spends on each node.

    The surfer follows a link of the node at hand with chance `damping`, each distinct
    target alike, and goes to any node otherwise or where no link leaves.  That last
    rule gives all nodes the same extra rank, so it only scales the ranks: they are
    solved without it, as 1 + damping * (what the links bring in), and then divided by
    their sum.  Starting from 1 each value only rises, and each step sends only the last
    rises along the links.  A node holds its rise back while that is at most the share
    `tolerance` of its value; the steps end when all nodes do.  What is still missing
    then is about damping / (1 - damping) times that.

    Nodes go by number, and links and values are dealt by the same numbers, so a step
    shuffles nothing but what reaches a node, summed up before.  The links of hubs are
    spread over several tasks.
    """
    links = cut_lineage(edges.select("src", "dst").distinct())
    both = links.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(links.select("dst", F.lit(0), F.lit(1)))
    nodes = cut_lineage(both.groupBy("node").agg(F.sum("out").alias("out"), F.sum("in").alias("in")).withColumn("id", F.monotonically_increasing_id()))
    n_links = links.count()
    starts = join_values(links, nodes.select(F.col("node").alias("src"), F.col("id").alias("from"), "out"), "src", "out", n_links, "dst")
    numbered = join_values(starts.select("from", "dst"), nodes.select(F.col("node").alias("dst"), F.col("id").alias("to"), "in"), "dst", "in", n_links, "from")
    adjacency = tr.prepare_adjacency(numbered.select(F.col("from").alias("src"), F.col("to").alias("dst")))
    sends = (F.col("out") > 0) & (F.col("rise") > tolerance * F.col("value"))
    state = nodes.select(F.col("id").alias("node"), F.lit(1.0).alias("value"), F.lit(1.0).alias("rise"), "out")
    try:
        for _ in range(max_rounds):
            for _ in range(steps):
                sent = tr.neighbours(state.filter(sends).select((damping * F.col("rise") / F.col("out")).alias("source"), "node"), adjacency)
                came = sent.groupBy("node").agg(F.sum("source").alias("came"))
                more = F.coalesce("came", F.lit(0.0))
                state = state.join(came, "node", "left").select("node", (F.col("value") + more).alias("value"), (F.when(sends, 0.0).otherwise(F.col("rise")) + more).alias("rise"), "out")
            state = cut_lineage(state)
            total, left = state.agg(F.sum("value"), F.count_if(sends)).first()
            if not left:
                values = state.select(F.col("node").alias("id"), "value")
                return nodes.select("node", "id").join(values, "id").select("node", (F.col("value") / F.lit(total)).alias("rank"))
        raise RuntimeError(f"ranks still change after {max_rounds * steps} steps")
    finally:
        tr.release(adjacency)
