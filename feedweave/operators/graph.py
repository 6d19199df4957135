"""Degree statistics and path motifs of a directed edge list `(src, dst)`.

Node ids are strings compared in code-point order (Spark's binary string order).
Duplicate edges and self-loops are kept unless an operator says otherwise.

Scale notes: every aggregate is a groupBy with map-side partial aggregation, so a
hub with a third of all edges costs one partial row per task, not a hot task.
The path joins multiply rows at hubs by nature (in-rows x out-rows); their
shuffle joins rely on AQE's skew-join splitting of oversized partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedweave.session import cut_lineage


def out_degrees(edges: DataFrame) -> DataFrame:
    """(node, out_degree): edge rows leaving each source node."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """(node, in_degree): edge rows entering each target node."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def total_degrees(edges: DataFrame, how: str = "inner") -> DataFrame:
    """(node, in_degree, out_degree, degree).

    how='inner' keeps only nodes with both in- and out-edges; how='full' keeps
    every node and counts a missing side as 0.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    joined = in_degrees(edges).join(out_degrees(edges), "node", how)
    if how == "full":
        joined = joined.fillna(0, subset=["in_degree", "out_degree"])
    return joined.select(
        "node", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree")
    )


def mean_degrees(edges: DataFrame) -> DataFrame:
    """One row: mean out-, in- and total (inner) degree, each over its own table's nodes."""
    tagged = (
        out_degrees(edges).select(F.lit("out").alias("kind"), F.col("out_degree").alias("d"))
        .union(in_degrees(edges).select(F.lit("in").alias("kind"), F.col("in_degree").alias("d")))
        .union(total_degrees(edges).select(F.lit("total").alias("kind"), F.col("degree").alias("d")))
    )
    return tagged.agg(
        *[F.avg(F.when(F.col("kind") == k, F.col("d"))).alias(f"avg_{k}") for k in ("out", "in", "total")]
    )


def top_nodes(degrees: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k rows with the largest `column`, ties by node; (rank, node, degree).

    orderBy + limit plans as a top-k per partition followed by one small merge,
    so no task ever holds more than k rows per partition.
    """
    top = degrees.select("node", F.col(column).alias("degree")).orderBy(F.desc("degree"), F.asc("node")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("node"))
    return top.select(F.row_number().over(w).alias("rank"), "node", "degree")


def top_degree_nodes(edges: DataFrame, k: int = 10) -> DataFrame:
    """Top k by out-, in- and total degree, as (by, rank, node, degree)."""
    parts = [
        top_nodes(out_degrees(edges), "out_degree", k).withColumn("by", F.lit("out")),
        top_nodes(in_degrees(edges), "in_degree", k).withColumn("by", F.lit("in")),
        top_nodes(total_degrees(edges), "degree", k).withColumn("by", F.lit("total")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("by", F.col("rank").cast("int"), "node", "degree")


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """(node, neighbours): sorted out-neighbours per source, duplicates kept.

    The output row is the whole list, so a source's list is built in one task;
    that is inherent to the result's shape.
    """
    return edges.groupBy(F.col("src").alias("node")).agg(F.sort_array(F.collect_list("dst")).alias("neighbours"))


def vertices(edges: DataFrame) -> DataFrame:
    """(node): every distinct source or target."""
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def odd_degree_count(edges: DataFrame) -> DataFrame:
    """One row: nodes of the inner total-degree table with odd degree."""
    return total_degrees(edges).agg(F.count_if(F.col("degree") % 2 == 1).alias("n"))


def degree_balance(edges: DataFrame) -> DataFrame:
    """One row: nodes (inner form) with in = out and with in != out."""
    return total_degrees(edges).agg(
        F.count_if(F.col("in_degree") == F.col("out_degree")).alias("balanced"),
        F.count_if(F.col("in_degree") != F.col("out_degree")).alias("unbalanced"),
    )


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """(u, v, w) for every pair of edge rows u->v, v->w with u != w."""
    a = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    b = edges.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    return a.join(b, "v").filter(F.col("u") != F.col("w")).select("u", "v", "w")


def _corners(edges: DataFrame) -> DataFrame:
    """(a, b, c, ab, ba, bc, cb, ca, ac): each set of three linked nodes once, with the edge rows each way.

    Links point from the node with fewer neighbours to the one with more.  A node then
    has few links going out, however many come in, and only those are paired.
    """
    pair = [F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y")]
    links = cut_lineage(
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(*pair)
        .agg(F.count_if(F.col("src") < F.col("dst")).alias("xy"), F.count_if(F.col("src") > F.col("dst")).alias("yx"))
    )
    ends = links.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    both = links.join(ends.select(F.col("node").alias("x"), F.col("n").alias("nx")), "x").join(
        ends.select(F.col("node").alias("y"), F.col("n").alias("ny")), "y"
    )
    up = F.struct("nx", "x") < F.struct("ny", "y")
    picked = [F.when(up, F.col(p)).otherwise(F.col(q)) for p, q in (("x", "y"), ("y", "x"), ("xy", "yx"), ("yx", "xy"))]
    rank = F.when(up, F.col("ny")).otherwise(F.col("nx"))
    out = cut_lineage(both.select(*[c.alias(n) for c, n in zip(picked, ("lo", "hi", "there", "back"), strict=True)], rank.alias("n")))
    first = out.select(F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("there").alias("ab"), F.col("back").alias("ba"), F.col("n").alias("nb"))
    second = out.select(F.col("lo").alias("a"), F.col("hi").alias("c"), F.col("there").alias("ac"), F.col("back").alias("ca"), F.col("n").alias("nc"))
    third = out.select(F.col("lo").alias("b"), F.col("hi").alias("c"), F.col("there").alias("bc"), F.col("back").alias("cb"))
    wedges = first.join(second, "a").filter(F.struct("nb", "b") < F.struct("nc", "c"))
    return wedges.join(third, ["b", "c"]).select("a", "b", "c", "ab", "ba", "bc", "cb", "ca", "ac")


def directed_triangles(edges: DataFrame) -> DataFrame:
    """(u, v, w): closed paths u->v->w->u with u != w: each rotation, times duplicate edges.

    Each triangle is found once and then written out.  A self-loop at u or w closes
    a path too, together with a pair of edges between them.
    """
    around = [("a", "b", "c", "ab * bc * ca"), ("a", "c", "b", "ac * cb * ba")]
    turns = [(*((x, y, z), (y, z, x), (z, x, y))[i], n) for x, y, z, n in around for i in range(3)]
    rows = F.explode(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v"), F.col(w).alias("w"), F.expr(n).alias("n")) for u, v, w, n in turns]))
    triangles = _corners(edges).select(rows.alias("t")).select("t.*")
    loops = edges.filter(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("x")).agg(F.count(F.lit(1)).alias("loops"))
    counted = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("there"))
    back = counted.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("there").alias("back"))
    mutual = counted.join(back, ["src", "dst"]).join(loops, F.col("src") == F.col("x"))
    n = F.expr("loops * there * back").alias("n")
    at_start = mutual.select(F.col("src").alias("u"), F.col("src").alias("v"), F.col("dst").alias("w"), n)
    at_end = mutual.select(F.col("dst").alias("u"), F.col("src").alias("v"), F.col("src").alias("w"), n)
    every = triangles.unionByName(at_start).unionByName(at_end).filter("n > 0")
    return every.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("u", "v", "w")


def reciprocal_paths(edges: DataFrame) -> DataFrame:
    """Two-hop paths u->v->w kept (with their multiplicity) when some edge w->v exists.

    Only edges with a reverse edge can be a second step, so the others go before the
    paths are built.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    second = edges.join(back, ["src", "dst"], "left_semi").select(F.col("src").alias("v"), F.col("dst").alias("w"))
    first = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return first.join(second, "v").filter(F.col("u") != F.col("w")).select("u", "v", "w")


def canonical_triangles(edges: DataFrame) -> DataFrame:
    """Each directed 3-cycle u->v->w->u of three nodes once, u being the smallest node."""
    ways = F.array(F.expr("if(ab * bc * ca > 0, array(a, b, c), null)"), F.expr("if(ac * cb * ba > 0, array(a, c, b), null)"))
    cycles = _corners(edges).select(F.explode(ways).alias("t")).filter("t is not null")
    at = F.array_position("t", F.array_min("t")).cast("int") - 1
    turned = cycles.withColumn("at", at)
    return turned.select(*[F.get("t", (F.col("at") + i) % 3).alias(name) for i, name in enumerate("uvw")])


def degree_ranking(edges: DataFrame) -> DataFrame:
    """(by, rank, node, degree): every node ranked by out-, in- and total (inner) degree, ties by node.

    One distributed sort puts all rows in order; a row's rank is its place in its
    partition plus the rows before that.  Only row counts per partition reach the driver.
    """
    tables = {"in": in_degrees(edges), "out": out_degrees(edges), "total": total_degrees(edges)}
    rows = [t.select(F.lit(by).alias("by"), "node", F.col("degree" if by == "total" else f"{by}_degree").alias("degree")) for by, t in tables.items()]
    ordered = cut_lineage(rows[0].unionByName(rows[1]).unionByName(rows[2]).orderBy("by", F.desc("degree"), "node"))
    placed = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part", "by").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first")).orderBy("by", "_part").collect()
    starts, done, last = [], 0, None
    for r in sizes:
        done = done if r.by == last else 0
        starts.append((r.by, r["_part"], 1 + done - r["first"]))
        done, last = done + r.n, r.by
    shift = edges.sparkSession.createDataFrame(starts, "by string, _part long, shift long")
    return placed.join(F.broadcast(shift), ["by", "_part"]).select("by", (F.col("_id") + F.col("shift")).alias("rank"), "node", "degree")


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """(in_degree, n_nodes) for each in-degree that occurs, 0 for nodes that no edge enters."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("dst").alias("node"), F.lit(1).alias("n")), F.struct(F.col("src").alias("node"), F.lit(0).alias("n")))).alias("e"))
    return ends.groupBy("e.node").agg(F.sum("e.n").alias("in_degree")).groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_nodes"))
