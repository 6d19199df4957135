"""Queries over the web link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import graph as g
from feedweave.operators import traversal as tr
from feedweave.operators import web_structure as ws
from feedweave.session import cut_lineage, read_back, run_dir
from feedweave.sources.edges import split_edges, store_edges
from feedweave.sources.tables import read_table, spread


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows of the link list (header and comment rows set aside)."""
    return split_edges(spread(read_table(spark, data_dir, "web_links")))[0]


def web_edges_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed edge rows, read from <out_dir>/edges where they are stored by src; other rows go to <out_dir>/set_aside."""
    out_dir = out_dir or run_dir(spark, "web_edges")
    found, set_aside = split_edges(read_table(spark, data_dir, "web_links"))
    set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    store_edges(found, f"{out_dir}/edges", int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_back(f"{out_dir}/edges", found)


def node_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node ranked by out-, in- and total degree, highest first, ties by node."""
    return g.degree_ranking(edges(spark, data_dir))


def graph_in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of nodes per in-degree, 0 included."""
    return g.in_degree_distribution(edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows leaving each source node, duplicates and self-loops counted."""
    return g.out_degrees(edges(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows entering each target node, duplicates and self-loops counted."""
    return g.in_degrees(edges(spark, data_dir))


def total_degrees(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """In-, out- and total degree; how='inner' keeps nodes with both sides, 'full' all nodes."""
    return g.total_degrees(edges(spark, data_dir), how)


def mean_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean out-, in- and total degree, each over the nodes of its own table."""
    return g.mean_degrees(edges(spark, data_dir))


def top_degree_nodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nodes with the highest out-, in- and total degree, ties by node."""
    return g.top_degree_nodes(edges(spark, data_dir), k)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbours of every source node, duplicates kept."""
    return g.adjacency_lists(edges(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct source or target node."""
    return g.vertices(edges(spark, data_dir))


def odd_degree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with odd total degree (the undirected Euler-path condition)."""
    return g.odd_degree_count(edges(spark, data_dir))


def degree_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with equal and with unequal in- and out-degree (the directed Euler condition)."""
    return g.degree_balance(edges(spark, data_dir))


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All directed paths u->v->w with u != w, multiplied by duplicate edges."""
    return g.two_hop_paths(edges(spark, data_dir))


def directed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop paths closed by an edge back to the start, every rotation and duplicate."""
    return g.directed_triangles(edges(spark, data_dir))


def canonical_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each directed 3-cycle once, written from its smallest node."""
    return g.canonical_triangles(edges(spark, data_dir))


def reciprocal_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop paths whose end also links back to the middle node."""
    return g.reciprocal_paths(edges(spark, data_dir))


def reachable_from_zero(spark: SparkSession, data_dir: str, source: str = "0") -> DataFrame:
    """Nodes reachable from `source` along edge direction, the source included."""
    return tr.reachable(edges(spark, data_dir), source)


def unreached_nodes(spark: SparkSession, data_dir: str, source: str = "0") -> DataFrame:
    """Vertices that the traversal from `source` does not reach."""
    e = edges(spark, data_dir)
    return tr.unreached(e, g.vertices(e), source)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, each node labelled by the smallest node connected to it."""
    return tr.connected_components(edges(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k largest components with their vertex counts."""
    return tr.component_sizes(tr.connected_components(edges(spark, data_dir)), k)


def giant_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows inside the largest component."""
    e = edges(spark, data_dir)
    return tr.giant_component_edges(e, tr.connected_components(e))


def giant_component_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact diameter of the largest component, ignoring direction, duplicates and self-loops."""
    e = edges(spark, data_dir)
    giant = cut_lineage(tr.giant_component_edges(e, tr.connected_components(e)))
    d = tr.diameter(giant)
    return spark.range(1).select(F.lit(d).cast("int").alias("diameter"))


def web_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region of every node: the web's core, what leads to it or is reached from it, and the rest."""
    return ws.bow_tie(edges(spark, data_dir))


def web_page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """The share of time that a random surfer spends on each node."""
    return ws.page_rank(edges(spark, data_dir), damping)


def web_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole graph job in one run, as (section, key, value) rows.

    Degree tops and means, reachability from node 0, component count and sizes,
    the giant component's diameter, Euler checks and triangle counts.  The edge
    list and component labels are computed once and reused.
    """
    e = cut_lineage(edges(spark, data_dir))
    comps = cut_lineage(tr.connected_components(e))
    giant = cut_lineage(tr.giant_component_edges(e, comps))
    tops = g.top_degree_nodes(e, 10).select(
        F.concat(F.lit("top_"), F.col("by")).alias("section"), F.col("node").alias("key"),
        F.col("degree").cast("double").alias("value"),
    )
    means = g.mean_degrees(e).select(
        F.inline(F.array(*[
            F.struct(F.lit("mean_degree").alias("section"), F.lit(c).alias("key"), F.col(c).alias("value"))
            for c in ("avg_out", "avg_in", "avg_total")
        ]))
    )
    counts = [
        ("reachable_from_0", tr.reachable(e, "0")),
        ("vertices", g.vertices(e)),
        ("components", comps.select("component").distinct()),
        ("directed_triangles", g.directed_triangles(e)),
        ("reciprocal_paths", g.reciprocal_paths(e)),
    ]
    count_rows = [
        df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("count").alias("section"), F.lit(name).alias("key"), "value"
        )
        for name, df in counts
    ]
    sizes = tr.component_sizes(comps, 2).select(
        F.lit("component_size").alias("section"), F.col("component").alias("key"),
        F.col("size").cast("double").alias("value"),
    )
    euler = g.total_degrees(e).agg(
        F.count_if(F.col("in_degree") == F.col("out_degree")).alias("balanced"),
        F.count_if(F.col("in_degree") != F.col("out_degree")).alias("unbalanced"),
        F.count_if(F.col("degree") % 2 == 1).alias("odd_degree"),
    ).select(
        F.inline(F.array(*[
            F.struct(F.lit("euler").alias("section"), F.lit(c).alias("key"), F.col(c).cast("double").alias("value"))
            for c in ("balanced", "unbalanced", "odd_degree")
        ]))
    )
    diam = spark.range(1).select(
        F.lit("diameter").alias("section"), F.lit("giant_component").alias("key"),
        F.lit(float(tr.diameter(giant))).alias("value"),
    )
    out = tops
    for part in [means, *count_rows, sizes, euler, diam]:
        out = out.unionByName(part)
    return out
