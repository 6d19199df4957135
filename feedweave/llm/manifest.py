"""A Merkle manifest of a table: one digest that vouches for every row, and a short proof for each.

Rows are the leaves of one tree per part of the table; the roots of these trees are
the leaves of a last one.  Every FANOUT neighbouring nodes have a parent.  A tree is
cut into aligned subtrees of a few levels (HEIGHT), each built by one task from at most
FANOUT ** HEIGHT leaves; their roots are the leaves of the next layer, until one is left.

A subtree is stored in van Emde Boas order: split at half its height into a top tree
and bottom trees, each stored in one piece and laid out in the same way.  A path from
leaf to root then touches few pieces, whatever the size of a disk page or cache line,
and the place of any node follows from its level and number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.numbering import number_rows
from feedweave.session import cut_lineage, run_dir

FANOUT, HEIGHT = 8, 4
HEX = 64
BLOCKS = "tree string, block long, height long, total long, above long, nodes binary, root binary"
STEPS = "array<struct<left:string,right:string>>"
Step = tuple[str, str]


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of some columns: each as its length in bytes, a colon and its text; null as `-`."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of nodes in a stored tree of some levels, by their depth and their number from the left."""
    if levels == 1:
        return np.zeros(len(index), np.int64)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    wide = FANOUT ** (depth - top)
    return nodes_in(top) + index // wide * nodes_in(levels - top) + address(levels - top, depth - top, index % wide)


class Subtree:
    """One stored subtree: the `number`-th block of a layer with `total` leaves, cut at `height`."""

    def __init__(self, height: int, total: int, number: int, nodes: bytes = b""):
        self.first = number * FANOUT**height
        self.leaves = min(FANOUT**height, total - self.first)
        self.height = next(h for h in range(height + 1) if FANOUT**h >= total or h == height)
        self.nodes = np.frombuffer(nodes, np.uint8).reshape(-1, 32)

    def places(self, depth: int) -> np.ndarray:
        """Where the nodes of one level are stored."""
        return address(self.height + 1, depth, np.arange(-(-self.leaves // FANOUT ** (self.height - depth))))

    def build(self, leaves: list[bytes]) -> Subtree:
        """Fill in all nodes above the leaves."""
        levels = [leaves]
        for _ in range(self.height):
            text = b"".join(levels[-1]).hex().encode()
            levels.append([sha256(text[i : i + FANOUT * HEX]).digest() for i in range(0, len(text), FANOUT * HEX)])
        places = [self.places(self.height - i) for i in range(len(levels))]
        self.nodes = np.zeros((max(int(p[-1]) for p in places) + 1, 32), np.uint8)
        for place, level in zip(places, levels, strict=True):
            self.nodes[place] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
        return self

    def paths(self, above: list[Step]) -> list[list[Step]]:
        """For each leaf the siblings left and right of its path, level by level up to the last root."""
        found = [above]
        for depth in range(1, self.height + 1):
            text = self.nodes[self.places(depth)].tobytes().hex()
            ends = [(i // FANOUT * FANOUT * HEX, i * HEX) for i in range(len(text) // HEX)]
            found = [[(text[a:b], text[b + HEX : a + FANOUT * HEX]), *found[i // FANOUT]] for i, (a, b) in enumerate(ends)]
        return found


def fold(leaf: str, path: list[Step]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda node, step: sha256((step[0] + node + step[1]).encode()).hexdigest(), path, leaf)


def _build(table: pa.Table) -> pa.Table:
    """The subtree over the leaves of one block."""
    first = table.slice(0, 1).to_pylist()[0]
    leaves = table.sort_by("place").column("digest").to_pylist()
    made = Subtree(first["height"], first["total"], first["block"]).build(leaves).nodes
    above = -(-first["total"] // FANOUT ** first["height"])
    out = {"tree": first["tree"], "block": first["block"], "height": first["height"], "total": first["total"], "above": above}
    return pa.Table.from_pylist([out | {"nodes": made.tobytes(), "root": made[0].tobytes()}])


def store_trees(leaves: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """Build the trees over (tree, place, total, digest), layer by layer, and store each layer's subtrees in a folder.

    A block is (tree, block, height, total, above, nodes, root).  Blocks of a tree with
    more than one are leaves of the next layer, which has `above` leaves; it is 1 at the top.
    """
    wide = FANOUT**height
    layers: list[DataFrame] = []
    while not layers or not leaves.isEmpty():
        dealt = leaves.select("tree", F.floor(F.col("place") / wide).alias("block"), "place", "total", "digest", F.lit(height).cast("long").alias("height"))
        built = dealt.groupBy("tree", "block").applyInArrow(_build, BLOCKS)
        built.write.parquet(f"{folder}/layer={len(layers)}")
        layers.append(leaves.sparkSession.read.schema(built.schema).parquet(f"{folder}/layer={len(layers)}"))
        leaves = layers[-1].filter("above > 1").select("tree", F.col("block").alias("place"), F.col("above").alias("total"), F.col("root").alias("digest"))
    return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    return reduce(DataFrame.unionByName, [x.filter("above = 1").select("tree", "root") for x in layers])


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every leaf of some subtrees."""
    for batch in batches:
        for row in batch.to_pylist():
            steps = [(s["left"], s["right"]) for s in row["path"]]
            subtree = Subtree(row["height"], row["total"], row["block"], row["nodes"])
            paths = subtree.paths(steps)
            out = [{"tree": row["tree"], "block": i + subtree.first, "path": [{"left": a, "right": b} for a, b in p]} for i, p in enumerate(paths)]
            for at in range(0, len(out), 512):
                yield pa.RecordBatch.from_pylist(out[at : at + 512], pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", PATH)]))


PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def block_paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest subtrees with the `path` above each; `above` has (tree, path) for the trees' roots."""
    inner, placed = None, None
    for blocks in reversed(layers):
        placed = blocks.filter("above = 1").join(above, "tree")
        if inner is not None:
            placed = placed.unionByName(blocks.filter("above > 1").join(inner, ["tree", "block"]))
        placed = placed.select("tree", "block", "height", "total", "nodes", "path")
        inner = placed.mapInArrow(_leaf_paths, f"tree string, block long, path {STEPS}")
    return placed


def _verify(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Proof digest and folded root for the rows of one block."""
    block = blocks.to_pylist()[0]
    leaves = leaves.sort_by("place")
    paths = Subtree(block["height"], block["total"], block["block"], block["nodes"]).paths([(s["left"], s["right"]) for s in block["path"]])
    received = [x.hex() for x in leaves.column("received").to_pylist()]
    return pa.table({
        "row": leaves.column("row"),
        "subroot": pa.array([block["subroot"].hex()] * len(paths), pa.string()),
        "proof_sha256": [sha256("".join(a + b for a, b in p).encode()).hexdigest() for p in paths],
        "folded_root": [fold(x, p) for x, p in zip(received, paths, strict=True)],
    })


def verify_rows(rows: DataFrame, part: str, key: str, folder: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Store the manifest of a table and check a received version of each row against it.

    `rows` has the hex digests `leaf` (of the row as published) and `received` (as it
    arrived), by `row_digest`.  There is one tree for each value of `part`, null included,
    with its leaves ascending by `key` (null first; equal keys by leaf, so repeated rows
    are leaves of their own).  Adds, in place of columns of these names: subroot (of the
    row's tree), root, proof_sha256 (digest of all siblings on the way to the root),
    folded_root (what the received row and these siblings lead to), and verified,
    whether that is the root.  An empty table gives an empty result.

    The subtrees are written under `folder`: `parts` for the trees, `top` for the last one.
    """
    folder = folder or run_dir(rows.sparkSession, "manifest")
    made = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    own = F.struct(*[c for c in rows.columns if c not in made]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree")
    leaves = cut_lineage(rows.select(tree, F.col(key).alias("key"), F.unhex("leaf").alias("digest"), F.unhex("received").alias("received"), own))
    leaves = cut_lineage(number_rows(leaves, ["tree"], ["key", "digest"]).drop("key"))
    layers = store_trees(leaves.select("tree", "place", "total", "digest"), f"{folder}/parts", height)

    subroots = cut_lineage(number_rows(roots(layers), [], ["tree"]))
    top = store_trees(subroots.select(F.lit("").alias("tree"), "place", "total", F.col("root").alias("digest")), f"{folder}/top", height)
    root = roots(top).first()
    root = F.lit(root.root.hex() if root else None).cast("string")
    start = roots(top).select("tree", F.array().cast(STEPS).alias("path"))
    ends = block_paths(top, start).mapInArrow(_leaf_paths, f"tree string, block long, path {STEPS}")
    above = cut_lineage(subroots.join(ends.select(F.col("block").alias("place"), "path"), "place").select("tree", "path", F.col("root").alias("subroot")))

    blocks = block_paths(layers, above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    dealt = leaves.select("tree", F.floor(F.col("place") / FANOUT**height).alias("block"), "place", "received", "row")
    schema = dealt.select("row", *[F.lit("").alias(c) for c in ("subroot", "proof_sha256", "folded_root")]).schema
    checked = dealt.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_verify, schema)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in made]
    return checked.select(*kept, "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
