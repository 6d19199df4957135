"""The manifest against a plain recursive tree, proofs included."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from feedweave.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root and, per leaf, the siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path += [x for j, x in enumerate(nodes[i // 8 * 8 : i // 8 * 8 + 8]) if j != i % 8]
        nodes, at = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return (nodes or [None])[0], paths


def expected(rows):
    """(part, key, leaf) -> subroot, root, proof digest, from all rows in order."""
    parts = sorted({r[0] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: sorted((r for r in rows if r[0] == p), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for p in parts}
    climbed = {p: climb([r[2] for r in t]) for p, t in trees.items()}
    root, above = climb([climbed[p][0] for p in parts])
    return root, sorted(
        (str(p), str(r[1]), r[2], climbed[p][0], digest("".join(path + up)))
        for p, up in zip(parts, above, strict=True)
        for r, path in zip(trees[p], climbed[p][1], strict=True)
    )


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_a_plain_tree(spark, height):
    """Low subtrees make many layers of few rows.  One row in five arrives changed."""
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "Z": 65, "é": 2} | {f"x{i:02}": 1 for i in range(12)}
    rows = [(p, i * 7 % n if i % 11 else None, digest(f"{p}{i % 40}")) for p, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, digest("changed") if i % 5 == 0 else r[2], "kept") for i, r in enumerate(rows)], "part string, key long, leaf string, received string, root string")
    got = manifest.verify_rows(table, "part", "key", height=height).collect()
    root, want = expected(rows)
    assert sorted((str(r.part), str(r.key), r.leaf, r.subroot, r.proof_sha256) for r in got) == want
    assert {r.root for r in got} == {root}
    assert all(r.verified == (r.leaf == r.received) == (r.folded_root == root) for r in got)


def test_odd_tables(spark):
    schema = "part string, key long, leaf string, received string"
    assert manifest.verify_rows(spark.createDataFrame([], schema), "part", "key").count() == 0
    one = manifest.verify_rows(spark.createDataFrame([(None, None, digest("a"), digest("a"))], schema), "part", "key").collect()
    assert [(r.subroot, r.root, r.proof_sha256, r.verified) for r in one] == [(digest("a"), digest("a"), digest(""), True)]


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é-")], "a int, b string, c string").select(manifest.row_digest("a", "b", "c")).first()
    assert row[0] == digest("2:12-3:é-")


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([manifest.address(levels, d, np.arange(8**d)) for d in range(levels)])
    assert np.array_equal(np.sort(places), np.arange(manifest.nodes_in(levels)))
    if levels == 4:  # the top two levels come first, then one bottom tree of nine nodes after the other
        assert places[:9].tolist() == list(range(9)) and manifest.address(4, 2, np.arange(3)).tolist() == [9, 18, 27]
