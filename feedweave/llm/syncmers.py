"""Document fingerprints from closed syncmers.

A run of K bytes is a closed syncmer if the smallest hash among its inner runs of S
bytes belongs to the first or the last of them.  Whether a place is chosen depends
on its own K bytes alone, so an edit elsewhere never moves the anchors, and two
texts that share a passage share the anchors inside it.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.textbytes import SpanHashes, limit_batches, slices, text_bytes

S, INNER = 9, 32
K = S + INNER - 1
#: An anchor in a fingerprint: its hash, and its distance from the anchor before it (the first: from the start of the text).
#: Of INNER places in a row at least one is chosen, so a byte holds the distance.
ANCHOR = np.dtype([("hash", "<u4"), ("step", "u1")])


def closed_syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and 32-bit hash of every closed syncmer that lies within one text."""
    n = len(data) - K + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    hashes = SpanHashes(data)
    inner = hashes.of(slice(0, len(data) - S + 1), slice(S, len(data) + 1))
    least, width = inner, 1
    while width < INNER:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (least[:n] == inner[:n]) | (least[:n] == inner[INNER - 1 : INNER - 1 + n])
    for edge in offsets[1:-1]:
        chosen[max(0, edge - K + 1) : edge] = False
    at = np.flatnonzero(chosen)
    return at, (hashes.of(at, at + K) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: pa.Array) -> pa.Array:
    """All anchors of each text in their order, as a run of ANCHOR records.

    A text that is too short for an anchor counts as one itself; a null or empty
    text has an empty fingerprint.
    """
    data, offsets = text_bytes(texts)
    at, hashes = closed_syncmers(data, offsets)
    bounds = np.searchsorted(at, offsets)
    short = np.flatnonzero((np.diff(bounds) == 0) & (np.diff(offsets) > 0))
    if len(short):
        whole = SpanHashes(data).of(offsets[short], offsets[short + 1]) >> np.uint64(32)
        at, hashes = np.insert(at, bounds[short], offsets[short]), np.insert(hashes, bounds[short], whole.astype(np.uint32))
        bounds = np.searchsorted(at, offsets)
    first = bounds[:-1][np.diff(bounds) > 0]
    anchors = np.empty(len(at), ANCHOR)
    steps = np.diff(at, prepend=0)
    steps[first] = at[first] - offsets[:-1][np.diff(bounds) > 0]
    anchors["hash"], anchors["step"] = hashes, steps
    ends = (bounds * ANCHOR.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(anchors.tobytes())]).cast(pa.binary())


def anchors_of(mark: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the anchors in a fingerprint."""
    anchors = np.frombuffer(mark or b"", ANCHOR)
    return anchors["hash"].copy(), np.cumsum(anchors["step"], dtype=np.int64)


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Tell equal hashes apart by how many came before."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    start = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    out = np.empty(len(hashes), np.uint64)
    out[order] = ranked.astype(np.uint64) << np.uint64(32) | (np.arange(len(ranked)) - np.repeat(start, np.diff(np.r_[start, len(ranked)]))).astype(np.uint64)
    return out


def alike(one: bytes | None, other: bytes | None) -> float:
    """Likeness of two fingerprints, from 0 to 1: the share of anchors that both have in the same order.

    Equal beginnings and ends match as they are.  Between them, the n-th anchor with a
    hash meets the n-th in the other text, and the longest chain that rises in both
    counts.  Two empty ones are alike.
    """
    if one == other or not (one and other):
        return float((one or b"") == (other or b""))
    a, b = anchors_of(one)[0], anchors_of(other)[0]
    total, same = len(a) + len(b), 0
    for _ in range(2):
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        k = int(differ.argmax()) if differ.any() else n
        same, a, b = same + k, a[k:][::-1], b[k:][::-1]
    _, left, right = np.intersect1d(numbered(a), numbered(b), assume_unique=True, return_indices=True)
    chain: list[int] = []
    for place in right[np.argsort(left)].tolist():
        i = bisect_left(chain, place)
        chain[i : i + 1] = [place]
    return 2 * (same + len(chain)) / total


def fingerprint(text: str | Column) -> Column:
    """Fingerprint column of a text column."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([pa.array([], pa.binary()), *(fingerprints(rows.column("text")) for rows in slices(batch, "text"))])

    return of(text)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness column of two fingerprint columns."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((alike(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)), pa.float64())

    return of(one, other)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited version and the text that follows it, and compare them.

    Takes (doc_id, text, edited, next_text).  Fingerprints are given as base64 text.  Rows stand alone: repeated rows give
    repeated results, and null texts count as empty.
    """
    limit_batches(docs.sparkSession)
    marks = docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        fingerprint("next_text").alias("next_fingerprint"),
    )
    return marks.select(
        "doc_id", "n_chars", "edited_sha256", F.base64("fingerprint").alias("fingerprint"), F.base64("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
