"""Vectorised views of many texts at once: bytes, words, lines and their hashes.

The texts of an Arrow column lie one after another in a single buffer.  The
helpers here work on that buffer with NumPy, so a task never loops over words.
White space means the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Arrays over a slice take up to a hundred times its bytes, in every Python worker.
SLICE_BYTES = 1 << 19
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def limit_batches(spark: SparkSession) -> None:
    """Let rows cross to Python in batches of about 4 MB from now on, unless the session has a limit of its own.

    Spark's default of 64 MB takes several times that in each task, in the JVM and in Python.
    """
    if not spark.conf.get(BATCH_LIMIT, None):
        spark.conf.set(BATCH_LIMIT, "4m")


def return_memory() -> None:
    """Give freed memory back to the system, as idle Python workers keep theirs between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `max_bytes` of text each (a longer text stands alone).

    After a batch, freed memory goes back to the system.
    """
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(size[stop - 1])
    return_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; no run crosses from one text to the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begin[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begin), np.flatnonzero(last) + 1


def spans(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after another."""
    return np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def owner(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row number of the text that holds each byte position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any spans of a buffer, each in constant time, from a running polynomial sum."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.down = np.full(n, BASE_INVERSE, np.uint64)
        self.down[0] = 1
        np.multiply.accumulate(self.down, out=self.down)
        up = np.full(n, BASE, np.uint64)
        up[0] = 1
        np.multiply.accumulate(up, out=up)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, worked out a piece of the buffer at a time.

    Pieces end at white space or at the end of a text, so a very long text takes no
    more memory per byte than a short one; only a word longer than a piece stays whole.
    """
    found, at = [], 0
    while at < len(data):
        stop = min(len(data), at + piece)
        while stop < len(data) and not (WHITE[data[stop]] or offsets[np.searchsorted(offsets, stop)] == stop):
            ahead = np.flatnonzero(WHITE[data[stop : stop + piece]])[:1]
            edge = int(offsets[np.searchsorted(offsets, stop)])
            stop = min(edge, stop + (int(ahead[0]) if len(ahead) else piece))
        part = data[at:stop]
        start, end = runs(~WHITE[part], offsets[(offsets > at) & (offsets < stop)] - at)
        found.append((start + at, end + at, SpanHashes(part).of(start, end)))
        at = stop
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start, end, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return start, end, hashes


def count_by_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def windows(hashes: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of `width` words within one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out + hashes[i : i + n]) * np.uint64(BASE)
    first = np.flatnonzero(texts[:n] == texts[width - 1 :])
    return mix(out[first]), first
