"""Remove passages that a corpus repeats, within one document or across many.

A passage counts as repeated if a window of WINDOW consecutive words also starts
anywhere else.  Comparing all windows would mean to shuffle one row per word, so the
search seeds and extends:

1. Seeds.  Of the short word runs inside each window, the one with the smallest hash
   is its anchor (winnowing).  Equal windows choose equal anchors, so a window whose
   anchor occurs only once can't be repeated.  Few places are anchors, and most of
   them occur once.
2. Extension.  Around each anchor that occurs again, matches are extended both ways
   as far as the windows that chose it reach, and their hashes are compared.
3. Windows found again are joined to maximal repeats, and their words are removed.

Both comparisons count hashes and send back the ones that occur once, with their only
place.  A passage shared by a third of the corpus is thus summed up before any shuffle
and never gathers in one task, and no pairs of documents are made.  Of equal texts only
the first is extended, on behalf of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.textbytes import SpanHashes, limit_batches, slices, spans, text_bytes, word_hashes
from feedweave.session import cut_lineage, run_dir
from feedweave.sources.tables import read_table

WINDOW = 35
ANCHOR_WORDS = 10
PLACES = "hash long, row long, at int, times long"


def anchors(hashes: np.ndarray, width: int, reach: int) -> np.ndarray:
    """For each run of `reach` neighbouring anchor candidates, the first place of the smallest hash."""
    grams = SpanHashes(hashes).of(slice(0, len(hashes) - width + 1), slice(width, len(hashes) + 1))
    least, step = np.arange(len(grams)), 1

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] < grams[a], b, a)

    while 2 * step <= reach:
        least, step = smaller(least[:-step], least[step:]), 2 * step
    n = len(grams) - reach + 1
    return smaller(least[:n], least[reach - step :][:n])


class Windows:
    """All windows of some texts: the text and word each starts at, and the word its anchor starts at."""

    def __init__(self, texts: pa.Array, window: int):
        self.data, self.offsets = text_bytes(texts)
        self.start, self.end, self.hashes = word_hashes(self.data, self.offsets)
        self.first_word = np.searchsorted(self.start, self.offsets)
        self.n_words = np.diff(self.first_word)
        self.window = window
        possible = np.maximum(self.n_words - window + 1, 0)
        self.text, self.at = np.repeat(np.arange(len(texts)), possible), spans(self.first_word[:-1], possible)
        width = min(ANCHOR_WORDS, window)
        self.anchor = anchors(self.hashes, width, window - width + 1)[self.at] if len(self.at) else self.at
        self.width = width

    def places(self, rows: np.ndarray, texts: np.ndarray, words: np.ndarray, width: int, copies: np.ndarray) -> pa.RecordBatch:
        """Hash, row, place in its text and number of copies of some runs of `width` words."""
        hashes = SpanHashes(self.hashes).of(words, words + width)
        at = (words - self.first_word[texts]).astype(np.int32)
        columns = [hashes.view(np.int64), rows[texts], at, copies[texts]]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["hash", "row", "at", "times"])

    def seeds(self, rows: np.ndarray) -> pa.RecordBatch:
        """Every anchor once."""
        new = np.flatnonzero(np.r_[True, self.anchor[1:] != self.anchor[:-1]]) if len(self.anchor) else self.anchor
        return self.places(rows, self.text[new], self.anchor[new], self.width, np.ones(len(rows), np.int64))

    def lone(self, lists: pa.Array) -> np.ndarray:
        """Word numbers of the places that each text's list names."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(self.first_word[:-1], lengths)

    def seeded(self, lone_anchors: pa.Array) -> np.ndarray:
        """Which windows have an anchor that occurs again."""
        return ~np.isin(self.anchor, self.lone(lone_anchors))

    def extended(self, rows: np.ndarray, copies: np.ndarray, lone_anchors: pa.Array) -> pa.RecordBatch:
        """The windows around anchors that occur again; none for texts that another row stands for."""
        again = self.seeded(lone_anchors) & (copies[self.text] > 0)
        return self.places(rows, self.text[again], self.at[again], self.window, copies)

    def kept(self, copies: np.ndarray, lone_anchors: pa.Array, lone_windows: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Each text's words outside repeated windows, joined by one space, and how many were removed."""
        again = self.seeded(lone_anchors) & ~np.isin(self.at, self.lone(lone_windows))
        repeated = self.at[again | (copies[self.text] != 1)]
        edges = np.zeros(len(self.start) + 1, np.int32)
        edges[repeated] += 1
        edges[repeated + self.window] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        removed = np.r_[0, np.cumsum(~keep)][self.first_word]
        lengths = (self.end - self.start)[keep] + 1
        out = np.r_[self.data, np.uint8(32)][spans(self.start[keep], lengths)]
        ends = np.cumsum(lengths)
        out[ends - 1] = 32
        upto = np.r_[0, ends][np.r_[0, np.cumsum(keep)][self.first_word]]
        sizes = np.diff(upto)
        some = sizes > 0
        solid = np.ones(len(out), bool)
        solid[upto[1:][some] - 1] = False
        offsets = np.r_[0, np.cumsum(sizes - some)]
        texts = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[solid])])
        return texts.cast(pa.string()), np.diff(removed)


def _once(places: DataFrame, name: str) -> DataFrame:
    """(row, name): the places in each text whose hash occurs nowhere else."""
    single = places.groupBy("hash").agg(F.sum("times").alias("n"), F.max("row").alias("row"), F.max("at").alias("at")).filter("n = 1")
    return single.groupBy("row").agg(F.collect_list("at").alias(name))


def _packed(docs: DataFrame) -> DataFrame:
    """(row, doc, digest, packed): numbered rows with their texts compressed, as these travel more than once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = pa.array([tool.compress(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, ["row", "doc", "digest"]), texts], names=["row", "doc", "digest", "packed"])

    own = F.struct(*[c for c in docs.columns if c != "text"]) if len(docs.columns) > 1 else F.struct(F.lit(None).alias("none"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), own.alias("doc"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    schema = numbered.withColumn("packed", F.lit(b"")).drop("text").schema
    folder = run_dir(docs.sparkSession, "repeats")
    numbered.mapInArrow(pack, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in slices of texts as long as they were."""
    tool = zstandard.ZstdDecompressor()
    for i in range(0, batch.num_rows, 100):
        rows = batch.slice(i, 100)
        texts = pa.array([tool.decompress(x) for x in rows.column("packed").to_pylist()], pa.large_binary()).cast(pa.large_string())
        yield from slices(rows.append_column("text", texts), "text")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words of repeated windows; what is left is joined by one space.

    Adds n_words and n_removed, in place of columns of these names.  A window counts as
    repeated if its `window` words also start anywhere else in the table, in the same
    text or another, so of several copies none stays.  Words are runs of anything but
    ASCII white space.  Null and empty texts have no words and become empty; texts
    shorter than a window lose nothing but white space.  Repeated rows count as copies
    of each other, whatever their ids; an empty table gives an empty result.

    Windows are compared by 64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    stored = _packed(docs.drop("n_words", "n_removed"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _unpacked(batch):
                yield Windows(rows.column("text"), window).seeds(rows.column("row").to_numpy())

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _unpacked(batch):
                yield Windows(rows.column("text"), window).extended(rows.column("row").to_numpy(), rows.column("copies").to_numpy(), rows.column("lone_anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _unpacked(batch):
                found = Windows(rows.column("text"), window)
                texts, removed = found.kept(rows.column("copies").to_numpy(), rows.column("lone_anchors"), rows.column("lone_windows"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), texts, pa.array(found.n_words, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc", "text", "n_words", "n_removed"],
                )

    lone_anchors = _once(stored.select("row", "packed").mapInArrow(seeds, PLACES), "lone_anchors")
    copies = stored.groupBy("digest").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")).drop("digest")
    told = cut_lineage(copies.join(lone_anchors, "row", "full"))
    zero = {"copies": F.coalesce("copies", F.lit(0).cast("long"))}
    seeded = stored.select("row", "packed").join(told, "row", "left").withColumns(zero)
    lone_windows = _once(seeded.mapInArrow(extensions, PLACES), "lone_windows")
    known = stored.select("row", "doc", "packed").join(told, "row", "left").join(lone_windows, "row", "left").withColumns(zero).drop("row")
    schema = stored.select("doc", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    done = known.mapInArrow(cut, schema)
    own = [F.col("doc")[c].alias(c) if c != "text" else F.col("text") for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(*own, "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words or more found elsewhere, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
