"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

The Jaccard distance is a metric, so documents can be joined region by region around
pivots.  Most documents share next to nothing with any other, though, and lie at
distance 1 from every pivot; regions drawn by distance alone would hold them all.
Therefore a count of shared shingles first sets aside the documents that can't have
a partner, and a pivot is the head of the documents that share one of their rarest
shingles.  A document on the border belongs to several regions.  Inside a region,
distances to its pivots and the triangle inequality decide which pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.llm.textbytes import BASE, LOWER, WHITE, SpanHashes, limit_batches, mix, owner, runs, slices, spans, text_bytes, windows
from feedweave.operators.traversal import connected_components
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

SHINGLE_WORDS = 5
BLOCK_DOCS = 512
#: Longer slices find more of the shared shingles without a shuffle.
PACK_BYTES = 4 << 20
MANY = np.uint32(0xFFFFFFFF)
HALF = np.uint64(1 << 63)
COUNTED = "doc_ids array<bigint>, sizes array<int>, sampled array<int>, shared array<int>, first array<bigint>, second array<bigint>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of each text's distinct shingles, ascending by both.

    A-Z count as lower case.  A text with fewer words than a shingle has one shingle
    of all of them; one without words has none.
    """
    data, offsets = text_bytes(texts)
    start, end = runs(~WHITE[data], offsets)
    words, text = SpanHashes(LOWER[data]).of(start, end), owner(start, offsets)
    hashes, first = windows(words, text, SHINGLE_WORDS)
    counts = np.bincount(text, minlength=len(texts))
    begin = np.cumsum(counts) - counts
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    short = np.zeros(len(few), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        inside = counts[few] > i
        short[inside] = (short[inside] + words[begin[few[inside]] + i]) * np.uint64(BASE)
    rows, values = np.r_[text[first], few], np.r_[hashes, mix(short + np.uint64(1))]
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])] if len(rows) else np.zeros(0, bool)
    return rows[new], values[new]


def _sets_by_slice(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """`shingle_sets` of many texts, a slice at a time to save memory."""
    rows, values, done = [], [], 0
    for part in slices(docs, "text"):
        row, value = shingle_sets(part.column("text"))
        rows.append(row + done)
        values.append(value)
        done += part.num_rows
    return np.concatenate(rows), np.concatenate(values)


def _shares(parts: int):
    """Per slice of documents: a row of counts, and its sampled shingles dealt into hash ranges.

    Half of all shingles are sampled, by hash.  A shingle that two documents of the
    slice have is known to be shared; one entry, without a document, tells the rest.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for docs in slices(batch, "text", PACK_BYTES):
                name, number = f"{TaskContext.get().partitionId()}:{number}", number + 1
                rows, values = _sets_by_slice(docs)
                n = docs.num_rows
                sizes = np.bincount(rows, minlength=n)
                ends = np.r_[0, np.cumsum(sizes)]
                sums = [np.r_[np.uint64(0), np.cumsum(mix(values ^ np.uint64(salt)))] for salt in (1, 2)]
                keys = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
                low = values < HALF
                rows, values = rows[low], values[low]
                order = np.argsort(values, kind="stable")
                rows, values = rows[order].astype(np.uint32), values[order]
                first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
                times = np.diff(np.r_[first, len(values)])
                local = np.repeat(times > 1, times)
                counts = [np.bincount(rows, minlength=n), np.bincount(rows[local], minlength=n)]
                entry, value = np.where(times > 1, MANY, rows[first]), values[first]
                part = ((value >> np.uint64(32)) * np.uint64(parts) >> np.uint64(31)).astype(np.int64)
                bounds = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
                stops = np.r_[bounds[1:], len(part)][: len(bounds)]
                out = [{"part": number % parts, "slice": name, "doc_ids": docs.column("doc_id").to_pylist(),
                        "sizes": sizes.tolist(), "sampled": counts[0].tolist(), "shared": counts[1].tolist(),
                        "first": keys[0].tolist(), "second": keys[1].tolist()}]
                out += [{"part": int(part[a]), "slice": name, "hashes": value[a:b].tobytes(), "entries": entry[a:b].tobytes()}
                        for a, b in zip(bounds.tolist(), stops.tolist(), strict=True)]
                yield pa.RecordBatch.from_pylist(out, schema=SHARES)

    return emit


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_COUNTS = [("doc_ids", _LONGS), ("sizes", _INTS), ("sampled", _INTS), ("shared", _INTS), ("first", _LONGS), ("second", _LONGS)]
SHARES = pa.schema([("part", pa.int64()), ("slice", pa.string()), ("hashes", pa.binary()), ("entries", pa.binary()), *_COUNTS])


def _answer(table: pa.Table) -> pa.Table:
    """For each slice, the documents whose shingles of one hash range another slice has as well."""
    full = pc.is_valid(table.column("hashes"))
    asked, counts = table.filter(full), table.filter(pc.invert(full)).drop_columns(["part", "hashes"])
    hashes = [np.frombuffer(x, np.uint64) for x in asked.column("hashes").to_pylist()]
    if not hashes:
        return counts
    values = np.concatenate(hashes)
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    shared = np.zeros(len(values), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    out, at = [], 0
    for name, entries in zip(asked.column("slice").to_pylist(), asked.column("entries").to_pylist(), strict=True):
        rows = np.frombuffer(entries, np.uint32)
        hit = shared[at : at + len(rows)] & (rows != MANY)
        at += len(rows)
        if hit.any():
            out.append({"slice": name, "entries": rows[hit].tobytes()})
    return pa.concat_tables([counts, pa.Table.from_pylist(out, schema=counts.schema)])


def _survivors(table: pa.Table) -> pa.Table:
    """Per document of one slice: its set's size and key, and whether it can have a partner."""
    entries = [np.frombuffer(x, np.uint32) for x in table.column("entries").to_pylist() if x is not None]
    counts = table.filter(pc.is_valid(table.column("doc_ids"))).to_pylist()[0]
    size, sampled, shared = (np.array(counts[c], np.int64) for c in ("sizes", "sampled", "shared"))
    shared += np.bincount(np.concatenate([np.zeros(0, np.uint32), *entries]), minlength=len(size))
    return pa.table({
        "doc_id": pa.array(counts["doc_ids"], pa.int64()), "n_shingles": size, "first": pa.array(counts["first"], pa.int64()),
        "second": pa.array(counts["second"], pa.int64()), "possible": (size > 0) & (shared >= sampled - size // 4),
    })


def measure_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, first, second, possible) for each document.

    first and second key the set.  A document with a partner of similarity 0.75 has at
    most a quarter of its shingles to itself, so at most that many of the sampled half
    may be found in no other document; otherwise `possible` is false.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part bigint, slice string, hashes binary, entries binary, " + COUNTED
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_shares(parts), schema)
        .groupBy("part")
        .applyInArrow(_answer, "slice string, entries binary, " + COUNTED)
        .groupBy("slice")
        .applyInArrow(_survivors, "doc_id bigint, n_shingles bigint, first bigint, second bigint, possible boolean")
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles."""
    for batch in batches:
        for docs in slices(batch, "text", PACK_BYTES):
            rows, values = _sets_by_slice(docs)
            ends = np.searchsorted(rows, np.arange(docs.num_rows + 1))
            sets = [values[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([docs.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of documents with a name, the sizes of their sets, their distinct shingles, and which of these each has."""
    number = 0
    for batch in batches:
        for docs in slices(batch, "shingles", PACK_BYTES):
            sets = [np.frombuffer(x, np.uint64) for x in docs.column("shingles").to_pylist()]
            values, which = np.unique(np.concatenate(sets), return_inverse=True)
            yield f"{TaskContext.get().partitionId()}:{number}", docs, np.array([*map(len, sets)]), values, which
            number += 1


def _count_shingles(sets: DataFrame, parts: int) -> DataFrame:
    """(pack, part, levels): how common each distinct shingle of a pack is: 0 if only one document has it."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, values, which in _packs(batches):
            counts = np.bincount(which).astype(np.uint32)
            part = ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
            out = [{"pack": name, "part": int(part[a]), "hashes": values[a:b].tobytes(), "counts": counts[a:b].tobytes()} for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pylist(out)

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        levels = np.log2(np.bincount(which, counts))[which].astype(np.uint8)
        ends = np.cumsum([0, *map(len, hashes)]).tolist()
        return table.select(["pack", "part"]).append_column("levels", pa.array([levels[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary()))

    asked = sets.mapInArrow(ask, "pack string, part bigint, hashes binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "pack string, part bigint, levels binary")


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, head): the rarest shingles of each document, one more than it may lack in a partner.

    Rarity is the number of documents with the shingle, in powers of two, then its hash;
    any order that all documents share would do.  Shingles of one document are left out.
    """
    levels = _count_shingles(sets, 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, docs, sizes, values, which in _packs(batches):
            out = {"pack": name, "doc_ids": docs.column("doc_id").to_pylist(), "sizes": sizes.tolist(), "hashes": values.tobytes(), "which": which.astype(np.uint32).tobytes()}
            yield pa.RecordBatch.from_pylist([out])

    def choose(table: pa.Table) -> pa.Table:
        docs = table.filter(pc.is_valid(table.column("hashes"))).to_pylist()[0]
        replies = table.filter(pc.is_valid(table.column("levels"))).sort_by("part").column("levels").to_pylist()
        which, values = np.frombuffer(docs["which"], np.uint32), np.frombuffer(docs["hashes"], np.int64)
        level, sizes = np.frombuffer(b"".join(replies), np.uint8)[which], np.array(docs["sizes"])
        doc = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((which, level, doc))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        heads = order[(place <= np.repeat(sizes // 4, sizes)) & (level[order] > 0)]
        return pa.table({"doc_id": np.array(docs["doc_ids"], np.int64)[doc[heads]], "head": values[which[heads]]})

    packs = sets.mapInArrow(pack, "pack string, doc_ids array<bigint>, sizes array<bigint>, hashes binary, which binary")
    together = packs.unionByName(levels, allowMissingColumns=True)
    return together.groupBy("pack").applyInArrow(choose, "doc_id bigint, head bigint")


def join_region(table: pa.Table) -> pa.Table:
    """Links that connect the documents of one region exactly as all pairs of similarity 0.75 would.

    The first document is the pivot.  Documents within the distance of 0.25 belong to
    it and need no comparison among themselves.  Each other one becomes a pivot in
    turn; it meets only documents of other groups whose distance to the first pivot
    differs from its own by 0.25 at most, as the triangle inequality demands.
    """
    ids = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    size = np.array([*map(len, sets)])
    starts = np.cumsum(size) - size
    _, number, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holding = np.repeat(np.arange(len(ids)), size)[np.argsort(number, kind="stable")]
    begin = np.cumsum(holders) - holders

    def common(pivot: int) -> np.ndarray:
        """How many shingles each document shares with the pivot."""
        own = number[starts[pivot] : starts[pivot] + size[pivot]]
        return np.bincount(holding[spans(begin[own], holders[own])], minlength=len(ids))

    group, links = np.arange(len(ids)), []
    both = common(0)
    distance = 1 - both / (size[0] + size - both)
    close = 100 * both >= 75 * (size[0] + size - both)
    for pivot in [0, *np.flatnonzero(~close).tolist()]:
        near = (np.abs(distance - distance[pivot]) <= 0.25 + 1e-9) & (group != group[pivot])
        if not near.any():
            continue
        both = common(pivot) if pivot else both
        near &= 100 * both >= 75 * (size[pivot] + size - both)
        met, at = np.unique(group[near], return_index=True)
        links += [(ids[pivot], ids[i]) for i in np.flatnonzero(near)[at]]
        group[np.isin(group, met)] = group[pivot]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def link_documents(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """(src, dst): links that connect the representatives' similar sets."""
    chosen = lookup_join(docs.select(F.col("doc_id").cast("long"), "text"), representatives.withColumn("wanted", F.lit(True)), ["doc_id"], "doc_id", salts=1)
    sets = cut_lineage(chosen.filter("wanted").select("doc_id", "text").mapInArrow(_sets, "doc_id bigint, shingles binary"))
    heads = cut_lineage(rarest_shingles(sets))
    pivots = heads.groupBy("head").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).doc_id.alias("pivot"))
    pivots = cut_lineage(pivots.filter("n > 1").drop("n"))
    members = cut_lineage(heads.join(pivots, "head").select("pivot", "doc_id").distinct())
    large = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks")).filter("blocks > 1")
    dealt = lookup_join(members, large, ["pivot"], "doc_id").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        pairs.select("pivot", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(join_region, "src bigint, dst bigint")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected by similarities of 0.75 or more.

    component_id is the smallest doc_id within reach.  Documents with equal sets count
    as linked; those without words (null and empty texts) are linked with nothing.
    Ids should be unique; rows that share one are treated as copies of the document.
    A null id has a null component.
    """
    limit_batches(docs.sparkSession)
    measured = cut_lineage(measure_sets(docs))
    classes = measured.filter("possible and doc_id is not null").groupBy("first", "second").agg(F.min("doc_id").alias("head"))
    classes = cut_lineage(classes)
    links = cut_lineage(link_documents(docs, classes.select(F.col("head").alias("doc_id"))))
    components = connected_components(links).select(F.col("node").alias("head"), F.col("component").alias("component_id"))
    placed = lookup_join(measured, classes, ["first", "second"], "doc_id")
    placed = placed.withColumn("head", F.when(F.col("possible"), F.col("head")))
    joined = lookup_join(placed, components, ["head"], "doc_id")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "head", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id; rows without an id stay."""
    heads = near_duplicates(docs).filter("component_id != doc_id").select("doc_id").distinct().withColumn("_copy", F.lit(True))
    return lookup_join(docs, heads, ["doc_id"], "doc_id", salts=1).filter("_copy is null").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
