"""Quality rules for documents whose cutoffs follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.llm.textbytes import SpanHashes, count_by_text, limit_batches, owner, runs, slices, text_bytes, windows, WHITE
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

WINDOW_WORDS = 5
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Judged measures: name, expression, and the least room above the third quartile.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "chars_per_word": ("word_chars / n_words", 3.0),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.05),
    "repeat_share": ("n_repeat_words / n_words", 0.15),
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of each text, computed over all texts at once."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    solid = ~WHITE[data]
    start, end = runs(solid, offsets)
    hashes, text = SpanHashes(data), owner(start, offsets)
    own_word = hashes.of(start, end)

    key, first = windows(own_word, text, WINDOW_WORDS)
    covered = np.zeros(len(start) + 1, np.int64)
    again = first[_repeated(key ^ (text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    covered = np.cumsum(covered)[:-1] > 0

    line_start, line_end = runs(data != 10, offsets)
    words_before = np.searchsorted(start, np.stack([line_start, line_end]))
    full = words_before[0] < words_before[1]
    line_start, line_end = line_start[full], line_end[full]
    of = owner(line_start, offsets)
    pairs = np.unique(np.stack([of.astype(np.uint64), hashes.of(line_start, line_end)], 1), axis=0)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": count_by_text(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": count_by_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(pairs[:, 0].astype(np.int64), minlength=n),
        "n_repeat_words": np.bincount(text, covered, minlength=n).astype(np.int64),
    }


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the counts of each whole text; a null text counts as empty.

    word_chars: code points in words; n_symbols: characters of `#*$%&|<>`;
    n_dup_lines: lines with a word that equal an earlier line of the text;
    n_repeat_words: words inside 5-word windows that occur at least twice in it.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = text_counts(rows.column("text"))
                columns = [rows.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(found[c], pa.int64()) for c in COUNTS]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "source", *COUNTS])

    ids = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return ids.mapInArrow(counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def adaptive_limits(measured: DataFrame, spread: float, least_docs: int) -> DataFrame:
    """(lang, source, limit per measure): third quartile plus `spread` times the interquartile range.

    Quartiles come from KLL sketches per language and source.  Sketches merge, so
    those of a language come from its sources without another look at the documents;
    they stand in for groups of fewer than `least_docs` documents.
    """
    shares = measured.filter("n_words > 0").select("lang", "source", *[F.expr(f"double({e})").alias(m) for m, (e, _) in MEASURES.items()])
    groups = shares.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    groups = cut_lineage(groups)
    langs = groups.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= least_docs, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(spread * (high - low), F.lit(MEASURES[name][1]))).alias(f"limit_{name}")

    return groups.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", *map(limit, MEASURES))


def judge_quality(docs: DataFrame, spread: float = 3.0, least_docs: int = 100) -> DataFrame:
    """Per document its counts, base_failed, and whether it is kept.

    base_failed: fewer than 10 words, or over 20% of the words in repeated windows.
    Other documents are kept if none of their measures exceeds the limit of their
    language and source (null values form groups of their own).  Rows aren't merged,
    so repeated rows are judged alike.  An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    measured = cut_lineage(measure(docs))
    failed = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
    within = " and ".join(f"{e} <= limit_{m}" for m, (e, _) in MEASURES.items())
    return (
        lookup_join(measured, adaptive_limits(measured, spread, least_docs), ["lang", "source"], "doc_id")
        .withColumn("base_failed", F.expr(failed))
        .withColumn("kept", F.expr(f"not base_failed and coalesce({within}, true)"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "source")
