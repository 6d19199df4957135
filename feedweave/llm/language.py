"""Language identification that weighs a document's text against where it comes from.

Four kinds of evidence meet in one posterior: how well the text fits each language's
byte trigrams, the language that the page's markup declares, and how often its host
and its host's address suffix carry each language.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.llm.textbytes import LOWER, limit_batches, slices, text_bytes
from feedweave.llm.url_filter import url_host
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

BUCKETS = 1 << 14
#: Bytes that belong to letters: a-z and all of any character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
#: What a page doesn't show as text: scripts, styles, comments and tags.
MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*>")
DECLARED = r"(?i)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*[\"']?\s*([a-z]+)"


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each byte trigram with a letter in the middle, where it stands, and the texts' offsets.

    A-Z count as lower case, and all that isn't a letter as a space.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    data = np.where(LETTER[data], data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), offsets
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    inside = data[1:-1] != 32
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    inside[edges - 1] = False
    inside[np.maximum(edges - 2, 0)] = False
    at = np.flatnonzero(inside)
    return (code[at] * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64), at, offsets


class TextModel:
    """Log-probability of each trigram bucket in each language, over that of random bytes."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        smooth = counts + 0.5
        self.gain = (np.log(smooth / smooth.sum(1, keepdims=True)) + np.log(BUCKETS)).astype(np.float32)

    def score(self, texts: pa.Array, most: int) -> list[list[float] | None]:
        """Log-likelihood ratios per language; null without letters.  Neighbouring trigrams aren't
        independent, so a text counts as `most` of them at most."""
        buckets, at, offsets = trigram_buckets(texts)
        bounds = np.searchsorted(at, offsets)
        n = np.diff(bounds)
        sums = np.stack([np.diff(np.r_[0, np.cumsum(gain[buckets], dtype=np.float64)][bounds]) for gain in self.gain], 1)
        scores = sums / np.maximum(n, 1)[:, None] * np.minimum(n, most)[:, None]
        return [s if k else None for s, k in zip(scores.tolist(), n.tolist(), strict=True)]


def train(docs: DataFrame, docs_per_lang: int = 2000, least_docs: int = 10, least_share: float = 0.005) -> TextModel:
    """Fit trigram counts to documents with a declared language: at most about `docs_per_lang` of each,
    chosen by the hash of their id.

    Declarations that fewer than `least_docs` documents make, or a smaller share than
    `least_share` of those with one, are no languages: markup is full of misspelt and
    made-up values.  So there are 200 languages at most, and only languages x buckets
    counts reach the driver.
    """
    labelled = docs.filter("declared is not null and text is not null")
    counts = cut_lineage(labelled.groupBy("declared").agg(F.count(F.lit(1)).alias("n")))
    least = max(least_docs, least_share * (counts.agg(F.sum("n")).first()[0] or 0))
    shares = counts.filter(F.col("n") >= least).select("declared", (F.lit(docs_per_lang) / F.col("n")).alias("share")).collect()
    langs = sorted(r.declared for r in shares)
    if not langs:
        return TextModel([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for r in shares for x in r])
    drawn = labelled.filter(F.col("declared").isin([r.declared for r in shares])).filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("declared")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(langs), BUCKETS), np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                buckets, at, offsets = trigram_buckets(rows.column("text"))
                lang = np.array([langs.index(x) for x in rows.column("declared").to_pylist()])
                text = np.searchsorted(offsets, at, side="right") - 1
                total += np.bincount(lang[text] * BUCKETS + buckets, minlength=total.size).reshape(total.shape)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "n"])

    cells = drawn.select("text", "declared").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(langs) * BUCKETS)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return TextModel(langs, counts.reshape(len(langs), BUCKETS))


def host_priors(scored: DataFrame, langs: int, strength: float) -> DataFrame:
    """(host, prior): each host's share of languages by text alone.

    A host with few documents leans on the hosts with its address suffix, and those on
    the whole corpus, as if each level had `strength` documents like the one above.
    """
    chance = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    chance = F.transform(chance, lambda c: c / F.aggregate(chance, F.lit(0.0), lambda a, b: a + b))
    own = scored.filter("scores is not null").withColumn("chance", chance).groupBy("host")
    hosts = own.agg(*[F.sum(F.col("chance")[i]).alias(f"n{i}") for i in range(langs)])
    hosts = cut_lineage(hosts.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(langs)])
    corpus = hosts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(langs)]).first()

    def share(n: list[Column], above: list[Column]) -> list[Column]:
        return [(c + strength * a) / (sum(n[1:], n[0]) + strength) for c, a in zip(n, above, strict=True)]

    every = share([F.lit(c) for c in corpus], [F.lit(1 / langs)] * langs)
    shares = [share([F.col(f"{level}{i}") for i in range(langs)], every if level == "s" else [F.col("above")[i] for i in range(langs)]) for level in "sn"]
    suffixes = suffixes.select("suffix", F.array(*shares[0]).alias("above"))
    return lookup_join(hosts, suffixes, ["suffix"], "host").select("host", F.array(*shares[1]).alias("prior"))


def identify(docs: DataFrame, trust: float = 0.9, most_trigrams: int = 60, host_strength: float = 20.0, least: float = 0.5) -> DataFrame:
    """Add lang_found, lang_posterior and lang_kept to rows of (doc_id, text, declared, host, ...).

    `trust` is how often a declared language is right.  A document is rejected if it has
    no letters (null and empty texts too), if random letters explain its text better
    than any language, or if no language reaches the posterior `least`.  Null hosts
    share one prior; a null declaration says nothing; of equal posteriors the first
    language by name wins.  Without any declared language everything is rejected.
    """
    limit_batches(docs.sparkSession)
    model = train(docs)
    names, n = F.array(*map(F.lit, model.langs)), len(model.langs)
    if not n:
        return docs.select("*", F.lit(None).cast("string").alias("lang_found"), F.lit(0.0).alias("lang_posterior"), F.lit(False).alias("lang_kept"))

    @F.arrow_udf("array<double>")
    def scores(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([s for rows in slices(batch, "text") for s in model.score(rows.column("text"), most_trigrams)], pa.list_(pa.float64()))

    priors = host_priors(docs.select("host", scores("text").alias("scores")), n, host_strength)
    right, wrong = float(np.log(trust)), float(np.log((1 - trust) / max(1, n - 1) + 1e-9))
    told = F.transform(names, lambda name: F.when(F.col("declared").isNull(), 0.0).when(F.col("declared") == name, right).otherwise(wrong))
    prior = F.coalesce("prior", F.array_repeat(F.lit(1 / n), n))
    weighed = F.zip_with(F.zip_with("scores", prior, lambda s, p: s + F.log(p)), told, lambda a, b: a + b)
    best = F.array_max("weighed")
    posterior = 1 / F.aggregate("weighed", F.lit(0.0), lambda a, w: a + F.exp(w - best))
    return (
        lookup_join(docs.withColumn("scores", scores("text")), priors, ["host"], "doc_id")
        .withColumn("weighed", F.when(F.col("scores").isNotNull(), weighed))
        .withColumn("lang_found", F.get(names, F.array_position("weighed", best).cast("int") - 1))
        .withColumn("lang_posterior", F.coalesce(posterior, F.lit(0.0)))
        .withColumn("lang_kept", F.coalesce((F.array_max("scores") > 0) & (F.col("lang_posterior") >= least), F.lit(False)))
        .drop("scores", "prior", "weighed")
    )


def known_documents(docs: DataFrame) -> DataFrame:
    """The documents that `identify` keeps, with `lang` set to the language found; other columns stay as they are.

    The declared language is `lang`, and the source stands for the host.
    """
    judged = identify(docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.struct(*docs.columns).alias("_row")))
    return judged.filter("lang_kept").select(*[F.col("lang_found").alias(c) if c == "lang" else F.col("_row")[c].alias(c) for c in docs.columns])


def page_text(page: str | Column) -> Column:
    """The text that pages of HTML show, with entities decoded."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([None if p is None else html.unescape(MARKUP.sub(" ", p)) for p in pages.to_pylist()], pa.string())

    return of(page)


def identify_pages(pages: DataFrame) -> DataFrame:
    """(page_id, declared, lang, posterior, kept) of every row of (page_id, url, html).

    The html tag declares the language (`en-GB` counts as `en`), and the host is that
    of the url, without user and port.
    """
    limit_batches(pages.sparkSession)
    declared = F.lower(F.regexp_extract("html", DECLARED, 1))
    host = F.regexp_replace(url_host(F.col("url")), r"^.*@|\.?(:\d*)?$", "")
    docs = pages.select(
        F.col("page_id").alias("doc_id"), page_text("html").alias("text"), F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host")
    )
    return identify(docs).select(
        F.col("doc_id").alias("page_id"), "declared", F.col("lang_found").alias("lang"), F.col("lang_posterior").alias("posterior"), F.col("lang_kept").alias("kept")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, and whether it is kept."""
    return identify_pages(read_table(spark, data_dir, "pages"))
