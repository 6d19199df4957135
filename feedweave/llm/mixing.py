"""Mix sources of documents to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: float) -> DataFrame:
    """(source, source_size, target): how many words the mix should take from each source.

    The weights are dealt to the sources in ascending order of their names (null
    last), again and again.  The targets share the size of the whole corpus in
    proportion to them, but none exceeds `cap` times what its source has; the rest
    goes to the others by weight.  With the sources in ascending order of the level
    (words per unit of weight) at which they reach their cap, the common level is
    the highest that the source in turn and all after it can bear.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "place")
    deal = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", deal)
        .withColumn("full_at", cap * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("share", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.max(F.when(F.col("left") / F.col("share") <= F.col("full_at"), F.col("left") / F.col("share"))).over(whole))
        .select("source", "source_size", (F.least("full_at", "level") * F.col("weight")).alias("target"))
    )


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, draws: int = 32) -> DataFrame:
    """The documents with size, source_size, target and copies: how often the mix takes each.

    A source's repetition rate is its target over its size.  Each document is taken
    floor(rate) times, and once more with a probability equal to the fraction, drawn
    from a hash of its id and a seed, so reruns agree.  One long document can throw a
    small source far off its target; so each source uses the one of `draws` seeds
    whose total comes nearest.

    Null and empty texts have size 0, and so have the targets of sources that hold no
    others; null sources form one source; rows with equal
    ids draw alike; no document is taken more than `cap` times.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sizes = cut_lineage(docs.select("doc_id", "source", size))
    targets = cut_lineage(source_targets(sizes, weights, cap))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def copies(seed: int | Column) -> Column:
        return F.least(F.floor(rate) + (_uniform("doc_id", seed) < rate - F.floor(rate)).cast("long"), F.lit(cap))

    totals = [F.sum(copies(i) * F.col("size")).alias(f"draw_{i}") for i in range(draws)]
    drawn = lookup_join(sizes, targets, ["source"], "doc_id").groupBy("source", "source_size", "target").agg(*totals)
    misses = [F.struct(F.abs(F.col(f"draw_{i}") - F.col("target")).alias("miss"), F.lit(i).alias("seed")) for i in range(draws)]
    seeds = drawn.select("source", "source_size", "target", F.array_min(F.array(*misses)).seed.alias("_seed"))
    planned = lookup_join(docs.select(*own, size), seeds, ["source"], "doc_id")
    return planned.withColumn("copies", copies(F.col("_seed"))).drop("_seed")


def _uniform(key: str, seed: int | Column) -> Column:
    """A number in [0, 1) from the hash of a column and a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(F.col(key), seed), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as `plan_mix` takes it, with all its columns as they were.

    Documents of size 0 are taken like others of their source, and not at all if the whole source has size 0.
    """
    repeat = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    planned = plan_mix(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row")), **options)
    return planned.select("_row", repeat.alias("_copy")).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies"
    )
