"""A term index over stored news documents and ranked text search on it.

The index is a long table (term, doc..., tf): building it is an explode and a
hash aggregate, and it is written range-partitioned and sorted by term so a
lookup reads only the files whose term range matches.  A search joins the
handful of query terms against the index (a broadcast of the query side, whose
size is the query's length) and ranks with a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedweave.functions.persian import persian_words

DOC_KEYS = ["kafka_partition", "msg_offset"]


def term_index(docs: DataFrame) -> DataFrame:
    """(term, kafka_partition, msg_offset, tf) from title and text split on white space."""
    body = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit("")))
    terms = F.filter(F.split(body, r"\s+"), lambda t: t != "")
    return (
        docs.select(*DOC_KEYS, F.explode(terms).alias("term"))
        .groupBy("term", *DOC_KEYS)
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def write_index(index: DataFrame, path: str, parts: int | None = None) -> None:
    """Write the index range-partitioned and sorted by term."""
    spark = index.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    index.repartitionByRange(parts, "term").sortWithinPartitions("term", *DOC_KEYS).write.mode(
        "overwrite"
    ).parquet(path)


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Query text folded and split like the analysed documents (no stop-word removal), deduplicated."""
    words = spark.range(1).select(persian_words(F.lit(query), []).alias("w")).first()["w"] or []
    return sorted(set(words))


def search(index: DataFrame, n_docs: int, terms: list[str], k: int = 10) -> DataFrame:
    """(rank, kafka_partition, msg_offset, score): the k best documents by summed TF-IDF.

    The filter on terms reaches the scan of a stored index, or the words of the
    documents before they are shuffled.
    """
    hits = index.filter(F.col("term").isin(terms))
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    scored = (
        hits.join(F.broadcast(df), "term")
        .groupBy(*DOC_KEYS)
        .agg(F.sum(F.col("tf") * idf).alias("score"))
    )
    top = scored.orderBy(F.desc("score"), *DOC_KEYS).limit(k)
    w = Window.orderBy(F.desc("score"), *[F.asc(c) for c in DOC_KEYS])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *DOC_KEYS, "score")
