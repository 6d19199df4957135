"""Joining rows with a value per key when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_values(rows: DataFrame, values: DataFrame, key: str, n: str, total: int, spread_by: str, most: int = 1000) -> DataFrame:
    """Inner join of `rows` with `values`, which has one row per key and in `n` how often the key occurs.

    At most `most` keys can occur more than total / most times.  Those are broadcast, so
    their rows go anywhere, by the hash of column `spread_by`; only the rest is
    shuffled by key.  No task gets more than its share of a frequent key.
    """
    own = [c for c in values.columns if c != key]
    often = F.col(n) * most > total
    near = F.broadcast(values.filter(often).select(F.col(key).alias("_often"), F.struct(*own).alias("_near")))
    far = values.filter(~often).select(F.col(key).cast("string").alias("_rare"), F.struct(*own).alias("_far"))
    marked = rows.join(near, F.col(key) == F.col("_often"), "left")
    # No key of `values` begins like this, so spread rows find no partner there.
    spread = F.concat(F.lit("\u0000"), F.xxhash64(spread_by).cast("string"))
    dealt = marked.withColumn("_at", F.when(F.col("_often").isNull(), F.col(key).cast("string")).otherwise(spread))
    found = dealt.join(far, F.col("_at") == F.col("_rare"), "left").withColumn("_found", F.coalesce("_near", "_far"))
    return found.filter("_found is not null").select(*[F.col(c) for c in rows.columns], *[F.col("_found")[c].alias(c) for c in own])
