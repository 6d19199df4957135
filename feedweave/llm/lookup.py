"""Joining rows with a table of per-key values when a few keys may hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.session import cut_lineage


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str, max_rows: int = 100_000, salts: int = 16
) -> DataFrame:
    """Left join with `table`, which has one row per key; null keys match null keys.

    The table is computed once and kept in the shared checkpoint folder.  It is
    broadcast only if it has at most `max_rows` rows.  A longer one is repeated
    `salts` times, so that the rows of a frequent key go to as many tasks, chosen
    by the hash of column `spread_by`.
    """
    table = cut_lineage(table.select([F.col(c).alias(f"_key_{c}") if c in keys else F.col(c) for c in table.columns]))
    match = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys]
    if table.limit(max_rows + 1).count() <= max_rows:
        joined = rows.join(F.broadcast(table), reduce(lambda a, b: a & b, match), "left")
    else:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
        copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        joined = salted.join(copies, reduce(lambda a, b: a & b, match) & (F.col("_salt") == F.col("_copy")), "left")
        joined = joined.drop("_salt", "_copy")
    return joined.drop(*[f"_key_{c}" for c in keys])
