"""Consecutive row numbers without a single task that sees a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.session import cut_lineage


def number_rows(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows with their `place` in their group (from 0, ascending by `order`, null first) and the group's `total`.

    Rows are dealt into sorted ranges and numbered within each.  Only one count per
    range and group is summed up over the ranges before.  The order of equal rows is
    open, but stays the same once the result is made.  Without group and order the rows
    keep their partitions.
    """
    keys = [*group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else rows
    ranged = cut_lineage(ranged.withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    names = [f"_{c}" for c in group]
    counts = ranged.groupBy("_range", *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumnsRenamed({"_range": "_part"} | dict(zip(group, names, strict=True)))
    whole = Window.partitionBy(*names)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    counts = counts.withColumn("_before", before).withColumn("total", F.sum("_n").over(whole)).drop("_n")
    same = [F.col("_range") == F.col("_part"), *[F.col(a).eqNullSafe(F.col(b)) for a, b in zip(group, names, strict=True)]]
    joined = ranged.join(counts, reduce(lambda a, b: a & b, same))
    placed = joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
    return placed.select(*rows.columns, "place", "total")
