"""Web link lists: tab-separated `src<TAB>dst` text with comment rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])


def is_edge(src: Column, dst: Column) -> Column:
    """An edge row has both ids and neither starts with '#' (header and comment rows)."""
    return src.isNotNull() & dst.isNotNull() & ~src.startswith("#") & ~dst.startswith("#")


def scan_edge_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless tab-separated edge list as strings (ids are not converted)."""
    return spark.read.csv(path, sep="\t", schema=EDGE_SCHEMA, header=False, quote="", comment=None)


def split_edges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, set_aside): typed edge rows, and every other row with a reason."""
    ok = is_edge(F.col("src"), F.col("dst"))
    edges = raw.filter(ok).select("src", "dst")
    set_aside = raw.filter(~ok | ok.isNull()).select(
        "src",
        "dst",
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("missing id"))
        .otherwise(F.lit("comment or header"))
        .alias("reason"),
    )
    return edges, set_aside


def store_edges(edges: DataFrame, path: str, buckets: int) -> None:
    """Write edges hash-partitioned and sorted by src, so later jobs read them per source.

    Each output file holds whole sources; a job joining on src can read the
    files of one bucket together.
    """
    (
        edges.repartition(buckets, "src")
        .sortWithinPartitions("src", "dst")
        .write.mode("overwrite")
        .parquet(path)
    )
