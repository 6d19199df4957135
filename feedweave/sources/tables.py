"""Loading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` (one Parquet file or folder) from `data_dir`.

    Column pruning and filter pushdown happen in the scan, so callers simply
    select what they need.
    """
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster when a scan yields fewer partitions than cores.

    A table stored as a few large row groups scans as a few tasks; CPU-heavy
    row-wise parsing then runs on a few cores.  With many input files the scan
    is already wide and this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
