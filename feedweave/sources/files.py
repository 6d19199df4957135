"""Readers for landed files: text lines, CSV and TSV snapshots, crawl trees.

All readers take explicit schemas (no inference), so types are stable and a
scan reads only the selected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE_TSV_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["title_fa", "title_en", "symbol", "price_usdt", "price_irr", "delta_percentage", "time"]
    ]
)

ARTICLE_CSV_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["code", "title", "text", "category", "summary", "writer", "time", "tags", "link"]
    ]
)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files under `path`: (value)."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", quote: str = '"') -> DataFrame:
    """A delimited file with a header; every column is read as text.

    A quoted field may hold separators, and a doubled quote stands for one; an empty
    `quote` reads quotes as plain text.
    """
    return spark.read.csv(
        path, header=header, sep=sep, inferSchema=False, quote=quote, escape=quote,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def scan_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated quote snapshots with the seven quote fields, plus the source file."""
    return spark.read.csv(path, sep="\t", schema=QUOTE_TSV_SCHEMA, header=False, quote="").withColumn(
        "source_file", F.col("_metadata.file_path")
    )


def scan_article_snapshots(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Unquoted comma-separated article snapshots (commas were removed from fields).

    Adds `snapshot`, the file name of each row's snapshot.
    """
    df = spark.read.csv(path, sep=",", schema=ARTICLE_CSV_SCHEMA, header=header, quote="", escape="")
    return df.withColumn("snapshot", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


def scan_pages(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """A crawl tree: one whole-file row per page, (url, html).

    The crawler writes one page per sub-directory; the page's path under the
    root stands for its URL.  Files directly in the root are skipped, and for a
    directory holding several files the first by name is taken.
    """
    reader = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.text(root).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("html"))
    base = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), F.instr(F.col("path"), base) + len(base), 1 << 30)
    with_dir = files.withColumns({"rel": rel, "dir": F.regexp_extract(rel, r"^(.*)/[^/]+$", 1)})
    in_subdirs = with_dir.filter(F.col("dir") != "")
    first = in_subdirs.groupBy("dir").agg(F.min_by(F.struct("rel", "html"), F.col("rel")).alias("f"))
    return first.select(F.col("f.rel").alias("url"), F.col("f.html").alias("html"))


def snapshots_of_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Rows of one day's snapshots from a folder partitioned by run_date and run_id.

    The filter on the partition column prunes every other day's files, and the
    file each row came from is kept so a merge can record what it used.
    """
    return (
        spark.read.parquet(path)
        .filter(F.col("run_date") == F.lit(day).cast("date"))
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register `tables` as temporary views and run `sql` (CTEs and subqueries allowed)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_snapshot_files(df: DataFrame, path: str, clock: str, sep: str = ",") -> None:
    """Write delimited snapshot files with a header, one folder per crawl run.

    Rows are partitioned by the run's date and clock, so each run's snapshot is
    its own folder and rerunning a run replaces only that run.
    """
    (
        df.withColumns({"run_date": F.to_date(clock), "run_id": F.date_format(clock, "yyyy-MM-dd_HH-mm-ss")})
        .drop(clock)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .partitionBy("run_date", "run_id")
        .csv(path)
    )
