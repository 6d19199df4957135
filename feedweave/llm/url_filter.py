"""Allow or block URLs by rules on hosts and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.sources.tables import read_table

#: The site policy: verdict, host and path prefix of each rule.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
RULE_SCHEMA = "verdict string, host string, path string"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, lower)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row, repeated ones and those without an id too.

    A rule fits its host and every subdomain, if the path starts with the rule's.
    Each URL is expanded into the host suffixes and path prefixes of exactly those
    label counts and lengths that some rule has.  Expansions meet rules on a short
    prefix of their SHA-256, so the join key is small; the full digests then
    confirm, and the longest rule wins (of equal rules, the one that blocks).  URLs
    that no rule fits, among them null ones, get the default.  The distinct shapes
    of rules (labels and path length) are the only thing that reaches the driver.
    """
    expression = F.concat("host", "path")
    keyed = rules.select(
        expression.alias("rule"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")
    )
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.chars).alias("chars")) for r in keyed.select("labels", "chars").distinct().collect()]
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Equal rows are judged once and given back as often as they came.
    urls = urls.groupBy("page_id", "url", "host", "path").agg(F.count(F.lit(1)).cast("int").alias("rows"))
    fitting = F.filter(
        F.array(*shapes).cast("array<struct<labels:int,chars:int>>"),
        lambda s: (s.labels <= F.size(F.split("host", r"\."))) & (s.chars <= F.length("path")),
    )
    expanded = urls.withColumn("shape", F.explode_outer(fitting)).withColumn(
        "digest", F.expr("sha2(concat(substring_index(host, '.', -shape.labels), substring(path, 1, shape.chars)), 256)")
    )
    digests = keyed.select("rule", "verdict", F.sha2("rule", 256).alias("rule_digest"))
    digests = digests.withColumn("rule_short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    meets = (F.substring("digest", 1, PREFIX_DIGITS) == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest"))
    best = F.max(F.struct(F.length("rule"), F.col("verdict"), F.col("rule"))).alias("best")
    return (
        expanded.join(digests, meets, "left")
        .groupBy("page_id", "url", "host", "path", "rows")
        .agg(best)
        .withColumn("_row", F.explode(F.array_repeat(F.lit(1), F.col("rows"))))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every web page by the site policy."""
    return judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, RULE_SCHEMA))
