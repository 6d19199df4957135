"""Queries over the landed feed tables: article snapshots, quote rows and polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions import numbers
from feedweave.functions.jalali import add_quote_event_time, gregorian_to_jalali
from feedweave.operators import articles as art
from feedweave.operators import html_extract as hx
from feedweave.operators import news_analytics as na
from feedweave.operators import publish as pub
from feedweave.operators import quotes as qt
from feedweave.session import cut_lineage, read_back, run_dir
from feedweave.sources.tables import read_table, spread
from feedweave.sources.topics import news_events
from feedweave.streaming import jobs as sj

ARTICLE_URL = r"/news/[0-9]+/"


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "article_rows"))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "quote_rows"))


def article_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows distinct in all nine fields, across snapshots."""
    return art.dedup_articles(_articles(spark, data_dir))


def article_fields_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields flattened for a comma-separated file."""
    return art.sanitize_fields(_articles(spark, data_dir)).select("snapshot", *art.ARTICLE_FIELDS)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the most recent snapshot."""
    return art.latest_snapshot(_articles(spark, data_dir))


def tags_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dash-joined tags back into arrays."""
    return art.split_tags(_articles(spark, data_dir))


def jalali_news_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gregorian event time of each article's written Jalali date."""
    return art.with_event_time(_articles(spark, data_dir)).select("snapshot", "code", "time", "ts")


def persian_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised title, text and summary of each article row."""
    return art.normalize_fields(_articles(spark, data_dir)).select("snapshot", "code", "title", "text", "summary")


def news_daily_merge(
    spark: SparkSession, data_dir: str, days: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each day's snapshots merged without exact repeats, read from the archive that this writes.

    <out_dir>/archive is partitioned by year, month and day, and <out_dir>/merged tells
    which snapshots went into each day.  A rerun replaces only the days it merges, and
    with `days` (as `YYYY-MM-DD`) only these are returned.
    """
    out_dir, rows = out_dir or run_dir(spark, "news_daily_merge"), _articles(spark, data_dir)
    merged = art.merge_daily(rows, days)
    art.write_daily_archive(merged, f"{out_dir}/archive")
    snapshots = art.merged_snapshots(rows, days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    snapshots.partitionBy("day").parquet(f"{out_dir}/merged")
    archive = read_back(f"{out_dir}/archive", merged)
    return archive if days is None else archive.filter(F.col("day").isin(days))


def article_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One up-to-date row per article, with the number of versions it had."""
    return art.current_versions(_articles(spark, data_dir))


def article_category_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes first published per category and date."""
    return art.category_daily_counts(_articles(spark, data_dir))


def article_keyword_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly keyword trend computed from the article archive."""
    return art.keyword_trend_from_archive(_articles(spark, data_dir))


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words from article URLs and codes from short links."""
    pages = read_table(spark, data_dir, "crawl_pages")
    page_rows = pages.filter(F.col("url").contains("/news/")).select(
        F.lit("page").alias("kind"),
        F.col("page_id").cast("string").alias("source_id"),
        F.translate(F.substring_index("url", "/", -1), "-", " ").alias("value"),
    )
    link_rows = (
        _articles(spark, data_dir)
        .select("link")
        .distinct()
        .select(
            F.lit("link").alias("kind"),
            F.col("link").alias("source_id"),
            F.substring_index("link", "/", -1).alias("value"),
        )
    )
    return page_rows.unionByName(link_rows)


def article_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled pages whose URL is a news article URL."""
    pages = read_table(spark, data_dir, "crawl_pages")
    return pages.filter(F.col("url").rlike(ARTICLE_URL)).select("page_id", "url")


def jalali_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gregorian event time of each quote's Jalali time text."""
    return qt.with_event_time(_quotes(spark, data_dir)).select("symbol", "time", "run_at", "ts")


def quote_number_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quote numbers typed as doubles."""
    return qt.type_numbers(_quotes(spark, data_dir)).select(
        "symbol",
        "run_at",
        "price_usd",
        F.col("price_irr_value").alias("price_irr"),
        F.col("delta_percentage_value").alias("delta_percentage"),
    )


def quote_freshness_filter(
    spark: SparkSession, data_dir: str, max_age: str = "1 hour", out_dir: str | None = None
) -> DataFrame:
    """Quotes at most `max_age` older than their run's clock, with event time.

    They are written to <out_dir>/snapshots, one per run, and read from there; rows with
    an unreadable time go to <out_dir>/rejects with a reason.
    """
    out_dir = out_dir or run_dir(spark, "quote_freshness")
    fresh, rejects = qt.freshness(_quotes(spark, data_dir), max_age)
    fresh = fresh.select(*qt.QUOTE_FIELDS, "run_at", "ts")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    qt.write_snapshots(fresh, f"{out_dir}/snapshots")
    return read_back(f"{out_dir}/snapshots", fresh)


def quote_daily_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct quote rows per run day, read from the archive by year, month and day that this writes."""
    out_dir, merged = out_dir or run_dir(spark, "quote_daily_merge"), qt.merge_daily(_quotes(spark, data_dir))
    qt.write_daily_archive(merged, f"{out_dir}/archive")
    return read_back(f"{out_dir}/archive", merged)


def quote_symbol_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last, lowest and highest rial price per symbol and day of event time."""
    return qt.symbol_daily_ohlc(_quotes(spark, data_dir))


def quote_daily_price_stats(spark: SparkSession, data_dir: str, max_age: str = "1 hour") -> DataFrame:
    """Daily rial price statistics per symbol over fresh, deduplicated quotes."""
    fresh, _ = qt.freshness(_quotes(spark, data_dir), max_age)
    return qt.daily_price_stats(fresh)


def quote_poll_flatten(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Market-API polls unnested into raw quote rows; unreadable polls go to <out_dir>/rejects with a reason."""
    polls = read_table(spark, data_dir, "quote_polls")
    qt.unreadable_polls(polls).write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'quote_polls')}/rejects")
    return qt.flatten_polls(polls)


def feed_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct archived articles and quotes as messages of the raw topics, read from the folder they are written to.

    A second call with the same `out_dir` publishes only rows that are new.
    """
    out_dir = out_dir or run_dir(spark, "feed_publish")
    pub.publish_rows(_articles(spark, data_dir), "news", out_dir)
    pub.publish_rows(_quotes(spark, data_dir), "crypto", out_dir)
    return pub.published_messages(spark, out_dir).select("topic", "value")


def news_page_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article fields of crawled article pages that have every required element.

    They are read from <out_dir>/snapshots, where each crawl run has its own; other
    pages go to <out_dir>/rejects with a reason.
    """
    new = out_dir is None
    out_dir = out_dir or run_dir(spark, "news_page_extract")
    pages = spread(hx.filter_article_urls(read_table(spark, data_dir, "crawl_pages")))
    parsed = cut_lineage(hx.extract_articles(pages, carry=("fetched_at",)))
    parsed.filter("reason is not null").select("page_id", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    articles = parsed.filter("reason is null").drop("reason")
    hx.write_runs(articles, f"{out_dir}/snapshots", new)
    return read_back(f"{out_dir}/snapshots", articles.drop("fetched_at"))


def _jalali_snapshot_name(ts) -> F.Column:
    y, m, d = gregorian_to_jalali(F.to_date(ts))
    return F.format_string(
        "%04d-%02d-%02d_%s.csv", y, m, d, F.date_format(ts, "HH-mm-ss")
    )


def news_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole news path over the crawl, ending in the weekly keyword trend.

    crawl pages -> article URLs -> extracted fields -> snapshot rows (commas and
    line breaks removed, tags joined by '-') -> daily merge, written as a
    partitioned archive -> raw 'news' lines -> analysed events -> JSON on the
    statistics topic -> keyword trend per ISO week.  Intermediate tables are
    written under the shared working folder.
    """
    base = run_dir(spark, "news_feed")
    pages = read_table(spark, data_dir, "crawl_pages")
    parsed = hx.extract_articles(hx.filter_article_urls(pages), carry=("fetched_at",))
    articles = parsed.filter(F.col("reason").isNull())
    rows = art.sanitize_fields(
        articles.select(
            _jalali_snapshot_name(F.col("fetched_at")).alias("snapshot"),
            *[F.array_join("tags", "-").alias("tags") if f == "tags" else F.col(f) for f in art.ARTICLE_FIELDS],
        )
    )
    merged = art.merge_daily(rows)
    art.write_daily_archive(merged, f"{base}/archive")
    archive = spark.read.parquet(f"{base}/archive")
    pub.publish_rows(archive, "news", f"{base}/raw")
    lines = pub.published_messages(spark, f"{base}/raw")
    events = sj.news_events_from_lines(lines.select("topic", F.lit(0).alias("kafka_partition"),
                                                    F.col("row_index").alias("msg_offset"), "value"))
    stats = sj.fan_out(events, sj.NEWS_OUT_TOPICS).withColumns(
        {"kafka_partition": F.lit(0), "msg_offset": F.monotonically_increasing_id()}
    )
    stats.write.mode("overwrite").partitionBy("topic").parquet(f"{base}/topics")
    stored = spark.read.parquet(f"{base}/topics").filter(F.col("topic") == "news_statistics")
    mentions = cut_lineage(na.keyword_mentions(news_events(stored)))
    above = na.above_quartile(mentions, na.keyword_quartiles(mentions))
    return na.keyword_trend(above, "week")


def quote_feed_end_to_end(
    spark: SparkSession, data_dir: str, start=na.DEFAULT_START, end=na.DEFAULT_END, max_age: str = "1 hour"
) -> DataFrame:
    """The whole quote path over the polls, ending in per-symbol price statistics.

    polls -> quote elements -> fresh (event time within `max_age` of the poll) ->
    daily archive of distinct fresh quotes -> 'crypto' lines published -> lines of
    the topic typed -> statistics over the event-time range.  Unreadable elements are
    written as rejects.
    """
    base = run_dir(spark, "quote_feed")
    flat = qt.flatten_polls(read_table(spark, data_dir, "quote_polls"))
    timed = add_quote_event_time(flat, "datetime", "ts")
    typed = timed.withColumns(
        {"price_usd": numbers.price_usd(F.col("p")), "price_irr": numbers.price_irr(F.col("p_irr"))}
    )
    typed.filter(F.col("ts").isNull() | F.col("price_irr").isNull()).withColumn(
        "reason", F.when(F.col("ts").isNull(), F.lit("unreadable time")).otherwise(F.lit("untyped price"))
    ).write.mode("overwrite").parquet(f"{base}/rejects")
    fresh = typed.filter(
        F.col("ts").isNotNull()
        & (F.col("ts") >= F.col("polled_at") - F.expr(f"INTERVAL {max_age}"))
        & F.col("price_irr").isNotNull()
    )
    kept = fresh.select(*qt.POLL_FIELDS, "polled_at", "ts", "price_irr").distinct()
    kept.withColumns(
        {"year": F.year("polled_at"), "month": F.month("polled_at"), "day": F.dayofmonth("polled_at")}
    ).write.mode("overwrite").partitionBy("year", "month", "day").parquet(f"{base}/archive")
    archived = spark.read.parquet(f"{base}/archive")
    quotes = archived.select(*[F.col(p).alias(q) for p, q in zip(qt.POLL_FIELDS, qt.QUOTE_FIELDS, strict=True)])
    pub.publish_rows(quotes, "crypto", f"{base}/topic")
    lines = pub.published_messages(spark, f"{base}/topic")
    received = sj.quote_checked(lines.select("topic", F.lit(0).alias("kafka_partition"), F.col("row_index").alias("msg_offset"), "value"))
    in_range = na.filter_time_range(received.filter("ts is not null and price_irr is not null").select(F.col("_symbol").alias("symbol"), "ts", "price_irr"), start, end)
    return in_range.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price_irr").alias("min_price"),
        F.max("price_irr").alias("max_price"),
        F.avg("price_irr").alias("mean_price"),
    )
