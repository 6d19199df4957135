"""Queries over the statistics topics (analysed news events and typed quotes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import news_analytics as na
from feedweave.operators import search
from feedweave.session import cut_lineage, read_back, run_dir
from feedweave.sources import topics
from feedweave.sources.tables import read_table, spread


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "stat_messages"))


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed news events of the news statistics topic."""
    return topics.news_events(_messages(spark, data_dir))


def quote_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote events of the crypto statistics topic."""
    return topics.quote_events(_messages(spark, data_dir))


def stat_topic_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both statistics topics as one typed table tagged by feed; <out_dir>/dropped counts the messages left out."""
    messages = _messages(spark, data_dir)
    topics.dropped_messages(messages).write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'stat_topics')}/dropped")
    return topics.stat_topic_table(messages)


def news_category_counts(spark: SparkSession, data_dir: str, start=na.DEFAULT_START, end=na.DEFAULT_END) -> DataFrame:
    """News events per category on a day (00:00-23:00 inclusive), largest first."""
    return na.category_counts(news_events(spark, data_dir), start, end)


def news_time_range_filter(spark: SparkSession, data_dir: str, start=na.DEFAULT_START, end=na.DEFAULT_END) -> DataFrame:
    """News events with event time in an inclusive range."""
    return na.filter_time_range(news_events(spark, data_dir), start, end).select(
        "kafka_partition", "msg_offset", "code", "category", "ts"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday name, year, day of year, day of month and ISO week of each news event."""
    events = news_events(spark, data_dir).filter(F.col("ts").isNotNull())
    return na.calendar_parts(events).select(
        "kafka_partition", "msg_offset", "ts", "week_day", "year", "day_of_year", "month_day", "week"
    )


def news_weekday_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average news events per calendar date for each weekday, integer division."""
    return na.weekday_average(news_events(spark, data_dir))


def news_monthday_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average news events per calendar date for each day of the month, integer division."""
    return na.monthday_average(news_events(spark, data_dir))


def keyword_mentions(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Mentions of each market keyword in every news event's text."""
    return na.keyword_mentions(news_events(spark, data_dir), keywords).select(
        "kafka_partition", "msg_offset", "code", "ts", "keyword", "n"
    )


def keyword_quartiles(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Exact first quartile of mention counts per keyword."""
    return na.keyword_quartiles(na.keyword_mentions(news_events(spark, data_dir), keywords))


def keyword_quartiles_approx(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Sketch-based first quartile of mention counts per keyword."""
    return na.keyword_quartiles(na.keyword_mentions(news_events(spark, data_dir), keywords), approx=True)


def keywords_above_quartile(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """News events that mention a keyword more often than its first quartile.

    The mention table (a few numbers per event) is checkpointed once, so the
    topic's JSON is parsed once for both the quartiles and the comparison.
    """
    mentions = cut_lineage(na.keyword_mentions(news_events(spark, data_dir), keywords))
    return na.above_quartile(mentions, na.keyword_quartiles(mentions))


def keyword_trend_weekly(spark: SparkSession, data_dir: str, by_year: bool = False) -> DataFrame:
    """Per keyword and ISO week, events above the keyword's quartile."""
    return na.keyword_trend(keywords_above_quartile(spark, data_dir), "week", by_year)


def keyword_trend_daily(spark: SparkSession, data_dir: str, by_year: bool = False) -> DataFrame:
    """Per keyword and day of year, events above the keyword's quartile."""
    return na.keyword_trend(keywords_above_quartile(spark, data_dir), "day", by_year)


def keyword_market_correlation(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Correlation of each keyword's daily article count with the day's mean price change."""
    return na.market_correlation(keywords_above_quartile(spark, data_dir, keywords), quote_events(spark, data_dir), keywords)


def quote_price_stats(spark: SparkSession, data_dir: str, start=na.DEFAULT_START, end=na.DEFAULT_END) -> DataFrame:
    """Min, max and mean rial price per symbol over quote events in a range."""
    return na.price_stats(quote_events(spark, data_dir), start, end)


DEFAULT_SEARCH = "قیمت دلار"


def news_term_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term index over stored news documents, read from <out_dir>/index where it is written sorted by term."""
    path, index = f"{out_dir or run_dir(spark, 'news_terms')}/index", search.term_index(news_events(spark, data_dir))
    search.write_index(index, path)
    return read_back(path, index)


def news_document_search(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_SEARCH, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """The k best news documents for a text query by summed TF-IDF of its terms.

    `index_dir` is a folder that `news_term_index` wrote to (its `out_dir`); without it,
    the terms of the query are indexed anew.
    """
    messages = _messages(spark, data_dir)
    docs = topics.news_events(messages)
    n_docs = docs.count()
    index = spark.read.parquet(f"{index_dir}/index") if index_dir else search.term_index(docs)
    ranked = cut_lineage(search.search(index, n_docs, search.query_terms(spark, query), k))
    # Only the k ranked messages are parsed again for their codes; the keys are
    # plain columns of the topic, so the semi-join runs before any JSON parsing.
    top = messages.join(F.broadcast(ranked.select(*search.DOC_KEYS)), search.DOC_KEYS, "left_semi")
    codes = topics.news_events(top).select(*search.DOC_KEYS, "code")
    return ranked.join(codes, search.DOC_KEYS, "left").select("rank", *search.DOC_KEYS, "code", "score")
