"""Analytics over typed news and quote events: category counts, publishing
rhythm, keyword mentions and trends, price statistics.

Every operator takes a DataFrame of events (see `sources.topics`) and returns a
DataFrame.  Aggregations are plain groupBy/agg, so Spark combines partial
aggregates map-side before the shuffle; the keyword jobs scan the text once for
all keywords.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.persian import MARKET_KEYWORDS, fold_word

DEFAULT_START = dt.datetime(2022, 6, 23, 0, 0)
DEFAULT_END = dt.datetime(2022, 6, 23, 23, 0)


def _ts_lit(value: dt.datetime | str) -> Column:
    """A datetime or ISO text as a zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def filter_time_range(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, ts: str = "ts") -> DataFrame:
    """Events with start <= ts <= end (both ends inclusive); null ts is outside.

    The bounds are literals, so on a table partitioned or sorted by time the
    predicate prunes files and row groups in the scan.
    """
    return events.filter(F.col(ts).between(_ts_lit(start), _ts_lit(end)))


def category_counts(news: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events per category in a time range, largest first (null category is its own row)."""
    return (
        filter_time_range(news, start, end)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("category"))
    )


def calendar_parts(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds week_day ('Mon'..'Sun'), year, day_of_year, month_day and ISO week."""
    t = F.col(ts)
    return events.withColumns(
        {
            "week_day": F.date_format(t, "E"),
            "year": F.year(t),
            "day_of_year": F.dayofyear(t),
            "month_day": F.dayofmonth(t),
            "week": F.weekofyear(t),
        }
    )


def _average_per_date(news: DataFrame, key_name: str, key: Column) -> DataFrame:
    per_date = (
        news.filter(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_date.groupBy(key.alias(key_name))
        .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("dates"))
        .select(key_name, (F.col("total") / F.col("dates")).cast("long").alias("avg"))
        .orderBy(F.desc("avg"), F.asc(key_name))
    )


def weekday_average(news: DataFrame) -> DataFrame:
    """Mean events per calendar date for each weekday, truncated; dates without events ignored."""
    return _average_per_date(news, "week_day", F.date_format("date", "E"))


def monthday_average(news: DataFrame) -> DataFrame:
    """Mean events per calendar date for each day of the month, truncated."""
    return _average_per_date(news, "month_day", F.dayofmonth("date"))


def count_occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping left-to-right occurrences of a plain substring (no regex)."""
    if not needle:
        raise ValueError("empty keyword")
    removed = F.replace(text, F.lit(needle), F.lit(""))
    return ((F.length(text) - F.length(removed)) / len(needle)).cast("long")


def keyword_mentions(news: DataFrame, keywords: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per event and keyword with n, the keyword's mentions in the text.

    Keywords are folded like the analysed text, so letter variants match; the
    output shows the keyword as given.  All keywords are counted in one
    projection and unpivoted with `inline`, so the text is read once.
    """
    keywords = MARKET_KEYWORDS if keywords is None else keywords
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("keyword"), count_occurrences(F.col(text), fold_word(k)).alias("n"))
            for k in keywords
        ]
    )
    keep = [c for c in ("kafka_partition", "msg_offset", "code", "ts") if c in news.columns]
    return news.select(*keep, F.inline(pairs))


def keyword_quartiles(mentions: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """First quartile of each keyword's mention counts over events with text.

    The exact form is the discrete percentile: the smallest count with at least
    25% of counts at or below it.  Counts have few distinct values, so the exact
    aggregate keeps a small frequency map per keyword and combines map-side.
    """
    counted = mentions.filter(F.col("n").isNotNull())
    if approx:
        q = F.percentile_approx("n", 0.25, accuracy)
    else:
        q = F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY n)")
    return counted.groupBy("keyword").agg(q.cast("long").alias("threshold"))


def above_quartile(mentions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Events whose mention count is strictly above their keyword's threshold.

    `thresholds` has one row per keyword, so the join broadcasts a table whose
    size is bounded by the keyword list, not by the data.
    """
    return (
        mentions.join(F.broadcast(thresholds), "keyword")
        .filter(F.col("n") > F.col("threshold"))
        .select("keyword", "kafka_partition", "msg_offset", "code", "ts", "n")
    )


def keyword_trend(above: DataFrame, bucket: str = "week", by_year: bool = False) -> DataFrame:
    """Events above the quartile per keyword and time bucket.

    bucket 'week' is the ISO week number, 'day' the day of the year; without
    `by_year` equal buckets of different years merge.
    """
    t = F.col("ts")
    keys = [F.col("keyword")]
    if bucket == "week":
        keys.append(F.weekofyear(t).alias("week"))
        year = F.year(F.date_add(F.date_trunc("week", t).cast("date"), 3))  # ISO week-year
    elif bucket == "day":
        keys.append(F.dayofyear(t).alias("day"))
        year = F.year(t)
    else:
        raise ValueError(f"unknown bucket {bucket!r}")
    if by_year:
        keys.append(year.alias("year"))
    return above.filter(t.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def market_correlation(above: DataFrame, quotes: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """(keyword, n_days, n_articles, correlation): does attention to a keyword move with the market?

    Per day with quotes, the keyword's articles in `above` are set against the mean
    price change of all quotes.  The correlation is null if there are fewer than two
    days or if either is the same on all of them.
    """
    keywords = MARKET_KEYWORDS if keywords is None else keywords
    market = quotes.filter("ts is not null and delta_percentage is not null").groupBy(F.to_date("ts").alias("date")).agg(F.avg("delta_percentage").alias("y"))
    days = market.select("date", "y", F.explode(F.array(*map(F.lit, keywords))).alias("keyword"))
    articles = above.filter("ts is not null").groupBy("keyword", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("x"))
    both = days.join(articles, ["keyword", "date"], "left").withColumn("x", F.coalesce("x", F.lit(0)))
    moves = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # The built-in correlation fails on constant columns.
    share = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlation = F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share))).alias("correlation")
    found = both.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_days"), F.sum("x").alias("n_articles"), correlation)
    every = above.sparkSession.createDataFrame([(k,) for k in keywords], "keyword string")
    return every.join(found, "keyword", "left").fillna(0, ["n_days", "n_articles"])


def price_stats(quotes: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Minimum, maximum and mean rial price per symbol over events in the range."""
    return (
        filter_time_range(quotes, start, end)
        .groupBy("symbol")
        .agg(
            F.min("price_irr").alias("min_price"),
            F.max("price_irr").alias("max_price"),
            F.avg("price_irr").alias("mean_price"),
        )
    )
