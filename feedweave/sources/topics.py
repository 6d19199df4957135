"""Topic-shaped inputs.

A topic is a table of messages `(topic, kafka_partition, msg_offset,
published_at, value)`; `value` is one UTF-8 line.  The statistics topics carry
one JSON object per message, which `stat_topic_table` types by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEWS_STAT_TOPIC = "news_statistics"
CRYPTO_STAT_TOPIC = "crypto_statistics"

NEWS_FIELDS = ["code", "title", "text", "category", "summary", "writer", "tags", "link"]
CRYPTO_FIELDS = ["title_fa", "title_en", "symbol", "price_usd", "price_irr", "delta_percentage"]

# One schema covers both statistics feeds; each feed's columns are kept and the
# other feed's are nulled afterwards.
STAT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("link", T.StringType()),
        T.StructField("title_fa", T.StringType()),
        T.StructField("title_en", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("price_irr", T.DoubleType()),
        T.StructField("delta_percentage", T.DoubleType()),
        T.StructField("@timestamp", T.StringType()),
    ]
)

NEWS_JSON_SCHEMA = T.StructType(
    [f for f in STAT_JSON_SCHEMA.fields if f.name in NEWS_FIELDS or f.name == "@timestamp"]
)
CRYPTO_JSON_SCHEMA = T.StructType(
    [f for f in STAT_JSON_SCHEMA.fields if f.name in CRYPTO_FIELDS or f.name == "@timestamp"]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)


def is_json_object(value: Column) -> Column:
    """True when `value` is one well-formed JSON object (not an array or scalar, and nothing after it)."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(value).isNotNull() & alone, F.lit(False))


def iso_event_time(text: Column) -> Column:
    """ISO date-time text -> zone-less timestamp; anything else, a date or year alone too, gives null."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"), text.try_cast(T.TimestampNTZType()))


def _variants(schema: T.StructType) -> T.StructType:
    """The schema with its text fields left untyped, so that a number or array isn't taken for text."""
    return T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in schema])


def _field(name: str, schema: T.StructType) -> Column:
    """A field of the parsed object `j`; null if it is missing or wrongly typed."""
    value = F.col("j").getField(name)
    if schema[name].dataType != T.StringType():
        return value
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _parsed(messages: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    return (
        messages.filter((F.col("topic") == topic) & is_json_object(F.col("value")))
        .select(
            "kafka_partition",
            "msg_offset",
            F.from_json("value", _variants(schema)).alias("j"),
        )
    )


def news_events(messages: DataFrame) -> DataFrame:
    """Typed news events of the `news_statistics` topic; replays stay.

    Columns: kafka_partition, msg_offset, ts, code, title, text, category,
    summary, writer, tags, link.
    """
    return _parsed(messages, NEWS_STAT_TOPIC, NEWS_JSON_SCHEMA).select(
        "kafka_partition",
        "msg_offset",
        iso_event_time(_field("@timestamp", NEWS_JSON_SCHEMA)).alias("ts"),
        *[_field(c, NEWS_JSON_SCHEMA).alias(c) for c in NEWS_FIELDS],
    )


def quote_events(messages: DataFrame) -> DataFrame:
    """Typed quote events of the `crypto_statistics` topic; replays stay."""
    return _parsed(messages, CRYPTO_STAT_TOPIC, CRYPTO_JSON_SCHEMA).select(
        "kafka_partition",
        "msg_offset",
        iso_event_time(_field("@timestamp", CRYPTO_JSON_SCHEMA)).alias("ts"),
        *[_field(c, CRYPTO_JSON_SCHEMA).alias(c) for c in CRYPTO_FIELDS],
    )


def stat_topic_table(messages: DataFrame) -> DataFrame:
    """Both statistics topics as one typed table with a `feed` tag.

    Messages that are not JSON objects are dropped; fields of the other feed are
    null.  A single parse per message serves both feeds.
    """
    feed = (
        F.when(F.col("topic") == NEWS_STAT_TOPIC, F.lit("news"))
        .when(F.col("topic") == CRYPTO_STAT_TOPIC, F.lit("crypto"))
    )
    parsed = (
        messages.filter(
            F.col("topic").isin(NEWS_STAT_TOPIC, CRYPTO_STAT_TOPIC) & is_json_object(F.col("value"))
        )
        .select(
            feed.alias("feed"),
            "kafka_partition",
            "msg_offset",
            F.from_json("value", _variants(STAT_JSON_SCHEMA)).alias("j"),
        )
    )
    is_news = F.col("feed") == "news"

    def field(name: str, news: bool) -> Column:
        value = _field(name, STAT_JSON_SCHEMA)
        return F.when(is_news if news else ~is_news, value).alias(name)

    return parsed.select(
        "feed",
        "kafka_partition",
        "msg_offset",
        iso_event_time(_field("@timestamp", STAT_JSON_SCHEMA)).alias("ts"),
        *[field(c, True) for c in NEWS_FIELDS],
        *[field(c, False) for c in CRYPTO_FIELDS],
    )


def dropped_messages(messages: DataFrame) -> DataFrame:
    """(topic, n): messages of the statistics topics that are no JSON object."""
    stats = messages.filter(F.col("topic").isin(NEWS_STAT_TOPIC, CRYPTO_STAT_TOPIC))
    return stats.filter(~is_json_object(F.col("value"))).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
