"""Streaming queries: each runs its stream over everything available in the
topic table and returns the sink's final content as a DataFrame.  Sink and
checkpoint lie in `out_dir`: a second call with the same folder goes on where the
first one stopped.  Without it, a run starts anew under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.session import run_dir
from feedweave.sources.tables import table_path
from feedweave.streaming import jobs as sj
from feedweave.sources.topics import MESSAGE_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table as a stream: its folder of part files, or the single file by name."""
    path = table_path(data_dir, table)
    if _is_dir(spark, path):
        return sj.topic_stream(spark, path)
    return sj.topic_stream(spark, data_dir, glob=f"{table}.parquet")


def _empty(spark: SparkSession, build) -> DataFrame:
    return build(spark.createDataFrame([], MESSAGE_SCHEMA))


def _run_outputs(spark: SparkSession, data_dir: str, table: str, job: str, outputs: dict, output_mode="append",
                 prepare=None, stream_transform=None, out_dir: str | None = None) -> str:
    base = out_dir or run_dir(spark, job)
    stream = _source(spark, data_dir, table)
    if stream_transform is not None:
        stream = stream_transform(stream)
    writer = sj.write_batches(outputs, f"{base}/out", prepare)
    sj.run_available(stream, f"{base}/checkpoint", writer=writer, output_mode=output_mode)
    return f"{base}/out"


def feed_topic_route(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw news and crypto messages routed to their branch."""
    base = out_dir or run_dir(spark, "feed_topic_route")
    stream = sj.route_topics(_source(spark, data_dir, "feed_messages"))
    sj.run_available(stream, f"{base}/checkpoint", sink=f"{base}/out", partition_by=["route"])
    return spark.read.schema(stream.schema).parquet(f"{base}/out").select(*stream.columns)


def _preprocess(spark: SparkSession, data_dir: str, job: str, check, events, topics: list[str], out_dir: str | None) -> DataFrame:
    out = _run_outputs(
        spark,
        data_dir,
        "feed_messages",
        job,
        {
            "events": events,
            "topics": lambda checked: sj.fan_out(events(checked), topics),
            "rejects": sj.rejects_from_checked,
        },
        prepare=check,
        out_dir=out_dir,
    )
    return sj.read_batches(spark, f"{out}/events", _empty(spark, lambda m: events(check(m))).schema)


def news_stream_preprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analysed news events from the raw 'news' topic (JSON copies go to two topics)."""
    return _preprocess(spark, data_dir, "news_stream_preprocess", sj.news_checked, sj.news_events_from_checked,
                       sj.NEWS_OUT_TOPICS, out_dir)


def quote_stream_preprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed quote events from the raw 'crypto' topic (JSON copies go to two topics)."""
    return _preprocess(spark, data_dir, "quote_stream_preprocess", sj.quote_checked, sj.quote_events_from_checked,
                       sj.CRYPTO_OUT_TOPICS, out_dir)


RECORDS = "topic string, key binary, value binary, kafka_partition int, msg_offset long"


def feed_records_preprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every event of both raw topics as JSON for its persistence and its statistics topic.

    Broker records lie in <out_dir>/records, skipped lines with a reason in <out_dir>/rejects.
    """
    base = out_dir or run_dir(spark, "feed_records")
    sj.preprocess_records(_source(spark, data_dir, "feed_messages"), base)
    records = sj.read_batches(spark, f"{base}/records", RECORDS)
    return records.select("topic", "kafka_partition", "msg_offset", F.decode("value", "UTF-8").alias("value"))


def news_stream_rejects_by_reason(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Skipped lines of both raw topics per reason and hour of publication: each micro-batch stores its counts, and all merge."""
    out = _run_outputs(spark, data_dir, "feed_messages", "news_stream_rejects_by_reason", {"parts": sj.reject_counts}, out_dir=out_dir)
    parts = sj.read_batches(spark, f"{out}/parts", _empty(spark, sj.reject_counts).schema)
    return parts.groupBy("topic", "reason", "window_start").agg(F.sum("n").alias("n"))


def stream_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw messages the news and quote preprocessors could not read, with a reason."""
    out = _run_outputs(
        spark, data_dir, "feed_messages", "stream_rejects",
        {
            "news": lambda b: sj.rejects_from_checked(sj.news_checked(b)),
            "crypto": lambda b: sj.rejects_from_checked(sj.quote_checked(b)),
        },
        out_dir=out_dir,
    )
    schema = _empty(spark, sj.all_rejects).schema
    return sj.read_batches(spark, f"{out}/news", schema).unionByName(sj.read_batches(spark, f"{out}/crypto", schema))


def stream_persist_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every statistics message appended to an append-only store partitioned by feed."""
    base = out_dir or run_dir(spark, "stream_persist_feeds")
    stream = sj.persist_rows(_source(spark, data_dir, "stat_messages"))
    sj.run_available(stream, f"{base}/checkpoint", sink=f"{base}/store", partition_by=["feed"])
    return spark.read.schema(stream.schema).parquet(f"{base}/store").select(*stream.columns)


def stream_replay_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw messages without replays of the same line on the same topic within a day."""
    base = out_dir or run_dir(spark, "stream_replay_dedup")
    sj.drop_replays(_source(spark, data_dir, "feed_messages"), base)
    return sj.read_batches(spark, f"{base}/out", MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.names)


def quote_stream_hourly_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-symbol hourly price statistics: each micro-batch stores its part, and all parts merge."""
    out = _run_outputs(spark, data_dir, "stat_messages", "quote_stream_hourly_stats", {"parts": sj.quote_stat_parts}, out_dir=out_dir)
    return sj.merge_quote_stats(sj.read_batches(spark, f"{out}/parts", _empty(spark, sj.quote_stat_parts).schema))


def news_stream_category_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running news counts per category and hour: each micro-batch stores its part, and all parts merge."""
    out = _run_outputs(spark, data_dir, "stat_messages", "news_stream_category_counts", {"parts": sj.hourly_category_counts}, out_dir=out_dir)
    return sj.merge_category_counts(sj.read_batches(spark, f"{out}/parts", _empty(spark, sj.hourly_category_counts).schema))
