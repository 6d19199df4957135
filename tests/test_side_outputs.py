"""Side outputs and sinks of the ingestion jobs."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from feedweave.operators import html_extract as hx
from feedweave.operators import ml
from feedweave.sources.tables import read_table


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_page_snapshots_one_folder_per_run(spark, scratch, sf001):
    pages = read_table(spark, sf001, "crawl_pages")
    parsed = hx.extract_articles(hx.filter_article_urls(pages))
    ok = parsed.filter("reason is null").drop("reason")
    path = fresh(scratch, "pages")
    hx.write_run_snapshots(ok, pages, path)
    back = spark.read.parquet(path)
    assert back.count() == ok.count()
    runs = pages.join(ok.select("page_id"), "page_id").select(F.date_format("fetched_at", "yyyy-MM-dd_HH-mm-ss")).distinct().count()
    assert back.select("run_id").distinct().count() == runs
    rejected = parsed.filter("reason is not null")
    assert rejected.count() + ok.count() == hx.filter_article_urls(pages).count()


def test_snapshots_hold_few_files_and_keep_earlier_runs(spark, scratch):
    def articles(first, runs):
        rows = spark.range(first * 10, (first + runs) * 10, numPartitions=8)
        minute = F.timestamp_seconds(F.lit(1650000000) + 60 * (first + F.col("id") % runs))
        return rows.select(F.col("id").alias("page_id"), minute.alias("fetched_at"))

    path, tasks = fresh(scratch, "runs"), 4 * spark.sparkContext.defaultParallelism
    hx.write_runs(articles(0, 50), path, new=True)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert 50 <= len(files) < 50 + tasks
    hx.write_runs(articles(50, 2), path)
    back = spark.read.parquet(path)
    assert back.count() == 520
    assert back.select("run_id").distinct().count() == 52


def test_recipe_rejects_hold_incomplete_rows(spark, odd_dir):
    recipes = read_table(spark, odd_dir, "recipes")
    kept, rejected = ml.select_classes(recipes)
    in_classes = recipes.filter(F.col("RecipeCategory").isin(ml.RECIPE_CLASSES)).count()
    assert kept.count() + rejected.count() == in_classes
    assert rejected.filter(F.col("reason") == "missing feature").count() == rejected.count()
