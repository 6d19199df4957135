"""Sinks, reruns, saved models and the model-quality laws."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from feedweave.operators import ml
from feedweave.operators import search
from feedweave.operators import text as tx
from feedweave.plans import SQL_DIR, books, feeds, recipes
from feedweave.sources.edges import split_edges, store_edges
from feedweave.sources.tables import read_table
from tests.oracle import assert_same


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_publish_twice_publishes_nothing_twice(spark, scratch, sf001):
    topic = fresh(scratch, "topic")
    first = feeds.feed_publish(spark, sf001, topic)
    lines = first.withColumn("value", F.regexp_replace("value", r"^[0-9]+[,\t]", ""))
    assert_same(lines, sf001, (SQL_DIR / "parts" / "published_lines.sql").read_text())
    number = F.concat("topic", F.regexp_extract("value", r"^([0-9]+)[,\t]", 1))
    n = first.count()
    assert first.select(number).distinct().count() == n
    assert feeds.feed_publish(spark, sf001, topic).count() == n


def test_tfidf_features_written_and_model_reloads(spark, scratch, sf0001):
    out, model_path = fresh(scratch, "features"), fresh(scratch, "tfidf-model")
    feats = books.book_tfidf_features(spark, sf0001, out, model_path)
    assert spark.read.parquet(out).count() == feats.count()
    model = PipelineModel.load(model_path)
    toks = tx.tokens(tx.sentence_lengths(tx.sentences(read_table(spark, sf0001, "book_lines"))))
    again = tx.apply_hashed(model, toks).select("line_id", "pos", "tfidf_value")
    a = {(r.line_id, r.pos): r.tfidf_value for r in feats.select("line_id", "pos", "tfidf_value").collect()}
    b = {(r.line_id, r.pos): r.tfidf_value for r in again.collect()}
    assert a == b


def test_sparse_entries_match_exact_tfidf_when_no_collisions(spark, sf0001):
    entries = books.sparse_vector_entries(spark, sf0001)
    exact = books.sentence_tfidf(spark, sf0001).filter(F.col("weight") != 0)
    assert entries.count() <= exact.count()
    assert abs(entries.agg(F.sum("value")).first()[0] - exact.agg(F.sum("weight")).first()[0]) < 1e-6


def test_recipe_network_saves_and_beats_majority(spark, scratch, sf001):
    path = fresh(scratch, "mlp")
    preds = recipes.recipe_mlp_classifier(spark, sf001, model_path=path)
    acc = ml.accuracy(preds).first()
    majority = preds.groupBy("label").count().agg(F.max("count")).first()[0] / acc.n
    assert acc.accuracy > majority
    selected = ml.select_classes(read_table(spark, sf001, "recipes"))[0]
    test = ml.split_by_key(selected, "RecipeId").filter("part = 'test'")
    reloaded = ml.predict(PipelineModel.load(path), test)
    assert sorted(map(tuple, reloaded.collect())) == sorted(map(tuple, preds.collect()))


def test_trigram_classifier_saves_and_meets_law(spark, scratch, sf0001):
    path = fresh(scratch, "lr")
    r = recipes.trigram_length_classifier(spark, sf0001, model_path=path).first()
    assert r.accuracy >= r.majority - 0.01
    lines = read_table(spark, sf0001, "book_lines").select("line_id", "value")
    model = PipelineModel.load(path)
    a = model.transform(lines).select("line_id", "pos", "i", "prediction").collect()
    b = ml.trigram_pipeline().fit(lines).transform(lines).select("line_id", "pos", "i", "prediction").count()
    assert len(a) == b


def test_split_is_complete_disjoint_and_partition_independent(spark, sf001):
    selected = ml.select_classes(read_table(spark, sf001, "recipes"))[0]
    a = ml.split_by_key(selected, "RecipeId").select("RecipeId", "part")
    b = ml.split_by_key(selected.repartition(7), "RecipeId").select("RecipeId", "part")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = selected.count()
    test = a.filter("part = 'test'").count()
    assert abs(test / n - 0.2) <= 4 * (0.16 / n) ** 0.5 + 1 / n


def test_pca_matches_numpy_up_to_sign(spark, sf001):
    selected = ml.select_classes(read_table(spark, sf001, "recipes"))[0]
    got = ml.pca_projection(selected).orderBy("RecipeId").toPandas()
    x = np.array([[float(r[c]) for c in ml.RECIPE_FEATURES] for r in selected.orderBy("RecipeId").collect()])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:4]]
    want = x @ top
    for i in range(4):
        col = got[f"pc{i + 1}"].to_numpy()
        assert min(np.abs(col - want[:, i]).max(), np.abs(col + want[:, i]).max()) < 1e-6 * np.abs(want[:, i]).max()


def test_term_index_written_sorted_by_term(spark, scratch, sf001):
    from feedweave.plans import news

    path = fresh(scratch, "index")
    index = news.news_term_index(spark, sf001)
    search.write_index(index, path, parts=4)
    back = spark.read.parquet(path)
    assert back.count() == index.count()
    per_file = back.withColumn("f", F.input_file_name()).groupBy("f").agg(F.min("term").alias("lo"), F.max("term").alias("hi"))
    ranges = sorted((r.lo, r.hi) for r in per_file.collect())
    assert all(ranges[i][1] <= ranges[i + 1][0] for i in range(len(ranges) - 1))


def test_edges_set_aside_and_store(spark, scratch, odd_dir):
    raw = read_table(spark, odd_dir, "web_links")
    edges, aside = split_edges(raw)
    assert edges.count() + aside.count() == raw.count()
    path = fresh(scratch, "edges")
    store_edges(edges, path, 4)
    assert spark.read.parquet(path).count() == edges.count()


def test_merge_of_some_days_returns_only_these(spark, scratch, sf0001):
    out = fresh(scratch, "some-days")
    every = [r.day for r in feeds.news_daily_merge(spark, sf0001, out_dir=out).select("day").distinct().collect()]
    again = feeds.news_daily_merge(spark, sf0001, days=every[:1], out_dir=out)
    assert len(every) > 1 and {r.day for r in again.collect()} == set(every[:1])
