"""Collocations, market correlation, broker records and reject counts on small made-up input."""

from __future__ import annotations

import json
import math
import os
import random
import uuid
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedweave.operators import news_analytics as na
from feedweave.operators import text as tx
from feedweave.operators.frequent import join_values
from feedweave.plans import books, recipes
from feedweave.session import work_dir


def test_collocations_equal_a_loop(spark):
    random.seed(4)
    lines = [["a", "b"], ["c", "d"]] * 2
    for sentences in (lines, lines + [random.choices("the old mill by river a b".split(), [9, 1, 1, 1, 1, 1, 1], k=6) for _ in range(80)] + [["one"], []]):
        pairs = Counter(p for s in sentences for p in zip(s, s[1:], strict=False))
        total = sum(pairs.values())
        first, second = Counter(), Counter()
        for (a, b), n in pairs.items():
            first[a] += n
            second[b] += n
        want = {}
        for (x, y), n in pairs.items():
            a, b = first[x], second[y]
            cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
            if n * total > a * b:
                want[x, y] = (n, 2 * sum(o * math.log(o * total / e) for o, e in cells if o))
        got = {(r.first, r.second): (r.n, r.score) for r in tx.collocations(spark.createDataFrame([(s,) for s in sentences], "words array<string>")).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)
    assert tx.collocations(spark.createDataFrame([], "words array<string>")).count() == 0


def test_frequent_keys_are_not_shuffled_together(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 < 2, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id").union(spark.createDataFrame([(None, 1), ("lost", 2)], "key string, id long"))
    values = rows.filter("key != 'lost'").groupBy("key").count()
    joined = join_values(rows, values, "key", "count", 6000, "id")
    assert joined.count() == 6000 and joined.filter("key = 'hot'").select("count").distinct().collect() == [(4000,)]


def test_correlation_by_day(spark):
    days = [f"2022-06-0{i}" for i in range(1, 5)]
    quotes = spark.createDataFrame([(d, float(2 * i)) for i, d in enumerate(days[:3], 1)] + [(None, 9.0), (days[0], None)], "t string, delta_percentage double")
    above = spark.createDataFrame([("up", d) for i, d in enumerate(days, 1) for _ in range(i)] + [("flat", d) for d in days], "keyword string, t string")
    timed = [t.withColumn("ts", F.col("t").cast("timestamp_ntz")) for t in (above, quotes)]
    got = {r.keyword: (r.n_days, r.n_articles, r.correlation) for r in na.market_correlation(*timed, ["up", "flat", "never"]).collect()}
    assert got == {"up": (3, 6, pytest.approx(1.0)), "flat": (3, 3, None), "never": (3, 0, None)}
    none = na.market_correlation(timed[0], timed[1].limit(0), ["up"]).collect()
    assert [tuple(r) for r in none] == [("up", 0, 0, None)]


def test_queries_save_their_models(spark, sf0001):
    def saved(name):
        folder = os.path.join(work_dir(spark).removeprefix("file:"), "feedweave")
        return {os.path.join(folder, f) for f in os.listdir(folder) if f.startswith(name + "-")} if os.path.isdir(folder) else set()

    jobs = {"tfidf": books.book_tfidf_features, "recipe-network": recipes.recipe_mlp_classifier, "trigram-lengths": recipes.trigram_length_classifier}
    for name, job in jobs.items():
        before = saved(name)
        rows = job(spark, sf0001).count()
        (new,) = saved(name) - before
        assert PipelineModel.load(f"{new}/model").stages
        if name == "tfidf":
            assert spark.read.parquet(f"{new}/features").count() == rows
