"""Document search with a hand-worked ranking, and the columns of a broker's messages."""

from __future__ import annotations

import datetime as dt
import math
import os

from feedweave.operators import search
from feedweave.plans import news


def test_ranking_by_hand(spark):
    rows = [(0, 1, "gold price", "gold rises"), (0, 2, "price", None), (1, 1, "rain", "no gold"), (1, 2, None, "")]
    docs = spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, title string, text string")
    found = search.search(search.term_index(docs), 4, ["gold", "price"])
    idf = math.log(5 / 3)  # each of the two words is in two of four documents
    got = [(r["rank"], r.kafka_partition, r.msg_offset, round(r.score, 9)) for r in found.orderBy("rank").collect()]
    assert got == [(1, 0, 1, round(3 * idf, 9)), (2, 0, 2, round(idf, 9)), (3, 1, 1, round(idf, 9))]
    assert search.search(search.term_index(docs), 4, []).count() == 0


def test_stored_index_gives_the_same_ranking(spark, sf0001, scratch):
    folder = os.path.join(scratch, "stored_terms")
    news.news_term_index(spark, sf0001, out_dir=folder)
    stored = news.news_document_search(spark, sf0001, index_dir=folder).orderBy("rank").collect()
    assert stored and stored == news.news_document_search(spark, sf0001).orderBy("rank").collect()
