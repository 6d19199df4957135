"""Physical plans: no Cartesian products, no Python outside the two jobs that need it,
and scans that read only the columns a query uses."""

from __future__ import annotations

import pytest

from feedweave.plans import books, feeds, graph, news, recipes

PYTHON_ALLOWED = {"news_page_extract"}
NOT_PLANNED_HERE = {
    # iterative or model jobs run Spark actions while they are built
    "reachable_from_zero", "unreached_nodes", "connected_components", "component_sizes",
    "giant_component_edges", "giant_component_diameter", "web_graph_report",
    "recipe_feature_pca", "recipe_mlp_classifier", "prediction_accuracy", "prediction_weighted_f1",
    "trigram_length_classifier", "book_tfidf_features", "sparse_vector_entries", "sentence_tfidf",
    "term_idf", "word_cloud_terms", "news_document_search", "latest_snapshot",
    "news_feed_end_to_end", "quote_feed_end_to_end",
}


def planned_queries():
    out = []
    for module in (news, feeds, graph, books, recipes):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            if name in NOT_PLANNED_HERE or name in ("edges", "news_events", "quote_events"):
                continue
            out.append((name, fn))
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", planned_queries(), ids=[n for n, _ in planned_queries()])
def test_no_cartesian_product_or_stray_python(spark, sf0001, name, fn):
    text = plan_text(fn(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    if name not in PYTHON_ALLOWED:
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_range_filter_reads_only_needed_columns(spark, sf0001):
    text = plan_text(news.news_time_range_filter(spark, sf0001))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,msg_offset:bigint,value:string>" in text
    assert "EqualTo(topic,news_statistics)]" in text


def test_degree_scan_reads_only_edge_columns(spark, sf0001):
    text = plan_text(graph.out_degrees(spark, sf0001))
    assert "ReadSchema: struct<src:string,dst:string>" in text
