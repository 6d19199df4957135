"""Readers of landed files, SQL over views and the streaming publisher."""

from __future__ import annotations

import os
import uuid
from feedweave.operators import news_analytics as na
from feedweave.plans import news
from feedweave.sources import files


def fresh(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_scan_text_and_quotes_tsv(spark, scratch):
    root = fresh(scratch, "files")
    # The book line and the quote row below are made up for the test.
    with open(os.path.join(root, "book.txt"), "w") as f:
        f.write("one line\nsecond line\n")
    assert files.scan_text(spark, os.path.join(root, "book.txt")).count() == 2
    with open(os.path.join(root, "q.tsv"), "w") as f:
        f.write("a\tA\tAAA\t1.5\t1,000\t-1%\t1401/04/02 12:30\n")
    q = files.scan_quotes(spark, os.path.join(root, "q.tsv")).first()
    assert (q.symbol, q.price_irr, q.time) == ("AAA", "1,000", "1401/04/02 12:30")


def test_scan_csv_reads_everything_as_text(spark, scratch):
    root = fresh(scratch, "csv")
    path = os.path.join(root, "recipes.csv")
    # Made-up recipe rows for the test.
    with open(path, "w") as f:
        f.write("RecipeId,RecipeCategory,Calories\n1,< 15 Mins,12.5\n2,Pie,NA\n")
    df = files.scan_csv(spark, path)
    assert [t for _, t in df.dtypes] == ["string", "string", "string"]
    assert df.count() == 2


def test_scan_pages_takes_one_file_per_subdirectory(spark, scratch):
    root = fresh(scratch, "crawl")
    # A made-up crawl tree for the test.
    os.makedirs(os.path.join(root, "site", "news", "1"))
    with open(os.path.join(root, "site", "news", "1", "index.html"), "w") as f:
        f.write("<html>a</html>")
    with open(os.path.join(root, "site", "news", "1", "z.html"), "w") as f:
        f.write("<html>z</html>")
    with open(os.path.join(root, "top.html"), "w") as f:
        f.write("<html>root</html>")
    pages = {r.url: r.html for r in files.scan_pages(spark, root).collect()}
    assert pages == {"site/news/1/index.html": "<html>a</html>"}


def test_sql_over_views_matches_dataframe_trend(spark, sf001):
    mentions = na.keyword_mentions(news.news_events(spark, sf001))
    sql = """
        with t as (
          select keyword, percentile_disc(0.25) within group (order by n) as q from m where n is not null group by keyword
        )
        select m.keyword, weekofyear(m.ts) as week, count(*) as n
        from m join t on m.keyword = t.keyword
        where m.n > t.q and m.ts is not null
        group by m.keyword, weekofyear(m.ts)
    """
    got = files.sql_over_views(spark, {"m": mentions}, sql)
    want = news.keyword_trend_weekly(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_command_line_lists_queries(capsys):
    from feedweave.__main__ import main

    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "keyword_trend_weekly" in names and "giant_component_diameter" in names


def test_command_line_writes_a_query_result(spark, scratch, sf0001):
    from feedweave.__main__ import main

    out = os.path.join(fresh(scratch, "cli"), "out_degrees")
    assert main(["out_degrees", sf0001, out]) == 0
    from feedweave.plans import graph

    assert spark.read.parquet(out).count() == graph.out_degrees(spark, sf0001).count()
