"""Odd feed input: several micro-batches, late messages, quoted fields, odd poll elements, links without targets."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from feedweave.operators.html_extract import extract_page
from feedweave.sources.files import scan_csv


def _rows(df):
    return sorted(map(str, df.collect()))


def test_quoted_comma_stays_in_its_field(spark, tmp_path):
    (tmp_path / "r.csv").write_text('Name,Calories\n"Pie, apple","1"\n"5"" cake",2\n')
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / "r.csv")).collect()] == [("Pie, apple", "1"), ('5" cake', "2")]


def test_only_the_first_match_of_a_selector_counts():
    # Made-up page whose first heading link and first short link lack their attributes.
    page = (
        '<h1 class="news-article-title">{title}<a href="/news/1/b-c">t</a></h1><div class="news-article-single-content">x</div>'
        '<a class="news-article-tag">k</a><div class="news-article-source"><a>w</a></div>{link}'
        '<div class="article-short-link-item" data-clipboard-text="http://x/1"></div>'
    )
    assert extract_page(1, page.format(title="", link=""))["reason"] is None
    assert extract_page(1, page.format(title="<a>no target</a>", link=""))["reason"] == "missing title"
    assert extract_page(1, page.format(title="", link='<div class="article-short-link-item"></div>'))["reason"] == "missing link"
