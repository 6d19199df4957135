"""Tables too long to be broadcast: the joins have to give what they give for short ones."""

from __future__ import annotations

from functools import partial

import pytest

from feedweave.llm import jaccard
from feedweave.llm.lookup import lookup_join


@pytest.mark.parametrize("salts", [1, 16])
def test_long_tables_join_like_short_ones(spark, salts):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else i % 5) for i in range(60)], "id long, key long")
    table = spark.createDataFrame([(None, "none"), (0, "a"), (1, "b"), (2, "c")], "key long, value string")
    short, long = (sorted(map(tuple, lookup_join(rows, table, ["key"], "id", most, salts).collect())) for most in (10, 1))
    assert long == short
    assert len(long) == 60
    assert long[0] == (0, None, "none")


@pytest.fixture
def near_copies(spark):
    """Made-up texts: groups of three, of which the second changes one word and the third stands alone."""
    texts = []
    for i in range(8):
        words = [f"w{i}x{j}" for j in range(60)]
        texts += [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates_are_dropped_from_long_tables(near_copies, monkeypatch):
    monkeypatch.setattr(jaccard, "lookup_join", partial(lookup_join, max_rows=1))
    kept = {r.doc_id for r in jaccard.drop_near_duplicates(near_copies).collect()}
    assert kept == {i for i in range(24) if i % 3 != 1}


def test_components_of_long_tables(near_copies, monkeypatch):
    monkeypatch.setattr(jaccard, "lookup_join", partial(lookup_join, max_rows=1))
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(near_copies).collect()}
    assert found == {i: i - (i % 3 == 1) for i in range(24)}
