"""Each query with a DuckDB reference statement must return the same rows.

Queries are looked up by name in the plan modules; the statements live in
feedweave/plans/sql/.  Runs on the smallest scale and on the dirty tables.
"""

from __future__ import annotations

import os

import pytest

from feedweave.plans import books, feeds, graph, news, recipes, reference_sql, streams
from tests.oracle import assert_same

PLAN_MODULES = [news, graph, feeds, books, recipes, streams]
SQL = reference_sql()


def plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(plan(name)(spark, data_dir), data_dir, SQL[name])
