"""Every read-only query equals its DuckDB reference SQL on the small and medium test tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from docshift.plans import consistency, contract_queries, source_queries, target_queries
from tests.oracle import SQL_DIR, assert_matches, reference_sql

QUERIES = {
    name: fn
    for module in (source_queries, target_queries, consistency, contract_queries)
    for name, fn in vars(module).items()
    if callable(fn) and (SQL_DIR / f"{name}.sql").exists() and getattr(fn, "__module__", "") == module.__name__
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    assert_matches(QUERIES[name](spark, folder), folder, reference_sql(name))


def test_every_reference_sql_sits_beside_its_query():
    from docshift.plans import jobs
    from docshift.streaming import streams

    beside_plans = set(QUERIES) | set(vars(jobs))
    for path in SQL_DIR.glob("*.sql"):
        assert path.stem in beside_plans, path.stem
    for path in (SQL_DIR.parent / "streaming").glob("*.sql"):
        assert path.stem in vars(streams), path.stem
