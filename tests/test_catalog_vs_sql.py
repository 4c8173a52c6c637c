"""Every catalogue query that states its result in SQL matches DuckDB over
the same tables, row for row (and in order where the SQL orders)."""

from __future__ import annotations

import pytest

from fleetpulse.plans import catalog
from tests.conftest import assert_matches_sql

PAIRS = sorted(
    (name, getattr(catalog, f"{name.upper()}_SQL"))
    for name in catalog.CATALOG
    if hasattr(catalog, f"{name.upper()}_SQL")
)


def test_most_queries_state_sql():
    assert len(PAIRS) >= 37


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf001, duck001, name, sql):
    df = catalog.CATALOG[name](spark, sf001)
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1]
    assert_matches_sql(df, duck001, sql, ordered=ordered)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table set")
    return path


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    """The same comparison over the copy with nulls, repeats and repeated keys."""
    from tests.conftest import duck_for

    df = catalog.CATALOG[name](spark, odd_dir)
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1]
    assert_matches_sql(df, duck_for(odd_dir), sql, ordered=ordered)
