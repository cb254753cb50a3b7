"""Every named batch query equals its DuckDB statement, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_connection
from tidemark.plans import queries
from tidemark.plans.oracle_sql import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def cons(sf0001, odd):
    return {"sf0.001": (sf0001, duck_connection(sf0001)), "odd": (odd, duck_connection(odd))}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle(spark, cons, name, folder_name):
    folder, con = cons[folder_name]
    df = getattr(queries, name)(spark, folder)
    assert_same(df, con, ORACLE_SQL[name])
