"""Every query with a reference statement returns exactly the statement's rows."""

import os

import pytest

from frames import compare, duckdb_for
from lease_analytics.sql import REFERENCE_QUERIES

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_for(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_query_matches_reference_sql(spark, data_root, connections, name, folder):
    query, sql = REFERENCE_QUERIES[name]
    ok, detail = compare(query(spark, os.path.join(data_root, folder)), connections[folder], sql)
    assert ok, detail
