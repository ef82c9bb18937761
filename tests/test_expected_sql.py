"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from newsframe.plans import queries as Q
from newsframe.plans import expected_sql as RS
from tests import compare

NAMES = sorted(
    n for n in dir(Q)
    if not n.startswith("_") and callable(getattr(Q, n)) and isinstance(getattr(RS, n.upper(), None), str)
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, compare.duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, tables, name):
    path, con = tables
    problem = compare.diff(getattr(Q, name)(spark, path), con, getattr(RS, name.upper()))
    assert problem is None, problem
