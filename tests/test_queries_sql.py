"""Every query that has a SQL statement of its result matches DuckDB running
that statement over the same tables: the smallest scale and the odd copy
(nulls, repeated rows and repeated keys)."""

import pytest

from compare import assert_matches_sql, duck
from conftest import data_dir
from trendline.catalog import QUERIES
from trendline.plans import available_sql, result_sql

NAMES = [n for n in available_sql() if n in QUERIES]
_connections = {}


def _con(name):
    if name not in _connections:
        _connections[name] = duck(data_dir(name))
    return _connections[name]


def test_every_sql_statement_belongs_to_a_query():
    assert set(available_sql()) <= set(QUERIES)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, data):
    root = data_dir(data)
    assert_matches_sql(QUERIES[name](spark, root), _con(data), result_sql(name))
