"""Each query with reference SQL returns exactly the rows DuckDB returns."""

import pytest

from incidentlab.plans.catalog import queries
from incidentlab.plans.oracle import oracle_names, oracle_sql
from incidentlab.testing import duckdb_rows, rows_match

CHECKED = [n for n in oracle_names() if n in queries()]


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, sf001, name):
    df = queries()[name](spark, sf001)
    cols, expected = duckdb_rows(oracle_sql(name), sf001)
    assert df.columns == list(cols)
    ok, why = rows_match(df.collect(), expected)
    assert ok, why
