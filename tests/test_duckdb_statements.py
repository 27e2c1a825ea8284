"""Each query that has a DuckDB statement returns the same rows at sf0.01."""

import pytest

from cohortflow import plans
from cohortflow.plans import activity_queries, cleaning_queries, cohort_queries, feature_queries, growth_queries, model_queries

from oracle import assert_same

MODULES = [cohort_queries, feature_queries, cleaning_queries, activity_queries, growth_queries, model_queries]


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def test_every_statement_has_a_query():
    for name in plans.duckdb_statement_names():
        assert callable(query(name))


@pytest.mark.parametrize("name", plans.duckdb_statement_names())
def test_matches_duckdb_statement(spark, sf001, name):
    assert_same(query(name)(spark, sf001), plans.duckdb_statement(name), sf001)
