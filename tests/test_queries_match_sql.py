"""Tests that each catalog query matches its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from listinglake.queries.catalog import QUERIES
from listinglake.queries.sql import load_statements
from tests.support.duck import assert_tables_equal, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each uses about one core on small tables."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert_tables_equal(results[name, tables].result(), expected)
    assert expected.num_rows > 0 or tables == "empty_dir"
