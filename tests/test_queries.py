"""Tests comparing every built-in query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickmill.queries.catalogue import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (dataset, name)
    for dataset in ("awkward_data", "sample_data", "empty_data")
    for name, query in QUERIES.items()
    if query.sql or dataset == "empty_data"
]
# Expected row counts on empty input for queries without reference SQL. Unlisted queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {"cluster_count_sweep": 5, "eda_profile": 7}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because queries on tables this small mostly wait."""

    def run_and_validate(data_dir: str, name: str) -> None:
        query = QUERIES[name]
        result = query.run(spark, data_dir)
        if query.sql:
            assert_matches_sql(result, data_dir, query.sql)
        else:
            assert result.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (dataset, name): pool.submit(
            run_and_validate, request.getfixturevalue(dataset), name
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_result(comparisons, case):
    comparisons[case].result()
