"""Compare each built-in query that has a fixed expected result against its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future

import pytest

from graphsync.catalog import discover_queries
from graphsync.expected import load_expected_sql
from tests.helpers import assert_matches_sql, run_checks_in_parallel, settings

QUERIES = discover_queries()
EXPECTED_SQL = load_expected_sql()

# Run the edge-case dataset in a time zone with daylight saving time. Disable automatic broadcast joins for the
# marketplace dataset so it uses the same join strategies as a large graph.
SPARK_CONF_BY_DATASET = {
    "awkward": {"spark.sql.session.timeZone": "Europe/Berlin"},
    "marketplace": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}


@pytest.fixture(scope="module", params=list(SPARK_CONF_BY_DATASET))
def comparisons(request, spark) -> dict[str, Future]:
    dataset_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, dataset_dir), dataset_dir, EXPECTED_SQL[name]
        )

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]):
        return run_checks_in_parallel(request, check_query)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
