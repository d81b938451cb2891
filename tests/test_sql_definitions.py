"""Check that every query with a SQL definition matches the result of that definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from soilbreath.cli import QUERIES
from soilbreath.queries import sql_definition, sql_names
from soilbreath.queries.feed import MERGED_LATE_SLOTS_SQL
from tests.comparing import assert_same_rows, run_sql

DEFINITIONS = {name: sql_definition(name) for name in QUERIES if name in sql_names()}
DEFINITIONS["merge_late_readings"] = MERGED_LATE_SLOTS_SQL


def submit_all_queries(spark, archive_dir):
    """Yield futures by query name. Run concurrently because planning dominates small queries."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query=QUERIES[name]: query(spark, archive_dir).toArrow()
        )
        for name in DEFINITIONS
    }
    pool.shutdown(cancel_futures=True)


class TestOnSampleArchive:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(medium):
        yield from submit_all_queries(medium.spark, medium.folder)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_query_matches_sql_definition(self, results, medium, name):
        assert_same_rows(
            results[name].result(), run_sql(medium.folder, DEFINITIONS[name])
        )


class TestOnOddRowsWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(salting_spark, odd):
        yield from submit_all_queries(salting_spark, odd.folder)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_query_matches_sql_definition(self, results, odd, name):
        expected = run_sql(odd.folder, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [1.0, 2.001]},
        {"key": [1, 2], "value": [2.0, 1.0]},
        {"key": [1, 2], "value": [1.0, None]},
        {"key": [1, 2], "value": [1.0, float("nan")]},
        {"key": [1, 3], "value": [1.0, 2.0]},
        {"key": [1], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table(other), pa.table({"key": [1, 2], "value": [1.0, 2.0]})
        )
