"""Every query with reference SQL matches the rows and types that DuckDB computes independently."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from forecourt import crosscheck
from forecourt.plans.gold_loads import EmptySilverError
from forecourt.registry import find_queries
from tests.support import assert_rows_equal, run_reference_sql

QUERIES = find_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(
    QUERIES.keys() & crosscheck.statement_files().keys()
)
GOLD_REBUILDS = (
    "silver_to_gold",
    "daily_gold_refresh",
    "api_to_gold",
)


def get_input_dir(name: str, data_dir: Path) -> Path:
    """Return a query's input directory. Capacity spikes are rare, so they need the larger sample."""
    needs_more_rows = name == "capacity_spikes" and data_dir.name == "sf0.01"
    return data_dir.with_name("sf0.1") if needs_more_rows else data_dir


def run_selected(request, spark, data_dir: Path) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, str(get_input_dir(name, data_dir))).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def query_results(request, spark, tables):
    yield from run_selected(request, spark, tables)


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty):
    yield from run_selected(request, spark, empty)


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring the time zone of timestamp columns."""
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(query_results, tables, name):
    actual = query_results[name].result()
    expected = run_reference_sql(get_input_dir(name, tables), name)
    assert expected.num_rows > 0
    assert column_types(actual) == column_types(expected)
    assert_rows_equal(actual, expected)
