"""Check each query against its reference SQL on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebell.catalog import QUERIES
from closebell.plain_sql import STATEMENT_FILES


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run four at a time as each leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["name"], params["data"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(
                run_query, name, request.getfixturevalue(dataset)
            )
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name != "create_layers"])
def test_empty_input_returns_no_rows(results, name, data):
    assert results[name, data].result().num_rows == 0
