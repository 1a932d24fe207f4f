"""Compare catalogue queries with their DuckDB reference SQL on sample, edge-case and empty data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from civitally.queries.catalogue import QUERIES
from tests.helpers import assert_same_rows, duckdb_over, get_physical_plan
from tests.odd_tables import make_edge_case_rows, write_tables

# These queries have no SQL equivalent; their results are validated in their own test modules.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_locations",
    "approx_frequent_locations",
    "approx_load_lag_quantiles",
    "incident_groups",
    "location_density_clusters",
    "location_zones",
    "map_sample",
    "patrol_deployment_plan",
    "unusual_pattern_detection",
    "volume_forecast",
    "weather_volume_model",
}

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "given":
        return data_root / "sf0.001"
    rows = make_edge_case_rows() if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected queries concurrently, since one query on small tables underuses Spark."""

    def run_query(name):
        result_df = QUERIES[name](spark, str(data_dir))
        return result_df, result_df.collect()

    query_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if _is_sql_parity_test(item)
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


def _is_sql_parity_test(item) -> bool:
    return getattr(item, "function", None) is test_query_returns_what_its_sql_states


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_what_its_sql_states(outcomes, data_dir, name):
    result_df, rows = outcomes[name].result()

    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if name in QUERIES_WITHOUT_SQL:
        return

    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    expected = duckdb_over(data_dir).sql(getattr(sql_module, name.upper()))
    schema = [
        (column, SQL_TYPES.get(dtype, dtype.upper()))
        for column, dtype in result_df.dtypes
    ]
    assert schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(rows, expected.fetchall())
