"""Tests that every exact query matches its reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderhouse.queries import all_queries, sql
from tests.support import assert_matches_sql, collect_rows

QUERIES = all_queries()
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

# Surrogate key column per query. The reference SQL covers only the other columns.
GENERATED_KEYS = {
    "assign_surrogate_keys": "surrogate_key",
    "dim_restaurant": "restaurant_key",
    "dim_customer": "customer_key",
    "fact_orders": "order_key",
    "upsert_dim_restaurant": "restaurant_key",
    "upsert_dim_customer": "customer_key",
    "merge_fact_orders": "order_key",
}


@pytest.fixture(scope="module")
def started(spark, request):
    """Yield futures for the selected cases' queries, run concurrently as small jobs mostly wait."""
    selected_items = request.session.items
    cases = (
        item.callspec.params
        for item in selected_items
        if "started" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:

        def submit_query(name, data_fixture):
            return pool.submit(
                QUERIES[name], spark, request.getfixturevalue(data_fixture)
            )

        yield {
            (case["name"], case["data"]): submit_query(case["name"], case["data"])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", sorted(sql.sql_query_names() & set(QUERIES)))
def test_result_matches_reference_sql(started, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = started[name, data].result()
    assert assert_matches_sql(result_df, name, data_dir) == result_df.columns


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(("name", "key"), GENERATED_KEYS.items())
def test_values_match_reference_sql_and_new_keys_are_unique(
    started, request, name, key, data
):
    data_dir = request.getfixturevalue(data)
    result_df = started[name, data].result()
    assert_matches_sql(result_df, f"{name}_values", data_dir)

    key_pairs = collect_rows(
        result_df.selectExpr(
            key, "old_key" if "old_key" in result_df.columns else "NULL"
        )
    )
    old_keys = {old_key for _, old_key in key_pairs if old_key is not None}
    new_keys = [new_key for new_key, old_key in key_pairs if old_key is None]
    assert all(
        new_key == old_key for new_key, old_key in key_pairs if old_key is not None
    )
    assert len(set(new_keys) - old_keys) == len(new_keys)
    assert all(new_key > 0 for new_key in new_keys)


def test_all_reference_sql_maps_to_a_query():
    assert sql.sql_query_names() - set(QUERIES) == {
        f"{name}_values" for name in GENERATED_KEYS
    }


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("dq_rows_by_load_date", "load_date"),
        ("dq_status_distribution", "order_count"),
        ("dq_partner_distribution", "order_count"),
    ],
)
def test_reports_are_sorted_descending(spark, awkward_dir, name, column):
    values = [row[column] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "name",
    [
        "validate_source_files",
        "land_order_files",
        "land_raw_orders",
        "files_to_daily_orders",
    ],
)
def test_missing_source_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no source"):
        QUERIES[name](spark, str(tmp_path))
