"""Queries using ``join_dimension`` return the same rows with the salted join used at scale."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderhouse.queries import all_queries, sql
from tests.support import assert_matches_sql, collect_rows

QUERIES = all_queries()
SQL_QUERY_NAMES = (
    """attach_restaurant fact_orders files_to_daily_orders frequent_item_sets
    lookup_customer_key lookup_restaurant_key merge_fact_orders order_detail_extract orphan_facts
    publish_marts rebuild_warehouse repair_warehouse stream_files_to_staging
    upsert_dim_restaurant""".split()
)
ML_QUERY_NAMES = [
    "recommend_restaurants",
    "predict_prep_time",
    "predict_high_rider_wait",
]


@pytest.fixture(scope="module")
def salted(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(QUERIES[name], session, sample_dir)
            for name in SQL_QUERY_NAMES + ML_QUERY_NAMES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_salted_result_matches_reference_sql(salted, sample_dir, name):
    sql_query_name = name if name in sql.sql_query_names() else f"{name}_values"
    assert_matches_sql(salted[name].result(), sql_query_name, sample_dir)


@pytest.mark.parametrize("name", ML_QUERY_NAMES)
def test_salted_join_does_not_change_model_predictions(spark, salted, sample_dir, name):
    expected = [
        tuple(
            pytest.approx(value, rel=1e-3) if type(value) is float else value
            for value in row
        )
        for row in collect_rows(QUERIES[name](spark, sample_dir))
    ]
    assert collect_rows(salted[name].result()) == expected
