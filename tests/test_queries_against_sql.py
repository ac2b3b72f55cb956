"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from meterlake.queries import (
    buildings,
    features,
    files,
    loading,
    monitoring,
    parsing,
    quality,
    runs,
    staging,
    streams,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (
        buildings,
        features,
        files,
        loading,
        monitoring,
        parsing,
        quality,
        runs,
        staging,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}
CASES = {
    **SQL_BY_QUERY,
    features.join_time_attributes: features.ML_HOURLY_BY_BUILDING_SQL,
    streams.stream_district_features: features.ML_HOURLY_BY_DISTRICT_SQL,
    streams.stream_imbalance_alerts: monitoring.IMBALANCE_ALERTS_SQL,
    streams.stream_quality_monitor: streams.LOAD_QUALITY_SQL,
    streams.stream_meter_status: streams.METER_STATUS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", CASES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, scalable_plans, small_data, query):
    assert_matches_sql(query(spark, small_data), small_data, CASES[query])
    assert scalable_plans()


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcasts_in_another_time_zone(
    spark, cluster_like, odd_data, query
):
    assert_matches_sql(query(spark, odd_data), odd_data, CASES[query])
