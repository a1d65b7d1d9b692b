"""Test that data quality checks detect defects and estimates stay within their error bounds."""

import json
from bisect import bisect_left, bisect_right

import pytest

from forecourt.operators.profiling import approximate_profile
from forecourt.plans.generation.build import synthetic_warehouse_build
from forecourt.plans.quality import profiles
from forecourt.plans.quality.acceptance import SUMMARY_FILE, acceptance_suite
from forecourt.plans.quality.reconciliation import reconcile_sales_to_mart
from forecourt.sources.tables import (
    DEALER_MONTHLY_SALES,
    DEALERS,
    ORDERS,
    SALES,
    SOURCE_TABLES,
)
from tests.helpers import connect_duckdb, collect_sorted_tuples

on_all_tables = pytest.mark.parametrize(
    "tables", ["small", "awkward_tables", "empty_tables"]
)

CHECKS_PER_SECTION = {
    "presence": 9,
    "engineering": 6,
    "science": 4,
    "validation": 7,
    "reporting": 3,
    "basics": 3,
    "extras": 10,
}


def within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@on_all_tables
def test_approx_profile_is_within_tolerance_of_exact_counts(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    actual = profiles.approx_warehouse_profile(spark, source_dir).collect()
    conn = connect_duckdb(source_dir)
    assert len(actual) == sum(len(table.columns) for table in SOURCE_TABLES)
    for table, column, row_count, null_count, estimate in actual:
        ((total_count, non_null_count, distinct_count),) = conn.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert within_tolerance(estimate, distinct_count)


def test_sketches_merge_accurately_across_partitions(spark):
    df = spark.range(2_000_000, numPartitions=50).selectExpr(
        "id", "id % 30000 AS cycle"
    )
    estimates = dict(
        approximate_profile(df).select("column_name", "approx_distinct").collect()
    )
    assert within_tolerance(estimates["id"], 2_000_000) and within_tolerance(
        estimates["cycle"], 30_000
    )


@on_all_tables
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(source_dir).sql(
        """SELECT country, segment, measure_name, list(value ORDER BY value)
        FROM (SELECT country, segment, sale_price_usd, days_to_deliver::DOUBLE AS days_to_deliver
              FROM fact_vehicle_sales
              JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
              WHERE dealer_id <> 99999 AND sale_price_usd > 0)
        UNPIVOT (value FOR measure_name IN (sale_price_usd, days_to_deliver))
        GROUP BY ALL"""
    )
    values_by_group = {row[:3]: row[3] for row in exact.fetchall()}
    actual = profiles.approx_sales_quantiles(spark, source_dir).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row[:3]]
        assert row.value_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in profiles.QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.001) * len(values) - 1
            )


@on_all_tables
def test_approx_vehicles_serviced_counts_distinct_vins_at_each_grain(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(source_dir).sql(
        """SELECT ['total', 'country', 'country+month'][3 - grouping(country) - grouping(m)],
               country, m, count(*), count(DISTINCT vin)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS m FROM fact_service_orders)
        JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
        WHERE vin IS NOT NULL GROUP BY ROLLUP (country, m) HAVING count(*) > 0"""
    )
    distinct_counts = {row[:4]: row[4] for row in exact.fetchall()}
    actual = profiles.approx_vehicles_serviced(spark, source_dir).collect()
    assert len(actual) == len(distinct_counts)
    assert all(
        within_tolerance(row.approx_vehicles, distinct_counts[row[:4]])
        for row in actual
    )


def test_default_synthetic_warehouse_passes_all_acceptance_checks(spark, warehouse):
    synthetic_warehouse_build(spark, target=warehouse)
    sections_df = acceptance_suite(spark, warehouse)
    summary = json.loads(
        warehouse.editions("acceptance").current().read_text(SUMMARY_FILE)
    )
    assert (summary["failures"], summary["passed"], summary["total"]) == ([], 42, 42)
    assert collect_sorted_tuples(sections_df) == sorted(
        (name, n, n) for name, n in CHECKS_PER_SECTION.items()
    )
