"""Test the curation jobs' output tables and their behavior when interrupted or rerun."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from forecourt.plans.curation.cleaning import clean_service_orders
from forecourt.plans.curation.load import data_dictionary, warehouse_load
from forecourt.plans.curation.refresh import scheduled_refresh
from forecourt.plans.sql import equivalent_sql
from forecourt.session import settings
from forecourt.sources import tables
from forecourt.sources.inputs import Inputs, SchemaError
from forecourt.sources.tables import FLAT_DOCUMENTS, ITEM_CHANGES, SALES, SOURCE_TABLES
from tests.helpers import (
    assert_matches_sql,
    reopen_warehouse,
    stopped_at,
    collect_sorted_tuples,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 4, day, tzinfo=UTC) for day in (6, 7, 8))
DERIVED_TABLES = [
    FLAT_DOCUMENTS,
    tables.SERVICE_SUMMARY,
    tables.DEALER_MONTHLY_SALES,
    tables.DAILY_KPIS,
]


@pytest.fixture
def frames(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    return {table.name: inputs[table] for table in (*SOURCE_TABLES, ITEM_CHANGES)}


def test_data_dictionary_lists_all_catalog_tables(spark, tiny, warehouse):
    expected = [
        (table.layer, table.name, column_name, ordinal, data_type, table.description)
        for table in SOURCE_TABLES
        for ordinal, (column_name, data_type) in enumerate(
            map(str.split, table.schema.split(",")), start=1
        )
    ]
    assert collect_sorted_tuples(data_dictionary(spark, tiny, warehouse)) == sorted(
        expected
    )
    assert warehouse.read(SALES).count() == Inputs(spark, tiny)[SALES].count()

    warehouse.replace(tables.Table("extra", "bronze", "One more."), spark.range(1))
    expected.append(("bronze", "extra", "id", 1, "bigint", "One more."))
    assert collect_sorted_tuples(data_dictionary(spark, warehouse)) == sorted(expected)


def test_each_order_is_written_unchanged_to_clean_or_quarantine_table(
    spark, frames, warehouse
):
    clean_service_orders(spark, frames, warehouse)
    clean_df = warehouse.read(tables.CLEAN_ORDERS)
    quarantined_df = warehouse.read(tables.QUARANTINED_ORDERS)
    assert collect_sorted_tuples(
        clean_df.union(quarantined_df.drop("verdict"))
    ) == collect_sorted_tuples(frames[tables.ORDERS.name])


@pytest.mark.parametrize(
    "job", [warehouse_load, scheduled_refresh], ids=["load", "refresh"]
)
def test_missing_input_column_fails_before_any_write(spark, frames, warehouse, job):
    frames[SALES.name] = frames[SALES.name].drop("units")
    with pytest.raises(SchemaError, match="units"):
        job(spark, frames, warehouse)
    assert not any(map(warehouse.exists, tables.ALL_TABLES))


def test_refresh_resumes_if_interrupted_and_rebuilds_if_completed(
    spark, tiny, warehouse
):
    def get_table_paths():
        return [warehouse.folder_of(table).path for table in DERIVED_TABLES[:3]]

    with stopped_at(warehouse, "replace", tables.DAILY_KPIS):
        scheduled_refresh(spark, tiny, warehouse, MONDAY)
    completed_paths = get_table_paths()
    sql = equivalent_sql(scheduled_refresh)

    assert_matches_sql(
        scheduled_refresh(spark, tiny, reopen_warehouse(warehouse), MONDAY), sql, tiny
    )
    assert get_table_paths() == completed_paths
    assert_matches_sql(scheduled_refresh(spark, tiny, warehouse, MONDAY), sql, tiny)
    assert not set(get_table_paths()) & set(completed_paths)


def test_refresh_with_different_load_time_does_not_resume(spark, tiny, warehouse):
    with stopped_at(warehouse, "replace", tables.DAILY_KPIS):
        scheduled_refresh(spark, tiny, warehouse, MONDAY)
    scheduled_refresh(spark, tiny, warehouse, TUESDAY)
    batch_dates_df = warehouse.read(FLAT_DOCUMENTS).select("_batch_date").distinct()
    assert collect_sorted_tuples(batch_dates_df) == [(TUESDAY.date(),)]
