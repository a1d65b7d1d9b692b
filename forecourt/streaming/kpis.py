"""Streaming aggregation of daily KPIs.

The state holds one running total per day, country and region, so it grows with the number of days
rather than fact rows. A late row updates the totals for its original date. The output table is
equally small, so each batch overwrites it in full, which also makes replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.marts import daily_sales_kpis, daily_service_kpis
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import (
    DEALERS,
    LIVE_SALES_KPIS,
    LIVE_SERVICE_KPIS,
    ORDERS,
    SALES,
    Table,
)
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse
from forecourt.streaming.runner import run_available_now, build_checkpointed_writer


def build_totals_writer(
    totals: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that overwrites a table with the full aggregation result on each batch."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(table, batch_df)

    warehouse.prepare(table, totals.schema)
    return (
        build_checkpointed_writer(totals, warehouse, table)
        .outputMode("complete")
        .foreachBatch(overwrite_table)
    )


def stream_daily_sales_kpis(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update daily revenue, units and margin per country and region with newly arrived sales."""
    sales = Inputs(spark, feed or source).stream(SALES, files_per_batch)
    kpis = daily_sales_kpis(sales, Inputs(spark, source)[DEALERS])
    warehouse = open_warehouse(spark, target)
    run_available_now(build_totals_writer(kpis, warehouse, LIVE_SALES_KPIS))
    return warehouse.read(LIVE_SALES_KPIS)


def stream_daily_service_kpis(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update daily service revenue, satisfaction and defect counts with newly arrived orders."""
    orders = Inputs(spark, feed or source).stream(ORDERS, files_per_batch)
    kpis = daily_service_kpis(orders, Inputs(spark, source)[DEALERS])
    warehouse = open_warehouse(spark, target)
    run_available_now(build_totals_writer(kpis, warehouse, LIVE_SERVICE_KPIS))
    return warehouse.read(LIVE_SERVICE_KPIS)
