"""Warehouse load, data dictionary and catalog audit jobs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import union_all
from forecourt.operators.marts import daily_kpis
from forecourt.operators.profiling import table_size
from forecourt.plans.sql import sql_query
from forecourt.session import run_concurrently
from forecourt.sources.catalog import catalog_columns
from forecourt.sources.inputs import Inputs, SchemaError, Source
from forecourt.sources.tables import (
    DAILY_KPIS,
    DEALERS,
    ORDERS,
    SALES,
    SOURCE_TABLES,
    Table,
)
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse

LAYER_AUDIT = """
    SELECT layer, table_name, int(count(*)) AS column_count,
           int(count_if(endswith(column_name, '_usd'))) AS money_columns,
           description IS NOT NULL AS is_documented
    FROM catalog_tables JOIN catalog_columns USING (layer, table_name)
    WHERE layer = :layer
    GROUP BY layer, table_name, description
"""

_MIN_GOLD_TABLES = 5


def warehouse_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the eight source tables as is, including invalid rows, and return a load summary."""
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)
    inputs.require({table: table.columns for table in SOURCE_TABLES})
    run_concurrently(
        spark, lambda table: warehouse.replace(table, inputs[table]), SOURCE_TABLES
    )
    return describe_tables(warehouse, SOURCE_TABLES)


def data_dictionary(
    spark: SparkSession, source: str | Warehouse, target: Target = None
) -> DataFrame:
    """List every table and column in the warehouse catalog, with its type and description.

    If ``source`` is a directory, source tables missing from ``target`` are first registered as
    external tables, so no rows are read or copied.
    """
    if isinstance(source, Warehouse):
        return catalog_columns(source)
    warehouse = open_warehouse(spark, target)
    _register_missing(Inputs(spark, source), warehouse, SOURCE_TABLES)
    return catalog_columns(warehouse)


def catalog_audit_in_sql(
    spark: SparkSession,
    source: str | Warehouse,
    target: Target = None,
    layer: str = "gold",
    text: str = LAYER_AUDIT,
) -> DataFrame:
    """Query the catalog with SQL. By default, list a layer's tables and whether they are documented.

    If ``source`` is a directory, its tables and the daily KPIs are first registered in ``target``.
    The dealer and ERP tables get descriptions; fact tables are left for their owners to document.
    """
    warehouse = (
        source if isinstance(source, Warehouse) else open_warehouse(spark, target)
    )
    if warehouse is not source:
        inputs = Inputs(spark, source)
        tables = [
            (
                table
                if table.layer == "raw" or table == DEALERS
                else replace(table, description="")
            )
            for table in SOURCE_TABLES
        ]
        _register_missing(inputs, warehouse, tables)
        if not warehouse.exists(DAILY_KPIS):
            kpis = daily_kpis(inputs[SALES], inputs[ORDERS], inputs[DEALERS])
            warehouse.replace(replace(DAILY_KPIS, description=""), kpis)
    if len(gold_tables := warehouse.table_names("gold")) < _MIN_GOLD_TABLES:
        raise SchemaError(f"The gold layer is incomplete: it lists only {gold_tables}")
    return sql_query(spark, warehouse, text, {"layer": layer})


def describe_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with its layer, size, null count and comment."""
    return union_all(
        table_size(warehouse.read(table)).select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layer).alias("layer"),
            "*",
            F.lit(warehouse.comment_on(table)).alias("description"),
        )
        for table in tables
    )


def _register_missing(
    inputs: Inputs, warehouse: Warehouse, tables: Sequence[Table]
) -> None:
    def register(table: Table) -> None:
        warehouse.register(table, inputs.path_of(table), inputs.as_stored(table).schema)

    run_concurrently(
        inputs.spark,
        register,
        [table for table in tables if not warehouse.exists(table)],
    )
