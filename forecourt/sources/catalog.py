"""Warehouse catalog metadata, exposed as two tables that are not themselves listed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from forecourt.sources.inputs import inline_table
from forecourt.sources.tables import LAYERS, Table
from forecourt.sources.warehouse import Warehouse


def catalog_tables(warehouse: Warehouse) -> DataFrame:
    """List the tables in the warehouse's layers. The description is the table comment, or null."""
    rows = [
        (table.layer, table.name, warehouse.comment_on(table))
        for table in _iter_tables(warehouse)
    ]
    schema = "layer string, table_name string, description string"
    return inline_table(warehouse.spark, rows, schema)


def catalog_columns(warehouse: Warehouse) -> DataFrame:
    """List the columns of every table in the warehouse's layers."""
    rows = []
    for table in _iter_tables(warehouse):
        comment = warehouse.comment_on(table)
        rows += [
            (table.layer, table.name, column, ordinal, data_type, comment)
            for ordinal, (column, data_type) in enumerate(
                warehouse.read(table).dtypes, start=1
            )
        ]
    return inline_table(
        warehouse.spark,
        rows,
        """layer string, table_name string, column_name string, ordinal int, data_type string,
        table_description string""",
    )


CATALOG_LISTS = {"catalog_tables": catalog_tables, "catalog_columns": catalog_columns}


def _iter_tables(warehouse: Warehouse) -> Iterator[Table]:
    return (
        Table(name, layer, "")
        for layer in LAYERS
        for name in warehouse.table_names(layer)
    )
