"""Shared helpers for building and running streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse


def build_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that checkpoints in the warehouse under the target table's name."""
    checkpoint_path = f"{warehouse.root.path}/checkpoints/{table.name}"
    name = warehouse.name_of(table)
    return df.writeStream.queryName(name).option("checkpointLocation", checkpoint_path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
