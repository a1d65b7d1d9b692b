"""Generate defect-free synthetic versions of the source tables.

Only row counts and value domains are taken from the source, so no real sale, order or
customer leaks into test data. ``scale`` multiplies the row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import run_concurrently
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import DEALERS, HEADERS, ITEMS
from forecourt.sources.warehouse import Target, open_warehouse
from forecourt.synthetic.blueprint import Blueprint
from forecourt.synthetic.generator import Generator
from forecourt.synthetic.retail import SEED


def generate_dealers(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Generate synthetic dealers located in the source's cities."""
    return _build_generator(spark, source, 1, seed).dealers()


def generate_vehicle_sales(
    spark: SparkSession, source: Source, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Generate synthetic sales for the source's dealers."""
    return _build_generator(spark, source, scale, seed).sales(
        Inputs(spark, source)[DEALERS]
    )


def generate_service_orders(
    spark: SparkSession, source: Source, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Generate synthetic service orders for the source's dealers."""
    return _build_generator(spark, source, scale, seed).service_orders(
        Inputs(spark, source)[DEALERS]
    )


def generate_inventory(
    spark: SparkSession, source: Source, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Generate synthetic inventory snapshots for the source's dealers."""
    return _build_generator(spark, source, scale, seed).inventory(
        Inputs(spark, source)[DEALERS]
    )


def generate_customers(
    spark: SparkSession, source: Source, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Generate synthetic ERP customer master data."""
    return _build_generator(spark, source, scale, seed).customers()


def generate_materials(
    spark: SparkSession, source: Source, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Generate synthetic ERP material master data."""
    return _build_generator(spark, source, scale, seed).materials()


def generate_sales_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    scale: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Write synthetic ERP header and item tables, and return the items with their header columns.

    Items are generated from their header row, so the result matches the stored rows without a join.
    """
    if target is source:
        raise ValueError(
            "The test documents would replace the real ones that they imitate"
        )
    generator = _build_generator(spark, source, scale, seed)
    warehouse = open_warehouse(spark, target)
    headers = generator.headers()
    header_cols = (
        "erdat",
        "ernam",
        "auart",
        "header_netwr",
        "waerk",
        "vkorg",
        "kunnr",
        "vdatu",
    )
    item_cols = (
        "matnr",
        "arktx",
        "kwmeng",
        F.col("netwr").alias("item_netwr"),
        "werks",
        "meins",
    )
    items = generator.items(
        headers.withColumnRenamed("netwr", "header_netwr"), carry=header_cols
    )
    tables = {HEADERS: headers, ITEMS: items.drop(*header_cols)}
    run_concurrently(
        spark, lambda table: warehouse.replace(table, tables[table]), tables
    )
    return items.select("mandt", "vbeln", "posnr", *header_cols, *item_cols)


def _build_generator(
    spark: SparkSession, source: Source, scale: float, seed: int
) -> Generator:
    return Generator(Blueprint(spark, Inputs(spark, source), scale=scale), seed)
